"""Compare Spark results with DuckDB's or with each other, regardless of row order."""

import math
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from breachbook.schema import TABLE_SCHEMAS
from breachbook.sql_definitions import load_sql_definition


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    return pa.table(connect(data_dir).sql(statement))


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first to tolerate rounding errors."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = list(zip(*(column.to_pylist() for column in table.columns)))

    def sort_key(row: tuple) -> tuple:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr([_normalize_value(value) for value in non_float_values]), repr(row)

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def definition_name(job: Callable) -> str:
    """Return the name of an entry point's SQL definition."""
    return f"{job.__module__.split('.')[1]}/{job.__name__}"


def assert_matches_definition(
    actual: pa.Table | DataFrame, job: Callable, data_dir: str | Path
) -> None:
    """Check a result against an entry point's SQL definition over the tables in `data_dir`."""
    assert_same_rows(
        actual, run_sql(data_dir, load_sql_definition(definition_name(job)))
    )


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _normalize_value(value: object) -> object:
    return value.timestamp() if hasattr(value, "timestamp") else value


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
