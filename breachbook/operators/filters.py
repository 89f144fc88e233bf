"""Projections and filters for split lines, labels and summaries."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.formatting import as_text
from breachbook.functions.parsing import has_invalid_key_chars, split_fields

Parsers = Mapping[str, Callable[[Column], Column]]


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns so that downstream filters don't re-evaluate them.

    Predicate pushdown through a plain projection inlines the projected expressions, which would
    split and parse each line once per condition. A one-row generator acts as a pushdown barrier.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    evaluated = df.withColumn("_values", F.explode(F.array(values)))
    return evaluated.withColumns(
        {name: F.col("_values")[name] for name in columns}
    ).drop("_values")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a `fields` array by splitting the `line` column."""
    return evaluate_once(lines, {"fields": split_fields(F.col("line"))})


def project_fields(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Replace the `fields` array with named columns. Missing fields become null."""
    columns = {name: F.get("fields", position) for name, position in positions.items()}
    return df.withColumns(columns).drop("fields")


def drop_header(df: DataFrame, is_header: Column) -> DataFrame:
    """Drop rows where `is_header` is true. Rows where it is null are kept."""
    return df.filter(~is_header.eqNullSafe(True))


def drop_short_rows(df: DataFrame, min_fields: int) -> DataFrame:
    """Drop rows whose `fields` array has fewer than `min_fields` elements."""
    return df.filter(F.size("fields") >= min_fields)


def drop_unparsable_rows(df: DataFrame, parsers: Parsers) -> DataFrame:
    """Parse the given string columns and drop rows where any of them fails to parse."""
    parsed = evaluate_once(
        df, {name: parse(F.col(name)) for name, parse in parsers.items()}
    )
    return drop_nulls(parsed, list(parsers))


def require_valid_rows(df: DataFrame, parsers: Parsers) -> DataFrame:
    """Parse the given string columns and fail the job on a missing or invalid value.

    Validation runs regardless of which columns are selected downstream.
    """

    def parse_or_raise(name: str) -> Column:
        display_value = F.coalesce(
            F.concat(F.lit("'"), F.col(name), F.lit("'")), F.lit("missing")
        )
        error = F.raise_error(F.concat(F.lit(f"invalid {name}: "), display_value))
        return F.coalesce(parsers[name](F.col(name)), error)

    return evaluate_once(df, {name: parse_or_raise(name) for name in parsers})


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this pushes down to Parquet."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into one row of `keep`, `field_name` and `label` per non-null cell."""
    value_cols = [F.col(name).cast("string").alias(name) for name in columns]
    return drop_nulls(
        df.unpivot(list(keep), value_cols, "field_name", "label"), ["label"]
    )


def match_any_column(
    df: DataFrame,
    token: str,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row of `keep`, `field_name` and `token` per cell that exactly matches `token`."""
    columns = columns or df.columns
    has_match = reduce(or_, (F.col(name).cast("string") == token for name in columns))
    cells = unpivot_cells(df.filter(has_match), columns, keep)
    return cells.filter(F.col("label") == token).withColumnRenamed("label", "token")


def filter_groups(summary: DataFrame, condition: Column) -> DataFrame:
    """Keep the groups of a summary whose aggregates meet `condition`, like SQL's HAVING."""
    return summary.filter(condition)


def filter_simple_keys(
    df: DataFrame, columns: Sequence[str], separator: str
) -> DataFrame:
    """Keep rows whose composite key round-trips through a single `separator`-delimited token.

    No key part may contain whitespace or the separator, and the last part must not be empty.
    """
    for name in columns:
        df = df.filter(~has_invalid_key_chars(as_text(name), separator))
    return df.filter(as_text(columns[-1]) != "")
