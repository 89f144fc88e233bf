"""Test that entry points with a SQL definition match DuckDB's result for that SQL."""

import duckdb
import pyarrow as pa
import pytest

from breachbook.llm import queries
from breachbook.llm.tables import CORPUS_SCHEMAS
from breachbook.sources.tables import table_path
from breachbook.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows, definition_name


@pytest.mark.parametrize("job", [queries.archive_pages, queries.nearest_vectors])
def test_result_matches_definition(spark, data_dir, job):
    connection = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    expected = connection.sql(load_sql_definition(definition_name(job)))
    assert_same_rows(job(spark, data_dir), pa.table(expected))
