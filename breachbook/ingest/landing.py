"""Ingest a folder of delivered text files into the raw lines table that downstream jobs read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.sources.store import Store

# This name lets jobs that read delivered lines use the output folder directly as their input.
LINES = "incident_lines.parquet"


def land_lines(lines: DataFrame, store: Store, numbered: bool = False) -> DataFrame:
    """Overwrite the lines table. With `numbered`, the file name sets `file_id` (7.csv -> 7)."""
    if numbered:
        stem = F.substring_index(F.substring_index("file_path", "/", -1), ".", 1)
        parse_error = F.raise_error(
            F.concat(F.lit("expected a numbered file: "), "file_path")
        )
        lines = lines.withColumn(
            "file_id", F.coalesce(stem.try_cast("bigint"), parse_error)
        )
    return store.replace(LINES, lines)
