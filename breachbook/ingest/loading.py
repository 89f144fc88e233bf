"""Load delivered lines into a typed incident table and a quarantine table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import sum_losses
from breachbook.session import materialize, run_concurrently
from breachbook.sources.records import (
    select_bad_lines,
    classify_lines,
    is_bad_line,
    select_valid_records,
)
from breachbook.sources.store import Commit, Store

RECORDS = "records"
QUARANTINE = "quarantine"


def load_lines(commit: Commit, lines: DataFrame) -> None:
    """Write valid records partitioned by year and quarantine bad lines, overwriting both tables.

    No shuffle is needed. Each output scans the lines separately, which is cheaper than persisting
    all parsed lines to executor disk.
    """
    classified = classify_lines(lines)
    run_concurrently(
        lines.sparkSession,
        partial(
            commit.replace,
            RECORDS,
            select_valid_records(classified),
            partition_by="year",
        ),
        partial(commit.replace, QUARANTINE, select_bad_lines(classified)),
    )


def append_lines(commit: Commit, lines: DataFrame) -> None:
    """Append a micro-batch to both tables, parsing it once and rebalancing to avoid small files."""
    classified = classify_lines(lines).drop("fields")
    parsed = materialize(
        classified.withColumn("line", F.when(is_bad_line(), F.col("line")))
    )
    run_concurrently(
        lines.sparkSession,
        partial(
            commit.append,
            RECORDS,
            select_valid_records(parsed).hint("rebalance", "year"),
            "year",
        ),
        partial(commit.append, QUARANTINE, select_bad_lines(parsed).hint("rebalance")),
    )


def describe_loaded_files(store: Store) -> DataFrame:
    """Return each file's loaded record count, quarantined line count and total loss."""
    rows = store.read(RECORDS).unionByName(
        store.read(QUARANTINE), allowMissingColumns=True
    )
    return rows.groupBy("file_id").agg(
        F.count_if(F.col("reason").isNull()).alias("record_count"),
        F.count("reason").alias("bad_count"),
        sum_losses().alias("total_loss"),
    )
