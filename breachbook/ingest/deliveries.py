"""Incrementally sync a table with the drop folder; a redelivered file supersedes earlier versions.

The delivery ledger and the records are updated in one atomic commit, so an interrupted run loads
nothing and the next run retries the same deliveries. The ledger tracks each delivery's line count,
so a delivery that was listed before all of its lines had landed is reloaded.
"""

from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import sum_losses
from breachbook.functions.instants import utc_date
from breachbook.ingest.loading import RECORDS
from breachbook.operators.aggregates import group_count
from breachbook.operators.filters import drop_nulls
from breachbook.operators.joins import lookup_join
from breachbook.session import materialize, run_concurrently
from breachbook.sources.records import classify_lines, select_valid_records
from breachbook.sources.store import Store

LEDGER = "deliveries"
PERIOD = "received_period"

Period = Literal["year", "quarter", "month", "week"]


def _delivery_sort_key(*extra_columns: str) -> Column:
    """Build a sort key that orders a path's deliveries by arrival time, then file id."""
    return F.struct("received_at", "file_id", *extra_columns)


def get_latest_deliveries(files: DataFrame) -> DataFrame:
    """Return the latest delivery per path, with the number it superseded as `replaced_files`."""
    paths = files.groupBy("file_path").agg(
        F.max(_delivery_sort_key()).alias("last"),
        (F.count("*") - 1).alias("replaced_files"),
    )
    return paths.select("file_path", "last.*", "replaced_files")


def with_line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's `line_count`, reading only the `file_id` column of `lines`."""
    with_counts = files.join(
        group_count(lines, ["file_id"], "line_count"), "file_id", "left"
    )
    return materialize(with_counts.fillna(0, ["line_count"]))


def sync_deliveries(
    files: DataFrame, lines: DataFrame, store: Store, period: Period = "year"
) -> None:
    """Load the deliveries missing from the ledger and delete the rows they supersede.

    `files` must come from `with_line_counts`. Records are partitioned by the `period` in which
    their file arrived, and only partitions containing a superseded delivery are rewritten. The
    period cannot be changed once the table has been created.
    """
    if store.note("period") not in (None, period):
        raise ValueError(
            f"{store.root} is stored by {store.note('period')}, not by {period}"
        )
    old_ledger = store.read(LEDGER, like=files)
    new_files = files.join(old_ledger, ["file_id", "line_count"], "anti")
    if store.has_table(LEDGER) and new_files.isEmpty():
        return
    new_ledger = old_ledger.join(new_files, "file_id", "anti").unionByName(new_files)
    superseded, current = _diff_current_deliveries(old_ledger, new_ledger, period)

    new_lines = lookup_join(lines, current, ["file_id"], "byte_offset")
    records = select_valid_records(classify_lines(new_lines), keep=[PERIOD])
    # Safe to collect: one value per partition, so no larger than the table's directory listing.
    stale_partitions = [
        row[PERIOD] for row in superseded.select(PERIOD).distinct().collect()
    ]
    if stale_partitions:
        stored = store.read(RECORDS).filter(F.col(PERIOD).isin(stale_partitions))
        retained = lookup_join(
            stored, superseded.drop(PERIOD), ["file_id"], "byte_offset", "anti"
        )
        records = records.unionByName(retained)
    with store.commit(period=period) as commit:
        run_concurrently(
            store.spark,
            partial(commit.append, RECORDS, records, PERIOD, emptied=stale_partitions),
            partial(commit.replace, LEDGER, new_ledger),
        )


def _diff_current_deliveries(
    old_ledger: DataFrame, new_ledger: DataFrame, period: str
) -> tuple[DataFrame, DataFrame]:
    """Return the superseded and the newly current deliveries, each as file id and period."""
    sort_key = _delivery_sort_key("line_count")
    combined = old_ledger.withColumn("before", sort_key).unionByName(
        new_ledger.withColumn("after", sort_key), allowMissingColumns=True
    )
    paths = combined.groupBy("file_path").agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    changed = materialize(paths.filter(~F.col("before").eqNullSafe(F.col("after"))))
    received_period = (
        F.trunc(utc_date("received_at"), period).cast("string").alias(PERIOD)
    )
    return tuple(
        drop_nulls(changed, [side])
        .select(f"{side}.*")
        .select("file_id", received_period)
        for side in ("before", "after")
    )


def describe_loaded_paths(store: Store) -> DataFrame:
    """Return each path's current delivery, superseded file count, record count and total loss."""
    paths = get_latest_deliveries(store.read(LEDGER)).drop("received_at")
    file_totals = (
        store.read(RECORDS)
        .groupBy("file_id")
        .agg(F.count("*").alias("record_count"), sum_losses().alias("total_loss"))
    )
    summary = paths.join(file_totals, "file_id", "left").fillna(
        0, ["record_count", "total_loss"]
    )
    return summary.select(*paths.columns, "record_count", "total_loss")
