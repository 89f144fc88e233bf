"""Summary tables. They store sums and counts, never means, so they can be merged and rolled up."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.errors import OutputExistsError
from breachbook.functions.arithmetic import ratio, safe_mean, sum_losses, sum_or_zero
from breachbook.operators.aggregates import merge_summaries, union_all
from breachbook.operators.filters import drop_nulls
from breachbook.sources.store import Store

YEARLY_SUMMARY_TABLE = "yearly_summary"
BATCH_SUMMARIES_TABLE = "batch_summaries"
MERGED_SUMMARY_TABLE = "merged_summary"

_DEFENSE_SOURCE_KEYS = ("defense_mechanism", "attack_source")
_ORIGINS = ("archive", "delivered")


def summarize_years(incidents: DataFrame) -> DataFrame:
    """Sum and count incidents, losses and hours per country, year and attack type."""
    return incidents.groupBy("country", "year", "attack_type").agg(
        F.count("*").alias("incident_count"),
        F.count("financial_loss").alias("loss_count"),
        sum_losses().alias("total_loss"),
        F.count("resolution_hours").alias("hours_count"),
        sum_or_zero("resolution_hours").alias("total_hours"),
    )


def read_yearly_summary(store: Store) -> DataFrame:
    """Read the stored yearly summary and add `avg_hours`, which is 0 if no hours are recorded."""
    summary = store.read(YEARLY_SUMMARY_TABLE)
    return summary.withColumn("avg_hours", safe_mean("total_hours", "hours_count"))


def roll_up(yearly_summary: DataFrame) -> DataFrame:
    """Roll up a yearly summary to year (depth 3), attack type (2), country (1) and total (0)."""
    levels = ("country", "attack_type", "year")
    depth = sum(1 - F.grouping(level) for level in levels).cast("int")
    totals = yearly_summary.rollup(*levels).agg(
        depth.alias("depth"),
        F.sum("incident_count").alias("incident_count"),
        sum_losses("total_loss").alias("total_loss"),
        ratio(F.sum("total_hours"), F.sum("hours_count")).alias("avg_hours"),
    )
    return totals.select("depth", *levels, "incident_count", "total_loss", "avg_hours")


def summarize_batch(incidents: DataFrame, origin: str) -> DataFrame:
    """Sum hours per defense and source, counting incidents as "archive" or "delivered"."""
    if origin not in _ORIGINS:
        raise ValueError(f"origin must be one of {_ORIGINS}, not {origin!r}")
    counts = (
        F.count_if(F.lit(name == origin)).alias(f"{name}_count") for name in _ORIGINS
    )
    return (
        drop_nulls(incidents, ["resolution_hours"])
        .groupBy(*_DEFENSE_SOURCE_KEYS)
        .agg(*counts, F.sum("resolution_hours").alias("total_hours"))
    )


def check_batch_conflict(store: Store, name: str, summary: DataFrame) -> None:
    """Raise `OutputExistsError` if a different summary is stored under this batch name."""
    incoming = summary.withColumn("batch", F.lit(name))
    stored = store.read(BATCH_SUMMARIES_TABLE, like=incoming).filter(
        F.col("batch") == name
    )
    differences = stored.exceptAll(incoming).union(incoming.exceptAll(stored))
    if not (stored.isEmpty() or differences.isEmpty()):
        raise OutputExistsError(
            f"another batch is stored as {name}; rename or replace it"
        )


def merge_batches(store: Store, summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Upsert batch summaries by name and return the merged summary of all batches, with means.

    Reusing a batch name overwrites its previous summary, so merging is idempotent.
    """
    if not all(re.fullmatch(r"[\w.-]+", name, re.ASCII) for name in summaries):
        raise ValueError(
            "a batch's name may hold only letters, digits, points, _ and -"
        )
    incoming = union_all(
        df.withColumn("batch", F.lit(name)) for name, df in summaries.items()
    )
    unchanged = store.read(BATCH_SUMMARIES_TABLE, like=incoming).filter(
        ~F.col("batch").isin(*summaries)
    )
    with store.commit() as commit:
        commit.append(BATCH_SUMMARIES_TABLE, incoming, "batch", emptied=list(summaries))
        combined = unchanged.unionByName(commit.read(BATCH_SUMMARIES_TABLE)).drop(
            "batch"
        )
        commit.replace(
            MERGED_SUMMARY_TABLE, merge_summaries([combined], _DEFENSE_SOURCE_KEYS)
        )
    incident_count = F.col("archive_count") + F.col("delivered_count")
    return store.read(MERGED_SUMMARY_TABLE).withColumn(
        "avg_hours", ratio("total_hours", incident_count)
    )
