"""Restate published yearly counts when incidents are reported after the cutoff."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.operators.aggregates import group_count, merge_summaries
from breachbook.operators.filters import drop_nulls
from breachbook.session import materialize
from breachbook.sources.store import Store

YEARLY_COUNTS_TABLE = "yearly_counts"

_GROUP_KEYS = ("year", "country")


def _count(incidents: DataFrame, condition: Column, count_col: str) -> DataFrame:
    return group_count(
        drop_nulls(incidents, ["year"]).filter(condition), _GROUP_KEYS, count_col
    )


def _distinct_years(df: DataFrame) -> list[int]:
    """Collect the sorted distinct years. The result is small: one value per table partition."""
    return sorted(row.year for row in df.select("year").distinct().collect())


def publish_counts(
    store: Store, incidents: DataFrame, cutoff: datetime, archive_id: str
) -> None:
    """Write yearly counts of incidents whose `reported_at` is null or before `cutoff`.

    This is a no-op if the archive and cutoff are unchanged. Otherwise, only the year partitions
    whose published counts differ from the stored ones are overwritten.
    """
    metadata = {"archive": archive_id, "cutoff": cutoff.isoformat()}
    if all(store.note(name) == value for name, value in metadata.items()):
        return
    is_on_time = F.col("reported_at").isNull() | (F.col("reported_at") < cutoff)
    counts = materialize(_count(incidents, is_on_time, "published_count"))
    stored = store.read(YEARLY_COUNTS_TABLE, like=counts).select(counts.columns)
    combined = counts.unionByName(stored.filter(F.col("published_count") > 0))
    years = _distinct_years(
        group_count(combined, counts.columns, "sides").filter(F.col("sides") == 1)
    )
    changed_counts = counts.filter(F.col("year").isin(years)).withColumns(
        {"incident_count": F.col("published_count"), "reopened": F.lit(False)}
    )
    with store.commit(**metadata) as commit:
        commit.append(YEARLY_COUNTS_TABLE, changed_counts, "year", emptied=years)


def backfill(store: Store, incidents: DataFrame, cutoff: datetime) -> list[int]:
    """Rewrite and return the years that have, or had, incidents reported at or after `cutoff`.

    Only late-arriving incidents are read. They are added to the published counts rather than to
    the current ones, so the backfill is idempotent.
    """
    late = materialize(
        _count(incidents, F.col("reported_at") >= cutoff, "incident_count")
    )
    stored = store.read(YEARLY_COUNTS_TABLE)
    reopened_years = _distinct_years(late)
    years = sorted({*reopened_years, *_distinct_years(stored.filter("reopened"))})
    published = stored.filter(
        F.col("year").isin(years) & (F.col("published_count") > 0)
    ).select(
        *_GROUP_KEYS,
        "published_count",
        F.col("published_count").alias("incident_count")
    )
    restated = merge_summaries(
        [published, late.withColumn("published_count", F.lit(0))], _GROUP_KEYS
    )
    with store.commit() as commit:
        rows = restated.withColumn("reopened", F.col("year").isin(reopened_years))
        commit.append(YEARLY_COUNTS_TABLE, rows, "year", emptied=years)
    return years
