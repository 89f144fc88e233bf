"""Incident version history (SCD Type 2) for reproducing point-in-time reports."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachbook.maintenance.changes import get_latest_states, drop_retracted
from breachbook.operators.frequent import find_frequent_keys
from breachbook.operators.ordering import range_partition, scan_in_order
from breachbook.schema import INCIDENT_FIELDS, RETRACT
from breachbook.session import shuffle_partitions

HISTORY_TABLE = "history"

# Sort order of an incident's events. The archive row has nulls in these columns, so it sorts first.
_ORDER_COLUMNS = ("changed_at", "update_id")


def build_history(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Number each incident's versions and add `valid_from` and `valid_to`.

    The archive row comes first, then the updates by time and ID. A retraction closes the previous
    version without creating a new one. Hot keys (incidents with more than one task's share of the
    updates) are split across tasks to avoid skew; there can't be more hot keys than tasks.
    """
    archived = archive.withColumnRenamed("reported_at", "valid_from").withColumn(
        "step", F.lit(1)
    )
    changes = updates.select(
        "incident_id",
        *_ORDER_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        (F.col("change_type") != RETRACT).cast("int").alias("step"),
        *INCIDENT_FIELDS,
    )
    events = changes.unionByName(archived, allowMissingColumns=True)

    hot_keys = find_frequent_keys(
        updates, ["incident_id"], shuffle_partitions(updates.sparkSession)
    )
    hot_ids = [row.incident_id for row in hot_keys.collect()]
    is_hot_key = F.col("incident_id").isin(hot_ids)
    versions = _select_versions(_number_versions_by_window(events.filter(~is_hot_key)))
    if hot_ids:
        versions = versions.unionByName(
            _select_versions(_number_versions_by_range(events.filter(is_hot_key)))
        )
    return versions


def _number_versions_by_window(events: DataFrame) -> DataFrame:
    window = Window.partitionBy("incident_id").orderBy(*_ORDER_COLUMNS)
    is_replay = (F.lag("update_id").over(window) == F.col("update_id")).eqNullSafe(True)
    deduplicated = events.withColumn("replayed", is_replay).filter(~F.col("replayed"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deduplicated.withColumns(
        {
            "number": F.sum("step").over(running_window),
            "valid_to": F.lead("changed_at").over(window),
        }
    )


def _number_versions_by_range(events: DataFrame) -> DataFrame:
    sort_keys = ["incident_id", F.col("update_id").isNotNull(), *_ORDER_COLUMNS]
    return scan_in_order(
        range_partition(events.distinct(), sort_keys),
        ["incident_id"],
        _ORDER_COLUMNS,
        F.col("slice"),
        running={"number": F.col("step")},
        following={"valid_to": F.col("changed_at")},
    )


def _select_versions(numbered: DataFrame) -> DataFrame:
    return numbered.filter(F.col("step") == 1).select(
        "incident_id",
        F.col("number").cast("int").alias("version_number"),
        "update_id",
        "valid_from",
        "valid_to",
        *INCIDENT_FIELDS,
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at `timestamp`. A null `valid_from` means no lower bound."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    has_ended = F.col("valid_to").isNotNull() & (F.col("valid_to") <= timestamp)
    return history.filter(has_started & ~has_ended)


def get_incidents_as_of(
    archive: DataFrame, updates: DataFrame, timestamp: datetime
) -> DataFrame:
    """Return the same incidents as `as_of`, without building the full history first."""
    states = get_latest_states(updates.filter(F.col("changed_at") <= timestamp))
    reported = archive.filter(
        F.col("reported_at").isNull() | (F.col("reported_at") <= timestamp)
    )
    unchanged = reported.join(states, "incident_id", "anti")
    columns = ["incident_id", *INCIDENT_FIELDS]
    return unchanged.select(columns).unionByName(drop_retracted(states).select(columns))
