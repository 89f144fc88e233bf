"""Match each opened incident to its resolution, and flag those that miss the deadline.

Closing updates are persisted because they may arrive before the matching open event. Deadlines use
event time: an incident is overdue once any update has a timestamp after its deadline. Statuses are
partitioned by opening day and closings by closing day, so a batch rewrites only the partitions
within one deadline interval of its updates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.instants import add_duration
from breachbook.operators.joins import lookup_join
from breachbook.schema import RETRACT
from breachbook.session import bind_to_session, materialize
from breachbook.sources.parts import (
    PARTITION_COLUMN,
    collect_partition_ids,
    read_partitions,
    rewrite_parts,
    list_stored_partitions,
)
from breachbook.sources.store import Commit
from breachbook.streaming.change_feed import epoch_day, is_late, is_open_event

STATUSES_TABLE = "statuses"
CLOSINGS_TABLE = "closings"
DEADLINE = timedelta(days=2)

_DAY_MICROSECONDS = timedelta(days=1) // timedelta(microseconds=1)


def aggregate_lifecycle_events(updates: DataFrame) -> DataFrame:
    """Return one row per `closing` update, one per opened incident, and one for all other updates.

    An incident's row lists every day with an open event, so its stored status can be found when an
    earlier open event arrives. Closings bypass Spark's state store: they go to a separate table,
    and since only the earliest one counts, replayed closings do not change any status.
    """
    on_time_updates = updates.filter(~is_late()).withColumn(
        "clock", F.unix_micros("changed_at")
    )
    is_retraction = F.col("change_type") == RETRACT
    is_closing = (
        F.coalesce(is_retraction, F.lit(False)) | F.col("resolution_hours").isNotNull()
    )
    closing = F.struct("changed_at", "update_id", is_retraction.alias("retracts"))
    closings = on_time_updates.filter(is_closing).select(
        "incident_id", closing.alias("closing"), "clock"
    )

    is_opening = is_open_event() & F.col("incident_id").isNotNull()
    opened_id, opened_at = (
        F.when(is_opening, F.col(name)) for name in ("incident_id", "changed_at")
    )
    updates_to_aggregate = on_time_updates.filter(is_opening | ~is_closing)
    openings = updates_to_aggregate.groupBy(opened_id.alias("incident_id")).agg(
        F.min(opened_at).alias("opened_at"),
        F.collect_set(epoch_day(opened_at)).alias("opening_days"),
        F.max("clock").alias("clock"),
    )
    return openings.unionByName(closings, allowMissingColumns=True)


def update_statuses(commit: Commit, changed: DataFrame) -> None:
    """Rewrite status partitions affected by changed lifecycle events or newly expired deadlines."""
    store = commit.store
    # Stateful streams run without adaptive query execution. The stream's session would ignore the
    # rebalance hint below, and every task would write a file for every day partition.
    changed = bind_to_session(store.spark, materialize(changed))
    closings = changed.filter(F.col("closing").isNotNull()).select(
        "incident_id", "closing.*"
    )
    closings = closings.withColumn(PARTITION_COLUMN, epoch_day("changed_at"))
    commit.append(
        CLOSINGS_TABLE, closings.hint("rebalance", PARTITION_COLUMN), PARTITION_COLUMN
    )

    previous_clock = store.note("clock")
    batch_clock = changed.agg(F.max("clock")).first()[0]
    current_clock = commit.notes["clock"] = max(
        {previous_clock, batch_clock} - {None}, default=None
    )
    affected_days = set(
        collect_partition_ids(
            changed.select(F.explode("opening_days").alias(PARTITION_COLUMN))
        )
    )
    affected_days |= {
        day - offset
        for day in collect_partition_ids(closings)
        for offset in range(DEADLINE.days + 1)
    }
    if previous_clock not in (None, current_clock):
        first_day, last_day = (
            clock // _DAY_MICROSECONDS - DEADLINE.days
            for clock in (previous_clock, current_clock)
        )
        affected_days |= {
            day
            for day in list_stored_partitions(store, STATUSES_TABLE)
            if first_day <= day <= last_day
        }

    openings = changed.filter(F.col("opened_at").isNotNull()).select(
        "incident_id", "opened_at"
    )
    openings = openings.unionByName(
        read_partitions(store, STATUSES_TABLE, affected_days, like=openings)
    )
    earliest_openings = materialize(
        openings.groupBy("incident_id").agg(F.min("opened_at").alias("opened_at"))
    )
    closing_days = {
        day + offset for day in affected_days for offset in range(DEADLINE.days + 1)
    }
    closings = closings.unionByName(
        read_partitions(store, CLOSINGS_TABLE, closing_days, like=closings)
    )
    clock = F.timestamp_micros(F.lit(current_clock).cast("bigint"))
    rewrite_parts(
        commit,
        STATUSES_TABLE,
        _compute_statuses(earliest_openings, closings, clock),
        affected_days,
    )


def _compute_statuses(
    openings: DataFrame, closings: DataFrame, max_event_time: Column
) -> DataFrame:
    deadline = add_duration("opened_at", DEADLINE)
    earliest_valid_closings = (
        lookup_join(closings, openings, ["incident_id"], "update_id")
        .filter(F.col("changed_at").between(F.col("opened_at"), deadline))
        .groupBy("incident_id")
        .agg(F.min(F.struct("changed_at", "update_id", "retracts")).alias("closing"))
    )
    status = (
        F.when(F.col("closing.retracts"), "retracted")
        .when(F.col("closing").isNotNull(), "resolved")
        .when(max_event_time > deadline, "overdue")
        .otherwise("pending")
    )
    return openings.join(earliest_valid_closings, "incident_id", "left").select(
        "incident_id",
        "opened_at",
        F.col("closing.changed_at").alias("closed_at"),
        status.alias("status"),
        epoch_day("opened_at").alias(PARTITION_COLUMN),
    )
