"""Incrementally apply corrections and retractions to the summary per country and attack type.

A batch subtracts each changed incident's old state from its group's count and sum, and adds the new
state. A maximum is not invertible, so it is recomputed, but only for groups that may have lost their
largest incident. The four fields this requires are stored for every incident.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import sum_losses
from breachbook.maintenance import changes
from breachbook.maintenance.changes import drop_retracted
from breachbook.operators.aggregates import group_count, group_max
from breachbook.operators.joins import null_safe_join, lookup_join
from breachbook.session import materialize, run_concurrently
from breachbook.sources.parts import PARTITION_COLUMN, upsert, with_hash_partition
from breachbook.sources.store import Store

SUMMARY_TABLE = "summary"
ARCHIVE_COUNTS_TABLE = "archive_counts"

_GROUP_KEYS = ["country", "attack_type"]
_FIELDS = (*_GROUP_KEYS, "financial_loss", "affected_users")


def store_archive_summary(
    store: Store,
    archive: DataFrame,
    archive_id: str,
    ids_per_part: int = changes.IDS_PER_PARTITION,
) -> None:
    """Summarize the archive, including prior updates, unless `archive_id` is already stored."""
    if store.note("archive") == archive_id:
        return
    with store.commit(archive=archive_id) as commit:
        run_concurrently(
            store.spark,
            partial(changes.rebuild_states, commit, archive, _FIELDS, ids_per_part),
            partial(
                commit.replace,
                ARCHIVE_COUNTS_TABLE,
                group_count(archive, _GROUP_KEYS, "archive_count"),
            ),
        )
        groups = _aggregate_deltas(
            _to_summary_deltas(
                drop_retracted(commit.read(changes.STATES_TABLE)), sign=1
            )
        )
        rows = _build_summary_rows(groups, commit.read(ARCHIVE_COUNTS_TABLE))
        commit.replace(
            SUMMARY_TABLE, rows.hint("rebalance", PARTITION_COLUMN), PARTITION_COLUMN
        )


def refresh_summary(store: Store, updates: DataFrame) -> None:
    """Apply a batch of updates to the summary, deleting groups that become empty.

    Nothing is written if the batch changes no incidents.
    """
    plan = changes.plan_merge(store, updates, _FIELDS)
    if not plan.parts:
        return
    row_deltas = _to_summary_deltas(drop_retracted(plan.new), sign=1).unionByName(
        _to_summary_deltas(drop_retracted(plan.old), sign=-1)
    )
    removed_max = F.col("withdrawn_users")
    unreplaced_max = F.when(removed_max > F.col("max_affected_users"), removed_max)
    deltas = materialize(
        _aggregate_deltas(row_deltas).withColumn("withdrawn_users", unreplaced_max)
    )
    stored = null_safe_join(
        read_summary(store), deltas.select(_GROUP_KEYS), _GROUP_KEYS, "semi"
    )
    affected_groups = materialize(
        _aggregate_deltas(stored.unionByName(deltas, allowMissingColumns=True))
    )
    groups = _recompute_stale_maxima(affected_groups, plan.all_states(store))
    rows = materialize(_build_summary_rows(groups, store.read(ARCHIVE_COUNTS_TABLE)))
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            partial(plan.write, commit),
            partial(
                upsert,
                commit,
                SUMMARY_TABLE,
                rows,
                _GROUP_KEYS,
                keep=F.col("incident_count") > 0,
            ),
        )


def read_summary(store: Store) -> DataFrame:
    return store.read(SUMMARY_TABLE).drop(PARTITION_COLUMN)


def _to_summary_deltas(states: DataFrame, sign: int) -> DataFrame:
    """Convert each incident to a summary delta to add (`sign=1`) or subtract (`sign=-1`)."""
    users = F.col("affected_users")
    null_bigint = F.lit(None).cast("bigint")
    return states.select(
        *_GROUP_KEYS,
        F.lit(sign).alias("incident_count"),
        (F.col("financial_loss") * sign).alias("total_loss"),
        (users if sign > 0 else null_bigint).alias("max_affected_users"),
        (null_bigint if sign > 0 else users).alias("withdrawn_users"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(_GROUP_KEYS).agg(
        F.sum("incident_count").alias("incident_count"),
        sum_losses("total_loss").alias("total_loss"),
        F.greatest(F.max("max_affected_users"), F.lit(0)).alias("max_affected_users"),
        F.max("withdrawn_users").alias("withdrawn_users"),
    )


def _recompute_stale_maxima(groups: DataFrame, states: DataFrame) -> DataFrame:
    """Recompute maxima whose source row was removed. If there are none, `states` isn't read."""
    maximum = F.col("max_affected_users")
    group_key = F.struct(*_GROUP_KEYS).alias("group")
    is_stale = (F.col("withdrawn_users") == maximum) & (F.col("incident_count") > 0)
    stale_keys = groups.filter(is_stale).select(group_key)
    if stale_keys.isEmpty():
        return groups
    incidents = drop_retracted(states).select(
        group_key, "incident_id", "affected_users"
    )
    matched = lookup_join(
        incidents, stale_keys, ["group"], "incident_id", "semi"
    ).select("group.*", "*")
    recomputed = group_max(matched, _GROUP_KEYS, "affected_users", name="found")
    joined = null_safe_join(groups, recomputed, _GROUP_KEYS, "left")
    return joined.withColumn("max_affected_users", F.coalesce("found", maximum)).drop(
        "found"
    )


def _build_summary_rows(groups: DataFrame, archive_counts: DataFrame) -> DataFrame:
    change = F.col("incident_count") - F.coalesce("archive_count", F.lit(0))
    rows = null_safe_join(groups, archive_counts, _GROUP_KEYS, "left").withColumn(
        "count_change", change
    )
    return with_hash_partition(
        rows.drop("archive_count", "withdrawn_users"), _GROUP_KEYS
    )
