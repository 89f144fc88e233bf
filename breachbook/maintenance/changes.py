"""Upsert the change feed into a stored table of incident states.

An incident's latest update is the one with the greatest `changed_at`, with ties broken by the
greatest `update_id`; any update takes precedence over the archive. The table stores that update for
each incident, keeping retractions as tombstones. Replayed and stale updates are therefore no-ops,
and the result is independent of batch order and batch boundaries.

The table is partitioned by ID range, and a batch reads and rewrites only the affected partitions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import integer_divide
from breachbook.schema import INCIDENT_FIELDS, RETRACT
from breachbook.session import materialize
from breachbook.sources.parts import (
    PARTITION_COLUMN,
    collect_partition_ids,
    read_partitions,
    rewrite_parts,
)
from breachbook.sources.store import Commit, Store

STATES_TABLE = "incident_states"
IDS_PER_PARTITION = 2**22

_MIN_PARTITIONS = 64


class MergePlan(NamedTuple):
    """The changes that a batch makes to the states table.

    `new` holds the incoming states and `old` the states they replace. `parts` lists the affected
    partition IDs, and `rewritten` holds the contents of those partitions after the merge.
    """

    new: DataFrame
    old: DataFrame
    parts: list[int]
    rewritten: DataFrame

    def write(self, commit: Commit) -> None:
        rewrite_parts(commit, STATES_TABLE, self.rewritten, self.parts)

    def all_states(self, store: Store) -> DataFrame:
        """Return the full table as it will be once the merge is committed."""
        return (
            store.read(STATES_TABLE)
            .filter(~F.col(PARTITION_COLUMN).isin(self.parts))
            .unionByName(self.rewritten)
        )


def archive_to_states(
    incidents: DataFrame, fields: Sequence[str] = INCIDENT_FIELDS
) -> DataFrame:
    """Convert archive rows to the state schema, with null update metadata."""
    return incidents.select(
        "incident_id",
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("last_update_id"),
        F.lit(False).alias("retracted"),
        *fields,
    )


def get_latest_states(
    updates: DataFrame, fields: Sequence[str] = INCIDENT_FIELDS
) -> DataFrame:
    """Return the latest state per incident, using partial aggregation before the shuffle."""
    state = F.struct(
        "changed_at",
        F.col("update_id").alias("last_update_id"),
        (F.col("change_type") == RETRACT).alias("retracted"),
        *fields,
    )
    latest = updates.groupBy("incident_id").agg(F.max(state).alias("state"))
    return latest.select("incident_id", "state.*")


def filter_newer_states(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep candidates newer than any stored state. Both inputs must have one row per incident."""
    version = F.struct("changed_at", "last_update_id")
    updated = stored.filter(F.col("last_update_id").isNotNull())
    stored_versions = updated.select("incident_id", version.alias("rank"))
    joined = candidates.join(stored_versions, "incident_id", "left")
    return joined.filter(F.col("rank").isNull() | (version > F.col("rank"))).drop(
        "rank"
    )


def drop_retracted(states: DataFrame) -> DataFrame:
    """Filter out retracted incidents."""
    return states.filter(~F.col("retracted"))


def _with_id_partition(
    states: DataFrame, ids_per_part: int, num_partitions: int
) -> DataFrame:
    """Assign ID ranges to partitions round-robin, so sparse IDs don't create extra partitions."""
    return states.withColumn(
        PARTITION_COLUMN,
        F.pmod(integer_divide("incident_id", ids_per_part), num_partitions),
    )


def rebuild_states(
    commit: Commit, incidents: DataFrame, fields: Sequence[str], ids_per_part: int
) -> None:
    """Rebuild the states table from the archive, preserving previously applied updates."""
    archived = archive_to_states(incidents, fields)
    stored = commit.store.read(STATES_TABLE, like=archived).select(archived.columns)
    updated = stored.filter(F.col("last_update_id").isNotNull())
    states = archived.join(updated, "incident_id", "anti").unionByName(updated)
    layout = [ids_per_part, max(2 * incidents.count() // ids_per_part, _MIN_PARTITIONS)]
    commit.replace(
        STATES_TABLE,
        _with_id_partition(states, *layout).hint("rebalance", PARTITION_COLUMN),
        PARTITION_COLUMN,
    )
    commit.notes["layout"] = layout


def store_archive(
    store: Store,
    incidents: DataFrame,
    archive_id: str,
    ids_per_part: int = IDS_PER_PARTITION,
) -> None:
    """Ingest the archive, unless `archive_id` matches the one already stored."""
    if store.note("archive") != archive_id:
        with store.commit(archive=archive_id) as commit:
            rebuild_states(commit, incidents, INCIDENT_FIELDS, ids_per_part)


def plan_merge(
    store: Store, updates: DataFrame, fields: Sequence[str] = INCIDENT_FIELDS
) -> MergePlan:
    """Compute the changes that a batch of updates makes to the stored table."""
    latest = materialize(
        _with_id_partition(get_latest_states(updates, fields), *store.note("layout"))
    )
    existing = read_partitions(
        store, STATES_TABLE, collect_partition_ids(latest), like=latest
    )
    new = materialize(filter_newer_states(latest, existing))
    partition_ids = collect_partition_ids(new)
    stored = read_partitions(store, STATES_TABLE, partition_ids, like=new)
    changed_ids = new.select("incident_id")
    rewritten = stored.join(changed_ids, "incident_id", "anti").unionByName(new)
    return MergePlan(
        new, stored.join(changed_ids, "incident_id", "semi"), partition_ids, rewritten
    )


def apply_updates(store: Store, updates: DataFrame) -> None:
    """Merge a batch of updates in a single commit, skipping the commit if nothing changes."""
    plan = plan_merge(store, updates)
    if plan.parts:
        with store.commit() as commit:
            plan.write(commit)


def read_current_incidents(store: Store) -> DataFrame:
    """Read the current incidents, each with the ID of its latest update, if any."""
    return drop_retracted(store.read(STATES_TABLE)).select(
        "incident_id", *INCIDENT_FIELDS, "last_update_id"
    )
