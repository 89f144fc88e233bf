"""Incrementally maintain the standard analyses from stored summaries that each batch updates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.maintenance.changes import drop_retracted
from breachbook.operators.aggregates import merge_summaries
from breachbook.operators.ranking import first_per_group
from breachbook.plans.analyses import (
    best_defense_by_country,
    stats_by_country_attack,
    top_patterns_by_year,
)
from breachbook.session import materialize, run_concurrently
from breachbook.sources.parts import PARTITION_COLUMN, upsert, with_hash_partition
from breachbook.sources.store import Commit, Store
from breachbook.streaming.revisions import compute_state_changes

STATS_TABLE = "stats"
SUMMARY_TABLE = "summary"
LEADERBOARD_TABLE = "leaderboard"
STATE_LOG_TABLE = "incident_states"


def upsert_stats(commit: Commit, changed_groups: DataFrame) -> None:
    """Upsert stats for the (country, attack type) groups updated by a streaming aggregation."""
    analysis = stats_by_country_attack
    stats = analysis.from_summary(changed_groups).select(*analysis.columns)
    upsert(
        commit,
        STATS_TABLE,
        materialize(with_hash_partition(stats, analysis.keys)),
        analysis.keys,
    )


def read_stats(store: Store) -> DataFrame:
    return store.read(STATS_TABLE).drop(PARTITION_COLUMN)


def publish_top_patterns(commit: Commit, changed_groups: DataFrame, k: int = 3) -> None:
    """Rank the updated patterns by cumulative count against the stored top k, and publish them.

    Counts only increase, so an unchanged pattern can't enter the top k.
    """
    analysis = top_patterns_by_year
    candidates = commit.store.read(SUMMARY_TABLE, like=changed_groups).unionByName(
        changed_groups
    )
    latest_counts = first_per_group(
        candidates, analysis.keys, [F.desc("incident_count")]
    )
    top_patterns = materialize(analysis.from_summary(latest_counts, k=k))
    run_concurrently(
        top_patterns.sparkSession,
        partial(
            commit.replace, SUMMARY_TABLE, top_patterns.select(changed_groups.columns)
        ),
        partial(
            commit.replace, LEADERBOARD_TABLE, top_patterns.select(*analysis.columns)
        ),
    )


def compute_defense_changes(updates: DataFrame) -> DataFrame:
    """Convert the change feed into the state changes consumed by `publish_best_defenses`."""
    return compute_state_changes(
        updates, [*best_defense_by_country.keys, "resolution_hours"]
    )


def publish_best_defenses(commit: Commit, changes: DataFrame) -> None:
    """Apply a batch of state changes and publish each country's fastest defense.

    An incident's new state is added to the stored totals, and its previous state is subtracted.
    """
    analysis, changes = best_defense_by_country, materialize(changes)
    new_states, old_states = (
        changes.filter(F.col("sign") == sign).drop("sign") for sign in (1, -1)
    )
    commit.append(STATE_LOG_TABLE, new_states.hint("rebalance"))

    increments = analysis.summarize(drop_retracted(new_states))
    decrements = analysis.summarize(drop_retracted(old_states)).withColumns(
        {name: -F.col(name) for name in ("incident_count", "total_hours")}
    )
    stored = commit.store.read(SUMMARY_TABLE, like=increments)
    merged = merge_summaries([stored, increments, decrements], analysis.keys)
    commit.replace(SUMMARY_TABLE, merged.filter(F.col("incident_count") > 0))
    best_defenses = analysis.from_summary(commit.read(SUMMARY_TABLE))
    commit.replace(
        LEADERBOARD_TABLE, best_defenses.select(*analysis.columns, "incident_count")
    )


def read_current_states(store: Store) -> DataFrame:
    """Return the latest record for each incident from the append-only state log."""
    latest_first = [F.desc("changed_at"), F.desc("last_update_id")]
    return first_per_group(store.read(STATE_LOG_TABLE), ["incident_id"], latest_first)
