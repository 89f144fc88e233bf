"""Count newly opened incidents per attack type in 24-hour sliding windows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import sum_losses
from breachbook.operators.aggregates import group_summary
from breachbook.session import materialize, run_concurrently
from breachbook.sources.parts import (
    PARTITION_COLUMN,
    collect_partition_ids,
    read_partitions,
    rewrite_parts,
)
from breachbook.sources.store import Commit
from breachbook.streaming.change_feed import epoch_day, is_late

WINDOWS_TABLE = "windows"
LATE_UPDATES_TABLE = "late_updates"

_WINDOW_DURATION = "24 hours"
_SLIDE_DURATION = "6 hours"
_GROUP_KEYS = (PARTITION_COLUMN, "window_start", "attack_type")


def update_windows(commit: Commit, openings: DataFrame) -> None:
    """Add deduplicated open events to the day-partitioned windows, storing late ones separately."""
    openings = materialize(openings)
    window_start = F.window("changed_at", _WINDOW_DURATION, _SLIDE_DURATION)[
        "start"
    ].alias("window_start")
    batch_windows = (
        openings.filter(~is_late())
        .groupBy(window_start, "attack_type")
        .agg(F.count("*").alias("opened_count"), sum_losses().alias("total_loss"))
        .withColumn(PARTITION_COLUMN, epoch_day("window_start"))
    )
    affected_days = collect_partition_ids(batch_windows)
    stored_windows = read_partitions(
        commit.store, WINDOWS_TABLE, affected_days, like=batch_windows
    )
    agg_exprs = {
        "opened_count": F.sum("opened_count"),
        "total_loss": sum_losses("total_loss"),
    }
    merged_windows = group_summary(
        stored_windows.unionByName(batch_windows), _GROUP_KEYS, agg_exprs
    )
    run_concurrently(
        openings.sparkSession,
        partial(rewrite_parts, commit, WINDOWS_TABLE, merged_windows, affected_days),
        partial(
            commit.append,
            LATE_UPDATES_TABLE,
            openings.filter(is_late()).hint("rebalance"),
        ),
    )
