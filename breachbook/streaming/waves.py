"""Detect attack waves by sessionizing open events per country and attack type.

A wave is a sequence of open events with no gap longer than `MAX_GAP`. Waves of every size are
stored, because an out-of-order event can extend a small wave or merge two. Waves are partitioned
by end day, so a batch skips those that ended too early to merge with its events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachbook.functions.instants import period_number, add_duration
from breachbook.operators.filters import drop_nulls
from breachbook.session import materialize
from breachbook.sources.parts import (
    PARTITION_COLUMN,
    read_partitions,
    rewrite_parts,
    list_stored_partitions,
)
from breachbook.sources.store import Commit
from breachbook.streaming.change_feed import epoch_day, is_late

WAVES_TABLE = "waves"
MAX_GAP = timedelta(minutes=60)

_SERIES_KEYS = ["country", "attack_type"]


def update_waves(commit: Commit, openings: DataFrame) -> None:
    """Merge a batch of deduplicated open events into the stored waves."""
    events = drop_nulls(openings.filter(~is_late()), _SERIES_KEYS).select(
        *_SERIES_KEYS,
        F.col("changed_at").alias("wave_start"),
        F.col("changed_at").alias("wave_end"),
        F.lit(1).alias("opened_count"),
    )
    # Events in the same `MAX_GAP`-sized time bucket always belong to the same wave. Pre-aggregating
    # them limits each series to one row per bucket, regardless of its event count.
    intervals = materialize(_combine(events, period_number("wave_start", MAX_GAP)))
    earliest_day = intervals.agg(
        epoch_day(add_duration(F.min("wave_start"), -MAX_GAP))
    ).first()[0]
    affected_days = [
        day
        for day in list_stored_partitions(commit.store, WAVES_TABLE)
        if earliest_day is not None and day >= earliest_day
    ]
    stored_waves = read_partitions(
        commit.store, WAVES_TABLE, affected_days, like=intervals
    )
    rewrite_parts(
        commit,
        WAVES_TABLE,
        _merge_intervals(stored_waves.unionByName(intervals)),
        affected_days,
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*_SERIES_KEYS).orderBy("wave_start")
    previous_max_end = F.max("wave_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "leads", F.col("wave_start") > add_duration(previous_max_end, MAX_GAP)
    )
    return _combine(
        flagged.withColumn("wave", F.count_if("leads").over(window_spec)), F.col("wave")
    )


def _combine(intervals: DataFrame, wave_id: Column) -> DataFrame:
    waves = intervals.groupBy(*_SERIES_KEYS, wave_id.alias("wave")).agg(
        F.min("wave_start").alias("wave_start"),
        F.max("wave_end").alias("wave_end"),
        F.sum("opened_count").alias("opened_count"),
    )
    return waves.drop("wave").withColumn(PARTITION_COLUMN, epoch_day("wave_end"))
