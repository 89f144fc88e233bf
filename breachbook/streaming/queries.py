"""Entry points for the streaming jobs.

Each job processes the available files in a table's directory, stops, and returns its published
output. Rerunning with the same `output` resumes from the checkpoint. If `every` is set to a trigger
interval, such as "1 minute", the job keeps running and polls for new files at that interval.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachbook.ingest.loading import (
    QUARANTINE,
    RECORDS,
    append_lines,
    describe_loaded_files,
)
from breachbook.insights.watchlists import distinct_watchlist_tokens
from breachbook.maintenance.compaction import compact_table
from breachbook.plans import analyses, jobs
from breachbook.plans.runner import render_report_entries
from breachbook.plans.shared_scan import SharedScan
from breachbook.session import materialize
from breachbook.sources.parts import PARTITION_COLUMN
from breachbook.sources.policies import apply_policy
from breachbook.sources.store import open_output
from breachbook.sources.tables import read_table, stream_table
from breachbook.streaming import (
    alerts,
    deadlines,
    leaderboards,
    reports,
    waves,
    windows,
)
from breachbook.streaming.change_feed import deduplicate_open_events
from breachbook.streaming.runner import run_stream


def stream_load_incidents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Ingest incoming lines into a typed table and a quarantine table, exactly once.

    Each batch appends files. Run with `compact` occasionally to compact small files per year.
    """
    if compact and every:
        raise ValueError("only a run that stops can compact its tables")
    store = open_output(spark, output)
    lines = stream_table(spark, data_dir, "incident_lines")
    run_stream(lines, store, append_lines, every)
    if compact:
        compact_table(store, RECORDS, "year")
        compact_table(store, QUARANTINE)
    return describe_loaded_files(store)


def stream_all_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    decimal_mark: str = ".",
) -> DataFrame:
    """Incrementally refresh all twelve text reports, reading each input line only once."""
    store = open_output(spark, output)
    scan = SharedScan(jobs.standard_jobs())
    batch_handler = partial(
        reports.refresh_reports, scan=scan, decimal_mark=decimal_mark
    )
    run_stream(
        stream_table(spark, data_dir, "incident_lines"), store, batch_handler, every
    )
    return render_report_entries(
        scan.jobs,
        reports.compute_job_results(scan, store.read(reports.AGGREGATES_TABLE)),
        decimal_mark,
    )


def stream_stats_by_country_attack(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain resolution time, total loss and incident count per country and attack type."""
    store = open_output(spark, output)
    job = jobs.STATS_BY_COUNTRY_ATTACK
    incidents = apply_policy(
        stream_table(spark, data_dir, "incident_lines"), job.policy
    )
    run_stream(
        job.analysis.summarize(incidents), store, leaderboards.upsert_stats, every
    )
    return leaderboards.read_stats(store)


def stream_top_patterns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    k: int = 3,
) -> DataFrame:
    """Maintain the top `k` attack patterns per year as incidents are reported."""
    store = open_output(spark, output)
    counts = analyses.top_patterns_by_year.summarize(
        stream_table(spark, data_dir, "incidents")
    )
    run_stream(counts, store, partial(leaderboards.publish_top_patterns, k=k), every)
    return store.read(leaderboards.LEADERBOARD_TABLE)


def stream_best_defense(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each country's fastest defense as incidents are revised and retracted."""
    store = open_output(spark, output)
    feed = stream_table(spark, data_dir, "incident_updates")
    run_stream(
        leaderboards.compute_defense_changes(feed),
        store,
        leaderboards.publish_best_defenses,
        every,
    )
    return store.read(leaderboards.LEADERBOARD_TABLE)


def stream_attack_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count deduplicated, on-time open events per attack type in 24-hour sliding windows."""
    store = open_output(spark, output)
    feed = stream_table(spark, data_dir, "incident_updates")
    run_stream(deduplicate_open_events(feed), store, windows.update_windows, every)
    return store.read(windows.WINDOWS_TABLE).drop(PARTITION_COLUMN)


def stream_attack_waves(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    min_openings: int = 3,
) -> DataFrame:
    """Detect attack waves by sessionizing open events per country and attack type."""
    store = open_output(spark, output)
    feed = stream_table(spark, data_dir, "incident_updates")
    run_stream(deduplicate_open_events(feed), store, waves.update_waves, every)
    return (
        store.read(waves.WAVES_TABLE)
        .filter(F.col("opened_count") >= min_openings)
        .drop(PARTITION_COLUMN)
    )


def stream_watchlist_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit a single alert when an incident in the change feed first matches a watchlist token."""
    tokens = materialize(
        distinct_watchlist_tokens(read_table(spark, data_dir, "watch_tokens"))
    )
    store = open_output(spark, output)
    feed = stream_table(spark, data_dir, "incident_updates")
    run_stream(
        alerts.find_new_matches(feed, tokens), store, alerts.append_alerts, every
    )
    return store.read(alerts.ALERTS_TABLE)


def stream_overdue_incidents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each opened incident to its resolution and flag those still open after two days."""
    store = open_output(spark, output)
    feed = stream_table(spark, data_dir, "incident_updates")
    run_stream(
        deadlines.aggregate_lifecycle_events(feed),
        store,
        deadlines.update_statuses,
        every,
    )
    return store.read(deadlines.STATUSES_TABLE).drop(PARTITION_COLUMN)
