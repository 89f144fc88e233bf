"""Incrementally refresh the standard reports as lines arrive, without reprocessing old input."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.operators.aggregates import union_all
from breachbook.plans.runner import QUARANTINE_TABLE, stage_aggregates
from breachbook.plans.shared_scan import JOB_COLUMN, SharedScan
from breachbook.session import run_concurrently, coalesce_if_tiny
from breachbook.sources.store import Commit
from breachbook.sources.text_reports import write_report

AGGREGATES_TABLE = "tally"


def refresh_reports(
    commit: Commit, lines: DataFrame, scan: SharedScan, decimal_mark: str = "."
) -> None:
    """Merge a batch into the stored aggregates and publish a text report under each job's name."""
    batch_aggregates = stage_aggregates(scan.tally(lines))
    commit.replace(
        AGGREGATES_TABLE,
        scan.merge(
            commit.store.read(AGGREGATES_TABLE, like=batch_aggregates), batch_aggregates
        ),
        JOB_COLUMN,
    )
    aggregates = coalesce_if_tiny(
        commit.read(AGGREGATES_TABLE), commit.folder(AGGREGATES_TABLE)
    )
    quarantined = union_all(
        scan.quarantined(batch_aggregates, job).withColumn("analysis", F.lit(job.name))
        for job in scan.jobs
        if job.policy.quarantines
    )
    writes = [partial(commit.append, QUARANTINE_TABLE, quarantined)]
    results = compute_job_results(scan, aggregates)
    for job in scan.jobs:
        report = job.layout.render(results[job.name], decimal_mark=decimal_mark)
        writes.append(partial(write_report, commit, report, job.layout.order, job.name))
    run_concurrently(lines.sparkSession, *writes)


def compute_job_results(
    scan: SharedScan, aggregates: DataFrame
) -> dict[str, DataFrame]:
    """Compute each job's result from the stored aggregates."""
    return {job.name: job.answer(scan.summary(aggregates, job)) for job in scan.jobs}
