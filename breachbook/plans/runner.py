"""Run report jobs and publish their output, individually or as a resumable batch.

Each job writes its outputs in a single commit: the text `report`, the typed `result` and, if its
policy can mark lines as fatal, the `quarantine` table. A failed job publishes none of them.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachbook.errors import JobError
from breachbook.operators.aggregates import union_all
from breachbook.plans import analyses
from breachbook.plans.jobs import ReportJob
from breachbook.plans.shared_scan import JOB_COLUMN, SharedScan
from breachbook.session import (
    materialize,
    new_work_dir,
    run_concurrently,
    coalesce_if_tiny,
)
from breachbook.sources.records import fail_on_invalid_lines
from breachbook.sources.store import Store, open_output
from breachbook.sources.text_reports import REPORT_DIR, report_entry, write_report

RESULT_TABLE = "result"
QUARANTINE_TABLE = "quarantine"

_log = logging.getLogger(__name__)


class SummarizedInput(NamedTuple):
    """A job's precomputed input: its summary and any quarantined lines."""

    summary: DataFrame
    quarantined: DataFrame | None = None


def summarize_lines(
    lines: DataFrame, jobs: Sequence[ReportJob]
) -> list[SummarizedInput]:
    """Aggregate raw lines for all jobs in a single scan, applying each job's input policy."""
    scan = SharedScan(jobs)
    aggregates = stage_aggregates(scan.tally(lines))
    return [
        SummarizedInput(
            scan.summary(aggregates, job),
            scan.quarantined(aggregates, job) if job.policy.quarantines else None,
        )
        for job in jobs
    ]


def stage_aggregates(aggregates: DataFrame) -> DataFrame:
    """Stage aggregates as Parquet partitioned by job, so later reads can prune partitions."""
    spark = aggregates.sparkSession
    path = new_work_dir(aggregates.sparkSession)
    aggregates.write.parquet(path, partitionBy=JOB_COLUMN)
    return coalesce_if_tiny(spark.read.schema(aggregates.schema).parquet(path), path)


def summarize_incidents(
    incidents: DataFrame, jobs: Sequence[ReportJob]
) -> list[SummarizedInput]:
    """Aggregate typed incidents per job. Each job reads only the two to four columns it needs."""

    def summarize(job: ReportJob) -> SummarizedInput:
        if job.analysis is analyses.token_total:
            return SummarizedInput(
                materialize(analyses.token_occurrences(incidents, **job.options))
            )
        return SummarizedInput(materialize(job.analysis.summarize(incidents)))

    return run_concurrently(
        incidents.sparkSession, *(partial(summarize, job) for job in jobs)
    )


def run_report(
    job: ReportJob,
    lines: DataFrame,
    output: str | None = None,
    strict: bool = False,
    decimal_mark: str = ".",
) -> DataFrame:
    """Run one job and return its typed result, adding `report_line` for single-line layouts.

    If `strict` is set, any line that would be quarantined fails the run instead.
    """
    store = open_output(lines.sparkSession, output, job.mode)
    [job_input] = summarize_lines(lines, [job])
    _publish(job, job_input, store, strict, decimal_mark)
    result = store.read(RESULT_TABLE)
    if not job.layout.line_per_row:
        return result.select(*job.analysis.columns)
    report = job.layout.render(result, decimal_mark=decimal_mark)
    return report.select(*job.analysis.columns, report_entry().alias("report_line"))


def run_reports(
    spark: SparkSession,
    jobs: Sequence[ReportJob],
    summarize: Callable[[Sequence[ReportJob]], list[SummarizedInput]],
    input_id: str,
    output: str | None = None,
    strict: bool = False,
    decimal_mark: str = ".",
) -> DataFrame:
    """Run jobs on a shared input, write each to `<output>/<name>`, and return all report entries.

    Each commit stores `input_id` and the settings as metadata. A job is skipped if its current
    output has matching metadata. If some jobs fail, the others are still published.
    """
    root = (output or new_work_dir(spark)).rstrip("/")
    stores = {job.name: Store(spark, f"{root}/{job.name}") for job in jobs}
    run_keys = {
        job.name: json.dumps([input_id, strict, decimal_mark, job.options])
        for job in jobs
    }
    pending_jobs = [
        job for job in jobs if stores[job.name].note("run") != run_keys[job.name]
    ]
    failures: dict[str, Exception] = {}

    def try_publish(job: ReportJob, job_input: SummarizedInput) -> None:
        try:
            _publish(
                job,
                job_input,
                stores[job.name],
                strict,
                decimal_mark,
                run_keys[job.name],
            )
        except Exception as exc:
            failures[job.name] = exc

    _log.info("%d of %d analyses are still to run", len(pending_jobs), len(jobs))
    if pending_jobs:
        tasks = zip(pending_jobs, summarize(pending_jobs))
        run_concurrently(
            spark, *(partial(try_publish, job, job_input) for job, job_input in tasks)
        )
    for name in sorted(stores.keys() - failures.keys()):
        _log.info("%s is in %s", name, stores[name].folder(REPORT_DIR))
    if failures:
        reasons = "".join(f"\n  {name}: {failures[name]}" for name in sorted(failures))
        raise JobError(f"these analyses failed:{reasons}") from next(
            iter(failures.values())
        )
    results = {name: store.read(RESULT_TABLE) for name, store in stores.items()}
    return render_report_entries(jobs, results, decimal_mark)


def render_report_entries(
    jobs: Sequence[ReportJob], results: Mapping[str, DataFrame], decimal_mark: str = "."
) -> DataFrame:
    """Render each job's result and union the entries into `analysis` and `report_entry` columns."""
    return union_all(
        job.layout.render(results[job.name], decimal_mark=decimal_mark).select(
            F.lit(job.name).alias("analysis"), report_entry().alias("report_entry")
        )
        for job in jobs
    )


def _publish(
    job: ReportJob,
    job_input: SummarizedInput,
    store: Store,
    strict: bool,
    decimal_mark: str,
    run_key: str | None = None,
) -> None:
    summary, quarantined = job_input
    if strict and quarantined is not None:
        fail_on_invalid_lines(quarantined)

    def write_result_and_report() -> None:
        commit.replace(RESULT_TABLE, job.answer(summary))
        result = coalesce_if_tiny(
            commit.read(RESULT_TABLE), commit.folder(RESULT_TABLE)
        )
        write_report(
            commit,
            job.layout.render(result, decimal_mark=decimal_mark),
            job.layout.order,
        )

    with store.commit(run=run_key) as commit:
        writes = [write_result_and_report]
        if quarantined is not None:
            writes.append(partial(commit.replace, QUARANTINE_TABLE, quarantined))
        run_concurrently(store.spark, *writes)
