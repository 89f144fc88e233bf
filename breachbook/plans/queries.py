"""Entry points for the text reports.

For jobs that read raw lines, `source` is a CSV file, a directory of CSV files, or a directory
containing the `incident_lines` table. If `output` is omitted, a job writes to a new subdirectory
of the shared work directory.
"""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from breachbook.plans import analyses, jobs
from breachbook.plans.editions import lines_received_before, replace_edition
from breachbook.plans.runner import (
    SummarizedInput,
    run_report,
    run_reports,
    summarize_incidents,
    summarize_lines,
)
from breachbook.plans.shared_scan import audit_policies
from breachbook.quality.duplicates import deduplicate_deliveries
from breachbook.session import materialize
from breachbook.sources.store import open_output
from breachbook.sources.tables import (
    fingerprint,
    lines_path,
    read_incidents,
    read_lines,
    read_table,
    table_path,
)
from breachbook.sources.text_reports import report_entry, sink_text_report

NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _run_job(
    spark: SparkSession,
    job: jobs.ReportJob,
    source: str,
    output: str | None,
    strict: bool = False,
    decimal_mark: str = ".",
) -> DataFrame:
    lines = read_lines(spark, source, with_origin=job.policy.quarantines)
    return run_report(job, lines, output, strict, decimal_mark)


def incidents_by_country(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report the number of incidents per country. Fails if the output directory exists."""
    return _run_job(spark, jobs.INCIDENTS_BY_COUNTRY, source, output)


def incidents_by_attack_type(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report the number of incidents per attack type. Fails if the output directory exists."""
    return _run_job(spark, jobs.INCIDENTS_BY_ATTACK_TYPE, source, output)


def token_occurrences(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    token: str = analyses.DEFAULT_TOKEN,
) -> DataFrame:
    """Report how many cells in any column equal `token`. Fails if the output directory exists."""
    return _run_job(spark, jobs.token_search(token), source, output)


def max_affected_users_by_year(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Report the maximum `affected_users` per year. Fails if the output directory exists."""
    return _run_job(spark, jobs.MAX_AFFECTED_USERS_BY_YEAR, source, output, strict)


def resolution_by_vulnerability(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    decimal_mark: str = ".",
) -> DataFrame:
    """Report the mean resolution time and the incident count per vulnerability."""
    return _run_job(
        spark, jobs.RESOLUTION_BY_VULNERABILITY, source, output, strict, decimal_mark
    )


def impact_by_industry(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    decimal_mark: str = ".",
) -> DataFrame:
    """Report the mean number of affected users and the mean loss per industry."""
    return _run_job(
        spark, jobs.IMPACT_BY_INDUSTRY, source, output, strict, decimal_mark
    )


def stats_by_country_attack(
    spark: SparkSession, source: str, output: str | None = None, decimal_mark: str = "."
) -> DataFrame:
    """Report the mean resolution time, total loss and count per country and attack type."""
    return _run_job(
        spark, jobs.STATS_BY_COUNTRY_ATTACK, source, output, decimal_mark=decimal_mark
    )


def resolution_by_defense_source(
    spark: SparkSession, source: str, output: str | None = None, decimal_mark: str = "."
) -> DataFrame:
    """Report the mean resolution time and the count per defense and attack source."""
    return _run_job(
        spark,
        jobs.RESOLUTION_BY_DEFENSE_SOURCE,
        source,
        output,
        decimal_mark=decimal_mark,
    )


def costliest_country_by_attack(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    decimal_mark: str = ".",
) -> DataFrame:
    """Report the country with the highest mean loss for each attack type."""
    return _run_job(
        spark, jobs.COSTLIEST_COUNTRY_BY_ATTACK, source, output, strict, decimal_mark
    )


def best_defense_by_country(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    decimal_mark: str = ".",
) -> DataFrame:
    """Report the defense with the lowest mean resolution time for each country."""
    return _run_job(
        spark, jobs.BEST_DEFENSE_BY_COUNTRY, source, output, strict, decimal_mark
    )


def top_patterns_by_year(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 3,
    decimal_mark: str = ".",
) -> DataFrame:
    """Report the `k` most frequent (attack type, vulnerability) pairs per year."""
    job = jobs.TOP_PATTERNS_BY_YEAR.with_options(k=k)
    return _run_job(spark, job, source, output, decimal_mark=decimal_mark)


def top_patterns_by_year_compat(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 3,
    decimal_mark: str = ".",
) -> DataFrame:
    """Report yearly top patterns, excluding labels with spaces and keeping one pattern per count.

    Reproduces editions built with concatenated string keys; `top_patterns_by_year` is lossless.
    """
    job = jobs.TOP_PATTERNS_BY_YEAR_COMPAT.with_options(k=k)
    return _run_job(spark, job, source, output, decimal_mark=decimal_mark)


def attack_trends(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_years: int = 2,
    strict: bool = False,
    decimal_mark: str = ".",
) -> DataFrame:
    """Report the growth from first to last observed year per country and attack type."""
    job = jobs.ATTACK_TRENDS.with_options(min_years=min_years)
    return _run_job(spark, job, source, output, strict, decimal_mark)


def attack_trends_compat(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_years: int = 2,
    strict: bool = False,
    decimal_mark: str = ".",
) -> DataFrame:
    """Report attack trends, excluding series whose labels contain whitespace or a pipe.

    Reproduces editions built with concatenated string keys; `attack_trends` is lossless.
    """
    job = jobs.ATTACK_TRENDS_COMPAT.with_options(min_years=min_years)
    return _run_job(spark, job, source, output, strict, decimal_mark)


def run_all_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    only: Sequence[str] = (),
    token: str = analyses.DEFAULT_TOKEN,
    strict: bool = False,
    decimal_mark: str = ".",
) -> DataFrame:
    """Publish all twelve reports, or those in `only`, from a single scan.

    Runs are resumable: completed reports are skipped unless the input files or settings change.
    """
    selected_jobs = jobs.standard_jobs(only, token)
    input_id = fingerprint(spark, lines_path(spark, source))

    def summarize(pending_jobs: Sequence[jobs.ReportJob]) -> list[SummarizedInput]:
        with_origin = any(job.policy.quarantines for job in pending_jobs)
        return summarize_lines(read_lines(spark, source, with_origin), pending_jobs)

    return run_reports(
        spark, selected_jobs, summarize, input_id, output, strict, decimal_mark
    )


def run_current_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only: Sequence[str] = (),
    token: str = analyses.DEFAULT_TOKEN,
    strict: bool = False,
    decimal_mark: str = ".",
) -> DataFrame:
    """Publish the twelve reports, excluding superseded and duplicate deliveries."""
    selected_jobs = jobs.standard_jobs(only, token)
    tables = ["incident_files", "incident_lines"]
    input_id = fingerprint(spark, *(table_path(data_dir, name) for name in tables))

    def summarize(pending_jobs: Sequence[jobs.ReportJob]) -> list[SummarizedInput]:
        files, lines = (read_table(spark, data_dir, name) for name in tables)
        return summarize_lines(deduplicate_deliveries(files, lines), pending_jobs)

    return run_reports(
        spark, selected_jobs, summarize, input_id, output, strict, decimal_mark
    )


def run_archive_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only: Sequence[str] = (),
    token: str = analyses.DEFAULT_TOKEN,
    decimal_mark: str = ".",
) -> DataFrame:
    """Publish the twelve reports from the typed archive instead of from raw lines."""
    selected_jobs = jobs.standard_jobs(only, token)
    input_id = fingerprint(spark, table_path(data_dir, "incidents"))
    summarize = partial(summarize_incidents, read_incidents(spark, data_dir))
    return run_reports(
        spark, selected_jobs, summarize, input_id, output, decimal_mark=decimal_mark
    )


def publish_edition(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the twelve reports and return each entry's count before and after.

    Uses all lines by default, or only those from files received before `cutoff` if it is set.
    """
    report_jobs = jobs.standard_jobs()
    tables = ["incident_files", "incident_lines"]
    input_id = f"{fingerprint(spark, *(table_path(data_dir, name) for name in tables))} {cutoff}"
    store = open_output(spark, output)

    def summarize(pending_jobs: Sequence[jobs.ReportJob]) -> list[SummarizedInput]:
        files, lines = (read_table(spark, data_dir, name) for name in tables)
        input_lines = (
            lines if cutoff is None else lines_received_before(files, lines, cutoff)
        )
        return summarize_lines(input_lines, pending_jobs)

    publish = partial(
        run_reports, spark, report_jobs, summarize, input_id, store.root, strict
    )
    return replace_edition(store, report_jobs, publish)


def republish_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = NEW_YEAR,
) -> DataFrame:
    """Publish the edition as of `cutoff`, overwrite it with the current one, and compare them."""
    root = open_output(spark, output).root
    publish_edition(spark, data_dir, root, cutoff)
    return publish_edition(spark, data_dir, root)


def input_policy_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the lines that each of the twelve reports would skip, drop, quarantine or use."""
    return audit_policies(read_lines(spark, source), jobs.standard_jobs())


def _publish_archive_report(
    job: jobs.ReportJob, incidents: DataFrame, output: str | None, decimal_mark: str
) -> DataFrame:
    result = job.analysis.details(incidents, **job.options)
    report = materialize(job.layout.render(result, decimal_mark=decimal_mark))
    sink_text_report(report, output, order=job.layout.order)
    return report


def report_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decimal_mark: str = ".",
) -> DataFrame:
    """Render the archive's statistics as one line per country and attack type."""
    incidents = read_incidents(spark, data_dir)
    report = _publish_archive_report(
        jobs.STATS_BY_COUNTRY_ATTACK, incidents, output, decimal_mark
    )
    return report.select("country", "attack_type", "report_key", "report_text")


def report_ranking(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decimal_mark: str = ".",
) -> DataFrame:
    """Render each year's top attack patterns in the archive as a numbered list."""
    incidents = read_incidents(spark, data_dir)
    report = _publish_archive_report(
        jobs.TOP_PATTERNS_BY_YEAR, incidents, output, decimal_mark
    )
    return report.select("year", "report_text")


def report_trend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decimal_mark: str = ".",
) -> DataFrame:
    """Render each multi-year series in the archive as a block with its yearly breakdown."""
    incidents = read_incidents(spark, data_dir)
    report = _publish_archive_report(
        jobs.ATTACK_TRENDS, incidents, output, decimal_mark
    )
    return report.select("country", "attack_type", "report_text")


def report_decimal_comma(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decimal_mark: str = ",",
) -> DataFrame:
    """Render the archive's summary by defense and attack source, using a decimal comma."""
    job = jobs.RESOLUTION_BY_DEFENSE_SOURCE
    incidents = read_incidents(spark, data_dir)
    report = _publish_archive_report(job, incidents, output, decimal_mark)
    return report.select(*job.analysis.keys, report_entry().alias("report_line"))
