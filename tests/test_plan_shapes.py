"""Tests for the physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest

from breachbook.estimates import queries as estimates
from breachbook.insights import queries as insights
from breachbook.plans import analyses, jobs, shared_scan
from breachbook.sources.policies import apply_policy
from breachbook.sources.records import read_quoted_records, read_records
from breachbook.sources.tables import read_incidents, read_lines
from tests.comparison import physical_plan

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
JIT_LIMIT = 8000

TYPED_ANALYSES = [
    job.analysis for job in jobs.standard_jobs() if job.name != "token_occurrences"
]


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


@pytest.mark.parametrize(
    "analysis", TYPED_ANALYSES, ids=lambda analysis: analysis.__name__
)
def test_analysis_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, small_dir, analysis
):
    plan = physical_plan(analysis(read_incidents(spark, small_dir)))
    assert columns_read(plan) == {
        *analysis.keys,
        *(measure.field for measure in analysis.measures),
    }
    assert (
        plan.count("FileScan") == 1
        and plan.count("Exchange") <= 2
        and "Python" not in plan
    )
    assert "partial_" in plan.rpartition("Exchange")[2]


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    incidents_df = read_incidents(spark, small_dir)
    assert "IsNotNull(resolution_hours)" in physical_plan(
        analyses.best_defense_by_country(incidents_df)
    )
    assert "GreaterThan(financial_loss,0.00)" in physical_plan(
        insights.loss_concentration(spark, small_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        insights.largest_incident_by_country_year,
        insights.costliest_incidents_by_industry,
        estimates.stratified_incident_sample,
    ],
    ids=lambda job: job.__name__,
)
def test_ranking_applies_window_group_limit_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", physical_plan(job(spark, small_dir))
    )


@pytest.fixture
def line_scans(spark, small_dir):
    lines_df = read_lines(spark, small_dir)
    stats_job = jobs.STATS_BY_COUNTRY_ATTACK
    return [
        shared_scan.SharedScan(jobs.standard_jobs()).tally(lines_df),
        shared_scan.audit_policies(lines_df, jobs.standard_jobs()),
        stats_job.analysis(apply_policy(lines_df, stats_job.policy)),
        read_records(lines_df).filter("year > 2020 AND country = 'Brazil'"),
        read_quoted_records(lines_df),
    ]


def test_lines_are_scanned_once_and_split_once(line_scans):
    for plan in map(physical_plan, line_scans):
        assert plan.count("FileScan") == plan.count("split(line#") == 1


def test_line_scan_codegen_stays_below_jit_limit(configure, line_scans):
    configure("spark.sql.adaptive.enabled", False)
    for scan_df in line_scans:
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", physical_plan(scan_df, "codegen")
        )
        assert method_sizes and max(map(int, method_sizes)) < JIT_LIMIT
