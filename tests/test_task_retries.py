"""Test that results are unchanged when every input task fails midway once and is retried."""

import pytest
from pyspark import TaskContext

from breachbook.estimates.sampling import stratified_sample
from breachbook.ingest import queries as ingest
from breachbook.ingest.loading import RECORDS, load_lines
from breachbook.operators.ordering import number_rows
from breachbook.plans import jobs
from breachbook.plans import queries as plans
from breachbook.plans.runner import run_report
from breachbook.sources.tables import read_incidents, read_lines
from tests.comparison import assert_matches_definition, assert_same_rows


def inject_task_failure(df):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            yield batch[len(batch) // 2 :]

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_report_counts_each_line_once_after_retry(spark, odd_dir):
    result = run_report(
        jobs.IMPACT_BY_INDUSTRY, inject_task_failure(read_lines(spark, odd_dir))
    )
    assert_matches_definition(result, plans.impact_by_industry, odd_dir)


def test_load_discards_output_of_failed_attempts(spark, odd_dir, store):
    with store.commit() as commit:
        load_lines(commit, inject_task_failure(read_lines(spark, odd_dir)))
    assert_matches_definition(store.read(RECORDS), ingest.load_incident_table, odd_dir)
    assert_matches_definition(
        store.read("quarantine"), ingest.quarantine_bad_lines, odd_dir
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "job",
    [
        lambda incidents: number_rows(incidents, ["country", "incident_id"]),
        lambda incidents: stratified_sample(
            incidents, ["country"], "incident_id", 5, seed=1
        ),
    ],
    ids=["numbering", "sampling"],
)
def test_row_numbering_and_sampling_are_deterministic_across_retries(
    spark, odd_dir, job
):
    incidents = read_incidents(spark, odd_dir).select("incident_id", "country")
    assert_same_rows(job(inject_task_failure(incidents)), job(incidents))
