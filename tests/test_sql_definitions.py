"""Compare each entry point that has an SQL definition with that query's result in DuckDB."""

from importlib.resources import files
from itertools import product

import pytest

from breachbook.cli import discover_entry_points
from tests.comparison import assert_matches_definition, definition_name
from tests.sweeps import start_cases

JOBS_WITH_SQL = {
    name: job
    for name, job in discover_entry_points().items()
    if files("breachbook")
    .joinpath(definition_name(job).replace("/", "/sql/") + ".sql")
    .is_file()
}

# These are checked against brute force, a round trip or held-out data in other test modules.
JOBS_WITHOUT_SQL = {
    "adjusted_defense_hours",
    "approx_distinct_patterns",
    "approx_loss_quantiles",
    "attribute_attack_source",
    "best_defense_confidence",
    "clipped_mean_resolution",
    "cluster_countries_by_attack_mix",
    "estimate_missing_loss",
    "label_spelling_clusters",
    "land_delivered_files",
    "predict_resolution_hours",
    "run_archive_reports",
    "stratified_incident_sample",
    "unusual_incidents",
}


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir):
    return {"generated": data_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_case(case):
        dataset, job_name = case
        return JOBS_WITH_SQL[job_name](spark, folders[dataset]).toArrow()

    yield from start_cases(request, run_case)


@pytest.mark.parametrize(
    "case", list(product(["generated", "odd"], JOBS_WITH_SQL)), ids="-".join
)
def test_result_matches_definition(results, folders, case):
    dataset, job_name = case
    assert_matches_definition(
        results[case].result(), JOBS_WITH_SQL[job_name], folders[dataset]
    )
