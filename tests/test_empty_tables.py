"""Every job handles empty input tables."""

import pytest

from breachbook.cli import discover_entry_points
from tests.sweeps import start_cases

JOBS = discover_entry_points()

# These jobs emit a fixed set of rows, reporting zeros when the input is empty.
FIXED_ROW_COUNTS = {"input_policy_audit": 12, "field_profile": 10, "impact_drivers": 18}


@pytest.fixture(scope="module")
def results(request, spark, empty_dir, tmp_path_factory):
    input_dirs = {"land_delivered_files": str(tmp_path_factory.mktemp("no_files"))}

    def run_job(name):
        return JOBS[name](spark, input_dirs.get(name, empty_dir)).collect()

    yield from start_cases(request, run_job)


@pytest.mark.parametrize("case", JOBS)
def test_empty_input_returns_expected_row_count(results, case):
    assert len(results[case].result()) == FIXED_ROW_COUNTS.get(case, 0)
