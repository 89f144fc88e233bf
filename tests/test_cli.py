"""Test CLI options, output and exit codes."""

import pytest

from breachbook import cli
from tests.samples import GOLDEN_LINES, read_folder_text


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda *_: spark)


@pytest.fixture
def csv_file(tmp_path):
    path = tmp_path / "incidents.csv"
    path.write_text("\n".join([*GOLDEN_LINES, "UK,2015,DDoS"]))
    return str(path)


def test_report_job_prints_output_path(csv_file, store, capsys):
    assert cli.main(["token_occurrences", csv_file, store.root, "--token", "UK"]) == 0
    output_dirs = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert read_folder_text(output_dirs["report"]) == "UK\t6\n"


def test_failed_job_exits_with_code_1(csv_file, tmp_path, store, caplog):
    assert cli.main(["incidents_by_country", csv_file, str(tmp_path)]) == 1
    assert cli.main(["country_scorecard", str(tmp_path / "nowhere")]) == 1
    filter_args = ["--only", "impact_by_industry", "token_occurrences"]
    assert (
        cli.main(["run_all_reports", csv_file, store.root, "--strict", *filter_args])
        == 1
    )
    assert "exists" in caplog.text and "incidents.csv at byte offset" in caplog.text


def test_query_result_is_printed_or_written_to_store(small_dir, store, capsys):
    assert cli.main(["fastest_growing_attacks", small_dir]) == 0
    assert "growth_rank" in capsys.readouterr().out
    assert cli.main(["fastest_growing_attacks", small_dir, store.root, "--k", "1"]) == 0
    assert {row.growth_rank for row in store.read("result").collect()} == {1}


def test_date_option_is_parsed_as_utc(small_dir, store):
    assert (
        cli.main(
            ["backfill_late_incidents", small_dir, store.root, "--cutoff", "2030-01-01"]
        )
        == 0
    )
    assert store.note("cutoff") == "2030-01-01T00:00:00+00:00"


@pytest.mark.parametrize(
    ("arguments", "status"),
    [
        (["--help"], 0),
        (["approx_loss_quantiles", "--help"], 0),
        (["no_such_job", "in"], 2),
        (["export_incident_csv", "in", "out", "--mode", "append"], 2),
    ],
)
def test_help_and_usage_error_exit_codes(arguments, status):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == status
