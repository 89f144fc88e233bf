"""End-to-end tests for report jobs: output text, ordering, quarantine, save modes and recovery."""

import re
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from breachbook.errors import InvalidInputError, JobError, OutputExistsError
from breachbook.ingest.export import CSV_HEADER, export_csv
from breachbook.plans import jobs, queries
from breachbook.plans.runner import summarize_lines
from breachbook.schema import INCIDENT_FIELDS
from breachbook.sources.store import Store
from breachbook.sources.tables import read_incidents, read_lines
from tests.comparison import assert_matches_definition, assert_same_rows, physical_plan
from tests.samples import (
    FEED_START,
    GOLDEN_LINES,
    make_line_rows,
    read_folder_text,
    list_part_files,
    read_table_rows,
    write_tables,
)

# Expected start of each report's text when run on GOLDEN_LINES.
EXPECTED_PREFIXES = {
    "incidents_by_country": "Brazil\t4\nChina\t1\nNew Zealand\t3\nUK\t5\n",
    "incidents_by_attack_type": "DDoS\t5\nMalware\t2\n",
    "token_occurrences": "Brazil\t4\n",
    "max_affected_users_by_year": "2015\t9000\n2016\t800\n",
    "resolution_by_vulnerability": (
        "Social Engineering\tAvg Resolution Time: 10.00 hours, Total Attacks: 3\n"
    ),
    "impact_by_industry": "Banking\tAvg Users: 2637.50, Avg Loss: 25.13M\n",
    "stats_by_country_attack": (
        "Brazil - DDoS\tAvg Resolution Time: 23.33 hours, Total Loss: $60.00M, Total Incidents: 3\n"
    ),
    "resolution_by_defense_source": (
        "AI-based Detection - Nation-state\tAvg Time: 8.50 h | Incidents: 2\n"
    ),
    "costliest_country_by_attack": "DDoS\tTop Country: Brazil (Avg Loss: $20.00M)\n",
    "best_defense_by_country": "Brazil\tBest Defense: Encryption (Avg Time: 15.00 hours)\n",
    "top_patterns_by_year": (
        "2015\t\n"
        "1. Phishing with Social Engineering (Avg Resolution: 10.00 hours)\n"
        "2. DDoS with Zero-day (Avg Resolution: 15.00 hours)\n"
        "3. Malware with Zero-day (Avg Resolution: 25.00 hours)\n"
        "2016\t\n"
    ),
    "attack_trends": (
        "Brazil|DDoS\t\n"
        "Period: 2015-2017\n"
        "Total Occurrences: 3\n"
        "Yearly Breakdown:\n"
        "  2015: 2 attacks\n"
        "  2017: 1 attacks\n"
        "Trend: ▼ 50.0% (2 → 1)\n"
        "\n"
        "New Zealand|Phishing\t\n"
    ),
}
SHORT_LINE = "UK,2015,DDoS"


@pytest.fixture
def clean_input(tmp_path):
    return write_tables(tmp_path / "clean", incident_lines=make_line_rows(GOLDEN_LINES))


@pytest.fixture
def dirty_input(tmp_path):
    lines = make_line_rows([CSV_HEADER, SHORT_LINE, GOLDEN_LINES[1]], file_id=9)
    return write_tables(tmp_path / "dirty", incident_lines=lines)


def report_text(output_dir) -> str:
    return read_folder_text(f"{output_dir}/report")


def test_reports_start_with_expected_text(spark, clean_input, store):
    queries.run_all_reports(spark, clean_input, store.root)
    for name, prefix in EXPECTED_PREFIXES.items():
        assert report_text(f"{store.root}/{name}")[: len(prefix)] == prefix


def test_header_only_file_produces_empty_reports(spark, tmp_path, store):
    input_dir = write_tables(
        tmp_path / "in", incident_lines=make_line_rows([CSV_HEADER])
    )
    assert queries.run_all_reports(spark, input_dir, store.root).isEmpty()
    assert {report_text(f"{store.root}/{name}") for name in EXPECTED_PREFIXES} == {""}


def test_csv_and_table_inputs_produce_same_reports(spark, odd_dir, tmp_path):
    for row in sorted(
        read_table_rows(odd_dir, "incident_lines"), key=lambda row: row["byte_offset"]
    ):
        # Write a BOM to each file so that a BOM already in its first line is preserved.
        with open(
            tmp_path / f"{row['file_id']}.csv", "a", encoding="utf-8-sig"
        ) as file:
            file.write(row["line"] + ("\n", "\r\n", "\r")[row["file_id"] % 3])
    entries = queries.run_all_reports(spark, str(tmp_path))
    assert_matches_definition(entries, queries.run_all_reports, odd_dir)


def test_archive_and_csv_export_produce_same_reports(spark, data_dir, tmp_path):
    def is_round_trip_safe(row):
        texts = [str(value) for value in row.values() if value is not None]
        safe_texts = [
            text
            for text in texts
            if text == text.strip() and not re.search("Country|[,\n]", text)
        ]
        return len(safe_texts) == len(row)

    incidents = list(filter(is_round_trip_safe, read_table_rows(data_dir, "incidents")))
    archive_dir = write_tables(tmp_path / "archive", incidents=incidents)
    export_store = Store(spark, str(tmp_path / "export"))
    export_csv(read_incidents(spark, archive_dir), export_store)
    archive_reports = queries.run_archive_reports(spark, archive_dir).toArrow()
    assert set(archive_reports["analysis"].to_pylist()) == set(EXPECTED_PREFIXES)
    assert_same_rows(
        archive_reports, queries.run_all_reports(spark, export_store.folder("csv"))
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_report_is_sorted_by_key_across_part_files(spark, odd_dir, store):
    rows = queries.stats_by_country_attack(spark, odd_dir, store.root).collect()
    expected = [row.report_line for row in sorted(rows)]
    assert (
        expected != sorted(expected)
        and len(list_part_files(store.folder("report"))) > 1
    )
    assert report_text(store.root) == "".join(f"{line}\n" for line in expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_archive_reports_are_written_sorted_and_unescaped(spark, odd_dir, tmp_path):
    ranking = queries.report_ranking(
        spark, odd_dir, str(tmp_path / "ranking")
    ).collect()
    entries = sorted((str(row.year), row.report_text) for row in ranking)
    assert report_text(tmp_path / "ranking") == "".join(
        f"{k}\t{v}\n" for k, v in entries
    )

    lines = queries.report_decimal_comma(
        spark, odd_dir, str(tmp_path / "comma")
    ).collect()
    lines.sort(key=lambda row: [(label is None, label) for label in row[:2]])
    assert report_text(tmp_path / "comma") == "".join(f"{row[2]}\n" for row in lines)


def test_trend_blocks_are_sorted_by_concatenated_key(spark, tmp_path, store):
    incidents = [
        {"country": country, "attack_type": "Lure", "year": year}
        for country in ("Upper", "Upper Vale", None)
        for year in (2020, 2021)
    ]
    queries.report_trend(
        spark, write_tables(tmp_path / "in", incidents=incidents), store.root
    )
    keys = [line for line in report_text(store.root).split("\n") if line.endswith("\t")]
    assert keys == ["Upper Vale|Lure\t", "Upper|Lure\t", "|Lure\t"]


def test_decimal_mark_does_not_affect_labels(spark, tmp_path):
    lines = make_line_rows(
        ["St. Orn,2015,DDoS,IT,1234.50,1,Insider,Zero-day,Gateway v2.1,7"]
    )
    input_dir = write_tables(tmp_path, incident_lines=lines)
    result = queries.best_defense_by_country(spark, input_dir, decimal_mark=",")
    assert (
        result.first().report_line
        == "St. Orn\tBest Defense: Gateway v2.1 (Avg Time: 7,00 hours)"
    )


def test_token_is_configurable(spark, clean_input):
    assert queries.token_occurrences(spark, clean_input, token="IT").collect() == [
        ("IT", 5, "IT\t5")
    ]
    assert queries.token_occurrences(spark, clean_input, token="Braz").collect() == []


@pytest.mark.parametrize("name", list(EXPECTED_PREFIXES)[:4])
def test_simple_report_fails_if_output_dir_exists(spark, clean_input, tmp_path, name):
    (tmp_path / "taken").mkdir()
    with pytest.raises(OutputExistsError):
        getattr(queries, name)(spark, clean_input, str(tmp_path / "taken"))
    assert list((tmp_path / "taken").iterdir()) == []


def test_rerun_overwrites_previous_or_interrupted_run(
    spark, clean_input, dirty_input, store, stop_before_commit
):
    queries.best_defense_by_country(spark, dirty_input, store.root)
    previous_text = report_text(store.root)
    assert store.read("quarantine").collect() == [(9, len(CSV_HEADER) + 1, SHORT_LINE)]

    stop_before_commit(
        lambda: queries.best_defense_by_country(spark, clean_input, store.root)
    )
    assert report_text(store.root) == previous_text

    queries.best_defense_by_country(spark, clean_input, store.root)
    assert (
        report_text(store.root).count("\n") == 4 and store.read("quarantine").isEmpty()
    )


def test_strict_mode_fails_on_fatal_line_without_writing_output(
    spark, clean_input, dirty_input, store
):
    with pytest.raises(
        InvalidInputError, match=f"file 9 at byte offset {len(CSV_HEADER) + 1}"
    ):
        queries.impact_by_industry(spark, dirty_input, store.root, strict=True)
    assert not Path(store.root).exists()
    assert (
        queries.impact_by_industry(spark, clean_input, store.root, strict=True).count()
        == 3
    )


def test_quarantined_lines_match_audit_fatal_counts(spark, odd_dir, store):
    queries.run_all_reports(spark, odd_dir, store.root)
    lines = {
        (r["file_id"], r["byte_offset"], r["line"])
        for r in read_table_rows(odd_dir, "incident_lines")
    }
    for audit in (
        queries.input_policy_audit(spark, odd_dir).filter("fatal_lines > 0").collect()
    ):
        quarantined = (
            Store(spark, f"{store.root}/{audit.analysis}").read("quarantine").collect()
        )
        assert (
            len(lines.intersection(quarantined))
            == len(quarantined)
            == audit.fatal_lines
        )


def test_interrupted_run_resumes_only_unfinished_reports(
    spark, clean_input, store, stop_before_commit
):
    names = ["incidents_by_country", "attack_trends"]
    queries.run_all_reports(spark, clean_input, store.root, only=names[:1])
    committed_files = list_part_files(f"{store.root}/{names[0]}")
    stop_before_commit(
        lambda: queries.run_all_reports(spark, clean_input, store.root, only=names)
    )

    resumed = queries.run_all_reports(spark, clean_input, store.root, only=names)
    assert list_part_files(f"{store.root}/{names[0]}") == committed_files
    assert_same_rows(resumed, queries.run_all_reports(spark, clean_input, only=names))


def test_report_is_recomputed_when_input_or_settings_change(spark, clean_input, store):
    def run_job(**options):
        df = queries.run_all_reports(
            spark, clean_input, store.root, ["token_occurrences"], **options
        )
        return [row.report_entry for row in df.collect()]

    assert [run_job(), run_job(token="UK"), run_job()] == [
        ["Brazil\t4"],
        ["UK\t5"],
        ["Brazil\t4"],
    ]
    write_tables(
        Path(clean_input), incident_lines=make_line_rows(["Brazil"], file_id=2)
    )
    assert run_job() == ["Brazil\t5"]


def test_failed_report_leaves_no_output_and_others_succeed(spark, dirty_input, store):
    names = ["incidents_by_country", "impact_by_industry"]
    with pytest.raises(JobError, match="impact_by_industry: invalid line"):
        queries.run_all_reports(spark, dirty_input, store.root, only=names, strict=True)
    assert [path.name for path in Path(store.root).iterdir()] == [
        "incidents_by_country"
    ]


def test_summary_scan_does_not_read_quarantined_lines(spark, dirty_input):
    reports = [jobs.IMPACT_BY_INDUSTRY, jobs.BEST_DEFENSE_BY_COUNTRY]
    for job_index, result in enumerate(
        summarize_lines(read_lines(spark, dirty_input), reports)
    ):
        plan = physical_plan(result.summary)
        assert re.search(rf"PartitionFilters: .*\(job#\d+ = {job_index}\)", plan)
        assert "line:" not in plan.partition("ReadSchema")[2]
        assert [row.line for row in result.quarantined.collect()] == [SHORT_LINE]


def test_archive_reports_with_nulls_and_padding(spark, tmp_path, store):
    incidents = [
        (
            "Brazil",
            2020,
            "Lure",
            "IT",
            Decimal("1.00"),
            10,
            "Brazil",
            "Flaw",
            "Filter",
            4,
        ),
        ("Brazil", 2021, "Lure", "IT", None, 30, None, "Flaw", "Filter", 7),
        (
            " Brazil",
            2021,
            "Lure",
            None,
            Decimal("5.00"),
            None,
            None,
            None,
            "Wall",
            None,
        ),
        (None, None, None, "IT", Decimal("2.01"), -1, None, "Flaw", None, 1),
    ]
    rows = [
        dict(zip(INCIDENT_FIELDS, row), incident_id=n)
        for n, row in enumerate(incidents)
    ]
    queries.run_archive_reports(
        spark, write_tables(tmp_path / "in", incidents=rows), store.root
    )
    template = "\t\n1. Lure with Flaw (Avg Resolution: {}.00 hours)\n"
    assert {
        name: report_text(f"{store.root}/{name}") for name in EXPECTED_PREFIXES
    } == {
        "incidents_by_country": " Brazil\t1\nBrazil\t2\n\t1\n",
        "incidents_by_attack_type": "Lure\t3\n\t1\n",
        "token_occurrences": "Brazil\t3\n",
        "max_affected_users_by_year": "2020\t10\n2021\t30\n",
        "resolution_by_vulnerability": "Flaw\tAvg Resolution Time: 4.00 hours, Total Attacks: 3\n",
        "impact_by_industry": "IT\tAvg Users: 4.50, Avg Loss: 1.51M\n",
        "stats_by_country_attack": (
            "Brazil - Lure\tAvg Resolution Time: 4.00 hours, Total Loss: $1.00M, "
            "Total Incidents: 1\n"
            " - \tAvg Resolution Time: 1.00 hours, Total Loss: $2.01M, Total Incidents: 1\n"
        ),
        "resolution_by_defense_source": (
            "Filter - Brazil\tAvg Time: 4.00 h | Incidents: 1\n"
            "Filter - \tAvg Time: 7.00 h | Incidents: 1\n"
            " - \tAvg Time: 1.00 h | Incidents: 1\n"
        ),
        "costliest_country_by_attack": (
            "Lure\tTop Country:  Brazil (Avg Loss: $5.00M)\n\tTop Country:  (Avg Loss: $2.01M)\n"
        ),
        "best_defense_by_country": (
            "Brazil\tBest Defense: Filter (Avg Time: 5.50 hours)\n"
            "\tBest Defense:  (Avg Time: 1.00 hours)\n"
        ),
        "top_patterns_by_year": f"2020{template.format(4)}2021{template.format(7)}",
        "attack_trends": (
            "Brazil|Lure\t\nPeriod: 2020-2021\nTotal Occurrences: 2\nYearly Breakdown:\n"
            "  2020: 1 attacks\n  2021: 1 attacks\nTrend: ▲ 0.0% (1 → 1)\n\n"
        ),
    }


def test_empty_edition_replaces_previous_edition(spark, clean_input, store):
    write_tables(Path(clean_input), incident_files=[(1, "drop/a.csv", FEED_START)])
    published = queries.run_all_reports(spark, clean_input, store.root).collect()
    queries.publish_edition(
        spark, clean_input, store.root, FEED_START - timedelta(days=1)
    )
    assert {report_text(f"{store.root}/{name}") for name in EXPECTED_PREFIXES} == {""}
    changes = spark.read.parquet(f"{store.root}/changes").collect()
    assert sorted(changes) == sorted((*entry, 1, 0, "withdrawn") for entry in published)
