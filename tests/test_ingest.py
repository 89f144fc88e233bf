"""Test the output, idempotency and failure recovery of the load and export jobs."""

from datetime import timedelta
from itertools import permutations
from pathlib import Path

import pytest

from breachbook.errors import InvalidInputError, OutputExistsError
from breachbook.ingest import queries
from breachbook.ingest.deliveries import (
    describe_loaded_paths,
    sync_deliveries,
    with_line_counts,
)
from breachbook.ingest.export import CSV_HEADER
from breachbook.sql_definitions import expand_includes
from tests.comparison import assert_matches_definition, assert_same_rows, run_sql
from tests.samples import (
    FEED_START,
    GOLDEN_LINES,
    make_line_rows,
    list_part_files,
    make_table_df,
    read_table_rows,
    write_tables,
)


def test_load_is_idempotent_across_reruns_and_interruptions(
    spark, odd_dir, store, stop_before_commit
):
    queries.load_incident_table(spark, odd_dir, store.root)
    stop_before_commit(lambda: queries.load_incident_table(spark, odd_dir, store.root))
    columns = queries.load_incident_table(spark, odd_dir, store.root).columns

    records = spark.read.parquet(f"{store.root}/records")
    quarantine = spark.read.parquet(f"{store.root}/quarantine")
    assert_matches_definition(
        records.select(columns), queries.load_incident_table, odd_dir
    )
    assert_matches_definition(quarantine, queries.quarantine_bad_lines, odd_dir)
    assert {"year=2016", "year=-5"} <= {
        path.name for path in Path(store.folder("records")).iterdir()
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_validation_publishes_only_accepted_files(spark, odd_dir, store):
    validation_results = queries.require_valid_files(
        spark, odd_dir, store.root
    ).collect()
    accepted_records_sql = """
        SELECT * FROM {{sources/records}}
        WHERE file_id IN (SELECT file_id FROM {{ingest/require_valid_files}} WHERE accepted)
    """
    assert_same_rows(
        store.read("records"), run_sql(odd_dir, expand_includes(accepted_records_sql))
    )
    rejected = sorted(row.file_id for row in store.read("rejected_files").collect())
    assert rejected and rejected == sorted(
        row.file_id for row in validation_results if not row.accepted
    )


def test_strict_validation_reports_invalid_line_and_publishes_nothing(
    spark, tmp_path, store
):
    files = [{"file_id": 1, "file_path": "drop/a.csv", "received_at": FEED_START}]
    lines = make_line_rows([CSV_HEADER, "", GOLDEN_LINES[1]])
    input_dir = write_tables(
        tmp_path / "in", incident_files=files, incident_lines=lines
    )
    with pytest.raises(
        InvalidInputError, match=f"drop/a.csv at byte offset {len(CSV_HEADER) + 1}"
    ):
        queries.require_valid_files(spark, input_dir, store.root, strict=True)
    assert not Path(store.root).exists()


def test_exported_files_contain_header_and_exact_lines(
    spark, configure, odd_dir, store
):
    configure("spark.sql.files.maxRecordsPerFile", 100)
    queries.export_incident_csv(spark, odd_dir, store.root)
    exported = queries.export_incident_csv(
        spark, odd_dir, store.root, "overwrite"
    ).collect()
    with pytest.raises(OutputExistsError):
        queries.export_incident_csv(spark, odd_dir, store.root, "errorifexists")

    written = []
    for file in list_part_files(store.folder("csv")):
        header, *lines, trailing_text = file.read_bytes().decode().split("\n")
        assert (
            header.split(",")[:3:2] == ["Country", "Attack Type"]
            and trailing_text == ""
        )
        written += lines
    assert sorted(written) == sorted(row.line for row in exported)

    ids = [row.incident_id for row in exported + store.read("rejects").collect()]
    assert sorted(ids) == sorted(
        row["incident_id"] for row in read_table_rows(odd_dir, "incidents")
    )


def run_sync(files, lines, store, period="year"):
    manifest = make_table_df(store.spark, "incident_files", files)
    sync_deliveries(with_line_counts(manifest, lines), lines, store, period)


@pytest.fixture
def deliveries(spark):
    """Return three deliveries of one path (the last two share a timestamp) and one of another."""
    later = FEED_START + timedelta(days=400)
    files = [
        (1, "a.csv", FEED_START),
        (2, "a.csv", later),
        (3, "a.csv", later),
        (4, "b.csv", FEED_START),
    ]
    lines = [
        row
        for n in (1, 2, 3, 4)
        for row in make_line_rows(GOLDEN_LINES[: n + 1], file_id=n)
    ]
    return files, make_table_df(spark, "incident_lines", lines)


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_sync_keeps_latest_delivery_regardless_of_order(store, deliveries, order):
    files, lines = deliveries
    for index in order:
        run_sync([files[index], files[3]], lines, store)
    assert sorted(describe_loaded_paths(store).collect()) == [
        ("a.csv", 3, 2, 3, 71),
        ("b.csv", 4, 0, 4, 100),
    ]
    assert sorted(row.file_id for row in store.read("records").collect()) == [
        3,
        3,
        3,
        4,
        4,
        4,
        4,
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_sync_resumes_after_interruption_and_rerun_is_noop(
    spark, odd_dir, store, stop_before_commit
):
    def run():
        return queries.load_latest_deliveries(
            spark, odd_dir, store.root, period="month"
        )

    stop_before_commit(run, after_commits=1)
    assert_matches_definition(run(), queries.load_latest_deliveries, odd_dir)
    files = list_part_files(store.root)
    assert (
        sum(row.record_count for row in run().collect())
        == store.read("records").count()
    )
    assert list_part_files(store.root) == files


def test_sync_rejects_changed_partition_period(store, deliveries):
    files, lines = deliveries
    run_sync(files[:1], lines, store, "month")
    with pytest.raises(ValueError, match="stored by month"):
        run_sync(files, lines, store, "year")


def test_empty_redelivery_removes_previous_rows(store, deliveries):
    files, lines = deliveries
    empty_delivery = (5, "a.csv", FEED_START + timedelta(days=1))
    for delivery in (files[0], empty_delivery):
        run_sync([delivery], lines, store)
    assert describe_loaded_paths(store).collect() == [("a.csv", 5, 1, 0, 0)]
    assert store.read("records").isEmpty()


def test_sync_reloads_file_with_late_arriving_lines(store, deliveries):
    files, lines = deliveries
    for landed_bytes, expected_count in [(0, 0), (len(CSV_HEADER) + 2, 2), (10**6, 7)]:
        run_sync(files, lines.filter(lines.byte_offset < landed_bytes), store)
        assert store.read("records").count() == expected_count
    assert [
        row.replaced_files for row in sorted(describe_loaded_paths(store).collect())
    ] == [2, 0]


def test_corrections_log_restated_loss_as_delete_and_insert_and_ignore_reordering(
    spark, tmp_path
):
    first, second = GOLDEN_LINES[1:3]
    contents = [
        [first, second],
        [second, first],
        [second, first.replace("10.50", "11")],
        [],
    ]
    input_dir = write_tables(
        tmp_path,
        incident_files=[(n, "a.csv", FEED_START) for n in range(4)],
        incident_lines=[
            row for n, lines in enumerate(contents) for row in make_line_rows(lines, n)
        ],
    )
    changelog = queries.delivery_corrections(spark, input_dir)
    assert sorted(
        changelog.select("file_id", "financial_loss", "count_change").collect()
    ) == [(2, 10.5, -1), (2, 11, 1), (3, 11, -1), (3, 20.5, -1)]
