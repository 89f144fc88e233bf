"""Stored tables remain correct when batches are replayed, reordered or interrupted."""

from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from breachbook.errors import OutputExistsError
from breachbook.maintenance import (
    backfill,
    changes,
    history,
    queries,
    refresh,
    summaries,
)
from breachbook.sources.records import read_records
from breachbook.sources.tables import read_incidents, read_table
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.odd_tables import generate_edge_case_tables
from tests.samples import (
    FEED_START,
    GOLDEN_LINES,
    make_line_rows,
    list_part_files,
    corrupt_files,
    make_table_df,
    update,
    write_tables,
)


@pytest.fixture
def archive(spark, odd_dir):
    return read_incidents(spark, odd_dir)


@pytest.fixture
def scrambled_batches(spark, odd_dir):
    """Split the change feed into three out-of-order batches and replay one of them."""
    updates = read_table(spark, odd_dir, "incident_updates")
    return [
        updates.filter(F.col("update_id") % 3 == batch_id) for batch_id in (2, 0, 2, 1)
    ]


def test_stored_summary_overwrites_previous_version(spark, small_dir, odd_dir, store):
    queries.summary_table_roundtrip(spark, small_dir, store.root)
    queries.summary_table_roundtrip(spark, odd_dir, store.root)
    stored = summaries.read_yearly_summary(store)
    assert_matches_definition(stored, queries.summary_table_roundtrip, odd_dir)


def test_batch_merge_is_order_independent_and_idempotent(
    spark, odd_dir, archive, store
):
    delivered = read_records(read_table(spark, odd_dir, "incident_lines"))
    for origin, df in [
        ("delivered", delivered),
        ("archive", archive),
        ("delivered", delivered),
    ]:
        merged = summaries.merge_batches(
            store, {origin: summaries.summarize_batch(df, origin)}
        )
    assert_matches_definition(merged, queries.merge_summaries, odd_dir)


@pytest.mark.usefixtures("like_a_cluster")
def test_upserts_are_order_independent_and_idempotent(
    odd_dir, archive, scrambled_batches, store
):
    changes.store_archive(store, archive, "first", ids_per_part=100)
    for batch in scrambled_batches:
        changes.apply_updates(store, batch)
    current = changes.read_current_incidents(store)
    assert_matches_definition(current, queries.upsert_incident_updates, odd_dir)


def test_interrupted_merge_leaves_last_committed_table_readable(
    spark, odd_dir, archive, store, stop_before_commit
):
    def run():
        return queries.upsert_incident_updates(spark, odd_dir, store.root)

    stop_before_commit(run, after_commits=1)
    last_committed = changes.read_current_incidents(store).drop("last_update_id")
    assert_same_rows(last_committed, archive.drop("reported_at"))
    assert_matches_definition(run(), queries.upsert_incident_updates, odd_dir)


@pytest.mark.usefixtures("like_a_cluster")
def test_incremental_summary_refresh_matches_full_recompute(
    odd_dir, archive, scrambled_batches, store
):
    refresh.store_archive_summary(store, archive, "first", ids_per_part=100)
    for batch in scrambled_batches:
        refresh.refresh_summary(store, batch)
    summary = refresh.read_summary(store)
    assert_matches_definition(summary, queries.refresh_summary_after_updates, odd_dir)


def test_refresh_writes_only_affected_groups(spark, store):
    incidents = [("kept", 1), ("shrunk", 9), ("shrunk", 5), ("emptied", 1)]
    archive = make_table_df(
        spark,
        "incidents",
        [
            {"incident_id": incident_id, "country": country, "affected_users": users}
            for incident_id, (country, users) in enumerate(incidents)
        ],
    )
    feed = [
        update(1, 1, "retract", 0),
        update(2, 3, "revise", 0, country="new", financial_loss=Decimal(2)),
    ]

    def refresh_and_get_written_groups(batch):
        existing_files = list_part_files(store.folder(refresh.SUMMARY_TABLE))
        refresh.refresh_summary(store, make_table_df(spark, "incident_updates", batch))
        new_files = set(
            list_part_files(store.folder(refresh.SUMMARY_TABLE))
        ).difference(existing_files)
        return {
            name
            for file in new_files
            for name in pq.read_table(file)["country"].to_pylist()
        }

    refresh.store_archive_summary(store, archive, "first")
    assert refresh_and_get_written_groups(feed) == {"shrunk", "new"}
    assert refresh_and_get_written_groups(feed) == set()
    assert sorted(refresh.read_summary(store).drop("attack_type").collect()) == [
        ("kept", 1, 0, 1, 0),
        ("new", 1, 2, 0, 1),
        ("shrunk", 1, 0, 5, -1),
    ]
    # These two groups share a table partition, so both are rewritten.
    assert refresh_and_get_written_groups(
        [update(3, 9, "open", 0, country="emptied")]
    ) == {"emptied", "shrunk"}
    assert ("emptied", None, 1, 0, 0, 0) in refresh.read_summary(store).collect()


def test_refresh_reads_only_affected_incident_partitions(spark, store):
    rows = [
        {"incident_id": n, "country": "Orn", "affected_users": n} for n in range(40)
    ]
    refresh.store_archive_summary(
        store, make_table_df(spark, "incidents", rows), "first", ids_per_part=10
    )
    corrupt_files(
        file
        for file in list_part_files(store.folder(changes.STATES_TABLE))
        if "part=1" not in file.parts
    )
    refresh.refresh_summary(
        store, make_table_df(spark, "incident_updates", [update(1, 15, "retract", 0)])
    )
    assert refresh.read_summary(store).collect() == [("Orn", None, 39, 0, 39, -1)]


@pytest.mark.parametrize(
    "job",
    [
        queries.upsert_incident_updates,
        queries.refresh_summary_after_updates,
        queries.backfill_late_incidents,
        queries.curate_incident_table,
    ],
    ids=lambda job: job.__name__,
)
def test_rerun_picks_up_archive_changes(spark, tmp_path, store, job):
    tables = generate_edge_case_tables()
    for offset in (0, 1):
        new_rows = {
            name: tables[name][offset::2] for name in ("incidents", "incident_updates")
        }
        input_dir = write_tables(tmp_path / "in", **new_rows)
        result = job(spark, input_dir, store.root)
    assert_matches_definition(result, job, input_dir)


def test_reusing_batch_name_with_different_data_requires_replace(
    spark, tmp_path, store
):
    def merge_and_count_delivered(**options):
        merged = queries.merge_summaries(spark, input_dir, store.root, **options)
        return sum(row.delivered_count for row in merged.collect())

    input_dir = write_tables(
        tmp_path / "in", incidents=[], incident_lines=make_line_rows(GOLDEN_LINES)
    )
    assert merge_and_count_delivered() == merge_and_count_delivered() == 13
    write_tables(
        tmp_path / "in", incident_lines=make_line_rows(GOLDEN_LINES[:2], file_id=2)
    )
    with pytest.raises(OutputExistsError, match="lines-delivered"):
        merge_and_count_delivered()
    assert (
        merge_and_count_delivered(replace=True),
        merge_and_count_delivered(batch="second"),
    ) == (14, 28)


@pytest.mark.usefixtures("like_a_cluster")
def test_curation_records_reason_for_each_removed_incident(spark, tmp_path, store):
    archive = [
        {"incident_id": 1, "country": "Orn"},
        {"incident_id": 2, "country": " ORN", "reported_at": FEED_START},
        {"incident_id": 3, "country": "Vale"},
    ]
    feed = [
        update(1, 3, "retract", 0),
        update(2, 4, "open", 0, country="Orn", attack_type=" "),
    ]
    input_dir = write_tables(tmp_path / "in", incidents=archive, incident_updates=feed)
    curated = queries.curate_incident_table(spark, input_dir, store.root)
    assert curated.select("incident_id", "country", "copies").collect() == [
        (2, "Orn", 3)
    ]
    assert sorted(spark.read.parquet(f"{store.root}/removed").collect()) == [
        (1, "copy", 2),
        (3, "retracted", None),
        (4, "copy", 2),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_history_handles_skewed_incident_across_partitions(
    spark, configure, odd_dir, store
):
    configure("spark.sql.shuffle.partitions", 12)
    versions = queries.incident_revision_history(spark, odd_dir, store.root)
    assert_matches_definition(versions, queries.incident_revision_history, odd_dir)

    final_snapshot = history.as_of(
        store.read(history.HISTORY_TABLE), FEED_START + timedelta(days=99)
    )
    current = queries.upsert_incident_updates(spark, odd_dir).withColumnRenamed(
        "last_update_id", "update_id"
    )
    assert_same_rows(final_snapshot.select(current.columns), current)


def test_history_supports_point_in_time_queries(spark):
    archive = make_table_df(
        spark, "incidents", [{"incident_id": 1, "country": "first"}]
    )
    feed = [update(1, 1, "revise", 10, country="second"), update(2, 1, "retract", 20)]
    versions = history.build_history(
        archive, make_table_df(spark, "incident_updates", feed)
    ).checkpoint()
    for minute, expected in [(9, ["first"]), (10, ["second"]), (20, [])]:
        snapshot = history.as_of(versions, FEED_START + timedelta(minutes=minute))
        assert [row.country for row in snapshot.collect()] == expected


def test_snapshot_can_be_rebuilt_without_history(spark, odd_dir, archive):
    updates = read_table(spark, odd_dir, "incident_updates")
    as_of_time = FEED_START + timedelta(days=2)
    rebuilt = history.get_incidents_as_of(archive, updates, as_of_time)
    versions = history.as_of(history.build_history(archive, updates), as_of_time)
    assert_same_rows(rebuilt, versions.select(rebuilt.columns))


def test_backfill_rewrites_only_affected_year_partitions(
    spark, odd_dir, archive, store, stop_before_commit
):
    def run():
        return queries.backfill_late_incidents(spark, odd_dir, store.root)

    stop_before_commit(run, after_commits=1)
    published = set(list_part_files(store.folder(backfill.YEARLY_COUNTS_TABLE)))
    run()
    assert_matches_definition(run(), queries.backfill_late_incidents, odd_dir)
    backfill.publish_counts(
        store, archive, queries.PUBLICATION_CUTOFF, "equal rows in other files"
    )

    rewritten = published.symmetric_difference(
        list_part_files(store.folder(backfill.YEARLY_COUNTS_TABLE))
    )
    assert {file.parent.name for file in rewritten} == {
        "year=21",
        "year=2019",
        "year=2025",
    }
