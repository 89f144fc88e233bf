"""Test that streams match batch results regardless of row order, batch boundaries or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from breachbook.errors import OutputExistsError
from breachbook.sources.store import Store
from breachbook.sources.tables import stream_table
from breachbook.streaming import (
    alerts,
    deadlines,
    leaderboards,
    queries,
    waves,
    windows,
)
from breachbook.streaming.runner import run_stream
from tests.comparison import assert_matches_definition
from tests.odd_tables import generate_edge_case_tables
from tests.samples import (
    FEED_START,
    list_part_files,
    corrupt_files,
    update,
    write_tables,
)

SOURCES = {
    queries.stream_load_incidents: "incident_lines",
    queries.stream_stats_by_country_attack: "incident_lines",
    queries.stream_all_reports: "incident_lines",
    queries.stream_top_patterns: "incidents",
    queries.stream_best_defense: "incident_updates",
    queries.stream_attack_windows: "incident_updates",
    queries.stream_attack_waves: "incident_updates",
    queries.stream_watchlist_alerts: "incident_updates",
    queries.stream_overdue_incidents: "incident_updates",
}


@pytest.mark.parametrize("job", list(SOURCES)[:2], ids=lambda job: job.__name__)
def test_batch_replay_is_idempotent(spark, tmp_path, store, stop_after_commit, job):
    lines = generate_edge_case_tables()["incident_lines"]
    folder = write_tables(tmp_path / "in", incident_lines=lines[::2])
    stop_after_commit(lambda: job(spark, folder, store.root))
    assert Store(spark, store.root).note("batch") == 0
    write_tables(tmp_path / "in", incident_lines=lines[1::2])
    assert_matches_definition(job(spark, folder, store.root), job, folder)


def test_backlog_is_read_in_bounded_batches(spark, odd_dir, store):
    stream = stream_table(spark, odd_dir, "incidents", files_per_batch=2)
    run_stream(stream, store, lambda commit, batch: commit.append("copy", batch))
    assert store.note("batch") == 1
    assert store.read("copy").count() == len(generate_edge_case_tables()["incidents"])


def test_reads_file_with_old_modification_time(spark, tmp_path, store):
    folder = tmp_path / "in"
    for incident_id, age in [(1, timedelta(0)), (2, timedelta(days=400))]:
        existing_files = set(folder.rglob("*.parquet"))
        write_tables(folder, incidents=[{"incident_id": incident_id}])
        for file in set(folder.rglob("*.parquet")) - existing_files:
            os.utime(file, (0, file.stat().st_mtime - age.total_seconds()))
        stream = stream_table(spark, str(folder), "incidents")
        run_stream(stream, store, lambda commit, batch: commit.append("copy", batch))
    assert store.read("copy").count() == 2


def test_stream_rejects_existing_output_without_progress_metadata(
    spark, odd_dir, store
):
    store.replace(leaderboards.LEADERBOARD_TABLE, spark.range(1))
    with pytest.raises(OutputExistsError, match="progress"):
        queries.stream_top_patterns(spark, odd_dir, store.root)


def test_running_stream_picks_up_new_files(spark, tmp_path, store):
    updates = generate_edge_case_tables()["incident_updates"]
    folder = write_tables(tmp_path / "in", incident_updates=updates[::2])
    pending_dir = Path(write_tables(tmp_path / "later", incident_updates=updates[1::2]))

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 300
        while not Path(f"{store.root}/_stream/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            queries.stream_attack_windows, spark, folder, store.root, "1 second"
        )
        try:
            wait_for_commit(0)
            for file in pending_dir.glob("*/*.parquet"):
                (Path(folder) / file.relative_to(pending_dir)).hardlink_to(file)
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_definition(future.result(), queries.stream_attack_windows, folder)


def test_empty_input_dir_produces_empty_result(spark, tmp_path):
    (tmp_path / "incident_updates.parquet").mkdir()
    assert queries.stream_overdue_incidents(spark, str(tmp_path)).collect() == []


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that appends a batch of updates, runs a job and returns its rows."""
    folder = write_tables(tmp_path / "in", watch_tokens=[("board", "Orn")])

    def run_batch(job, *updates):
        write_tables(tmp_path / "in", incident_updates=list(updates))
        return [
            tuple(row.values())
            for row in job(spark, folder, store.root).toArrow().to_pylist()
        ]

    return run_batch


def timestamp_at_minute(minute):
    return FEED_START + timedelta(minutes=minute)


def test_out_of_order_open_event_merges_two_waves(feed):
    job = partial(queries.stream_attack_waves, min_openings=1)

    def open_at(*minutes):
        rows = [
            update(int(m), 1, "open", m, country="Orn", attack_type="Lure")
            for m in minutes
        ]
        return sorted(row[2:] for row in feed(job, *rows))

    assert open_at(60, 120, 240) == [
        (timestamp_at_minute(60), timestamp_at_minute(120), 2),
        (timestamp_at_minute(240), timestamp_at_minute(240), 1),
    ]
    assert open_at(180, 0, 120) == [
        (timestamp_at_minute(0), timestamp_at_minute(240), 5)
    ]
    assert open_at(300.001)[1:] == [
        (timestamp_at_minute(300.001), timestamp_at_minute(300.001), 1)
    ]


def test_late_open_event_is_written_to_side_output_once(store, feed):
    late = update(1, 1, "open", 0, delay=72.001)
    at_threshold = update(2, 1, "open", 0, delay=72)
    feed(queries.stream_attack_windows, late, late, at_threshold)
    assert sorted(feed(queries.stream_attack_windows, late, at_threshold)) == [
        (timestamp_at_minute(-360 * slides), None, 1, 0) for slides in (3, 2, 1, 0)
    ]
    assert [
        row.update_id for row in store.read(windows.LATE_UPDATES_TABLE).collect()
    ] == [1]


def test_retracting_last_incident_removes_country_from_leaderboard(store, feed):
    def run_batch(*updates):
        return feed(queries.stream_best_defense, *updates)

    state = {"country": "Orn", "defense_mechanism": "Filter", "resolution_hours": 4}
    assert run_batch(update(1, 1, "open", 0, **state)) == [("Orn", "Filter", 4.0, 1)]
    assert run_batch(update(3, 1, "retract", 9)) == []
    assert run_batch(update(2, 1, "revise", 9, **state)) == []
    states = leaderboards.read_current_states(store).select(
        "last_update_id", "retracted"
    )
    assert states.collect() == [(3, True)]


def test_revision_does_not_affect_adjacent_incident_ids(store, feed):
    def revise(update_id, incident_id, hours):
        state = {
            "country": "Orn",
            "defense_mechanism": "Filter",
            "resolution_hours": hours,
        }
        return update(update_id, incident_id, "revise", 0, **state)

    job = queries.stream_best_defense
    ids = [-1, 0, 1, 2**63 - 2, 2**63 - 1]
    feed(
        job,
        *(
            revise(update_id, incident_id, 10)
            for update_id, incident_id in enumerate(ids)
        ),
    )
    assert feed(job, revise(5, 0, 20), revise(6, ids[-1], 20)) == [
        ("Orn", "Filter", 14.0, 5)
    ]
    assert feed(job, revise(7, 1, 0), revise(4, ids[-1], 10)) == [
        ("Orn", "Filter", 12.0, 5)
    ]
    assert store.read(leaderboards.STATE_LOG_TABLE).count() == 8


def test_status_is_based_on_feed_timestamps(feed):
    def run_batch(*updates):
        return {
            row[0]: row[3] for row in feed(queries.stream_overdue_incidents, *updates)
        }

    deadline = 100 + 48 * 60
    assert run_batch(update(1, 1, "open", 100), update(2, 2, "revise", deadline)) == {
        1: "pending"
    }
    assert run_batch(update(3, 2, "revise", deadline + 1)) == {1: "overdue"}
    assert run_batch(update(4, 1, "retract", 50)) == {1: "overdue"}
    assert run_batch(update(5, 1, "revise", deadline, resolution_hours=48)) == {
        1: "resolved"
    }
    assert run_batch(update(6, 1, "open", 0)) == {1: "retracted"}


def test_small_batch_writes_one_file_per_day_for_statuses_and_closings(store, feed):
    updates = [update(n, n, "open", 30 * n, resolution_hours=1) for n in range(96)]
    assert len(feed(queries.stream_overdue_incidents, *updates)) == 96
    for name in (deadlines.STATUSES_TABLE, deadlines.CLOSINGS_TABLE):
        assert len(list_part_files(store.folder(name))) == 2


def test_close_events_do_not_grow_state_store(spark, store, feed):
    close_events = [update(n, 1, "revise", n, resolution_hours=1) for n in range(1, 50)]
    statuses = feed(
        queries.stream_overdue_incidents, update(0, 1, "open", 0), *close_events
    )
    assert statuses == [(1, timestamp_at_minute(0), timestamp_at_minute(1), "resolved")]
    assert spark.read.format("statestore").load(f"{store.root}/_stream").count() == 1


def test_statuses_with_replays_and_missing_values(feed):
    updates = [
        *(update(n, n, "open", 0) for n in (1, 2, 3)),
        update(4, 1, None, 5, resolution_hours=1),
        update(5, 2, "retract", 5),
        update(6, 2, "revise", 5, resolution_hours=1),
        update(7, 3, "retract", 5) | {"received_at": None},
        update(8, 4, "open", 10, resolution_hours=0),
        update(9, 5, "open", 20),
        update(10, None, "retract", 5),
        update(11, None, "open", 48 * 60 + 1),
    ]
    unchanged = [
        (1, timestamp_at_minute(0), timestamp_at_minute(5), "resolved"),
        (2, timestamp_at_minute(0), timestamp_at_minute(5), "retracted"),
        (3, timestamp_at_minute(0), None, "overdue"),
        (4, timestamp_at_minute(10), timestamp_at_minute(10), "resolved"),
    ]
    job = queries.stream_overdue_incidents
    later_update = update(12, 6, None, 49 * 60)
    assert sorted(feed(job, *updates, *updates)) == [
        *unchanged,
        (5, timestamp_at_minute(20), None, "pending"),
    ]
    assert sorted(feed(job, *updates, later_update)) == [
        *unchanged,
        (5, timestamp_at_minute(20), None, "overdue"),
    ]


def test_alert_is_emitted_once_on_first_match(feed):
    def run_batch(*updates):
        return sorted(row[0] for row in feed(queries.stream_watchlist_alerts, *updates))

    assert run_batch(update(1, 1, "open", 0, country="Orn", attack_source="Orn")) == [1]
    assert run_batch(
        *(update(1 + n, n, "revise", 1, country="Orn") for n in (1, 2))
    ) == [1, 2]


GROWING_TABLES = {
    queries.stream_best_defense: [leaderboards.STATE_LOG_TABLE],
    queries.stream_watchlist_alerts: [alerts.ALERTS_TABLE],
    queries.stream_attack_waves: [waves.WAVES_TABLE],
    queries.stream_attack_windows: [windows.WINDOWS_TABLE, windows.LATE_UPDATES_TABLE],
    queries.stream_overdue_incidents: [
        deadlines.STATUSES_TABLE,
        deadlines.CLOSINGS_TABLE,
    ],
}


@pytest.mark.parametrize("job", GROWING_TABLES, ids=lambda job: job.__name__)
def test_batch_does_not_scan_output_from_earlier_weeks(spark, tmp_path, store, job):
    folder = write_tables(tmp_path / "in", watch_tokens=[("board", "Orn")])
    fields = {"country": "Orn", "attack_type": "Lure", "resolution_hours": 1}
    previous_files = set()
    for week in range(4):
        minute = week * 7 * 24 * 60
        batch = [
            update(week, week, "open", minute, **fields),
            update(9 + week, 0, "revise", minute + 1),
        ]
        write_tables(tmp_path / "in", incident_updates=batch)
        job(spark, folder, store.root)
        files = {
            file
            for name in GROWING_TABLES[job]
            for file in list_part_files(store.folder(name))
        }
        corrupt_files(files & previous_files)
        corrupted_files = files & previous_files
        previous_files = files
    assert corrupted_files and store.note("batch") == 3
