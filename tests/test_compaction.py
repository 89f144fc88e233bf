"""Test that compaction reduces the file count, preserves rows and lets a stream resume."""

from collections import Counter

import pytest

from breachbook.maintenance.compaction import compact_table
from breachbook.streaming.queries import stream_load_incidents
from tests.comparison import assert_matches_definition
from tests.odd_tables import generate_edge_case_tables
from tests.samples import make_df, list_part_files, corrupt_files, write_tables


def append_batches(store, *batches):
    for rows in batches:
        with store.commit() as commit:
            batch_df = make_df(store.spark, rows, "id int, year int").coalesce(1)
            commit.append("years", batch_df, "year")


def test_only_fragmented_partitions_are_read_and_rewritten(spark, store):
    fragmented_rows = [(1, 2020), (2, None), (3, -5)]
    append_batches(store, [*fragmented_rows, (4, 2021)], fragmented_rows)
    unfragmented_files = list_part_files(store.folder("years/year=2021"))
    corrupt_files(unfragmented_files)
    compact_table(store, "years", "year")
    assert list_part_files(store.folder("years/year=2021")) == unfragmented_files
    assert len(list_part_files(store.folder("years"))) == 4
    rows = (
        spark.read.parquet(store.folder("years")).filter("NOT year <=> 2021").collect()
    )
    assert Counter(map(tuple, rows)) == Counter(fragmented_rows * 2)


def test_files_are_unchanged_when_above_size_threshold_or_run_is_interrupted(
    store, stop_before_commit
):
    append_batches(store, [(1, 2020)], [(2, 2020)])
    original_files = list_part_files(store.folder("years"))
    compact_table(store, "years", "year", small_bytes=100)
    stop_before_commit(lambda: compact_table(store, "years", "year"))
    assert list_part_files(store.folder("years")) == original_files


def test_stream_resumes_after_compaction(spark, tmp_path, store):
    lines = generate_edge_case_tables()["incident_lines"]
    for batch_index, compact in enumerate([False, True, False]):
        input_dir = write_tables(tmp_path / "in", incident_lines=lines[batch_index::3])
        loaded_df = stream_load_incidents(spark, input_dir, store.root, compact=compact)
        if batch_index:
            files = [
                file
                for table in store.tables()
                for file in list_part_files(store.folder(table))
            ]
            assert (len({file.parent for file in files}) == len(files)) == compact
    assert_matches_definition(loaded_df, stream_load_incidents, input_dir)


def test_long_running_stream_rejects_compaction(spark, empty_dir):
    with pytest.raises(ValueError, match="only a run that stops"):
        stream_load_incidents(spark, empty_dir, every="1 minute", compact=True)
