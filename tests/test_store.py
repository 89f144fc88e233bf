"""Tests for the output store: stable paths, commit recovery, partition overwrites, save modes."""

from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from breachbook.errors import ConcurrentWriteError, OutputExistsError
from breachbook.sources.filesystem import SharedPath
from breachbook.sources.parts import PARTITION_COLUMN, upsert, with_hash_partition
from breachbook.sources.store import Store, open_output
from tests.comparison import assert_same_rows
from tests.samples import make_df, list_part_files


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, list(rows), "key string, value int")


@pytest.fixture
def plain_rows(spark, store):
    """Return a function that reads sorted rows directly from Parquet, bypassing the Store API."""
    return lambda name: sorted(spark.read.parquet(f"{store.root}/{name}").collect())


def test_replace_retains_superseded_version(store, pairs, plain_rows):
    store.replace("t", pairs(("a", 1)))
    store.replace("t", pairs(("b", 2)))
    assert plain_rows("t") == [("b", 2)]
    assert plain_rows("_superseded/*/t") == [("a", 1)]


def test_failed_commit_rolls_back_only_its_own_writes(store, pairs):
    store.replace("t", pairs(("a", 1)))
    (Path(store.root) / "part-of-someone-else").write_text("keep")
    files_before = list_part_files(store.root)
    with pytest.raises(RuntimeError), store.commit(run="doomed") as commit:
        commit.replace("t", pairs(("b", 2)))
        commit.append("u", pairs(("c", 3)))
        raise RuntimeError
    assert list_part_files(store.root) == files_before
    assert store.tables() == ["t"] and store.note("run") is None


def test_uncommitted_files_are_never_read(store, pairs, plain_rows, stop_before_commit):
    def append_batch():
        with store.commit(batch=1) as commit:
            commit.append("t", pairs(("a", 1)))

    stop_before_commit(append_batch)
    assert list_part_files(store.root) and not store.has_table("t")
    append_batch()
    assert plain_rows("t") == [("a", 1)] and store.note("batch") == 1


@pytest.mark.parametrize("renames_made", range(5))
def test_commit_interrupted_between_renames_is_recovered(
    spark, store, pairs, plain_rows, renames_made
):
    def write(key):
        with store.commit(run=key) as commit:
            commit.replace("whole", pairs((key, 1)).coalesce(1))
            commit.append("log", pairs((key, 1)).coalesce(1))

    original_move = SharedPath.move_once
    move_counter = count()

    def move_or_fail(source, target):
        if next(move_counter) == renames_made:
            raise KeyboardInterrupt
        original_move(source, target)

    write("old")
    with patch.object(SharedPath, "move_once", move_or_fail), pytest.raises(
        KeyboardInterrupt
    ):
        write("new")
    assert Store(spark, store.root).note("run") == "new"
    assert plain_rows("whole") == [("new", 1)] and plain_rows("log") == [
        ("new", 1),
        ("old", 1),
    ]


def test_pending_writes_are_visible_only_within_commit(store, pairs):
    store.replace("t", pairs(("a", 1)))
    with store.commit() as commit:
        commit.append("t", pairs(("b", 2)))
        assert (commit.read("t").collect(), store.read("t").collect()) == (
            [("b", 2)],
            [("a", 1)],
        )


def test_upserts_and_appends_produce_plain_parquet_and_one_commit_marker(
    store, pairs, plain_rows
):
    batches = [
        {"a": 0, "b": 0, None: 0},
        {"a": None, "c": 1, "never": None},
        {None: 2},
        {"c": None, "d": 3},
        {"a": 5},
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        with store.commit() as commit:
            changes_df = with_hash_partition(pairs(*batch.items()), ["key"])
            upsert(
                commit, "keyed", changes_df, ["key"], keep=F.col("value").isNotNull()
            )
            commit.append("log", pairs(("batch", batch_id)))
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert_same_rows(
            store.read("keyed").drop(PARTITION_COLUMN), pairs(*expected.items())
        )

    assert [row.value for row in plain_rows("log")] == [0, 1, 2, 3, 4]
    assert [marker.name for marker in Path(store.root).glob("*.json")] == [
        "_commit.json"
    ]


def test_partitions_can_be_overwritten_truncated_or_appended_to(
    store, pairs, plain_rows
):
    with store.commit() as commit:
        commit.replace(
            "t", pairs(("a", 1), ("b", 2), ("c", 3), ("d", None)), partition_by="value"
        )
    with store.commit() as commit:
        commit.append(
            "t", pairs(("A", 1), ("C", 3), ("E", 5)), "value", emptied=[1, 2, 9]
        )
    assert [row.key for row in plain_rows("t")] == ["A", "C", "E", "c", "d"]


def test_empty_partitioned_table_preserves_schema(store, pairs):
    with store.commit() as commit:
        commit.replace("t", pairs(), partition_by="key")
    assert store.read("t").dtypes == pairs().dtypes and store.read("t").isEmpty()


def test_commit_fails_on_concurrent_write(spark, store, pairs):
    with pytest.raises(ConcurrentWriteError), store.commit() as commit:
        commit.replace("t", pairs(("slow", 1)))
        Store(spark, store.root).replace("t", pairs(("fast", 1)))
    assert store.read("t").collect() == [("fast", 1)]


def test_save_modes(spark, tmp_path):
    open_output(spark, str(tmp_path), "overwrite")
    open_output(spark, str(tmp_path / "new"), "errorifexists")
    with pytest.raises(OutputExistsError):
        open_output(spark, str(tmp_path), "errorifexists")
    with pytest.raises(ValueError, match="mode"):
        open_output(spark, str(tmp_path), "append")
