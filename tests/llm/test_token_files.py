"""Test that token files contain exactly the corpus token IDs, in order, even when tasks fail."""

import json
from itertools import accumulate

import numpy as np
import pytest

from breachbook.errors import InvalidInputError, OutputExistsError
from breachbook.llm.shard_files import ShardFolder
from breachbook.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import documents, reference_token_ids, tokenizer_path
from tests.test_task_retries import inject_task_failure


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("end_id", "id_type"), [(1, "<u2"), (70_000, "<u4")])
def test_writes_corpus_tokens_in_doc_id_order(
    spark, tmp_path, odd_rows, end_id, id_type
):
    docs_df = inject_task_failure(documents(spark, odd_rows).drop("odd.name"))
    write_token_files(docs_df, str(tmp_path), tokenizer_path(), end_id, shard_tokens=8)

    rows = sorted(
        (doc_id, text or "") for doc_id, text in odd_rows if doc_id is not None
    )
    expected = [
        [*ids, end_id] for ids in reference_token_ids([text for _, text in rows])
    ]
    shards = [
        np.memmap(file, id_type, "r") for file in sorted(tmp_path.glob("*.tokens"))
    ]
    assert len(shards) > 4 and np.concatenate(shards).tolist() == sum(expected, [])

    actual_rows = sorted(read_token_files(spark, str(tmp_path)).collect())
    starts = accumulate(map(len, expected), initial=0)
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual_rows
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]


def test_reads_only_committed_and_complete_files(spark, tmp_path, stop_before_commit):
    def write():
        write_token_files(
            documents(spark, [(1, "some text")]), str(tmp_path), tokenizer_path()
        )

    stop_before_commit(write)
    with pytest.raises(InvalidInputError, match="manifest"):
        read_token_files(spark, str(tmp_path))
    write()
    with pytest.raises(OutputExistsError):
        write()

    [shard] = (
        json.loads(file.read_text()) for file in tmp_path.glob("manifest/part-*")
    )
    assert np.fromfile(tmp_path / f"{shard['name']}.offsets", "<u8").tolist() == [0, 3]
    # Deliberately truncate the token file.
    (tmp_path / f"{shard['name']}.tokens").write_bytes(b"\0\0")
    with pytest.raises(Exception, match="2 bytes instead of 6"):
        read_token_files(spark, str(tmp_path)).collect()


def test_failed_task_leaves_no_partial_file(tmp_path):
    with pytest.raises(OSError), ShardFolder(f"file://{tmp_path}").create(
        "shard"
    ) as file:
        file.write(b"half")
        raise OSError
    assert list(tmp_path.iterdir()) == []


def test_empty_table_writes_empty_manifest(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path()
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
