"""Test that sequence packing preserves all tokens, leaves no gaps and matches greedy placement."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from breachbook.llm.packing import (
    build_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
    plan_packs,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    sort_null_safe,
    reference_token_ids,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.samples import make_df

PIECES_SCHEMA = "doc_id long, start long, length long"


def assert_gapless(assigned_chunks, max_length):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(assigned_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= max_length
    )
    return sequence_lengths


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 40)))
def test_plan_matches_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 24:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = plan_packs(histogram, 24)
    packs = [pattern.pieces for pattern in patterns for _ in range(pattern.packs)]
    assert sorted(sum(pack.elements()) for pack in packs) == sorted(pack_lengths)
    assert sum(packs, Counter()) == histogram and len(patterns) <= 3 * len(histogram)


def test_plan_size_is_bounded_for_large_corpus():
    patterns = plan_packs({length: 10**12 // length for length in range(1, 2049)}, 2048)
    assert len(patterns) <= 3 * 2048


@pytest.mark.usefixtures("like_a_cluster")
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, odd_rows):
    chunks_df = tokenize_and_chunk(
        documents(spark, odd_rows).coalesce(1), tokenizer_path(), max_length=48
    )
    assigned_df = assign_chunks_to_sequences(chunks_df, max_length=48)
    rows = assigned_df.collect()
    expected = [
        (doc_id, start, len(ids) + 1, [*ids, 1][start : start + 48])
        for (doc_id, _), ids in zip(
            odd_rows, reference_token_ids([text for _, text in odd_rows])
        )
        for start in range(0, len(ids) + 1, 48)
    ]
    sequences = dict(
        build_sequences(assigned_df, 48).select("sequence_id", "ids").collect()
    )

    def get_token_ids(chunk):
        return np.frombuffer(sequences[chunk.sequence_id], "<u4")[chunk.offset :][
            : chunk.length
        ]

    actual = [
        (row.doc_id, row.start, row.doc_tokens, get_token_ids(row).tolist())
        for row in rows
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)
    assert_gapless(rows, 48)


@pytest.mark.usefixtures("like_a_cluster")
def test_packing_skewed_lengths_is_efficient_and_independent_of_partitioning(
    spark, configure
):
    rng = random.Random(3)
    rows = [(n, 0, 100 if n % 3 == 0 else rng.randint(1, 1500)) for n in range(3000)]
    chunks_df = with_conflicting_columns(make_df(spark, rows, PIECES_SCHEMA))
    assigned_df = assign_chunks_to_sequences(chunks_df)
    sequence_lengths = assert_gapless(assigned_df.collect(), 2048)
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
    configure("spark.sql.shuffle.partitions", 7)
    assert_same_rows(assign_chunks_to_sequences(chunks_df.repartition(5)), assigned_df)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(n, n, 0, n, np.full(n, 5, "<u4").tobytes()) for n in (3, 4)]
    assigned_df = make_df(
        spark, rows, "doc_id int, sequence_id int, offset int, length int, ids binary"
    )
    sequences = sorted(build_sequences(assigned_df, max_length=6, pad_id=9).collect())
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert ids == [[5, 5, 5, 9, 9, 9], [5, 5, 5, 5]]


def test_empty_input_returns_no_chunks(spark):
    assert (
        assign_chunks_to_sequences(
            tokenize_and_chunk(documents(spark, []), tokenizer_path())
        ).collect()
        == []
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        assign_chunks_to_sequences(
            make_df(spark, [(1, 0, 2049), (2, 0, None), (3, 0, 5)], PIECES_SCHEMA)
        )
