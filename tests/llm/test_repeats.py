"""Test phrase-based suffix ordering against brute-force substring counting in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from breachbook.llm.phrases import PhraseParser
from breachbook.llm.ragged import Ragged
from breachbook.llm.repeats import find_duplicate_spans, remove_duplicate_spans
from breachbook.llm.tables import read_corpus_table
from tests.comparison import physical_plan
from tests.llm.corpus import documents, sort_null_safe, generate_text
from tests.samples import read_table_rows


def compute_removal_masks(texts, match_bytes):
    counts = Counter(
        text[pos : pos + match_bytes]
        for text in texts
        for pos in range(len(text) - match_bytes + 1)
    )
    for text in texts:
        mask = np.zeros(len(text), bool)
        for pos in range(len(text) - match_bytes + 1):
            mask[pos : pos + match_bytes] |= counts[text[pos : pos + match_bytes]] > 1
        yield mask


def brute_force_remove_repeats(rows, match_bytes=200):
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), text, mask in zip(
        rows, texts, compute_removal_masks(texts, match_bytes)
    ):
        spans = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        expected.append(
            (doc_id, len(text), spans, np.frombuffer(text, np.uint8)[~mask].tobytes())
        )
    return sort_null_safe(expected)


def found(result_df):
    return sort_null_safe(
        (*row[:2], list(map(list, row.spans)), row.kept) for row in result_df.collect()
    )


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.lists(st.binary(min_size=1, max_size=12), min_size=3, max_size=3),
    st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=5),
    st.integers(16, 25),
)
def test_phrase_parser_finds_all_duplicate_spans(fragments, index_lists, match_bytes):
    texts = [b"".join(fragments[index] for index in indices) for indices in index_lists]
    content = Ragged.from_binary(pa.array(texts))
    parser = PhraseParser(match_bytes)
    parsed = parser.parse(content)
    contexts = content.excerpts(parsed.starts, parsed.context_ends - parsed.starts)
    mask = np.zeros(len(content.values), bool)
    starts, ends = parser.repeated_parts(contexts, parsed.triggers - parsed.starts)
    for start, end in zip(parsed.starts + starts, parsed.starts + ends):
        mask[start:end] = True
    assert (
        mask == np.concatenate(list(compute_removal_masks(texts, match_bytes)))
    ).all()


def test_handles_edge_case_rows_periodic_texts_and_match_length_boundary(
    spark, odd_rows
):
    digits = "".join(random.Random(10).choices("0123456789", k=900))
    texts = [
        *(f"{sep}{digits[:199]}{sep}{digits[200:400]}{sep}" for sep in "ab"),
        *(digits[500:600], digits[600:700], digits[500:700]),
        *(
            "a" * 200,
            "b" * 201,
            "wave " * 3000,
            generate_text(30_000, 1)[70_000:71_000],
        ),
    ]
    duplicate_rows = [(60, generate_text(90, 2))] * 2 + [
        (60, generate_text(90, 3)),
        (None, generate_text(99, 2)),
    ]
    rows = [*odd_rows, *duplicate_rows, *enumerate(texts, 100)]
    assert found(
        find_duplicate_spans(documents(spark, rows))
    ) == brute_force_remove_repeats(rows)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("max_bucket", [5, 10_000])
def test_finds_shared_passage_with_and_without_bucket_splitting(
    spark, configure, max_bucket
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(11)
    texts = [
        f"{rng.getrandbits(30):b} a passage of 30 common bytes {n:b}" * 2
        for n in range(150)
    ]
    rows = list(
        enumerate(text[: rng.randint(60, 130)] for text in texts + texts[:1] * 70)
    )
    assert found(
        find_duplicate_spans(documents(spark, rows), 40, max_bucket)
    ) == brute_force_remove_repeats(rows, 40)


@pytest.mark.usefixtures("like_a_cluster")
def test_generated_documents_are_shuffled_once(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    result_df = find_duplicate_spans(read_corpus_table(spark, small_dir, "documents"))
    assert found(result_df) == brute_force_remove_repeats(rows)
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#", physical_plan(result_df))


def test_removal_preserves_character_boundaries_and_all_columns(spark):
    shared = "sixteen or more bytes"
    docs_df = documents(
        spark, [(1, f"1é{shared}é1"), (2, f"2ĩ{shared}è2"), (3, None), (4, "")]
    )
    expected_df = documents(spark, [(1, "11"), (2, "22"), (3, None), (4, "")])
    cleaned_df = remove_duplicate_spans(docs_df, match_bytes=16)
    assert cleaned_df.columns == docs_df.columns
    assert sort_null_safe(cleaned_df.collect()) == sort_null_safe(expected_df.collect())


def test_empty_table_has_no_duplicate_spans(spark):
    assert find_duplicate_spans(documents(spark, [])).collect() == []


@pytest.mark.parametrize("doc_id", [None, 7])
def test_doc_id_and_crc_collision_does_not_merge_spans(spark, doc_id):
    # These two words have the same CRC-32, so texts that differ only in them also collide.
    prefix = generate_text(60, "before")[:100]
    suffix = generate_text(60, "after")[:100]
    duplicate_text, unique_text = (
        f"{prefix}{word}{suffix}" for word in ("plumless", "buckeroo")
    )
    result_df = find_duplicate_spans(
        documents(
            spark,
            [(doc_id, duplicate_text), (doc_id, unique_text), (1, duplicate_text)],
        )
    )
    assert sorted(bytes(row.kept) for row in result_df.collect()) == [
        b"",
        b"",
        unique_text.encode(),
    ]
