"""Test that slices are bounded and preserve rows and groups, and that cache eviction is safe."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from breachbook.llm import tasks, tokenizing
from breachbook.llm.ragged import Ragged, split_texts
from tests.llm.corpus import reference_token_ids, generate_text, tokenizer_path

TEXTS = st.lists(st.text("ab \n\x1c", max_size=9).map(str.encode), min_size=1)


@given(TEXTS)
def test_split_texts_matches_bytes_split(texts):
    word_ids, vocabulary = split_texts(
        Ragged.from_binary(pa.array([b"skipped", *texts])[1:])
    )
    assert [vocabulary.take(row).to_pylist() for row in word_ids] == [
        text.split() for text in texts
    ]


@given(TEXTS, st.integers(1, 20))
def test_slice_ends_once_size_limit_is_reached(texts, slice_bytes):
    slices = [
        text_slice
        for _, text_slice in tasks.text_slices(
            [pa.record_batch({"text": texts})], slice_bytes
        )
    ]
    assert [text.tobytes() for text_slice in slices for text in text_slice] == texts
    assert all(text_slice.offsets[-2] < slice_bytes for text_slice in slices)


def test_rebatch_by_key_does_not_split_groups(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 32)
    keys = np.repeat(np.arange(7), [1, 2, 30, 1, 1, 9, 2])
    batches = pa.table({"key": keys}).to_batches(7)
    slices = [
        batch["key"].to_pylist() for batch in tasks.rebatch_by_key(batches, "key")
    ]
    assert sum(slices, []) == keys.tolist()
    assert [set(slice_keys) for slice_keys in slices] == [{0, 1, 2}, {3, 4, 5}, {6}]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_CHUNKS", 20)
    encoder = tokenizing.library_encoder(Path(tokenizer_path()).read_text("utf-8"))
    texts = [generate_text(size, size % 3) for size in (5, 200, 8, 90, 5)]
    encoded = [encoder.encode(Ragged.from_binary(pa.array([text]))) for text in texts]
    assert [ids.values.tolist() for ids in encoded] == reference_token_ids(texts)
