"""Tokenize batches of texts, caching results so that repeated words are encoded only once.

Most words in a batch have been seen before, so texts are split into chunks at boundaries where the
tokenizer would split anyway. Only chunks missing from a bounded cache are sent to the tokenizer.
"""

import json
import re
import string
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from breachbook.llm.ragged import WHITE_SPACE, Ragged, byte_set, offsets_of

TOKEN_ID = np.dtype("<u4")
# The cache is rehashed for every slice, so use larger slices than elsewhere to amortize the cost.
ENCODING_SLICE_BYTES = 6 * 2**20
_MEMO_CHUNKS = 600_000
_CHUNKS_PER_CALL = 2048

# Tokenizer steps that never operate across the chunk boundaries from `_chunk_offsets`.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_IS_SPACE = byte_set(WHITE_SPACE)
_IS_SPACE_OR_PUNCTUATION = byte_set(WHITE_SPACE + b".,")
_IS_LETTER = byte_set(string.ascii_letters.encode())


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer JSON to the executors. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


class MemoizedEncoder:
    """Text encoder that wraps `encode_chunks` with an LRU cache of encoded chunks.

    Falls back to encoding whole texts unless every tokenizer step is known to be safe to chunk.
    """

    def __init__(self, settings: dict, encode_chunks: Callable[[list[str]], Ragged]):
        self._may_cut = _supports_chunking(settings)
        self._encode_chunks = encode_chunks
        self._chunks = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: Ragged, end_id: int | None = None) -> Ragged:
        """Return each text's token ids, appending `end_id` if provided."""
        if self._may_cut:
            bounds = _chunk_offsets(texts)
            chunks = Ragged(texts.values, bounds).to_binary()
            encoded = Ragged.from_binary(self._look_up(chunks), TOKEN_ID)
            ids = Ragged(
                encoded.values, encoded.offsets[np.searchsorted(bounds, texts.offsets)]
            )
        else:
            ids = Ragged.from_binary(self._encode_all(texts.to_binary()), TOKEN_ID)
        if end_id is None:
            return ids
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id), offsets_of(ids.lengths + 1)
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        dict_array = pa.concat_arrays([chunks, self._chunks]).dictionary_encode()
        requested_codes, cached_codes = np.split(
            dict_array.indices.to_numpy(), [len(chunks)]
        )
        source_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        source_indices[cached_codes] = np.arange(len(cached_codes))
        cache_misses = np.flatnonzero(source_indices < 0)
        source_indices[cache_misses] = len(cached_codes) + np.arange(len(cache_misses))
        new_ids = self._encode_all(dict_array.dictionary.take(cache_misses))
        ids = pa.concat_arrays([self._ids, new_ids]).take(source_indices)
        self._chunks, self._ids = (
            dict_array.dictionary[:_MEMO_CHUNKS],
            ids[:_MEMO_CHUNKS],
        )
        if self._chunks.nbytes > 8 * ENCODING_SLICE_BYTES:
            self._chunks = self._ids = pa.array([], pa.large_binary())
        return ids.take(requested_codes)

    def _encode_all(self, chunks: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.large_binary())]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL].to_pylist()
            ids = self._encode_chunks(
                [chunk.decode(errors="replace") for chunk in batch]
            )
            encoded.append(ids.to_binary())
        return pa.concat_arrays(encoded)


def _chunk_offsets(texts: Ragged) -> np.ndarray:
    """Split between texts, before whitespace runs, and before a period or comma after a letter."""
    data = texts.values
    pos = np.flatnonzero(_IS_SPACE_OR_PUNCTUATION[data[3:]]) + 3
    # Non-ASCII whitespace in UTF-8 is two bytes (lead byte C2) or three (lead byte E1 to E3).
    lead = data[pos - 3]
    after_space = (
        (data[pos - 1] <= 0x20)
        | (data[pos - 2] == 0xC2)
        | (lead >= 0xE1) & (lead <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[pos] = np.where(
        _IS_SPACE[data[pos]], ~after_space, _IS_LETTER[data[pos - 1]]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def get_tokenizer_steps(settings: dict, component: str) -> list[dict]:
    """List the steps of a tokenizer's `normalizer` or `pre_tokenizer`."""
    step = settings[component]
    return step.get(f"{component.replace('_', '')}s", [step]) if step else []


def _supports_chunking(settings: dict) -> bool:
    *split_steps, last_step = get_tokenizer_steps(settings, "pre_tokenizer") or [{}]
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_tokenizer_steps(settings, "normalizer")
        )
        and not any(
            re.search(r"[\s.,]", added_token["content"])
            or not matches_literally(added_token)
            for added_token in settings["added_tokens"]
        )
    )


def matches_literally(added_token: dict) -> bool:
    """Return whether an added token is matched against raw text, regardless of context."""
    return not any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> MemoizedEncoder:
    """Return a per-process encoder backed by `tokenizers`, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return MemoizedEncoder(
        json.loads(tokenizer_json), partial(_encode_with_tokenizer, tokenizer)
    )


def _encode_with_tokenizer(tokenizer: Tokenizer, chunks: list[str]) -> Ragged:
    encoding = tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
    lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunks))
    return Ragged(np.array(encoding.ids, TOKEN_ID), offsets_of(lengths))
