"""Prefix-free parsing and the suffix ordering derived from it.

A *trigger* is a window whose minimum rolling hash is at its first or last position. This depends
only on the window's bytes, so identical text is always parsed the same way and no phrase suffix is
a prefix of another (Boucher et al., "Prefix-free parsing for building big BWTs", 2019). Unlike a
hash modulo test, it also guarantees a complete trigger in every substring of length `match_bytes`
(closed syncmers: Edgar, 2021).

A *phrase* runs from one trigger through the next. Its *context* extends into the following
phrases until every suffix that starts in the phrase is at least `match_bytes` long.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from breachbook.llm.ragged import Ragged, run_starts

_HASHED_BYTES = 8
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SCAN_BYTES = 2**16


class ParsedPhrases(NamedTuple):
    """The source row index of each phrase and its byte offsets into the concatenated texts."""

    rows: np.ndarray
    starts: np.ndarray
    triggers: np.ndarray
    context_ends: np.ndarray


@dataclass(frozen=True)
class PhraseParser:
    """Parses texts into phrases and sorts their suffixes to a depth of `match_bytes`."""

    match_bytes: int

    def __post_init__(self) -> None:
        if self.match_bytes < 2 * _HASHED_BYTES:
            raise ValueError(f"matches must have at least {2 * _HASHED_BYTES} bytes")

    @property
    def max_gap(self) -> int:
        """The maximum distance between consecutive triggers."""
        return (self.match_bytes - _HASHED_BYTES + 1) // 2

    @property
    def trigger_bytes(self) -> int:
        return self.max_gap + _HASHED_BYTES

    def parse(self, texts: Ragged) -> ParsedPhrases:
        """Return the phrases that have at least `match_bytes` of context within their own text."""
        scan_offsets = range(0, len(texts.values) - self.trigger_bytes + 1, _SCAN_BYTES)
        trigger_chunks = [
            pos + self._first_triggers(texts.values[pos:]) for pos in scan_offsets
        ]
        triggers = Ragged.from_rows(trigger_chunks, np.int64).values
        rows = np.searchsorted(texts.offsets, triggers, side="right") - 1
        starts = np.maximum(np.append(0, triggers + 1)[:-1], texts.offsets[rows])
        ends = np.minimum(triggers + self.match_bytes, texts.offsets[rows + 1])
        is_valid = ends - starts >= self.match_bytes
        return ParsedPhrases(
            rows[is_valid], starts[is_valid], triggers[is_valid], ends[is_valid]
        )

    def _first_triggers(self, data: np.ndarray) -> np.ndarray:
        """Find the triggers that start within the first `_SCAN_BYTES`."""
        num_windows = min(len(data) - _HASHED_BYTES + 1, _SCAN_BYTES + self.max_gap)
        windows = np.ndarray(num_windows, "<u8", data, strides=1)
        hashes = (windows * _HASH_FACTOR >> 32).astype(np.uint32)
        minima, gap = hashes, 0
        while gap < self.max_gap:
            step = min(gap + 1, self.max_gap - gap)
            minima = np.minimum(minima[:-step], minima[step:])
            gap = gap + step
        return np.flatnonzero((minima == hashes[:-gap]) | (minima == hashes[gap:]))

    def repeated_parts(
        self, contexts: Ragged, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the duplicate span in each context, or 0 and 0 if none.

        `trigger_offsets` holds each trigger's start within its context. A corpus suffix is a suffix
        of a dictionary phrase followed by a suffix of the parse. Both kinds are sorted once. Their
        rank pairs then define the corpus order, in which suffixes that share a prefix are adjacent.
        """
        windows = sliding_window_view(
            np.pad(contexts.values, self.match_bytes), self.match_bytes
        )
        triggers = contexts.offsets[:-1] + trigger_offsets
        dictionary_ranker = _build_prefix_ranker(
            windows[triggers, : -self.max_gap - 1 : -1]
        )
        parse_ranker = _build_prefix_ranker(windows[triggers + self.match_bytes])

        starts, ends = np.zeros((2, len(contexts)), np.int64)
        for left_len in range(self.max_gap):
            right_len = self.match_bytes - left_len
            suffixes = np.flatnonzero(
                (left_len <= trigger_offsets)
                & (trigger_offsets + right_len <= contexts.lengths)
            )
            ranks = (dictionary_ranker(left_len) << 32 | parse_ranker(right_len))[
                suffixes
            ]
            order = np.argsort(ranks)
            duplicates = suffixes[order[has_equal_neighbor(ranks[order])]]
            starts[duplicates] = trigger_offsets[duplicates] - left_len
            ends[duplicates] = np.maximum(
                ends[duplicates], trigger_offsets[duplicates] + right_len
            )
        return starts, ends


def _build_prefix_ranker(strings: np.ndarray) -> Callable[[int], np.ndarray]:
    """Sort rows of bytes and return a function that ranks them by their first `depth` bytes."""
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{strings.shape[1]}")[:, 0])
    inverse_order = np.argsort(order)
    sorted_rows = strings[order]
    mismatches = np.pad(
        sorted_rows[1:] != sorted_rows[:-1], ((1, 0), (0, 1)), constant_values=True
    )
    common_prefix_lengths = mismatches.argmax(axis=1)
    return lambda depth: np.cumsum(common_prefix_lengths < depth)[inverse_order]


def has_equal_neighbor(values: np.ndarray) -> np.ndarray:
    is_run_start = run_starts(values)
    return ~(is_run_start & np.roll(is_run_start, -1))


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range."""
    content = data.tobytes()
    hashes = [
        xxh3_64_intdigest(content[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)
