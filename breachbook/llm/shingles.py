"""Word shingle sets and an exact set-similarity join that runs within a single task.

Uses prefix filtering: under any global token ordering, two sufficiently similar sets share a token
in their prefixes. Each ordering provides a filter, and candidates must pass all of them (Rong et
al., "Efficient and Scalable Processing of String Similarity Join", 2013). The orderings used here
are ascending frequency, ascending hash and descending hash.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from breachbook.llm.ragged import Ragged, expand_ranges, run_starts, split_texts

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# 2^64 divided by the golden ratio, the standard multiplicative hashing constant.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FIRST_CANDIDATES = 16
_TOKENS_PER_SLACK = 40


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased. A text shorter than `width` words produces one shingle, and a
    text with no words produces none.
    """
    words, vocabulary = split_texts(Ragged(_LOWER_CASE[texts.values], texts.offsets))
    vocab_words = vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab_words), np.uint64)[words.values]
    padded = np.insert(hashes, np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(len(padded[width:]), np.uint64)
    for offset in range(width):
        shingles ^= padded[offset : offset + len(shingles)]
        shingles *= _HASH_FACTOR
        shingles ^= shingles >> 29

    starts = words.offsets[:-1] + width * np.arange(len(words))
    ends = starts + np.maximum(words.lengths - width + 1, words.lengths > 0)
    rows = (
        np.sort(shingles[start:end].view(np.int64)) for start, end in zip(starts, ends)
    )
    return Ragged.from_rows([row[run_starts(row)] for row in rows], np.int64)


def prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the prefix length each set needs to guarantee overlap with any similar set."""
    return np.minimum(sizes * (100 - percent) // 100 + 1, sizes)


def prefix_slack(size: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """Return how many rarest-first prefix tokens a set can skip without missing a similar set."""
    return size * percent / (100 * _TOKENS_PER_SLACK)


def rarest_prefixes(sets: Ragged, frequencies: np.ndarray, percent: int) -> Ragged:
    """Return each set's prefix, with tokens ordered by hash bucket frequency, then by hash.

    Each extra prefix token guarantees one more shared token between similar sets (Wang et al.,
    "Can We Beat the Prefix Filtering?", 2012). Prefixes are extended by the set's own slack plus
    the slack of the largest set that could be similar to it.
    """
    slack = np.ceil(prefix_slack(sets.lengths, percent + 100)).astype(int)
    counts = Ragged(frequencies[sets.values % len(frequencies)], sets.offsets)
    rows = zip(sets, counts, prefix_lengths(sets.lengths, percent) + slack)
    prefixes = [
        tokens[np.argsort(count, kind="stable")[:size]] for tokens, count, size in rows
    ]
    return Ragged.from_rows(prefixes, np.int64)


def similarity_join_labels(
    sets: Ragged, labels: np.ndarray, frequencies: np.ndarray, percent: int
) -> np.ndarray:
    """Return the minimum label in each non-empty set's connected component.

    Sets are connected if they are similar or share a label. Candidates are verified in batches of
    increasing size, skipping any already merged into the same component, so a cluster of
    near-duplicates needs only a few verifications per member.
    """
    by_size = np.argsort(sets.lengths, kind="stable")
    filters = _CandidateFilters(sets.take(by_size), frequencies, percent)
    labels = labels[by_size]
    for probe in range(len(labels)):
        pending = filters.candidates(probe)
        batch_size = _FIRST_CANDIDATES
        while len(pending := pending[labels[pending] != labels[probe]]):
            matches = filters.verify(
                probe, filters.pass_other_orders(probe, pending[:batch_size])
            )
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                    labels_to_merge.min()
                )
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
    return labels[np.argsort(by_size)]


def similarity_join_pairs(
    sets: Ragged, frequencies: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row index, indices of similar rows) for non-empty sets, emitting each pair once."""
    by_size = np.argsort(sets.lengths, kind="stable")
    filters = _CandidateFilters(sets.take(by_size), frequencies, percent)
    for probe, row in enumerate(by_size):
        matches = filters.verify(
            probe, filters.pass_other_orders(probe, filters.candidates(probe))
        )
        if len(matches):
            yield row, by_size[matches]


class _CandidateFilters:
    """Inverted-index candidate generation, filtering and verification for sets sorted by size."""

    def __init__(self, sets: Ragged, frequencies: np.ndarray, percent: int):
        tokens, token_ids = np.unique(sets.values, return_inverse=True)
        self._sets = Ragged(token_ids, sets.offsets)
        self._sizes = sets.lengths
        self._percent = percent
        self._marks = np.zeros(len(tokens), bool)
        lengths = prefix_lengths(self._sizes, percent)
        self._other_prefixes = [
            self._sets.excerpts(sets.offsets[:-1], lengths),
            self._sets.excerpts(sets.offsets[1:] - lengths, lengths),
        ]

        prefixes = rarest_prefixes(sets, frequencies, percent)
        by_token = np.argsort(prefixes.values, kind="stable")
        self._owners = prefixes.row_numbers()[by_token]
        self._places = prefixes.places()[by_token]
        posting_starts = np.searchsorted(prefixes.values[by_token], prefixes.values)
        self._list_starts = Ragged(posting_starts, prefixes.offsets)
        self._earlier = Ragged(np.argsort(by_token) - posting_starts, prefixes.offsets)

    def candidates(self, probe: int) -> np.ndarray:
        """Return earlier sets that share a rare prefix token and pass the positional filter."""
        counts = self._earlier[probe]
        postings = expand_ranges(self._list_starts[probe], counts)
        set_ids = self._owners[postings]
        pos = np.repeat(np.arange(len(counts)), counts)
        bound = np.minimum(
            self._sizes[probe] - pos, self._sizes[set_ids] - self._places[postings]
        )
        return np.flatnonzero(
            np.bincount(set_ids[self._suffices(bound, probe, set_ids)])
        )

    def pass_other_orders(self, probe: int, set_ids: np.ndarray) -> np.ndarray:
        for prefixes in self._other_prefixes:
            set_ids = set_ids[self._overlaps(prefixes, probe, set_ids) > 0]
        return set_ids

    def verify(self, probe: int, set_ids: np.ndarray) -> np.ndarray:
        return set_ids[
            self._suffices(self._overlaps(self._sets, probe, set_ids), probe, set_ids)
        ]

    def _suffices(
        self, overlap: np.ndarray, probe: int, set_ids: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            self._sizes[probe] + self._sizes[set_ids] - overlap
        )

    def _overlaps(self, rows: Ragged, probe: int, set_ids: np.ndarray) -> np.ndarray:
        candidate_rows = rows.take(set_ids)
        self._marks[rows[probe]] = True
        is_shared = self._marks[candidate_rows.values]
        self._marks[rows[probe]] = False
        return np.add.reduceat(is_shared, candidate_rows.offsets[:-1], dtype=np.int64)
