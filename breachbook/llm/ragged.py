"""Rows of different lengths in two flat NumPy arrays, which is how tasks see texts and ids."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

WHITE_SPACE = b" \t\n\v\f\r"


def offsets_of(lengths: ArrayLike) -> np.ndarray:
    """Give where rows of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """List the numbers of several ranges, one range after the other."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Mark the first value, and each that differs from the one before."""
    return np.concatenate([np.ones(len(values[:1]), bool), values[1:] != values[:-1]])


def byte_set(members: bytes) -> np.ndarray:
    """Give a table that tells for each byte value whether it is among `members`."""
    return np.isin(np.arange(256), list(members))


@dataclass(frozen=True)
class Ragged:
    """Row `i` is `values[offsets[i]:offsets[i + 1]]`, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """View a binary column without nulls as rows of numbers, without copying them."""
        if len(column) == 0:
            return cls.from_rows([], dtype)
        column = column.cast(pa.large_binary())
        _, ends, content = column.buffers()
        offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray], dtype: DTypeLike) -> "Ragged":
        values = np.concatenate([np.empty(0, dtype), *rows])
        return cls(values, offsets_of([len(row) for row in rows]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Give the row of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Give every value's place in its row."""
        return expand_ranges(np.zeros(len(self), np.int64), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        return self.excerpts(self.offsets[rows], self.lengths[rows])

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Copy stretches of the values into rows of their own."""
        return Ragged(self.values[expand_ranges(starts, lengths)], offsets_of(lengths))

    def to_binary(self) -> pa.Array:
        """Give each row's raw bytes."""
        ends = pa.py_buffer(self.offsets * self.values.itemsize)
        content = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, ends, content]
        )

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


def split_texts(
    texts: Ragged, separators: bytes = WHITE_SPACE
) -> tuple[Ragged, pa.Array]:
    """Split texts into non-empty parts. Give each text's part numbers, and the distinct parts."""
    inside = ~byte_set(separators)[texts.values]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first_bytes = texts.offsets[:-1][texts.lengths > 0]
    opens[first_bytes] = inside[first_bytes]
    kept = texts.values[inside]
    parts = Ragged(kept, np.append(np.flatnonzero(opens[inside]), len(kept)))
    coded = parts.to_binary().dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(opens), texts.offsets)
    return Ragged(coded.indices.to_numpy(), offsets), coded.dictionary
