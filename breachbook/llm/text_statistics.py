"""Language-independent document statistics, used as features for a quality classifier."""

import string

import numpy as np
import pyarrow.compute as pc

from breachbook.llm.ragged import Ragged, split_texts

# Each byte class produces one feature: the fraction of the text's bytes in that class.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n\r",
    "points": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "brackets": b"()[]{}\"'",
    "operators": b"+-=/\\^_`~@",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20


def text_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    """Return per-text statistics keyed by name. Ratios with a zero denominator are 0."""
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in texts]
    ).reshape(-1, 256)
    ratios = {
        name: _safe_ratio(byte_counts[:, list(byte_values)].sum(axis=1), texts.lengths)
        for name, byte_values in _BYTE_KINDS.items()
    }
    return (
        {"bytes": texts.lengths}
        | ratios
        | _word_statistics(texts)
        | _line_statistics(texts)
    )


def statistics_matrix(texts: Ragged) -> np.ndarray:
    """Return the statistics as a feature matrix with one row per text."""
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


def _word_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    words, vocabulary = split_texts(texts)
    row_ids = words.row_numbers()
    sizes = pc.binary_length(vocabulary).to_numpy()[words.values]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(row_ids, values, len(texts)), words.lengths)

    distinct_counts, mode_counts = _distinct_and_mode_counts(words)
    return {
        "words": words.lengths,
        "mean_word_bytes": mean_per_text(sizes),
        "word_bytes_variance": mean_per_text(sizes**2) - mean_per_text(sizes) ** 2,
        "short_words": mean_per_text(sizes <= _SHORT_WORD_BYTES),
        "long_words": mean_per_text(sizes >= _LONG_WORD_BYTES),
        "distinct_words": _safe_ratio(distinct_counts, words.lengths),
        "commonest_word": _safe_ratio(mode_counts, words.lengths),
        "distinct_word_pairs": _safe_ratio(
            _distinct_and_mode_counts(_bigrams(words))[0], words.lengths - 1
        ),
    }


def _line_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    lines, _ = split_texts(texts, b"\n")
    distinct_counts, mode_counts = _distinct_and_mode_counts(lines)
    return {
        "lines": lines.lengths,
        "mean_line_bytes": _safe_ratio(texts.lengths, lines.lengths),
        "distinct_lines": _safe_ratio(distinct_counts, lines.lengths),
        "commonest_line_count": mode_counts,
    }


def _bigrams(words: Ragged) -> Ragged:
    return Ragged.from_rows(
        [row[:-1].astype(np.int64) << 32 | row[1:] for row in words], np.int64
    )


def _distinct_and_mode_counts(rows: Ragged) -> np.ndarray:
    """Return each row's distinct count and the frequency of its most common value."""
    value_counts = (np.unique(row, return_counts=True)[1] for row in rows)
    return (
        np.array([(len(freqs), freqs.max(initial=0)) for freqs in value_counts])
        .reshape(-1, 2)
        .T
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
