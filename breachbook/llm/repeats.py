"""Exact substring deduplication across a corpus, using phrase-based suffix sorting.

Identical substrings start in phrases that end in the same trigger, so the corpus suffix array
partitions into independent buckets, one per trigger. It only needs sorting to the match length.

1. Sort the suffixes of the parse by fingerprint, without their text. A phrase with a unique
   trigger contains no duplicates, and one whose whole context recurs is entirely duplicated.
2. This leaves one dictionary entry per distinct context, for triggers with multiple contexts.
   Only these entries are shuffled as text and sorted bytewise.

As a result, the more often text is duplicated, the cheaper each occurrence is to process.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachbook.llm.phrases import PhraseParser, fingerprints, has_equal_neighbor
from breachbook.llm.ragged import Ragged, run_starts
from breachbook.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    text_bytes,
    text_slices,
    rebatch_by_key,
)
from breachbook.operators.joins import null_safe_join
from breachbook.session import shuffle_partitions, stage

MATCH_BYTES = 200
MAX_BUCKET_CONTEXTS = 50_000

# The checksum distinguishes texts with duplicate or null ids.
_TEXT_KEY = ["doc_id", "checksum"]
_SPAN = [*_TEXT_KEY, "start", "end"]
_SPAN_SCHEMA = "doc_id long, checksum long, start int, end int"
_UNDECIDED, _REPEATED, _TO_COMPARE = range(3)
_CONTEXT_BATCH_SIZE = 4096
_SMALL_BUCKET = 256


def find_duplicate_spans(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    max_bucket_size: int = MAX_BUCKET_CONTEXTS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, duplicate `spans` and remaining bytes (`kept`).

    A byte is removed if it is in a substring of length `match_bytes` that also occurs at another
    position in any text. All occurrences are removed, including overlapping ones. Spans are
    maximal, with a `start` and an exclusive `end`. A skewed bucket, with more than
    `max_bucket_size` contexts or more than one task's share, is exploded into individual
    substrings, which gives the same result.

    Null text is treated as empty. Every row is a separate document, including duplicates and rows
    with a null id, so duplicate rows remove each other's text. Other columns are ignored.
    """
    with_spans = _with_spans(
        docs.select("doc_id", "text"), PhraseParser(match_bytes), max_bucket_size
    )
    n_bytes = F.length("text").cast("long").alias("n_bytes")
    stripped = with_spans.select(
        "doc_id", n_bytes, _strip_spans(whole_characters=False).alias("cut")
    )
    return stripped.select("doc_id", "n_bytes", "cut.*")


def remove_duplicate_spans(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    max_bucket_size: int = MAX_BUCKET_CONTEXTS,
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`, keeping all rows and columns.

    A character that a span only partly covers is removed entirely. Null text stays null.
    """
    row = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), ""))
    rows = docs.select("doc_id", "text", row.alias("row"))
    with_spans = _with_spans(rows, PhraseParser(match_bytes), max_bucket_size)
    stripped = with_spans.select(
        "row", _strip_spans(whole_characters=True)["kept"].cast("string").alias("kept")
    )
    cleaned_row = F.col("row").withField("text", F.concat("row.text", "kept"))
    return stripped.select(cleaned_row.alias("row")).select("row.*")


def _with_spans(
    docs: DataFrame, parser: PhraseParser, max_bucket_size: int
) -> DataFrame:
    """Add `spans` (possibly overlapping, null if there are none) and cast `text` to binary."""
    docs = docs.withColumn("text", text_bytes()).withColumn(
        "checksum", F.xxhash64("text")
    )
    # Match the column order of `docs` so that both joins below can reuse one shuffle of the texts.
    texts = docs.select("doc_id", "text", "checksum")
    phrases = stage(_classify_phrases(texts, parser))
    dictionary = phrases.filter("to_compare")
    contexts_per_task = dictionary.count() // shuffle_partitions(docs.sparkSession)
    skew_threshold = min(max(contexts_per_task, _SMALL_BUCKET), max_bucket_size)
    skewed_keys = stage(
        dictionary.groupBy("trigger").count().filter(F.col("count") > skew_threshold)
    )

    spans = phrases.filter("is_repeated").select(_SPAN)
    if not skewed_keys.isEmpty():
        spans = spans.union(
            _find_spans_by_substring_count(
                texts, dictionary.join(skewed_keys, "trigger"), parser
            )
        )
        dictionary = dictionary.join(skewed_keys, "trigger", "anti")
    spans = spans.union(_find_spans_by_suffix_sort(texts, dictionary, parser))
    return _join_collected_parts(docs, spans, "spans", ["start", "end"], "left")


def _join_collected_parts(
    docs: DataFrame, parts: DataFrame, output_col: str, fields: list[str], how: str
) -> DataFrame:
    """Join each text to an array of its distinct parts. The text length bounds the array size."""
    parts_by_text = parts.groupBy(_TEXT_KEY).agg(
        F.collect_set(F.struct(*fields)).alias(output_col)
    )
    return null_safe_join(docs, parts_by_text, _TEXT_KEY, how)


def _classify_phrases(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Return phrases flagged `is_repeated` (duplicate context) or `to_compare` (compare bytewise)."""
    schema = f"{_SPAN_SCHEMA}, lead int, trigger long, context long, state int"
    phrases = map_partitions(texts, partial(_parse_slices, parser), schema)

    state, context = F.col("state"), F.col("context")
    salt = F.when(state == _UNDECIDED, 0).otherwise(F.xxhash64(*_SPAN, "state"))
    window = Window.partitionBy("trigger", "spread").orderBy("context")
    prev_context = F.lag(context).over(window)
    next_context = F.lead(context).over(window)
    is_repeated = (
        (state == _REPEATED) | (context == prev_context) | (context == next_context)
    )
    # Flag both sides of each context boundary, so every context is represented at least once.
    to_compare = (
        (state == _TO_COMPARE) | (context != prev_context) | (context != next_context)
    )
    flagged = phrases.withColumn("spread", salt).select(
        *_SPAN,
        "lead",
        "trigger",
        is_repeated.alias("is_repeated"),
        to_compare.alias("to_compare"),
    )
    return flagged.filter(F.col("is_repeated") | F.col("to_compare"))


def _parse_slices(parser: PhraseParser, batches: Batches) -> Iterator[Columns]:
    """Parse texts into phrases and, where possible, classify them map-side within each slice.

    Each slice leaves at most two contexts per trigger undecided. Only those are shuffled to the
    trigger's bucket, regardless of how many documents in the slice share a passage.
    """
    for batch, texts in text_slices(batches):
        phrases = parser.parse(texts)
        trigger_hashes = fingerprints(
            texts.values, phrases.triggers, phrases.triggers + parser.trigger_bytes
        )
        context_hashes = fingerprints(
            texts.values, phrases.starts, phrases.context_ends
        )
        order = np.lexsort((context_hashes, trigger_hashes))
        distinct = order[run_starts(context_hashes[order])]
        context_ranks = np.arange(len(distinct)) - np.searchsorted(
            trigger_hashes[distinct], trigger_hashes[distinct]
        )
        states = np.full(len(order), _REPEATED)
        states[distinct] = np.where(context_ranks < 2, _UNDECIDED, _TO_COMPARE)

        duplicates = np.sort(order[has_equal_neighbor(context_hashes[order])])
        spans = (
            phrases.rows[duplicates],
            phrases.starts[duplicates],
            phrases.context_ends[duplicates],
        )
        first_indices, merged_ends = _merge(*spans)
        distinct.sort()
        for indices, ends, state in (
            (distinct, phrases.context_ends[distinct], states[distinct]),
            (
                duplicates[first_indices],
                merged_ends,
                np.full(len(merged_ends), _REPEATED),
            ),
        ):
            starts = phrases.starts[indices]
            text_starts = texts.offsets[phrases.rows[indices]]
            keys = batch.select(_TEXT_KEY).take(phrases.rows[indices]).columns
            offsets = (
                starts - text_starts,
                ends - text_starts,
                phrases.triggers[indices] - starts,
            )
            yield *keys, *offsets, trigger_hashes[indices], context_hashes[
                indices
            ], state


def _merge(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or touch in a row. Return each group's first index and end."""
    first_indices = np.flatnonzero(
        run_starts(rows) | (starts > np.roll(np.maximum.accumulate(ends), 1))
    )
    return first_indices, np.maximum.reduceat(ends, first_indices)


def _with_contexts(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add a `context` column containing each phrase's context bytes."""

    def extract_contexts(batches: Batches) -> Iterator[Columns]:
        for batch, content in text_slices(batches):
            parent_indices = pc.list_parent_indices(batch["phrases"])
            flat_phrases = batch["phrases"].flatten()
            for offset in range(0, len(parent_indices), _CONTEXT_BATCH_SIZE):
                row_indices = parent_indices[
                    offset : offset + _CONTEXT_BATCH_SIZE
                ].to_numpy()
                start, end, *rest = flat_phrases[
                    offset : offset + _CONTEXT_BATCH_SIZE
                ].flatten()
                byte_offsets = content.offsets[row_indices] + start
                lengths = pc.subtract(end, start).to_numpy()
                keys = batch.select(_TEXT_KEY).take(row_indices).columns
                yield *keys, start, end, *rest, content.excerpts(
                    byte_offsets, lengths
                ).to_binary()

    with_phrases = _join_collected_parts(
        texts, phrases, "phrases", ["start", "end", "lead", "trigger"], "inner"
    )
    return map_partitions(
        with_phrases,
        extract_contexts,
        f"{_SPAN_SCHEMA}, lead int, trigger long, context binary",
    )


def _find_spans_by_suffix_sort(
    texts: DataFrame, phrases: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Find duplicate spans in `phrases` by sorting the suffixes in each trigger bucket."""

    def compare_contexts(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "trigger"):
            contexts = Ragged.from_binary(batch["context"])
            context_starts = batch["start"].to_numpy()
            starts, ends = parser.repeated_parts(contexts, batch["lead"].to_numpy())
            matches = np.flatnonzero(ends)
            keys = batch.select(_TEXT_KEY).take(matches).columns
            yield *keys, (context_starts + starts)[matches], (context_starts + ends)[
                matches
            ]

    buckets = (
        _with_contexts(texts, phrases)
        .repartition("trigger")
        .sortWithinPartitions("trigger")
    )
    return map_partitions(buckets, compare_contexts, _SPAN_SCHEMA)


def _find_spans_by_substring_count(
    texts: DataFrame, phrases: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Find duplicate spans by counting substring hashes, which distributes work across all tasks."""
    shifts = F.explode(F.sequence(F.lit(0), F.length("context") - parser.match_bytes))
    start = F.col("start") + F.col("shift")
    substrings = (
        _with_contexts(texts, phrases)
        .withColumn("shift", shifts)
        .select(
            *_TEXT_KEY,
            start.alias("start"),
            (start + parser.match_bytes).alias("end"),
            "trigger",
            F.xxhash64(
                F.substring("context", F.col("shift") + 1, parser.match_bytes)
            ).alias("string"),
        )
    )
    substrings = stage(substrings)
    join_keys = ["trigger", "string"]
    duplicates = stage(substrings.groupBy(join_keys).count().filter(F.col("count") > 1))
    return substrings.join(duplicates, join_keys, "semi").select(_SPAN)


def _strip_spans(whole_characters: bool) -> Column:
    """Strip `spans` from `text`, returning a struct of the merged `spans` and the `kept` bytes."""

    @F.arrow_udf("spans array<struct<start int, end int>>, kept binary")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        merged_lists, stripped_texts = [], []
        for text, spans in zip(texts, span_lists):
            content = text.as_py()
            merged = (
                _merge_spans(content, spans.values, whole_characters)
                if spans.is_valid
                else []
            )
            bounds = [0, *(offset for span in merged for offset in span), len(content)]
            stripped_texts.append(
                b"".join(content[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
            merged_lists.append(merged)
        fields = [
            pa.array(merged_lists, span_lists.type),
            pa.array(stripped_texts, pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["spans", "kept"])

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    return strip_spans_udf.asNondeterministic()("text", "spans")


def _merge_spans(
    text: bytes, spans: pa.StructArray, whole_characters: bool
) -> list[tuple[int, int]]:
    starts, ends = (field.to_numpy() for field in spans.flatten())
    if whole_characters:
        is_char_start = np.frombuffer(text, np.uint8)[1:] & 0xC0 != 0x80
        char_bounds = np.flatnonzero(np.pad(is_char_start, 1, constant_values=True))
        starts = char_bounds[np.searchsorted(char_bounds, starts, side="right") - 1]
        ends = char_bounds[np.searchsorted(char_bounds, ends)]
    order = np.argsort(starts)
    first_indices, merged_ends = _merge(
        np.zeros(len(order)), starts[order], ends[order]
    )
    return list(zip(starts[order[first_indices]].tolist(), merged_ends.tolist()))
