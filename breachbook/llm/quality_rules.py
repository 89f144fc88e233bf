"""Filter documents by heuristic rules and by similarity to trusted documents.

Similarity is the log-likelihood ratio between two multinomials over hashed unigrams and bigrams,
one fitted on the trusted documents and one on the whole corpus (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). It is normalized by the n-gram count, so one
threshold works for all document lengths.

Only built-in Spark expressions are used. Fitting shuffles a few hashes per document and one count
per bucket and task. Rules are evaluated row by row, with no shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.vocabulary import constant_array
from breachbook.operators.joins import broadcast_if_small, lookup_join
from breachbook.session import temporary_stages

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Text similar to the trusted documents has a log ratio near 0. At this threshold, a text's typical
# n-gram is a third less likely in trusted documents than in the corpus.
MIN_LOG_RATIO = -0.4

# Java regexes define whitespace as U+0009 to U+000D and U+0020.
_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
# An n-gram token is a run of ASCII punctuation or a run of other non-whitespace characters.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"
# A passage is 40 characters, extended to the end of its sentence or line.
_PASSAGE = r"(?s).{1,40}[^.\n]*"
_SKETCH_PASSAGES = 15
_WINDOW_WORDS = 3
# Log ratios and document weights use fixed-point integers so that sums are order-independent.
_WEIGHT_SCALE = 10_000
_SHARE_SCALE = 2**20


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = 2**14,
    smoothing: float = 1.0,
) -> list[float]:
    """Return log(trusted frequency / corpus frequency) per hash bucket, over all n-grams in `docs`.

    Corpus counts are scaled to the trusted total before `smoothing` is added to both, so a bucket
    with few observations has a log ratio near 0. With no trusted text, all log ratios are 0.

    Exact duplicates, near-duplicates and duplicate rows share the weight of one document. At full
    weight, a large cluster would make its own text score as low quality or, if it is trusted, all
    other text. Rows with a null id get full weight. Duplicate, null and unmatched trusted ids have
    no effect.
    """
    docs = docs.select("doc_id", "text")
    trusted = (
        trusted_ids.select("doc_id").distinct().withColumn("is_trusted", F.lit(True))
    )
    with temporary_stages(docs.sparkSession) as materialize:
        annotations = materialize(
            trusted.join(_near_duplicate_counts(docs, materialize), "doc_id", "full")
        )
        annotated_docs = docs.join(broadcast_if_small(annotations), "doc_id", "left")
        rows = _bucket_counts(annotated_docs, num_buckets).collect()

    scale = sum(row[1] for row in rows) / max(sum(row[2] for row in rows), 1)
    log_ratios = [0.0] * num_buckets
    for bucket, trusted_count, corpus_count in rows:
        log_ratios[bucket] = math.log(
            (trusted_count + smoothing) / (corpus_count * scale + smoothing)
        )
    return log_ratios


def evaluate_quality_rules(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, `kept` flag and mean `log_ratio`.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in three-word windows that occur more
    than once). `base_failed` flags documents with under 50 words or over 50% repeated words. Any
    other document is kept if its log ratio is at least `threshold`.

    Null text is treated as empty: its metrics and log ratio are 0, and it fails. Every row is
    evaluated, including duplicates and rows with a null id. Other columns are ignored.
    """
    results = docs.select(
        "doc_id", F.inline(F.array(_quality_result(log_ratios, threshold)))
    )
    return results.select(*results.drop("log_ratio").columns, "log_ratio")


def filter_by_quality_rules(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that `evaluate_quality_rules` flags as `kept`, with all columns."""
    return docs.filter(_quality_result(log_ratios, threshold)["kept"])


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _near_duplicate_counts(
    docs: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `doc_id` and the estimated number of `copies` for exact and near-duplicate texts.

    Each text gets a bottom-k sketch of its passage hashes, and `copies` is the median document
    frequency of those passages. The median is robust to small edits and to widely quoted lines.
    """
    passages = F.regexp_extract_all(_text_or_empty(), F.lit(_PASSAGE), 0)
    hashes = F.array_distinct(
        F.transform(passages, lambda passage: F.xxhash64(passage))
    )
    sketch = F.slice(F.sort_array(hashes), 1, _SKETCH_PASSAGES)
    sketches = materialize(
        docs.select("doc_id", F.explode(sketch).alias("passage")).dropna()
    )
    shared_passages = materialize(
        sketches.groupBy("passage").count().filter(F.col("count") > 1)
    )
    with_counts = lookup_join(sketches, shared_passages, ["passage"], "doc_id", "left")
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY coalesce(count, 1))")
    return (
        with_counts.groupBy("doc_id")
        .agg(median.alias("copies"))
        .filter(F.col("copies") > 1)
    )


def _bucket_counts(annotated_docs: DataFrame, num_buckets: int) -> DataFrame:
    """Return trusted and total n-gram counts per non-empty bucket, weighted by 1 / `copies`."""
    weight = F.ceil(_SHARE_SCALE / F.coalesce("copies", F.lit(1))).alias("share")
    # Lambdas don't support codegen. A separate projection lets explode and aggregate compile together.
    hashed = annotated_docs.select(
        "is_trusted",
        weight,
        _ngram_buckets(_text_or_empty(), num_buckets).alias("ngrams"),
    )
    by_bucket = hashed.withColumn("bucket", F.explode_outer("ngrams")).groupBy("bucket")
    trusted_weight = F.sum(F.when(F.col("is_trusted"), F.col("share")).otherwise(0))
    totals = by_bucket.agg(trusted_weight / _SHARE_SCALE, F.sum("share") / _SHARE_SCALE)
    return totals.dropna(subset="bucket")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`, so Spark can't inline it into a loop over its elements."""
    return F.transform(F.array(value), func)[0]


def _quality_result(log_ratios: Sequence[float], threshold: float) -> Column:
    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        passed = ~base_failed & (metrics["log_ratio"] >= threshold)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(_text_or_empty(), F.lit(_SYMBOL)),
            "n_dup_lines": _count_duplicate_lines(_text_or_empty()),
            "n_repeat_words": _count_repeated_words(words),
        }
        count_cols = (count.cast("long").alias(name) for name, count in counts.items())
        return F.struct(
            *count_cols,
            _mean_log_ratio(_text_or_empty(), log_ratios).alias("log_ratio"),
        )

    return _let(
        _let(F.regexp_extract_all(_text_or_empty(), F.lit(_WORD), 0), compute_metrics),
        apply_rules,
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate windows. Only windows that share a hash are compared as text."""

    def get_window(start: Column) -> list[Column]:
        # The last two windows are shorter than all others, so they can't be duplicates.
        return [
            F.get(words, start + step if step else start)
            for step in range(_WINDOW_WORDS)
        ]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*get_window(start)).cast("long"), 32) + start

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    candidates = _elements_with_duplicate_keys(
        F.transform(words, pack_hash_and_start), lambda x: F.shiftright(x, 32)
    )
    duplicates = _elements_with_duplicate_keys(
        F.transform(candidates, unpack_window), lambda x: x["text"]
    )
    return _let(F.sort_array(duplicates["start"]), count_covered_words)


def _elements_with_duplicate_keys(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose `key` is not unique. Their natural sort order must follow `key`."""

    def find_adjacent_duplicates(sorted_elements: Column) -> Column:
        def has_duplicate_key(element: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_elements, i + step)) for step in (-1, 1)
            )
            return (key(element) == prev_key) | (key(element) == next_key)

        return F.filter(sorted_elements, has_duplicate_key)

    return _let(F.sort_array(elements), find_adjacent_duplicates)


def _ngram_buckets(text: Column, num_buckets: int) -> Column:
    def assign_buckets(hashes: Column) -> Column:
        next_hashes = F.slice(hashes, 2, F.size(hashes))
        bigrams = F.transform(
            next_hashes, lambda h, i: F.pmod(F.hash(hashes[i], h), num_buckets)
        )
        return F.concat(F.transform(hashes, lambda h: F.pmod(h, num_buckets)), bigrams)

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return _let(F.transform(tokens, lambda token: F.hash(token)), assign_buckets)


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    weights = constant_array(
        [round(ratio * _WEIGHT_SCALE) for ratio in log_ratios], "long"
    )

    def mean(ngrams: Column) -> Column:
        total = F.aggregate(
            ngrams, F.lit(0).cast("long"), lambda acc, bucket: acc + weights[bucket]
        )
        return total / F.greatest(F.size(ngrams), F.lit(1)) / _WEIGHT_SCALE

    return _let(_ngram_buckets(text, len(log_ratios)), mean)
