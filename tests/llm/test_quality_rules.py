"""Test quality rules against plain Python, and the likelihood ratio on junk and held-out data."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from breachbook.llm.quality_rules import (
    fit_log_ratios,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from breachbook.llm.queries import quality_verdicts
from breachbook.llm.tables import is_held_out, read_corpus_table
from tests.comparison import physical_plan
from tests.llm.corpus import documents, sort_null_safe, generate_text
from tests.samples import make_df


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_trusted_ids_df(spark, ids):
    return make_df(spark, [(doc_id,) for doc_id in ids], "doc_id long")


def generate_sentences(seed):
    return ". ".join(generate_text(12, (seed, n)) for n in range(20))


def apply_random_edits(text, num_edits, seed):
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = generate_text(1, (seed, index))
    return " ".join(words)


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark, odd_rows):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab# \n\r", k=10 * n)) for n in range(40)]
    boundary_texts = [
        f"{'x ' * 30} {' '.join(map(str, range(num_unique)))}"
        for num_unique in (29, 30)
    ]
    rows = [
        *odd_rows,
        *enumerate(
            [*texts, *boundary_texts, "a a a", "a a a a", "a b c " * 20_000], 100
        ),
    ]
    metrics_df = evaluate_quality_rules(documents(spark, rows), [0.0]).drop(
        "log_ratio", "kept"
    )
    assert sort_null_safe(metrics_df.collect()) == sort_null_safe(
        (n, *counts(text or "")) for n, text in rows
    )


def test_log_ratio_is_smoothed_mean_over_unigrams_and_bigrams(spark):
    docs_df = documents(spark, [(1, "good good"), (2, "bad!"), (3, None)])
    log_ratios = fit_log_ratios(docs_df, make_trusted_ids_df(spark, [1, 1, None, 99]))
    actual = dict(
        evaluate_quality_rules(docs_df, log_ratios)
        .select("doc_id", "log_ratio")
        .collect()
    )
    trusted_log_ratio = (2 * math.log(3 / 2) + math.log(2 / 1.5)) / 3
    assert actual == pytest.approx(
        {1: trusted_log_ratio, 2: math.log(1 / 1.5), 3: 0}, abs=1e-4
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_filter_removes_low_quality_rows_and_preserves_columns(spark):
    # Synthetic low-quality documents: words separated by pipes.
    low_quality_rows = [
        (n, generate_text(200, n).replace(" ", " | ")) for n in range(100, 105)
    ]
    docs_df = documents(
        spark,
        [
            *((n, generate_text(300, n)) for n in range(60)),
            *low_quality_rows,
            (200, None),
        ],
    )
    filtered_df = filter_by_quality_rules(
        docs_df, fit_log_ratios(docs_df, make_trusted_ids_df(spark, range(30)))
    )
    assert sort_null_safe(filtered_df.collect()) == sort_null_safe(
        docs_df.where("doc_id < 60").collect()
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("edits", [0, 4])
@pytest.mark.parametrize("trusted_copies", [0, 150])
def test_filter_is_unaffected_by_heavy_duplication(spark, edits, trusted_copies):
    clean_rows = [(n, generate_sentences(n)) for n in range(280)]
    # Synthetic low-quality documents: words separated by pipes.
    low_quality_rows = [
        (n, generate_sentences(n).replace(" ", " | ")) for n in range(280, 300)
    ]
    duplicates = [
        (n, apply_random_edits(generate_sentences("copied"), edits, n))
        for n in range(300, 450)
    ]
    docs_df = documents(spark, [*clean_rows, *low_quality_rows, *duplicates])
    log_ratios = fit_log_ratios(
        docs_df,
        make_trusted_ids_df(spark, [*range(100), *range(300, 300 + trusted_copies)]),
    )
    filtered_rows = (
        filter_by_quality_rules(docs_df, log_ratios).select("doc_id").collect()
    )
    assert sorted(row.doc_id for row in filtered_rows) == [
        n for n, _ in [*clean_rows, *duplicates]
    ]


def test_duplicates_do_not_change_log_ratios(spark):
    rows = [(n, generate_sentences(n)) for n in range(3)]
    duplicates = [rows[2], (3, generate_sentences(2)), (4, generate_sentences(2))]
    unique_df, duplicated_df = (
        documents(spark, input_rows) for input_rows in (rows, [*rows, *duplicates])
    )
    trusted_ids_df = make_trusted_ids_df(spark, [0])
    assert fit_log_ratios(duplicated_df, trusted_ids_df) == fit_log_ratios(
        unique_df, trusted_ids_df
    )


def test_low_quality_docs_with_shared_heading_are_not_treated_as_duplicates(
    spark, odd_rows
):
    # Synthetic low-quality documents: words separated by pipes, under a shared heading.
    heading = generate_text(12, "heading")
    low_quality_rows = [
        (n, f"{heading}\n{generate_sentences(n).replace(' ', ' | ')}")
        for n in range(2000, 2100)
    ]
    docs_df = documents(
        spark,
        [
            *((n, generate_sentences(n)) for n in range(1000, 2000)),
            *low_quality_rows,
            *odd_rows,
        ],
    )
    filtered_df = filter_by_quality_rules(
        docs_df, fit_log_ratios(docs_df, make_trusted_ids_df(spark, range(1000, 1400)))
    )
    ids = filtered_df.where("doc_id >= 1000").select("doc_id").collect()
    assert sorted(row.doc_id for row in ids) == [*range(1000, 2000)]


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_log_ratios_are_zero_without_trusted_documents(spark, rows):
    docs_df = documents(spark, rows)
    log_ratios = fit_log_ratios(docs_df, make_trusted_ids_df(spark, []))
    assert set(log_ratios) == {0.0} and evaluate_quality_rules(
        docs_df, log_ratios
    ).count() == len(rows)


def test_meets_held_out_accuracy_without_python_udfs_or_shuffle(spark, data_dir):
    verdicts_df = quality_verdicts(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(verdicts_df))
    labels_df = read_corpus_table(spark, data_dir, "labels").where(is_held_out())
    evaluated_df = verdicts_df.join(labels_df, "doc_id").where("NOT base_failed")
    pass_rates = dict(
        evaluated_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
