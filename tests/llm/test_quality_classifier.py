"""Test tree inference against naive traversal, and the classifier on held-out and edge-case data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from breachbook.llm.boosting import fit_boosted_trees
from breachbook.llm.quality_classifier import (
    fit_classifier,
    filter_by_quality_score,
    score_documents,
)
from breachbook.llm.queries import quality_scores
from breachbook.llm.ragged import Ragged
from breachbook.llm.tables import is_held_out, read_corpus_table
from breachbook.llm.text_statistics import statistics_matrix, text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_null_safe, generate_text
from tests.samples import make_df

# Synthetic training examples. Every fourth one is all uppercase.
EXAMPLES = [
    (n, generate_text(80, n) if n % 4 else generate_text(80, n).upper())
    for n in range(1000, 1120)
]


def to_ragged(texts):
    return Ragged.from_binary(pa.array(texts))


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def known(spark):
    edge_case_labels = [(None, 1), (1001, None), (1002, 7), (1003, 1), (5, 0)]
    return labels(
        spark, [*((n, int(n % 4 > 0)) for n, _ in EXAMPLES), *edge_case_labels]
    )


@pytest.fixture(scope="module")
def forest(spark, known):
    return fit_classifier(documents(spark, EXAMPLES), known)


def test_boosted_trees_learn_feature_interaction_and_match_naive_traversal():
    rows = np.random.default_rng(6).random((4000, 5), np.float32)
    targets = (rows[:, 0] > 0.3) ^ (rows[:, 3] > 0.6)
    model = fit_boosted_trees(rows[:3000], targets[:3000])
    scores = model.probabilities(rows[3000:])
    assert ((scores > 0.5) == targets[3000:]).mean() > 0.98

    for row, score in zip(rows[3000:3020], scores):
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_are_independent_of_batching():
    texts = ["ab AB ab\nab AB ab", *EDGE_CASE_TEXTS[1:]]
    unbatched_stats = np.vstack(
        [statistics_matrix(to_ragged([text])) for text in texts]
    )
    assert (
        np.isfinite(unbatched_stats).all()
        and (statistics_matrix(to_ragged(texts)) == unbatched_stats).all()
    )
    first_text_stats = {
        name: values[0] for name, values in text_statistics(to_ragged(texts)).items()
    }
    expected = {
        "words": 6,
        "upper_case": 4 / 17,
        "commonest_word": 4 / 6,
        "distinct_lines": 0.5,
    }
    assert expected.items() <= first_text_stats.items()


def test_scores_and_filters_edge_case_rows_preserving_columns(spark, odd_rows, forest):
    docs_df = documents(
        spark,
        [
            *odd_rows,
            (101, generate_text(80, 101)),
            (102, generate_text(80, 102).upper()),
        ],
    )
    scores = score_documents(docs_df, forest).collect()
    assert len(scores) == len(odd_rows) + 2 and all(
        0 <= row.score <= 1 for row in scores
    )
    by_id = {row.doc_id: row for row in scores}
    assert by_id[0].score == by_id[1].score and (by_id[101][2], by_id[102][2]) == (1, 0)
    filtered_df = filter_by_quality_score(docs_df, forest)
    assert filtered_df.columns == docs_df.columns
    assert sort_null_safe(filtered_df.select("doc_id").collect()) == sort_null_safe(
        r[:1] for r in scores if r[2]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_training_ignores_held_out_labels_row_order_and_duplicates(
    spark, known, forest
):
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    docs_df = documents(spark, [*EXAMPLES[::-1], *EXAMPLES[:9]])
    retrained = fit_classifier(
        docs_df, known.withColumn("quality", flipped_label).repartition(2)
    )
    assert (retrained.leaves == forest.leaves).all() and (
        retrained.thresholds == forest.thresholds
    ).all()


def test_max_rows_limits_training_sample(spark):
    positive_labels_df = labels(spark, [(n, 1) for n, _ in EXAMPLES])
    model = fit_classifier(documents(spark, EXAMPLES), positive_labels_df, max_rows=9)
    assert model.prior == pytest.approx(np.log(10))


def test_score_is_one_half_without_training_data(spark):
    model = fit_classifier(documents(spark, []), labels(spark, []))
    assert score_documents(documents(spark, [(1, "text")]), model).collect() == [
        (1, 0.5, 1)
    ]
    assert score_documents(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    scored_df = quality_scores(spark, corpus_dir).join(labels_df, "doc_id")
    positive_rates = dict(
        scored_df.filter("held_out")
        .groupBy("quality")
        .agg(F.avg("predicted"))
        .collect()
    )
    assert positive_rates[1] >= 0.99 and positive_rates[0] <= 0.05
