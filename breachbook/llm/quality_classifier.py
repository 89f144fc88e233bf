"""Score document quality with gradient-boosted trees trained on text statistics.

The model is fitted on a bounded sample of the labelled documents. Scoring is a single pass over
all documents with no shuffle, and a document's score depends only on its text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from breachbook.llm.ragged import Ragged
from breachbook.llm.tables import is_held_out
from breachbook.llm.tasks import (
    Columns,
    map_texts,
    ship_package,
    text_bytes,
    text_slices,
)
from breachbook.llm.text_statistics import statistics_matrix

MIN_SCORE = 0.3
MAX_TRAINING_ROWS = 100_000


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> GradientBoostedTrees:
    """Fit a binary `quality` classifier on up to `max_rows` labelled documents that aren't held out.

    Sampling takes the ids with the smallest hashes, so the model is independent of row order and
    partitioning. Only the sample's features are collected to the driver, not its text. Labels that
    are null, are not 0 or 1, or match no document are ignored; multiple labels for an id are
    averaged. With no labels, every score is 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1) & ~is_held_out())
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    train_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    train_labels = (
        train_labels.orderBy(sample_order).limit(max_rows).toArrow().sort_by("doc_id")
    )

    def extract_features(doc_ids: pa.Array, texts: Ragged) -> Columns:
        return doc_ids, [row.tobytes() for row in statistics_matrix(texts)]

    train_ids = F.broadcast(
        docs.sparkSession.createDataFrame(train_labels.select(["doc_id"]))
    )
    texts = docs.select("doc_id", "text").join(train_ids, "doc_id", "semi")
    features = map_texts(texts, extract_features, "doc_id long, statistics binary")
    sample = features.groupBy("doc_id").agg(F.min("statistics").alias("statistics"))
    sample = sample.toArrow().sort_by("doc_id")
    feature_rows = Ragged.from_binary(sample["statistics"].combine_chunks(), np.float32)
    label_indices = np.searchsorted(
        train_labels["doc_id"].to_numpy(), sample["doc_id"].to_numpy()
    )
    return fit_boosted_trees(
        np.array(list(feature_rows)), train_labels["label"].to_numpy()[label_indices]
    )


def score_documents(
    docs: DataFrame, model: GradientBoostedTrees, threshold: float = MIN_SCORE
) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `predicted` (1 if `score >= threshold`).

    Null text is scored as empty. Every row is scored, including duplicates and rows with a null
    id. Other columns are ignored.
    """
    scored = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: GradientBoostedTrees, threshold: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that `score_documents` classifies as high quality, with all columns."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: GradientBoostedTrees) -> Column:
    @F.arrow_udf("double")
    def predict_quality(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            slices = text_slices([pa.record_batch({"text": column})])
            scores = [
                model.probabilities(statistics_matrix(texts)) for _, texts in slices
            ]
            yield pa.array(np.concatenate([[], *scores]))

    ship_package(docs.sparkSession)
    return predict_quality(text_bytes())
