"""Predict the attack source from the other five categorical fields with single-pass naive Bayes."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.errors import InvalidInputError
from breachbook.functions.vocabulary import encode_label
from breachbook.models.features import (
    LABEL_SUPPORT_DENOMINATOR,
    fit_label_encoder,
    with_label_tokens,
)
from breachbook.operators.aggregates import group_count
from breachbook.schema import LABEL_FIELDS

PREDICTION_SCHEMA = "incident_id bigint, predicted_source string, confidence double"
MAX_SOURCES = 16

_FEATURE_COLUMNS = [name for name in LABEL_FIELDS if name != "attack_source"]


def has_known_source() -> Column:
    """Return a predicate that is true when `attack_source` is neither null nor empty."""
    return F.col("attack_source").isNotNull() & (F.col("attack_source") != "")


def fit_source_model(
    incidents: DataFrame,
    max_sources: int = MAX_SOURCES,
    support_denominator: int = LABEL_SUPPORT_DENOMINATOR,
) -> PipelineModel:
    """Train a classifier for the `max_sources` most frequent known attack sources.

    The model stores a weight per source and feature, so the number of each is capped. Less frequent
    sources are never predicted, and their incidents are excluded when fitting the classifier.
    """
    labeled = incidents.filter(has_known_source())
    counts = group_count(labeled, ["attack_source"])
    ranked = counts.orderBy(F.desc("incident_count"), "attack_source")
    sources = [row.attack_source for row in ranked.take(max_sources)]
    if not sources:
        raise InvalidInputError("no training incident has a known source")

    encoder = fit_label_encoder(labeled, _FEATURE_COLUMNS, support_denominator)
    training = encoder.transform(with_label_tokens(labeled, _FEATURE_COLUMNS)).select(
        "features", (encode_label("attack_source", sources) - 1).alias("label")
    )
    classifier = NaiveBayes().fit(training.filter(F.col("label") >= 0))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_source", labels=sources
    )
    return PipelineModel([encoder, classifier, decoder])


def predict_sources(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """Return `incident_id`, `predicted_source` and its predicted probability, `confidence`."""
    scored = model.transform(with_label_tokens(incidents, _FEATURE_COLUMNS))
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return scored.select(
        "incident_id", "predicted_source", confidence.alias("confidence")
    )
