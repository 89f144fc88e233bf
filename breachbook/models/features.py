"""Encode labels as sparse indicator vectors whose size doesn't grow with the dataset."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.quality.labels import find_frequent_labels

# Default minimum support: a label must occur in at least 1/N of training incidents to be a feature.
LABEL_SUPPORT_DENOMINATOR = 500


def with_label_tokens(incidents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `tokens` array with `<column>=<label>` per column, or `<column>` for a null label."""
    tokens = [F.concat_ws("=", F.lit(name), name) for name in columns]
    return incidents.withColumn("tokens", F.array(*tokens))


def fit_label_encoder(
    train_df: DataFrame,
    columns: Sequence[str],
    support_denominator: int,
    output_col: str = "features",
) -> CountVectorizerModel:
    """Fit a `tokens` encoder that ignores labels unseen or rarer than 1/`support_denominator`."""
    frequent_labels = find_frequent_labels(train_df, columns, support_denominator)
    vocabulary = [
        *columns,
        *(f"{name}={label}" for name in columns for label in frequent_labels[name]),
    ]
    return CountVectorizerModel.from_vocabulary(vocabulary, "tokens", output_col)
