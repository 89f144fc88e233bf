"""Log-linear models of resolution time and financial loss.

Both targets are heavy-tailed, so the models fit ln(1 + value). Back-transformed predictions estimate
the typical value rather than the mean. The normal equations need one pass over the training data.
"""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.models.features import (
    LABEL_SUPPORT_DENOMINATOR,
    fit_label_encoder,
    with_label_tokens,
)
from breachbook.schema import LABEL_FIELDS

# A small ridge penalty stabilizes perfectly collinear features while adding negligible bias.
_REG_PARAM = 1e-3
# No stored measure reaches e^40, and clipping there keeps predictions finite for extreme inputs.
_MAX_LOG_PREDICTION = 40.0
_SIZE_FEATURES = [
    "log_users",
    "log_users_squared",
    "users_unknown",
    "log_hours",
    "hours_unknown",
]


def fit_hours_model(
    incidents: DataFrame, support_denominator: int = LABEL_SUPPORT_DENOMINATOR
) -> PipelineModel:
    """Fit a resolution time model on the six labels of incidents with non-negative hours."""
    train_df = _prepare_training_data(incidents, "resolution_hours")
    encoders = [fit_label_encoder(train_df, LABEL_FIELDS, support_denominator)]
    return _fit_regression(
        with_label_tokens(train_df, LABEL_FIELDS), encoders, "resolution_hours"
    )


def predict_hours(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """Return `incident_id` and `predicted_hours` for each incident."""
    scored = model.transform(with_label_tokens(incidents, LABEL_FIELDS))
    return scored.select(
        "incident_id", _inverse_log_prediction().alias("predicted_hours")
    )


def fit_loss_model(
    incidents: DataFrame, support_denominator: int = LABEL_SUPPORT_DENOMINATOR
) -> PipelineModel:
    """Fit a loss model on the labels, users and hours of incidents with a non-negative loss."""
    train_df = _prepare_training_data(incidents, "financial_loss")
    encoders = [
        fit_label_encoder(train_df, LABEL_FIELDS, support_denominator, "labels"),
        VectorAssembler(inputCols=["labels", *_SIZE_FEATURES], outputCol="features"),
    ]
    return _fit_regression(_with_loss_features(train_df), encoders, "financial_loss")


def estimate_losses(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """Return `incident_id` and `estimated_loss` (in millions) for each incident."""
    scored = model.transform(_with_loss_features(incidents))
    return scored.select(
        "incident_id", _inverse_log_prediction().alias("estimated_loss")
    )


def _prepare_training_data(incidents: DataFrame, target: str) -> DataFrame:
    """Filter to non-negative targets, falling back to a placeholder row so the model predicts 0."""
    valid_df = incidents.filter(F.col(target) >= 0)
    if not valid_df.isEmpty():
        return valid_df
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in incidents.schema
    ]
    return (
        incidents.sparkSession.range(1).select(null_cols).withColumn(target, F.lit(0))
    )


def _with_loss_features(incidents: DataFrame) -> DataFrame:
    log_users = F.log1p(F.greatest("affected_users", F.lit(0)))
    log_hours = F.log1p(F.greatest("resolution_hours", F.lit(0)))
    features = [
        log_users,
        log_users * log_users,
        log_users == 0,
        log_hours,
        log_hours == 0,
    ]
    return with_label_tokens(incidents, LABEL_FIELDS).withColumns(
        dict(zip(_SIZE_FEATURES, features))
    )


def _fit_regression(
    train_df: DataFrame, encoders: list[Transformer], target: str
) -> PipelineModel:
    encoded = PipelineModel(encoders).transform(train_df)
    regression = GeneralizedLinearRegression(family="gaussian", regParam=_REG_PARAM)
    model = regression.fit(encoded.select("features", F.log1p(target).alias("label")))
    return PipelineModel([*encoders, model])


def _inverse_log_prediction() -> Column:
    return F.expm1(
        F.greatest(F.least("prediction", F.lit(_MAX_LOG_PREDICTION)), F.lit(0.0))
    )
