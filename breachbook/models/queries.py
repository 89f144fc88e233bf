"""Entry points for model training and scoring.

Predictive models are trained on the years before `holdout_from`, so predictions for later years
can be evaluated against reported values. Models are saved to the output folder, falling back to the
shared work folder, and scoring uses the saved copy. A label becomes a feature only if it occurs in
at least 1/`label_one_in` of the training incidents, which bounds the model size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachbook.models import anomalies, attribution, peer_groups, regression
from breachbook.models.features import LABEL_SUPPORT_DENOMINATOR
from breachbook.models.persistence import load_model, save_model
from breachbook.sources.store import open_output
from breachbook.sources.tables import read_incidents

LOSS_ESTIMATES_TABLE = "loss_estimates"
HOLDOUT_START_YEAR = 2024


def predict_resolution_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_from: int = HOLDOUT_START_YEAR,
    label_one_in: int = LABEL_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Train a resolution time model and return its predictions for the holdout years."""
    store = open_output(spark, output)
    incidents = read_incidents(spark, data_dir)
    train_df = incidents.filter(F.col("year") < holdout_from)
    save_model(store, regression.fit_hours_model(train_df, label_one_in))
    holdout_df = incidents.filter(F.col("year") >= holdout_from)
    return regression.predict_hours(load_model(store), holdout_df)


def estimate_missing_loss(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_from: int = HOLDOUT_START_YEAR,
    label_one_in: int = LABEL_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Estimate missing and holdout-year losses, and write the estimates to a separate table."""
    incidents = read_incidents(spark, data_dir)
    model = regression.fit_loss_model(
        incidents.filter(F.col("year") < holdout_from), label_one_in
    )
    scoring_df = incidents.filter(
        F.col("financial_loss").isNull() | (F.col("year") >= holdout_from)
    )
    estimates = regression.estimate_losses(model, scoring_df)
    return open_output(spark, output).replace(LOSS_ESTIMATES_TABLE, estimates)


def attribute_attack_source(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_from: int = HOLDOUT_START_YEAR,
    label_one_in: int = LABEL_SUPPORT_DENOMINATOR,
    max_sources: int = attribution.MAX_SOURCES,
) -> DataFrame:
    """Predict the attack source for unattributed incidents and those in the holdout years.

    Training and prediction are limited to the `max_sources` most frequent sources.
    """
    store = open_output(spark, output)
    incidents = read_incidents(spark, data_dir)
    if incidents.isEmpty():
        return spark.createDataFrame([], attribution.PREDICTION_SCHEMA)
    train_df = incidents.filter(F.col("year") < holdout_from)
    save_model(store, attribution.fit_source_model(train_df, max_sources, label_one_in))
    scoring_df = incidents.filter(
        ~attribution.has_known_source() | (F.col("year") >= holdout_from)
    )
    return attribution.predict_sources(load_model(store), scoring_df)


def cluster_countries_by_attack_mix(
    spark: SparkSession,
    data_dir: str,
    k: int = 6,
    min_incidents: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Cluster countries into peer groups with similar attack type distributions."""
    profiles = peer_groups.build_attack_profiles(
        read_incidents(spark, data_dir), min_incidents
    )
    return peer_groups.cluster_countries(profiles, k, seed)


def unusual_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's anomaly score against its peers and the main reason, for analysts."""
    return anomalies.score_incidents(read_incidents(spark, data_dir))
