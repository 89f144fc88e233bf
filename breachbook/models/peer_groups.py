"""Cluster countries by their attack type distribution using k-means."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.operators.aggregates import group_count
from breachbook.operators.filters import drop_nulls, filter_groups
from breachbook.quality.labels import find_frequent_labels
from breachbook.session import materialize

# Minimum support: an attack type must occur in at least 1/N of incidents to be in the profile.
_SUPPORT_DENOMINATOR = 100
# K-means can converge to a poor local optimum. Restart it while the within-cluster fraction of the
# variance exceeds this threshold, for at most `_MAX_ATTEMPTS` runs, and keep the lowest-cost model.
_EARLY_STOP_THRESHOLD = 0.4
_MAX_ATTEMPTS = 5
# Log a warning above this fraction of unexplained variance, as the clusters are uninformative.
_POOR_FIT_THRESHOLD = 0.6
# Seeded initialization samples rows by partition and position, so neither may vary by session.
_NUM_PARTITIONS = 8

_log = logging.getLogger(__name__)


def build_attack_profiles(incidents: DataFrame, min_incidents: int = 30) -> DataFrame:
    """Build a `profile` of frequent attack type shares per country with enough incidents."""
    labeled_df = drop_nulls(incidents, ["country", "attack_type"])
    frequent_types = find_frequent_labels(
        labeled_df, ["attack_type"], _SUPPORT_DENOMINATOR
    )["attack_type"]
    total = F.sum("rows")
    shares = [
        F.sum(F.when(F.col("attack_type") == name, F.col("rows")).otherwise(0)) / total
        for name in frequent_types
    ]
    profiles = (
        group_count(labeled_df, ["country", "attack_type"], "rows")
        .groupBy("country")
        .agg(
            total.alias("incident_count"),
            F.array(*shares or [F.lit(0.0)]).alias("profile"),
        )
    )
    return filter_groups(profiles, F.col("incident_count") >= min_incidents)


def cluster_countries(profiles: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Assign each profiled country a `cluster_id` below `k`, deterministically for a given seed."""
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    repartitioned = vectors.repartition(_NUM_PARTITIONS, "country")
    points = materialize(repartitioned.sortWithinPartitions("country"))
    if points.isEmpty():
        return profiles.select(
            "country", "incident_count", F.lit(0).alias("cluster_id")
        )

    stats = points.agg(
        Summarizer.metrics("count", "variance").summary(points.features)
    ).first()[0]
    total_cost = (stats["count"] - 1) * sum(stats["variance"])
    models: list[KMeansModel] = []
    for attempt in range(_MAX_ATTEMPTS):
        models.append(
            KMeans(k=k, seed=seed + attempt, predictionCol="cluster_id").fit(points)
        )
        if models[-1].summary.trainingCost <= _EARLY_STOP_THRESHOLD * total_cost:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if (cost := best_model.summary.trainingCost) > _POOR_FIT_THRESHOLD * total_cost > 0:
        _log.warning(
            "the groups leave %.0f%% of the variance unexplained",
            100 * cost / total_cost,
        )
    return best_model.transform(points).select(
        "country", "incident_count", "cluster_id"
    )
