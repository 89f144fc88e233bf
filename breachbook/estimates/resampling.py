"""Poisson bootstrap of the best defense per country.

Each resample assigns every incident a Poisson(1) weight. The weights of `n` incidents with the
same resolution time sum to a single Poisson(`n`) weight, so resamples are drawn from the counts
per distinct value. Resampling cost therefore does not grow with the number of incidents.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ratio, integer_divide
from breachbook.operators.aggregates import group_count, ordered_points
from breachbook.operators.filters import drop_nulls
from breachbook.session import materialize, shuffle_partitions

_GROUP = ["country", "defense_mechanism"]
# Maximum number of a group's distinct values to resample in one chunk.
_VALUES_PER_CHUNK = 1024


def win_probabilities(
    incidents: DataFrame, resamples: int = 256, seed: int = 0
) -> DataFrame:
    """Estimate each defense's probability of having its country's lowest mean resolution time.

    The standard error is at most 0.5 / sqrt(`resamples`). Results are deterministic for a seed.
    """
    hours = F.col("resolution_hours")
    keys = [*_GROUP, "resolution_hours"]
    counts = group_count(drop_nulls(incidents, keys), keys, "rows")
    chunks = materialize(
        counts.groupBy(
            *_GROUP, integer_divide(hours, _VALUES_PER_CHUNK).alias("piece")
        ).agg(
            ordered_points("resolution_hours", "rows").alias("counts"),
            F.sum("rows").alias("incident_count"),
            F.sum(hours * F.col("rows")).alias("total_hours"),
        )
    )

    chunk_seed = F.xxhash64(F.lit(seed).cast("bigint"), *_GROUP, "piece")
    draws = (
        chunks.repartition(shuffle_partitions(incidents.sparkSession), *_GROUP, "piece")
        .withColumn("draws", _resample(chunk_seed, F.col("counts"), resamples))
        .select(
            *_GROUP,
            "draws.hours",
            F.posexplode("draws.weight").alias("resample", "weight")
        )
        .where(F.col("weight") > 0)
    )
    means = draws.groupBy(*_GROUP, "resample").agg(
        ratio(F.sum(F.get("hours", F.col("resample"))), F.sum("weight")).alias("mean")
    )
    winners = means.groupBy("resample", "country").agg(
        F.min(F.struct("mean", "defense_mechanism"))["defense_mechanism"].alias(
            "defense_mechanism"
        )
    )

    observed = chunks.groupBy(*_GROUP).agg(
        F.sum("incident_count").alias("incident_count"),
        ratio(F.sum("total_hours"), F.sum("incident_count")).alias("avg_hours"),
    )
    scored = observed.join(group_count(winners, _GROUP, "wins"), _GROUP, "left").fillna(
        0, ["wins"]
    )
    return scored.withColumn("win_probability", F.col("wins") / resamples).drop("wins")


def _resample(seed: Column, counts: Column, resamples: int) -> Column:
    """Draw a chunk's total weight and weighted hours, as two arrays with one value per resample."""

    @F.pandas_udf("weight array<bigint>, hours array<double>")
    def draw_resamples(
        seeds: pd.Series, hours: pd.Series, row_counts: pd.Series
    ) -> pd.DataFrame:
        totals = []
        for chunk_seed, values, frequencies in zip(seeds, hours, row_counts):
            rng = np.random.default_rng(chunk_seed % 2**64)
            weights = rng.poisson(frequencies, (resamples, len(frequencies)))
            totals.append((weights.sum(axis=1), weights @ values.astype(float)))
        return pd.DataFrame(totals, columns=["weight", "hours"])

    return draw_resamples(seed, counts["resolution_hours"], counts["rows"])
