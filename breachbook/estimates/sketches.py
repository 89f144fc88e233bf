"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.operators.filters import drop_nulls
from breachbook.operators.frequent import find_frequent_keys
from breachbook.schema import LOSS_TYPE, PATTERN_FIELDS

# Rank error is within 0.07% at 99% confidence; 0.2% corresponds to seven standard errors.
_KLL_SIZE = 4096
# 2^14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

_LOSS_QUANTILES = {"p50_loss": 0.5, "p90_loss": 0.9, "p99_loss": 0.99}


def loss_quantiles(incidents: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 loss per country and year with a KLL sketch.

    The sketch stores integer hundredths, so every estimate is exactly one of the group's losses.
    """
    hundredths = (F.col("financial_loss") * 100).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(hundredths, _KLL_SIZE)
    ranks = F.lit(list(_LOSS_QUANTILES.values()))
    stats = (
        drop_nulls(incidents, ["year", "financial_loss"])
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("incident_count"),
            F.kll_sketch_get_quantile_bigint(sketch, ranks).alias("quantiles"),
        )
    )
    quantile_columns = {
        name: (F.col("quantiles")[index] * F.lit(Decimal("0.01"))).cast(LOSS_TYPE)
        for index, name in enumerate(_LOSS_QUANTILES)
    }
    return stats.withColumns(quantile_columns).drop("quantiles")


def sketch_patterns(incidents: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the attack patterns for each country and year."""
    return (
        drop_nulls(incidents, PATTERN_FIELDS)
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("incident_count"),
            F.hll_sketch_agg(F.xxhash64(*PATTERN_FIELDS), _HLL_BITS).alias("patterns"),
        )
    )


def distinct_patterns(sketches: DataFrame) -> DataFrame:
    """Merge each country's yearly sketches to estimate its distinct pattern count across years."""
    return sketches.groupBy("country").agg(
        F.sum("incident_count").alias("incident_count"),
        F.hll_sketch_estimate(F.hll_union_agg("patterns")).alias("distinct_patterns"),
    )


def find_heavy_hitters(incidents: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find combinations of country and pattern that make up at least 1/`one_in` of incidents.

    A hash sketch prunes the long tail, and the remaining candidates are counted exactly.
    """
    keys = ["country", *PATTERN_FIELDS]
    return find_frequent_keys(
        drop_nulls(incidents, keys), keys, one_in, "estimated_count"
    )
