"""Sigma-clipped means: outliers are removed iteratively until none remain.

A group's retained values always form a contiguous range, so rows are pre-aggregated into counts
per distinct value. Each iteration narrows the bounds of every group that has not yet converged.
"""

import math
from collections.abc import Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ratio
from breachbook.operators.aggregates import group_count, union_all
from breachbook.operators.filters import drop_nulls
from breachbook.operators.joins import fits_broadcast, lookup_join
from breachbook.session import stage


def sigma_clipped_means(
    df: DataFrame, keys: Sequence[str], column: str, deviations: int = 3
) -> DataFrame:
    """Compute the sigma-clipped mean of a 32-bit integer column per group.

    Each iteration drops all values more than `deviations` sample standard deviations from the mean
    of the remaining values. The result has the keys, `incident_count`, `kept_count`, `mean` and
    `rounds`, the number of iterations that removed outliers from the group.
    """
    if deviations < 1:
        raise ValueError(f"deviations must be at least 1, not {deviations}")
    value_counts = group_count(drop_nulls(df, [column]), [*keys, column], "rows")
    counts = stage(value_counts.select(F.struct(*keys).alias("group"), column, "rows"))
    value, row_count = F.col(column), F.col("rows")
    remaining = counts.withColumn("kept", row_count)
    converged = []
    can_broadcast = False
    for iteration in count():
        stats = stage(compute_clipping_stats(remaining, value, deviations))
        converged.append(
            stats.filter(~F.col("has_outliers")).withColumn("rounds", F.lit(iteration))
        )
        bounds = stats.filter("has_outliers").select("group", "low", "high")
        if bounds.isEmpty():
            break
        can_broadcast = can_broadcast or fits_broadcast(bounds)
        with_bounds = lookup_join(
            counts, bounds, ["group"], column, is_small=can_broadcast
        )
        in_bounds = value.between(F.col("low"), F.col("high"))
        remaining = with_bounds.withColumn("kept", F.when(in_bounds, row_count))
    return union_all(converged).select(
        "group.*", "incident_count", "kept_count", "mean", "rounds"
    )


def compute_clipping_stats(
    counts: DataFrame, value: Column, deviations: int
) -> DataFrame:
    """Aggregate each group's `kept` rows and compute the bounds for the next iteration."""
    weight = F.col("kept").cast("decimal(38,0)")
    kept_value = F.when(F.col("kept") > 0, value)
    stats = counts.groupBy("group").agg(
        F.sum("rows").alias("incident_count"),
        F.sum("kept").alias("kept_count"),
        F.sum(weight * value).alias("total"),
        F.sum(weight * value * value).alias("squares"),
        F.min(kept_value).alias("least"),
        F.max(kept_value).alias("most"),
    )
    with_bounds = stats.withColumn("bounds", _exact_bounds(deviations))
    low = F.greatest("least", "bounds.low")
    high = F.least("most", "bounds.high")
    return with_bounds.select(
        "group",
        "incident_count",
        "kept_count",
        ratio("total", "kept_count").alias("mean"),
        low.alias("low"),
        high.alias("high"),
        ((low > F.col("least")) | (high < F.col("most"))).alias("has_outliers"),
    )


def _exact_bounds(deviations: int) -> Column:
    """Compute exact, inclusive integer clipping bounds from a group's moments.

    Products of the moments overflow Spark's 38-digit decimals, so this per-group step runs in a
    UDF with Python's arbitrary-precision integers.
    """

    @F.arrow_udf("low bigint, high bigint")
    def compute_bounds(
        sizes: pa.Array, totals: pa.Array, sums_of_squares: pa.Array
    ) -> pa.Array:
        lows, highs = [], []
        moments = (
            map(int, array.to_pylist()) for array in (sizes, totals, sums_of_squares)
        )
        for size, total, sum_of_squares in zip(*moments):
            scaled_variance = size * (size * sum_of_squares - total**2)
            scaled_margin = math.isqrt(
                deviations**2 * scaled_variance // max(size - 1, 1)
            )
            lows.append(-((scaled_margin - total) // size))
            highs.append((total + scaled_margin) // size)
        columns = [pa.array(values, pa.int64()) for values in (lows, highs)]
        return pa.StructArray.from_arrays(columns, ["low", "high"])

    return compute_bounds("kept_count", "total", "squares")
