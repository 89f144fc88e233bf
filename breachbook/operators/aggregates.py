"""Grouped aggregations. All use map-side partial aggregation, so hot keys add no extra cost."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ratio


def group_summary(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute several named aggregates per key in one pass."""
    return df.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def group_count(
    df: DataFrame, keys: Sequence[str], name: str = "incident_count"
) -> DataFrame:
    """Count the rows per key."""
    return group_summary(df, keys, {name: F.count("*")})


def group_sum(
    df: DataFrame, keys: Sequence[str], column: str, name: str = "total"
) -> DataFrame:
    """Sum a column per key."""
    return group_summary(df, keys, {name: F.sum(column)})


def group_mean(
    df: DataFrame, keys: Sequence[str], column: str, name: str = "mean"
) -> DataFrame:
    """Compute the mean of a column's non-null values per key, using their exact sum."""
    return group_summary(df, keys, {name: ratio(F.sum(column), F.count(column))})


def group_max(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    floor: int | None = 0,
    name: str = "maximum",
) -> DataFrame:
    """Compute the maximum of a column per key, with `floor` as an optional lower bound."""
    return group_summary(df, keys, {name: F.greatest(F.max(column), F.lit(floor))})


def reaggregate(
    summary: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Roll a summary up to fewer keys by adding up its sums and counts."""
    return group_summary(summary, keys, {name: F.sum(name) for name in columns})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def merge_summaries(summaries: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge per-batch summaries. All non-key columns must be sums or counts."""
    unioned = union_all(summaries)
    return reaggregate(
        unioned, keys, [name for name in unioned.columns if name not in keys]
    )


def grand_total(summary: DataFrame, column: str) -> Column:
    """Return a column's overall sum as a scalar subquery, for share-of-total calculations."""
    return summary.agg(F.sum(column)).scalar()


def endpoint_measures(period: str, value: str) -> dict[str, Column]:
    """Return endpoint, total and length aggregates for a series with one row per period."""
    return {
        f"first_{period}": F.min(period),
        f"last_{period}": F.max(period),
        f"first_{value}": F.min_by(value, period),
        f"last_{value}": F.max_by(value, period),
        f"total_{value}": F.sum(value),
        "periods": F.count("*"),
    }


def series_endpoints(
    df: DataFrame, keys: Sequence[str], period: str, value: str
) -> DataFrame:
    """Return the first and last periods, their values, the total and the length of each series."""
    return group_summary(df, keys, endpoint_measures(period, value))


def ordered_points(period: str, value: str) -> Column:
    """Return an aggregate that collects (period, value) pairs in ascending period order."""
    return F.sort_array(F.collect_list(F.struct(period, value)))


def collect_series(
    df: DataFrame, keys: Sequence[str], period: str, value: str
) -> DataFrame:
    """Collect each series into a `series` array. `df` must have one row per key and period."""
    measures = {"series": ordered_points(period, value), f"total_{value}": F.sum(value)}
    return group_summary(df, keys, measures)
