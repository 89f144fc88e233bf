"""Yearly trends in incident counts and losses. Each time series has one row per observed year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import growth_percent, trend_direction
from breachbook.operators.aggregates import (
    collect_series,
    group_count,
    group_sum,
    series_endpoints,
)
from breachbook.operators.filters import drop_nulls, filter_groups
from breachbook.operators.ranking import ascending, first_per_group
from breachbook.plans.analyses import attack_trends
from breachbook.schema import TOTAL_LOSS_TYPE

_SERIES_KEYS = ("country", "attack_type")


def yearly_counts(incidents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count incidents per key and year, excluding rows with a null year."""
    return group_count(drop_nulls(incidents, ["year"]), [*keys, "year"])


def chart_series(incidents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's observed `years` and `counts` as parallel arrays, sorted by year."""
    return collect_series(
        yearly_counts(incidents, keys), keys, "year", "incident_count"
    ).select(
        *keys,
        F.col("series.year").alias("years"),
        F.col("series.incident_count").alias("counts"),
        F.col("total_incident_count").alias("total_count"),
    )


def loss_trends(incidents: DataFrame) -> DataFrame:
    """Compare the first and last yearly loss per country and industry with two or more years."""
    keys = ["country", "target_industry"]
    valid = drop_nulls(incidents, ["year", "financial_loss"])
    yearly = group_sum(valid, [*keys, "year"], "financial_loss", "loss")
    series = filter_groups(
        series_endpoints(yearly, keys, "year", "loss"), F.col("periods") >= 2
    )
    return series.drop("periods").withColumns(
        {
            "total_loss": F.col("total_loss").cast(TOTAL_LOSS_TYPE),
            "growth_pct": growth_percent("first_loss", "last_loss"),
            "direction": trend_direction(F.col("last_loss") - F.col("first_loss")),
        }
    )


def year_over_year(incidents: DataFrame) -> DataFrame:
    """Compare yearly counts per country and attack type with the previous calendar year."""
    window = Window.partitionBy(*_SERIES_KEYS).orderBy("year")
    is_consecutive = F.lag("year").over(window) + 1 == F.col("year")
    previous_count = F.when(
        is_consecutive, F.lag("incident_count").over(window)
    ).otherwise(0)
    return yearly_counts(incidents, _SERIES_KEYS).withColumns(
        {
            "previous_count": previous_count,
            "growth_pct": growth_percent(previous_count, "incident_count"),
            "running_total": F.sum("incident_count").over(window),
        }
    )


def fastest_growing(incidents: DataFrame, k: int = 3) -> DataFrame:
    """Rank the `k` fastest-growing attack types per country; highest total count breaks ties."""
    growing = filter_groups(attack_trends(incidents), F.col("growth_pct") > 0)
    order = [F.desc("growth_pct"), F.desc("total_count"), *ascending(["attack_type"])]
    return first_per_group(growing, ["country"], order, k, "growth_rank").select(
        "country",
        "growth_rank",
        "attack_type",
        "first_count",
        "last_count",
        "total_count",
        "growth_pct",
    )


def forecast_counts(incidents: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Fit a least-squares line to each series' counts in a year range and forecast the next year.

    Years without incidents count as 0. With years centered on the midpoint of the range, the slope
    is the sum of the incidents' years divided by a constant, so no gap filling is needed.
    """
    num_years = last_year - first_year + 1
    if num_years < 2:
        raise ValueError("a trend line needs a span of two or more years")
    midpoint = (first_year + last_year) / 2
    sum_of_squares = num_years * (num_years**2 - 1) / 12

    series_stats = (
        incidents.filter(F.col("year").between(first_year, last_year))
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.count("*").alias("total_count"),
            (F.sum(F.col("year") - midpoint) / sum_of_squares).alias("slope"),
            (F.min("year") < F.max("year")).alias("several_years"),
        )
    )
    forecast = F.col("total_count") / num_years + F.col("slope") * (
        last_year + 1 - midpoint
    )
    return filter_groups(series_stats, F.col("several_years")).select(
        *_SERIES_KEYS,
        "total_count",
        F.round("slope", 6).alias("slope"),
        F.round(F.greatest(forecast, F.lit(0.0)), 6).alias("forecast_count"),
    )
