"""Entry points for the archive analyses. Labels match exactly, and null is a distinct label."""

from pyspark.sql import DataFrame, SparkSession

from breachbook.insights import (
    distributions,
    extremes,
    patterns,
    rules,
    scorecard,
    trends,
    variance,
    watchlists,
)
from breachbook.operators.ordering import number_rows
from breachbook.sources.store import open_output
from breachbook.sources.tables import read_incidents, read_table

LISTING = "listing"


def match_any_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watchlist token matches in every label column."""
    tokens = read_table(spark, data_dir, "watch_tokens")
    return watchlists.count_matches(read_incidents(spark, data_dir), tokens)


def largest_incident_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident affecting the most users in each country and year."""
    return extremes.largest_incidents(read_incidents(spark, data_dir))


def costliest_incidents_by_industry(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` incidents by financial loss per industry and year."""
    return extremes.costliest_incidents(read_incidents(spark, data_dir), k)


def sort_by_composite_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a row-numbered incident listing, globally sorted by country and attack type."""
    incidents = read_incidents(spark, data_dir).select(
        "incident_id", "country", "attack_type"
    )
    listing = number_rows(
        incidents, ["country", "attack_type", "incident_id"], "list_position"
    )
    return open_output(spark, output).replace(LISTING, listing)


def collect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect yearly counts into one ordered series per country and vulnerability, for charting."""
    return trends.chart_series(
        read_incidents(spark, data_dir), ["country", "vulnerability_type"]
    )


def loss_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trend of yearly financial loss per country and industry."""
    return trends.loss_trends(read_incidents(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth and a running total per country and attack type."""
    return trends.year_over_year(read_incidents(spark, data_dir))


def fastest_growing_attacks(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Rank the fastest-growing attack types in each country."""
    return trends.fastest_growing(read_incidents(spark, data_dir), k)


def forecast_attack_counts(
    spark: SparkSession, data_dir: str, first_year: int = 2016, last_year: int = 2025
) -> DataFrame:
    """Fit a linear trend per country and attack type, and forecast the next year's count."""
    return trends.forecast_counts(
        read_incidents(spark, data_dir), first_year, last_year
    )


def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each country's incident count, loss, top attack type, best defense and trend."""
    return scorecard.country_scorecard(read_incidents(spark, data_dir))


def pattern_defense_playbook(
    spark: SparkSession, data_dir: str, k: int = 3, min_incidents: int = 5
) -> DataFrame:
    """Recommend the fastest defense for each industry's most frequent attack patterns."""
    return patterns.recommend_defenses(
        read_incidents(spark, data_dir), k, min_incidents
    )


def pattern_rank_movement(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each country's top attack patterns with previous-year ranks, to identify new ones."""
    return patterns.rank_movement(read_incidents(spark, data_dir), k)


def attack_mix_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which attack types are overrepresented in an industry relative to overall share."""
    return patterns.attack_mix(read_incidents(spark, data_dir))


def attack_pattern_rules(
    spark: SparkSession, data_dir: str, one_in: int = 200, min_confidence_pct: int = 50
) -> DataFrame:
    """Mine association rules from frequent itemsets over the six label columns."""
    return rules.association_rules(
        read_incidents(spark, data_dir), one_in, min_confidence_pct
    )


def loss_concentration(
    spark: SparkSession, data_dir: str, percent: int = 80
) -> DataFrame:
    """Find the fewest incidents that account for `percent` of each country's financial loss."""
    return distributions.loss_concentration(read_incidents(spark, data_dir), percent)


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail resolution times per defense and attack source."""
    return distributions.exact_percentiles(
        read_incidents(spark, data_dir),
        ["defense_mechanism", "attack_source"],
        "resolution_hours",
        {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99, "max_hours": 100},
    )


def impact_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance in loss, affected users and resolution time explained by each label."""
    return variance.explained_variance(read_incidents(spark, data_dir))
