"""Attack pattern analyses: recommended defenses, year-over-year rank changes and industry mix."""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ratio, ratio_sort_key
from breachbook.operators.aggregates import (
    grand_total,
    group_count,
    group_sum,
    group_summary,
)
from breachbook.operators.filters import drop_nulls, filter_groups
from breachbook.operators.joins import null_safe_join, lookup_join
from breachbook.operators.ranking import argmin_per_group, top_k_per_group
from breachbook.schema import PATTERN_FIELDS
from breachbook.session import materialize


def recommend_defenses(
    incidents: DataFrame, k: int = 3, min_incidents: int = 5
) -> DataFrame:
    """Return each industry's `k` most frequent patterns and the fastest defense for each.

    Defenses are compared by mean resolution time across all industries, and need at least
    `min_incidents` incidents of the pattern to qualify.
    """
    valid = drop_nulls(incidents, [*PATTERN_FIELDS, "resolution_hours"])

    def aggregate_by(column: str) -> DataFrame:
        measures = {
            "incident_count": F.count("*"),
            "total_hours": F.sum("resolution_hours"),
        }
        return group_summary(
            drop_nulls(valid, [column]), [*PATTERN_FIELDS, column], measures
        )

    mean_hours = ratio("total_hours", "incident_count")
    by_industry = aggregate_by("target_industry")
    by_defense = aggregate_by("defense_mechanism")
    top_patterns = top_k_per_group(
        by_industry,
        ["target_industry"],
        "incident_count",
        PATTERN_FIELDS,
        k,
        "pattern_rank",
    ).select(
        "target_industry",
        "pattern_rank",
        *PATTERN_FIELDS,
        "incident_count",
        mean_hours.alias("avg_hours"),
    )
    eligible = filter_groups(by_defense, F.col("incident_count") >= min_incidents)
    best_defenses = argmin_per_group(
        eligible,
        PATTERN_FIELDS,
        ratio_sort_key("total_hours", "incident_count"),
        "defense_mechanism",
    ).select(
        *PATTERN_FIELDS,
        F.col("defense_mechanism").alias("best_defense"),
        mean_hours.alias("best_defense_hours"),
    )
    recommendations = top_patterns.join(best_defenses, list(PATTERN_FIELDS), "left")
    return recommendations.select(
        *top_patterns.columns, "best_defense", "best_defense_hours"
    )


def _rank_sort_key(count_column: str) -> Column:
    """Build a sort key that orders by count descending, then by pattern with nulls last."""
    fields = [(-F.col(count_column)).alias("descending_count")]
    for column in PATTERN_FIELDS:
        fields += [F.col(column).isNull().alias(f"no_{column}"), F.col(column)]
    return F.struct(*fields)


def rank_movement(incidents: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` patterns per country and year, with their previous-year rank and count.

    The previous rank is the number of patterns that sorted at or before the given one. Counting
    them avoids a full ranking, which would put all of a large country's patterns in one task.
    """
    keys = ["country", "year"]
    counts = materialize(
        group_count(drop_nulls(incidents, ["year"]), [*keys, *PATTERN_FIELDS])
    )
    previous_year = counts.withColumn("year", F.try_add("year", F.lit(1)))
    previous_year = previous_year.withColumnRenamed("incident_count", "previous_count")

    top_k = top_k_per_group(
        counts, keys, "incident_count", PATTERN_FIELDS, k, "pattern_rank"
    )
    top_k = null_safe_join(top_k, previous_year, [*keys, *PATTERN_FIELDS], "left")
    top_k = materialize(top_k.withColumn("board", F.struct(*keys)))

    sort_key = _rank_sort_key("previous_count")
    all_previous = previous_year.select(
        F.struct(*keys).alias("board"), sort_key.alias("rival")
    )
    recurring = drop_nulls(top_k, ["previous_count"]).select(
        "board", "pattern_rank", sort_key.alias("own")
    )
    previous_ranks = (
        lookup_join(all_previous, recurring, ["board"], "rival")
        .filter(F.col("rival") <= F.col("own"))
        .groupBy("board", "pattern_rank")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    rank_changes = top_k.join(previous_ranks, ["board", "pattern_rank"], "left")
    return rank_changes.fillna(0, ["previous_count"]).select(
        *keys,
        "pattern_rank",
        *PATTERN_FIELDS,
        "incident_count",
        "previous_rank",
        "previous_count",
    )


def attack_mix(incidents: DataFrame) -> DataFrame:
    """Compute each attack type's share per industry and its `lift` over its overall share."""
    pair_counts = materialize(
        group_count(incidents, ["target_industry", "attack_type"])
    )
    mix = pair_counts
    for column, other_column in permutations(["target_industry", "attack_type"]):
        totals = group_sum(pair_counts, [column], "incident_count", f"{column}_total")
        lookup = totals.withColumn("key", F.struct(column)).drop(column)
        mix = lookup_join(
            mix.withColumn("key", F.struct(column)), lookup, ["key"], other_column
        )
    industry_share = ratio("incident_count", "target_industry_total")
    overall_share = ratio(
        "attack_type_total", grand_total(pair_counts, "incident_count")
    )
    return mix.select(
        *pair_counts.columns,
        industry_share.alias("industry_share"),
        (industry_share / overall_share).alias("lift"),
    )
