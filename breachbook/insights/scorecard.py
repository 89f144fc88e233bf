"""Per-country summary metrics, computed in a single scan of the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import (
    growth_percent,
    ratio,
    ratio_sort_key,
    sum_losses,
)


def country_scorecard(incidents: DataFrame) -> DataFrame:
    """Summarize each country's incident count, loss, top attack type, fastest defense and growth.

    A null in one field does not exclude an incident from the other measures.
    """
    dimensions = ["attack_type", "defense_mechanism", "year"]
    # At most one dimension is non-null per row, so a non-null value identifies the grouping set.
    grouping_sets = [["country", dimension] for dimension in dimensions]
    counts = incidents.groupingSets(grouping_sets, "country", *dimensions).agg(
        (F.grouping("year") == 0).alias("by_year"),
        F.count("*").alias("incidents"),
        F.sum("financial_loss").alias("loss"),
        F.count("resolution_hours").alias("timed"),
        F.sum("resolution_hours").alias("hours"),
    )

    def min_struct_if(condition: Column, *fields: Column | str) -> Column:
        return F.min(F.when(condition, F.struct(*fields)))

    top_attack = min_struct_if(
        F.col("attack_type").isNotNull(), -F.col("incidents"), "attack_type"
    )
    best_defense = min_struct_if(
        F.col("defense_mechanism").isNotNull() & (F.col("timed") > 0),
        ratio_sort_key("hours", "timed"),
        "defense_mechanism",
        ratio("hours", "timed").alias("mean"),
    )
    growth = growth_percent(
        F.min_by("incidents", "year"), F.max_by("incidents", "year")
    )
    by_year = F.col("by_year")
    return counts.groupBy("country").agg(
        F.sum(F.when(by_year, F.col("incidents"))).alias("incident_count"),
        sum_losses(F.when(by_year, F.col("loss"))).alias("total_loss"),
        top_attack["attack_type"].alias("top_attack_type"),
        best_defense["defense_mechanism"].alias("best_defense"),
        best_defense["mean"].alias("best_defense_hours"),
        F.when(F.count("year") >= 2, growth).alias("growth_pct"),
    )
