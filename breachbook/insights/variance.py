"""One-way ANOVA: the share of each measure's variance explained by each label column."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ratio, sum_or_zero
from breachbook.schema import LABEL_FIELDS

MEASURES = ("financial_loss", "affected_users", "resolution_hours")

_EXACT_DECIMAL_TYPE = "decimal(22,2)"


def explained_variance(incidents: DataFrame) -> DataFrame:
    """Compute counts, `explained_share` and `f_ratio` for every label column and measure.

    Each measure is first centered on its approximate median using exact decimal arithmetic. The
    within- and between-group sums of squares are then built from non-negative terms, which avoids
    catastrophic cancellation on large values.
    """
    exact = incidents.withColumns(
        {name: F.col(name).cast(_EXACT_DECIMAL_TYPE) for name in MEASURES}
    )
    stats = [
        F.struct(F.percentile_approx(m, 0.5, 100), F.sum(m), F.count(m))
        for m in MEASURES
    ]
    centered, means = [], {}
    for name, (median, total, count) in zip(MEASURES, exact.agg(*stats).first()):
        centered.append(
            (F.col(name) - F.lit(median or 0).cast(_EXACT_DECIMAL_TYPE)).alias(name)
        )
        means[name] = (
            float(Fraction(total) / count - Fraction(median)) if count else 0.0
        )

    cells = (
        F.struct(F.lit(n).alias("field_name"), F.col(n).alias("label"))
        for n in LABEL_FIELDS
    )
    group_stats = (
        exact.select(*LABEL_FIELDS, *centered)
        .select(F.inline(F.array(*cells)), *MEASURES)
        .groupBy("field_name", "label")
        .agg(*map(_moments, MEASURES))
    )
    all_fields = incidents.sparkSession.range(1).select(
        F.explode(F.lit(list(LABEL_FIELDS))).alias("field_name")
    )
    analyses = F.array(*(_anova(name, means[name]) for name in MEASURES))
    by_field = group_stats.unionByName(all_fields, allowMissingColumns=True).groupBy(
        "field_name"
    )
    return by_field.agg(analyses.alias("analyses")).select(
        "field_name", F.inline("analyses")
    )


def _moments(measure: str) -> Column:
    return F.struct(
        F.count(measure).alias("size"),
        ratio(F.sum(measure), F.count(measure)).alias("mean"),
        F.var_pop(measure).alias("variance"),
    ).alias(measure)


def _anova(measure: str, grand_mean: float) -> Column:
    """Aggregate the per-group moments of one label column into ANOVA statistics."""
    moments = F.col(measure)
    n_rows = sum_or_zero(moments["size"])
    n_groups = F.count_if(moments["size"] > 0)
    ss_within = F.sum(moments["size"] * moments["variance"])
    squared_deviations = F.sum(moments["size"] * (moments["mean"] - grand_mean) ** 2)
    ss_between = F.when(n_groups > 1, squared_deviations).otherwise(0.0)
    return F.struct(
        F.lit(measure).alias("measure_name"),
        n_rows.alias("incident_count"),
        n_groups.alias("group_count"),
        ratio(ss_between, ss_between + ss_within).alias("explained_share"),
        ratio(
            ratio(ss_between, n_groups - 1), ratio(ss_within, n_rows - n_groups)
        ).alias("f_ratio"),
    )
