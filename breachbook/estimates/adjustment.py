"""Adjust defense comparisons by backfitting additive attack, vulnerability and defense effects.

Incidents are scanned once and aggregated into counts and sums per combination of factor levels.
Each sweep updates the factors in turn, setting each level's effect to its mean partial residual
given the other two factors.
"""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ratio
from breachbook.operators.aggregates import reaggregate
from breachbook.operators.filters import drop_nulls
from breachbook.operators.joins import fits_broadcast, lookup_join
from breachbook.session import materialize, stage

# Model factors, in the order they are updated within a sweep.
_FACTORS = ("attack_type", "vulnerability_type", "defense_mechanism")


def adjusted_defense_hours(incidents: DataFrame, sweeps: int = 10) -> DataFrame:
    """Return mean resolution hours per defense, raw and adjusted for attack and vulnerability."""
    combinations = materialize(
        drop_nulls(incidents, ["resolution_hours"])
        .groupBy(*_FACTORS)
        .agg(
            F.count("*").alias("incident_count"),
            F.sum("resolution_hours").alias("total_hours"),
        )
    )
    count = F.col("incident_count")
    hours = F.col("total_hours")
    overall_mean = combinations.agg(ratio(F.sum(hours), F.sum(count))).first()[0] or 0.0
    cells = combinations.select(
        *(_factor_level(factor).alias(factor) for factor in _FACTORS),
        count,
        (hours - count * overall_mean).alias("excess"),
    )
    effects = _backfit(cells, sweeps)

    defenses = reaggregate(
        combinations, ["defense_mechanism"], ["incident_count", "total_hours"]
    )
    return defenses.join(
        effects, _factor_level("defense_mechanism") == F.col("level")
    ).select(
        "defense_mechanism",
        count,
        ratio(hours, count).alias("avg_hours"),
        (F.col("effect") + overall_mean).alias("adjusted_hours"),
    )


def _factor_level(factor: str) -> Column:
    """Build a `factor=value` key, unique across factors. A null value maps to the factor name."""
    return F.concat_ws("=", F.lit(factor), factor)


def _backfit(cells: DataFrame, sweeps: int) -> DataFrame:
    """Estimate the additive `effect` of each factor `level`.

    Updates need only pairwise co-occurrence counts between levels of different factors, so each
    is one join and one aggregation over the observed pairs.
    """
    pair_structs = [
        F.struct(
            F.lit(a).alias("factor"), cells[a].alias("level"), cells[b].alias("partner")
        )
        for a, b in permutations(_FACTORS, 2)
    ]
    sum_columns = ["incident_count", "excess"]
    exploded = cells.select(F.inline(F.array(*pair_structs)), *sum_columns)
    pairs = stage(reaggregate(exploded, ["factor", "level", "partner"], sum_columns))
    effects = stage(pairs.groupBy("factor", "level").agg(F.lit(0.0).alias("effect")))
    can_broadcast = fits_broadcast(effects)

    # A level's pairs count each incident once per other factor but each partner effect only once,
    # so scale the effects to match.
    explained = F.sum(F.col("incident_count") * F.col("effect")) * (len(_FACTORS) - 1)
    effect = (F.sum("excess") - explained) / F.sum("incident_count")

    for _ in range(sweeps):
        for factor in _FACTORS:
            other_effects = effects.filter(F.col("factor") != factor)
            lookup = other_effects.select(F.col("level").alias("partner"), "effect")
            factor_pairs = pairs.filter(F.col("factor") == factor)
            joined = lookup_join(
                factor_pairs, lookup, ["partner"], "level", is_small=can_broadcast
            )
            updated = joined.groupBy("factor", "level").agg(effect.alias("effect"))
            effects = other_effects.unionByName(updated)
        effects = stage(effects)
    return effects.select("level", "effect")
