"""Top incidents per group. Each scan task emits only its local top rows for each group."""

from pyspark.sql import DataFrame

from breachbook.operators.filters import drop_nulls
from breachbook.operators.ranking import argmax_per_group, top_k_per_group


def largest_incidents(incidents: DataFrame) -> DataFrame:
    """Return the incident affecting the most users per country and year; lowest id breaks ties."""
    keys = ["country", "year"]
    candidates = drop_nulls(incidents, ["year", "affected_users"]).select(
        *keys,
        "incident_id",
        "affected_users",
        "attack_type",
        "target_industry",
        "financial_loss"
    )
    return argmax_per_group(candidates, keys, "affected_users", "incident_id")


def costliest_incidents(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top `k` incidents by loss per industry and year; lowest id breaks ties."""
    keys = ["target_industry", "year"]
    candidates = drop_nulls(incidents, ["year", "financial_loss"])
    ranked = top_k_per_group(
        candidates, keys, "financial_loss", ["incident_id"], k, "loss_rank"
    )
    return ranked.select(
        *keys, "loss_rank", "incident_id", "country", "attack_type", "financial_loss"
    )
