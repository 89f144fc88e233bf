"""Exact order statistics, computed from counts per distinct value instead of individual rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import integer_divide
from breachbook.operators.aggregates import group_count
from breachbook.operators.filters import drop_nulls
from breachbook.operators.ordering import scan_in_order
from breachbook.schema import TOTAL_LOSS_TYPE

# Maximum number of distinct values per group that a single task accumulates.
_VALUES_PER_CHUNK = 2**20


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: dict[str, int]
) -> DataFrame:
    """Compute each group's `incident_count` and the named percentiles of an integer column.

    Uses the nearest-rank method without interpolation, so the 100th percentile is the maximum.
    Nulls are excluded.
    """
    counts = group_count(drop_nulls(df, [column]), [*keys, column], "rows")
    chunk_id = integer_divide(column, _VALUES_PER_CHUNK)
    cumulative = scan_in_order(
        counts, keys, [column], chunk_id, {"place": F.col("rows")}
    )
    candidates = {
        name: F.when(
            F.col("place") * 100 >= F.col("place_total") * percent, F.col(column)
        )
        for name, percent in percentiles.items()
    }
    return cumulative.groupBy(*keys).agg(
        F.sum("rows").alias("incident_count"),
        *(F.min(value).alias(name) for name, value in candidates.items()),
    )


def loss_concentration(incidents: DataFrame, percent: int = 80) -> DataFrame:
    """Find the fewest incidents that account for `percent` of each country's positive losses."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must lie between 1 and 100, not {percent}")
    loss = F.col("financial_loss")
    row_count = F.col("rows")
    counts = group_count(
        incidents.filter(loss > 0), ["country", "financial_loss"], "rows"
    )
    subtotal = (loss * row_count).cast(TOTAL_LOSS_TYPE)
    cumulative = scan_in_order(
        counts.withColumn("descending", -loss),
        ["country"],
        ["descending"],
        integer_divide(F.col("descending") * 100, _VALUES_PER_CHUNK),
        {"taken": row_count, "covered": subtotal},
    )

    # The threshold falls within one run of tied losses. Exclude those not needed to reach it.
    cumulative_loss = F.col("covered").cast(TOTAL_LOSS_TYPE)
    total_loss = F.col("covered_total").cast(TOTAL_LOSS_TYPE)
    excess = cumulative_loss * 100 - total_loss * percent
    excess_count = integer_divide(excess, loss * 100)
    return cumulative.filter((excess >= 0) & (excess < subtotal * 100)).select(
        "country",
        F.col("taken_total").alias("incident_count"),
        total_loss.alias("total_loss"),
        (F.col("taken") - excess_count).alias("top_count"),
        (cumulative_loss - excess_count * loss).cast(TOTAL_LOSS_TYPE).alias("top_loss"),
        loss.alias("smallest_top_loss"),
    )
