"""Match label columns against all watchlist tokens in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.operators.aggregates import group_count
from breachbook.operators.filters import unpivot_cells
from breachbook.operators.joins import lookup_join
from breachbook.schema import LABEL_FIELDS
from breachbook.session import materialize


def distinct_watchlist_tokens(watch_tokens: DataFrame) -> DataFrame:
    """Return distinct (watchlist, token) pairs with a non-null watchlist and a non-empty token."""
    is_valid = F.col("watchlist").isNotNull() & (F.col("token") != "")
    return watch_tokens.filter(is_valid).select("watchlist", "token").distinct()


def count_matches(incidents: DataFrame, watch_tokens: DataFrame) -> DataFrame:
    """Count incidents with an exact token match per watchlist, token and label column.

    Labels are filtered to watchlist tokens and aggregated before the join to the watchlists, so
    even a token that matches most incidents contributes only one row per label column.
    """
    tokens = materialize(distinct_watchlist_tokens(watch_tokens))
    cells = unpivot_cells(incidents, LABEL_FIELDS, keep=["incident_id"])
    cells = cells.withColumnRenamed("label", "token")
    matches = lookup_join(
        cells, tokens.select("token"), ["token"], "incident_id", "semi"
    )
    counts = group_count(matches, ["field_name", "token"], "occurrences").join(
        tokens, "token"
    )
    return counts.select("watchlist", "token", "field_name", "occurrences")
