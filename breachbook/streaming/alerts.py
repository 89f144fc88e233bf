"""Emit a single alert the first time any of an incident's labels matches a watchlist token."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.operators.joins import broadcast_if_small
from breachbook.schema import LABEL_FIELDS
from breachbook.sources.store import Commit

ALERTS_TABLE = "alerts"


def find_new_matches(updates: DataFrame, tokens: DataFrame) -> DataFrame:
    """Emit each (incident, watchlist, token) match once, in the batch where it first appears."""
    labels = updates.select(
        "incident_id", F.explode(F.array(*LABEL_FIELDS)).alias("token")
    )
    matches = labels.join(broadcast_if_small(tokens), "token")
    return matches.select("incident_id", "watchlist", "token").dropDuplicates()


def append_alerts(commit: Commit, matches: DataFrame) -> None:
    """Append a batch of new matches. Alerts are never retracted."""
    commit.append(ALERTS_TABLE, matches.hint("rebalance"))
