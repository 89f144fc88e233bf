"""Late data detection, deduplication and daily partitioning for the change feed.

Lateness depends only on an update's event and arrival times, so it is independent of batch
boundaries. A watermark would depend on processing order, so none is used and state never expires.
State keyed by id lives in Spark's state store, and data looked up by time is partitioned by day.
In both cases, a batch reads only the keys or partitions it affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ColumnOrName
from breachbook.functions.instants import period_number, add_duration
from breachbook.schema import OPEN

MAX_DELAY = timedelta(hours=72)


def is_open_event() -> Column:
    """Return whether an update opens an incident."""
    return F.col("change_type") == OPEN


def is_late() -> Column:
    """Return whether an update arrived more than `MAX_DELAY` after its event time."""
    return F.col("received_at") > add_duration("changed_at", MAX_DELAY)


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to days since the Unix epoch, in UTC."""
    return period_number(timestamp, timedelta(days=1))


def deduplicate_open_events(updates: DataFrame) -> DataFrame:
    """Filter an update stream to open events and deduplicate them by `update_id`."""
    return updates.filter(is_open_event()).dropDuplicates(["update_id"])
