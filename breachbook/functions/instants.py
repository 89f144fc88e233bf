"""UTC timestamp arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ColumnOrName, integer_divide


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add `duration` of elapsed time to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + _to_microseconds(duration))


def period_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length `duration` containing `timestamp`."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = _to_microseconds(duration)
    return integer_divide(
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)), period_micros
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )
