"""Means, totals and growth. Exact sums are divided last, so results don't depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from breachbook.schema import TOTAL_LOSS_TYPE

# Trend indicators: RISING for a flat or increasing series, FALLING for a decreasing one.
RISING = "▲"
FALLING = "▼"

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, without converting to floating point."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `total / count` as a double, or null if `count` is 0."""
    return F.try_divide(
        as_column(total).cast("double"), as_column(count).cast("double")
    )


def safe_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean from a pre-aggregated total and count, or 0 if `count` is 0."""
    return F.when(as_column(count) == 0, 0.0).otherwise(ratio(total, count))


def ratio_sort_key(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Build a sort key for `total / count` that ties only on exactly equal ratios.

    A double lacks the precision to distinguish the means of very large groups, so the key uses
    25 decimal places.
    """
    total, count = as_column(total), as_column(count)
    fraction = (total % count).cast("decimal(24,11)") / count.cast("decimal(13,0)")
    return F.struct(
        integer_divide(total, count).alias("whole"), fraction.alias("fraction")
    )


def round_ratio(total: ColumnOrName, count: ColumnOrName, digits: int) -> Column:
    """Round the exact value of `total / count` to `digits` decimal places, half away from zero."""
    total, count = as_column(total), as_column(count)
    remainder = (F.abs(total) % count).cast("decimal(28,15)")
    decimals = integer_divide(remainder * (2 * 10**digits) + count, count * 2)
    magnitude = integer_divide(F.abs(total), count) + decimals * F.lit(
        Decimal(1).scaleb(-digits)
    )
    return F.when(total < 0, -magnitude).otherwise(magnitude)


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_losses(column: ColumnOrName = "financial_loss") -> Column:
    """Sum the non-null losses in a group exactly, returning 0 if there are none."""
    return sum_or_zero(column).cast(TOTAL_LOSS_TYPE)


def growth_percent(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return the percent change from `first` to `last`, or null unless `first` is positive."""
    first, last = as_column(first), as_column(last)
    return F.when(first > 0, ratio(last - first, first) * 100)


def trend_direction(change: ColumnOrName) -> Column:
    """Return `RISING` for a positive or zero change and `FALLING` for a negative one."""
    change = as_column(change)
    return F.when(change >= 0, RISING).when(change < 0, FALLING)
