"""Locale-independent text formatting for reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ColumnOrName, as_column, round_ratio


def as_text(column: ColumnOrName) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(as_column(column).cast("string"), F.lit(""))


def key_label(columns: Sequence[ColumnOrName], separator: str) -> Column:
    """Concatenate columns for display. Nulls become empty strings and keep their separator."""
    return F.concat_ws(separator, *map(as_text, columns))


def format_measure(
    measure: ColumnOrName, digits: int = 2, decimal_mark: str = "."
) -> Column:
    """Format a number to `digits` decimal places, without thousands separators.

    Rounds half away from zero. A double is first cast to nine decimal places, so 1.005 rounds up
    even though its binary representation is slightly smaller.
    """
    rounded = F.round(as_column(measure).try_cast("decimal(38,9)"), digits)
    return F.replace(rounded.cast("string"), F.lit("."), F.lit(decimal_mark))


def format_ratio(
    total: ColumnOrName, count: ColumnOrName, digits: int = 2, decimal_mark: str = "."
) -> Column:
    """Format `total / count`, rounded from its exact value."""
    return format_measure(round_ratio(total, count, digits), digits, decimal_mark)
