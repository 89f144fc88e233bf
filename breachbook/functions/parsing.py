"""Column expressions for splitting lines into fields and parsing their values.

Parsers return null for invalid input, whether or not the session is in ANSI mode.
"""

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from breachbook.schema import LOSS_TYPE

# Maximum number of integer digits in a valid number.
NUMBER_DIGITS = 15

_PADDING = r"[\x00-\x20]"
_UNPADDED = r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?"
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLAIN_NUMBER = rf"-?[0-9]{{1,{NUMBER_DIGITS}}}+(?:\.[0-9]*+)?+"
# A zero mantissa, or an exponent so negative that casting to decimal would be prohibitively slow.
_ZERO_OR_UNDERFLOW = r"\A[^1-9]*[eE]|[eE]-0*+[0-9]{6}"
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def _is_full_match(text: Column, pattern: str, padded: bool = False) -> Column:
    padding = f"{_PADDING}*+" if padded else ""
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")


def split_fields(line: Column, needed: int | None = None) -> Column:
    """Split on every comma, even inside quotes, and drop trailing empty fields.

    An empty line has one empty field, and a line of only commas has none. If `needed` is set, only
    that many fields are split off and the remainder stays in one extra element, which is faster.
    """
    limit = -1 if needed is None else needed + 1
    stripped = F.rtrim(line, F.lit(","))
    return (
        F.when(~line.endswith(","), F.split(line, ",", limit))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", limit))
    )


def split_quoted_fields(line: Column) -> Column:
    """Split on commas outside quoted fields; null if a quote is unterminated or closes mid-field.

    Fields keep their quotes, so `unquote_field` only needs to run on the fields that are used.
    """
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        _is_full_match(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1),
    )


def unquote_field(field: Column) -> Column:
    """If a field is quoted, strip the enclosing quotes and unescape doubled quotes."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def trim_field(field: Column) -> Column:
    """Strip characters up to U+0020 from both ends, preserving non-breaking spaces and BOMs."""
    # Fast path: most fields have no padding, and checking both ends is cheaper than the regex.
    is_trimmed = (field >= "!") & (
        F.substring(field.cast("binary"), -1, 1) >= F.lit(b"!")
    )
    return F.when(is_trimmed, field).otherwise(F.regexp_extract(field, _UNPADDED, 0))


def equals_trimmed(field: Column, text: str) -> Column:
    """Check whether a field equals `text` after trimming, without building the trimmed string."""
    return field.contains(text) & _is_full_match(field, re.escape(text), padded=True)


def parse_label(field: Column) -> Column:
    """Return the trimmed label, or null if it is blank."""
    return F.when((field >= "!") | ~equals_trimmed(field, ""), trim_field(field))


def parse_integer(field: Column, padded: bool = True) -> Column:
    """Parse a 32-bit integer (optional sign, ASCII digits); allow padding only if `padded`."""
    return F.when(_is_full_match(field, _INTEGER, padded), field.try_cast("int"))


def parse_number(field: Column, scale: int = 15) -> Column:
    """Parse a number below 10^15 in magnitude to `scale` decimals, rounding half away from zero.

    Padding and an exponent are allowed; `NaN`, `Infinity` and thousands separators are not.
    """
    number_type = DecimalType(NUMBER_DIGITS + 1 + scale, scale)
    number = field.try_cast(number_type)
    # A valid value of all nines can round up to the limit and must still be accepted.
    limit = Decimal(10**NUMBER_DIGITS)
    max_below_limit = Decimal(f"{'9' * NUMBER_DIGITS}.{'9' * scale}")
    max_magnitude = F.when(field.rlike(r"\A[^1-9]*+9"), limit).otherwise(
        max_below_limit
    )
    return (
        F.when(_is_full_match(field, _PLAIN_NUMBER), number)
        .when(~_is_full_match(field, _NUMBER, padded=True), None)
        .when(field.rlike(_ZERO_OR_UNDERFLOW), F.lit(0).cast(number_type))
        .when(F.abs(number) <= max_magnitude, number)
    )


def parse_loss(field: Column) -> Column:
    """Parse a financial loss, rounded to two decimal places."""
    return parse_number(field, LOSS_TYPE.scale)


def count_matching_fields(line: Column, token: str) -> Column:
    """Count the comma-separated fields of a line that equal `token` exactly."""
    if "," in token:
        return F.lit(0)
    field_pattern = F.lit(f"(?<![^,]){re.escape(token)}(?![^,])")
    return F.when(line.contains(token), F.regexp_count(line, field_pattern)).otherwise(
        0
    )


def has_invalid_key_chars(label: Column, separator: str) -> Column:
    """Check a label for ASCII whitespace or `separator`, which are invalid in a composite key."""
    return label.rlike(r"[ \x09-\x0D]") | label.contains(separator)
