"""Classify lines as records, headers or bad lines, and parse records into the ten-field schema.

A record has at least ten fields, with a valid year, loss, user count and resolution hours. A
header line contains the names of the first and third columns. All other lines are bad.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.errors import InvalidInputError
from breachbook.functions.parsing import (
    parse_integer,
    parse_label,
    parse_loss,
    split_quoted_fields,
    equals_trimmed,
    unquote_field,
)
from breachbook.functions.reuse import built_once
from breachbook.operators.filters import (
    drop_short_rows,
    drop_unparsable_rows,
    evaluate_once,
    project_fields,
    with_fields,
)
from breachbook.schema import (
    ATTACK_TYPE_HEADER,
    COUNTRY_HEADER,
    FIELD_POSITIONS,
    INCIDENT_FIELDS,
    INCIDENT_SCHEMA,
    LABEL_FIELDS,
)

NUMBER_PARSERS: dict[str, Callable[[Column], Column]] = {
    "year": parse_integer,
    "financial_loss": parse_loss,
    "affected_users": parse_integer,
    "resolution_hours": parse_integer,
}

# Rejection reason for a line with at least ten fields, keyed by its first invalid numeric field.
_PARSE_ERROR_REASONS = {
    "year": "bad_year",
    "financial_loss": "bad_loss",
    "affected_users": "bad_users",
    "resolution_hours": "bad_hours",
}


def lineage_columns(lines: DataFrame) -> list[str]:
    """Return the names of the lineage columns in `lines`. Only CSV input has `file_path`."""
    return [
        name
        for name in ("file_id", "byte_offset", "file_path")
        if name in lines.columns
    ]


def is_header_line() -> Column:
    """Header rule: the line contains "Country", and its trimmed third field is "Attack Type"."""
    is_header = equals_trimmed(
        F.get("fields", FIELD_POSITIONS["attack_type"]), ATTACK_TYPE_HEADER
    )
    return is_header.eqNullSafe(True) & F.col("line").contains(COUNTRY_HEADER)


@built_once
def _parsed_numbers() -> dict[str, Column]:
    return {
        name: parse(F.get("fields", FIELD_POSITIONS[name]))
        for name, parse in NUMBER_PARSERS.items()
    }


@built_once
def _validation_columns() -> dict[str, Column]:
    first_parse_error = F.coalesce(
        *(
            F.when(F.col(name).isNull(), reason)
            for name, reason in _PARSE_ERROR_REASONS.items()
        )
    )
    is_record = first_parse_error.isNull()
    rejection_reason = (
        F.when(equals_trimmed(F.col("line"), ""), "blank")
        .when(F.size("fields") < len(INCIDENT_FIELDS), "short")
        .otherwise(first_parse_error)
    )
    return {
        "field_count": F.size("fields"),
        "is_record": is_record,
        "reason": F.when(~is_record & ~is_header_line(), rejection_reason),
    }


@built_once
def _typed_columns() -> dict[str, Column]:
    """Build expressions that convert raw labels and parsed numbers to the incident schema."""
    labels = {name: parse_label(F.col(name)) for name in LABEL_FIELDS}
    numbers = {
        name: F.col(name).cast(INCIDENT_SCHEMA[name].dataType)
        for name in NUMBER_PARSERS
    }
    return labels | numbers


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the ten typed fields, `field_count`, `is_record` and, for a bad line, the `reason`."""
    parsed = evaluate_once(with_fields(lines), _parsed_numbers()).withColumns(
        _validation_columns()
    )
    with_labels = project_fields(
        parsed, {name: FIELD_POSITIONS[name] for name in LABEL_FIELDS}
    )
    return with_labels.withColumns(_typed_columns())


def is_bad_line() -> Column:
    """Check whether a classified line is neither a record nor a header."""
    return F.col("reason").isNotNull()


def select_valid_records(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid records with their lineage, the ten typed fields and the `keep` columns."""
    records = classified.filter("is_record")
    return records.select(*lineage_columns(classified), *INCIDENT_FIELDS, *keep)


def select_bad_lines(classified: DataFrame) -> DataFrame:
    """Return bad lines unchanged, with their lineage columns and rejection reason."""
    bad_lines = classified.filter(is_bad_line())
    return bad_lines.select(
        *lineage_columns(classified), "reason", "field_count", "line"
    )


def read_records(lines: DataFrame) -> DataFrame:
    """Parse valid records from raw lines. Labels are trimmed, and blank labels become null."""
    return select_valid_records(classify_lines(lines))


def read_quoted_records(lines: DataFrame) -> DataFrame:
    """Parse records from lines whose fields may be quoted and contain commas.

    Each line is parsed independently and dropped if its quoting is malformed. Unlike with Spark's
    CSV reader, column pruning does not affect which lines are kept.
    """
    split_lines = evaluate_once(lines, {"fields": split_quoted_fields(F.col("line"))})
    quoted = project_fields(
        drop_short_rows(split_lines, len(INCIDENT_FIELDS)), FIELD_POSITIONS
    )
    unquoted = quoted.withColumns(
        {name: unquote_field(F.col(name)) for name in INCIDENT_FIELDS}
    )
    records = drop_unparsable_rows(unquoted, NUMBER_PARSERS).withColumns(
        _typed_columns()
    )
    return records.select(*lineage_columns(lines), *INCIDENT_FIELDS)


def fail_on_invalid_lines(invalid_lines: DataFrame) -> None:
    """Raise `InvalidInputError` with the file and offset of the first invalid line, if any."""
    lineage = lineage_columns(invalid_lines)
    first = invalid_lines.select(*lineage).orderBy(*lineage).first()
    if first is not None:
        file = first.asDict().get("file_path", first.file_id)
        raise InvalidInputError(
            f"invalid line in file {file} at byte offset {first.byte_offset}"
        )
