"""Input policies: which fields an analysis reads and how it handles invalid lines.

An analysis validates only the fields it needs, so an invalid loss doesn't exclude a line from a
report on resolution times. A policy assigns exactly one status to each line.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachbook.functions.parsing import (
    count_matching_fields,
    parse_integer,
    parse_loss,
    parse_number,
    split_fields,
    trim_field,
    equals_trimmed,
)
from breachbook.functions.reuse import built_once
from breachbook.operators.filters import evaluate_once
from breachbook.schema import ATTACK_TYPE_HEADER, COUNTRY_HEADER, FIELD_POSITIONS
from breachbook.sources.records import lineage_columns
from breachbook.sources.tables import read_lines

# Line statuses. A fatal line is quarantined, or fails the run in strict mode.
HEADER = "header"
DROPPED = "dropped"
FATAL = "fatal"
USED = "used"
LINE_STATUSES = (HEADER, DROPPED, FATAL, USED)


def raw_field(name: str) -> Column:
    """Return an incident field's raw text from a split line, or null if it is missing."""
    return F.get("fields", FIELD_POSITIONS[name])


@dataclass(frozen=True)
class Field:
    """Parsing spec for an incident field. The "loss" and "number" kinds always allow padding."""

    name: str
    kind: Literal["text", "integer", "loss", "number"] = "text"
    trim: bool = False

    @property
    def column(self) -> str:
        """The name of the column that `read_fields` adds for this spec."""
        return f"{self.name}_{self.kind}{'_trimmed' if self.trim else ''}"

    @property
    def fields_needed(self) -> int:
        """The number of leading fields that must be split from a line to read this one."""
        return FIELD_POSITIONS.get(self.name, -1) + 1

    @built_once
    def value(self) -> Column:
        text = raw_field(self.name)
        match self.kind:
            case "integer":
                return parse_integer(text, padded=self.trim)
            case "loss":
                return parse_loss(text)
            case "number":
                return parse_number(text)
            case _:
                return trim_field(text) if self.trim else text


@dataclass(frozen=True)
class TokenCount(Field):
    """The number of fields in a line, at any position, that equal `token`."""

    name: str = "matches"
    kind: str = "integer"
    token: str = ""

    @property
    def column(self) -> str:
        return f"{self.name}_{self.token.encode().hex()}"

    def value(self) -> Column:
        return count_matching_fields(F.col("line"), self.token)


def opens_file_with_heading() -> Column:
    """Header rule: the first line of a file, if it contains "Country"."""
    return (F.col("byte_offset") == 0) & mentions_heading()


def mentions_heading() -> Column:
    """Header rule: any line that contains "Country", even within a label."""
    return F.col("line").contains(COUNTRY_HEADER)


def labelled_as_heading() -> Column:
    """Header rule: any line whose trimmed third field is "Attack Type"."""
    return equals_trimmed(raw_field("attack_type"), ATTACK_TYPE_HEADER)


def no_line() -> Column:
    """Return a predicate that matches no lines."""
    return F.lit(False)


@dataclass(frozen=True)
class InputPolicy:
    """Line validation rules for an analysis, in evaluation order.

    Header lines are skipped. Lines that have fewer than `min_fields` fields or match `exclude`
    are dropped. A line with a missing or invalid number gets the status `on_bad_number`.
    Rules can access the first `min_fields` fields and all fields up to the last one in `fields`.
    """

    fields: tuple[Field, ...]
    header: Callable[[], Column] = opens_file_with_heading
    min_fields: int = 0
    exclude: Callable[[], Column] = no_line
    on_bad_number: str = DROPPED

    @property
    def quarantines(self) -> bool:
        """Whether a line can be fatal under this policy."""
        return self.on_bad_number == FATAL

    def field(self, name: str) -> Field:
        """Return this policy's parsing spec for the named field."""
        return {field.name: field for field in self.fields}[name]

    @built_once
    def verdict(self) -> Column:
        """Return the status of a line that `read_fields` has parsed for this policy."""
        status = F.when(self.header(), HEADER)
        if self.min_fields:
            status = status.when(F.size("fields") < self.min_fields, DROPPED)
        status = status.when(self.exclude(), DROPPED)
        for field in self.fields:
            if field.kind != "text":
                status = status.when(F.col(field.column).isNull(), self.on_bad_number)
        return status.otherwise(USED)


def read_fields(lines: DataFrame, policies: Sequence[InputPolicy]) -> DataFrame:
    """Split lines and add the columns the policies need, parsing shared specs only once."""
    field_specs = {
        field.column: field for policy in policies for field in policy.fields
    }
    required_counts = [field.fields_needed for field in field_specs.values()]
    required_counts += [policy.min_fields for policy in policies]
    split_lines = lines.withColumn(
        "fields", split_fields(F.col("line"), max(required_counts))
    )
    return split_lines.withColumns(
        {column: field.value() for column, field in field_specs.items()}
    )


def apply_policy(
    lines: DataFrame, policy: InputPolicy, strict: bool = False
) -> DataFrame:
    """Return the lineage columns and typed fields of the lines that a policy accepts.

    With `strict`, a fatal line fails any action that evaluates the result.
    """
    lineage = lineage_columns(lines)
    status = policy.verdict()
    if strict:
        file = "file_path" if "file_path" in lineage else "file_id"
        message = F.format_string(
            "invalid line in file %s at byte offset %s", file, "byte_offset"
        )
        status = F.when(status == FATAL, F.raise_error(message)).otherwise(status)
    values = {field.name: F.col(field.column) for field in policy.fields}
    classified = evaluate_once(
        read_fields(lines, [policy]), {"verdict": status, **values}
    )
    return classified.filter(F.col("verdict") == USED).select(*lineage, *values)


def scan_delimited(
    spark: SparkSession, location: str, policy: InputPolicy, strict: bool = False
) -> DataFrame:
    """Read CSV files or a table of raw lines as typed rows, applying an input policy."""
    return apply_policy(read_lines(spark, location), policy, strict)
