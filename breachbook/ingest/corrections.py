"""Build a change log of the records added or removed by each redelivered file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.operators.joins import lookup_join
from breachbook.operators.ordering import number_rows
from breachbook.schema import INCIDENT_FIELDS
from breachbook.session import materialize
from breachbook.sources.records import classify_lines

CORRECTIONS = "corrections"


def link_previous_deliveries(files: DataFrame) -> DataFrame:
    """Return `file_id` and `previous_file_id` for each delivery of a path except the first.

    Row numbers are assigned globally, so a frequently redelivered path can span multiple tasks.
    """
    numbered = number_rows(files, ["file_path", "received_at", "file_id"])
    previous = numbered.select(
        "file_path",
        (F.col("position") + 1).alias("position"),
        F.col("file_id").alias("previous_file_id"),
    )
    return numbered.join(previous, ["file_path", "position"]).select(
        "file_id", "previous_file_id"
    )


def diff_delivery_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the records whose count changed between consecutive deliveries of a path.

    Each record contributes +1 to its own delivery and -1 to the next, so lines are scanned and
    aggregated only once. Lines from paths with a single delivery are never parsed.
    """
    signed_file_ids = (
        F.struct(F.col(id_column).alias("file_id"), F.lit(sign).alias("sign"))
        for id_column, sign in (("file_id", 1), ("previous_file_id", -1))
    )
    pair = F.struct("file_id", "previous_file_id").alias("pair")
    roles = link_previous_deliveries(files).select(
        pair, F.inline(F.array(*signed_file_ids))
    )
    # Each file belongs to at most two pairs, which bounds the collected list.
    by_file = roles.groupBy("file_id").agg(
        F.collect_list(F.struct("pair", "sign")).alias("roles")
    )
    paired_lines = lookup_join(lines, materialize(by_file), ["file_id"], "byte_offset")
    records = classify_lines(paired_lines).filter("is_record")
    signed_records = records.select(*INCIDENT_FIELDS, F.inline("roles"))
    grouped = signed_records.groupBy(
        "pair.file_id", "pair.previous_file_id", *INCIDENT_FIELDS
    )
    return grouped.agg(F.sum("sign").alias("count_change")).filter(
        F.col("count_change") != 0
    )
