"""Data quality gate: accept only fully valid deliveries, so strict analyses can run on them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.ingest.loading import RECORDS
from breachbook.operators.joins import lookup_join
from breachbook.session import materialize, run_concurrently
from breachbook.sources.records import (
    classify_lines,
    is_bad_line,
    read_records,
    fail_on_invalid_lines,
)
from breachbook.sources.store import Store

REJECTED_FILES = "rejected_files"


def validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `record_count`, `bad_count`, `first_bad_offset` and `accepted` to each listed file."""
    counts = (
        classify_lines(lines)
        .groupBy("file_id")
        .agg(
            F.count_if("is_record").alias("record_count"),
            F.count("reason").alias("bad_count"),
            F.min(F.when(is_bad_line(), F.col("byte_offset"))).alias(
                "first_bad_offset"
            ),
        )
    )
    file_stats = files.join(counts, "file_id", "left").fillna(
        0, ["record_count", "bad_count"]
    )
    return file_stats.withColumn("accepted", F.col("bad_count") == 0)


def filter_accepted_lines(lines: DataFrame, validation: DataFrame) -> DataFrame:
    """Return the lines of accepted files, given the checkpointed result of `validate_files`."""
    accepted = validation.filter("accepted").select("file_id")
    return lookup_join(lines, accepted, ["file_id"], "byte_offset", "semi")


def validate_and_publish_files(
    files: DataFrame, lines: DataFrame, store: Store, strict: bool = False
) -> DataFrame:
    """Publish records from accepted files and the rejected file list; return validation results.

    With `strict`, a bad line in any listed file fails the run before anything is published.
    """
    validation = materialize(validate_files(files, lines))
    rejected = validation.filter(~F.col("accepted")).drop("accepted")
    if strict:
        fail_on_invalid_lines(
            rejected.withColumnRenamed("first_bad_offset", "byte_offset")
        )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            partial(
                commit.replace,
                RECORDS,
                read_records(filter_accepted_lines(lines, validation)),
            ),
            partial(commit.replace, REJECTED_FILES, rejected),
        )
    return validation
