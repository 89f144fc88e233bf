"""Republish the reports and record which entries changed from the previous edition."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.operators.aggregates import union_all
from breachbook.operators.joins import lookup_join
from breachbook.plans.jobs import ReportJob
from breachbook.session import stage
from breachbook.sources.store import Store
from breachbook.sources.text_reports import REPORT_DIR, read_entries

CHANGES_TABLE = "changes"


def lines_received_before(
    files: DataFrame, lines: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the lines of the files received before `cutoff`."""
    received_file_ids = files.filter(F.col("received_at") < cutoff).select("file_id")
    return lookup_join(lines, received_file_ids, ["file_id"], "byte_offset", "semi")


def replace_edition(
    store: Store, jobs: Sequence[ReportJob], publish: Callable[[], object]
) -> DataFrame:
    """Call `publish` and return each entry's count in the report files before and after.

    Added and withdrawn entries are written to the `changes` table alongside the reports.
    """
    before = stage(_read_published_entries(store, jobs)).withColumn(
        "is_current", F.lit(False)
    )
    publish()
    after = _read_published_entries(store, jobs).withColumn("is_current", F.lit(True))
    counts = stage(
        before.unionByName(after)
        .groupBy("analysis", "report_entry")
        .agg(
            F.count_if(~F.col("is_current")).alias("before_count"),
            F.count_if("is_current").alias("after_count"),
        )
    )
    count_diff = F.col("after_count") - F.col("before_count")
    change_type = F.when(count_diff > 0, "added").otherwise("withdrawn")
    store.replace(
        CHANGES_TABLE, counts.filter(count_diff != 0).withColumn("change", change_type)
    )
    return counts


def _read_published_entries(store: Store, jobs: Sequence[ReportJob]) -> DataFrame:
    entries = [
        store.spark.createDataFrame([], "analysis string, report_entry string").limit(0)
    ]
    for job in jobs:
        job_store = Store(store.spark, store.folder(job.name))
        if job_store.has_table(REPORT_DIR):
            published = read_entries(job_store, job.layout.entry_pattern)
            entries.append(published.withColumn("analysis", F.lit(job.name)))
    return union_all(entries)
