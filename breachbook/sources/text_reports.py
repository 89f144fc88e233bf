"""Read and write text reports. Each entry is a key, a tab, the text and a line feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.operators.ordering import sort_by_composite_key, sort_by_key
from breachbook.sources.store import Commit, SaveMode, Store, open_output

REPORT_DIR = "report"


def report_entry() -> Column:
    """Concatenate `report_key` and `report_text` with a tab. The text may span multiple lines."""
    return F.concat_ws("\t", "report_key", "report_text")


def write_report(
    commit: Commit, report: DataFrame, order: Sequence[str], name: str = REPORT_DIR
) -> None:
    """Write report entries to text files, globally sorted by `order` in file name order."""
    sorted_df = (
        sort_by_composite_key(report, order)
        if order[1:]
        else sort_by_key(report, order[0])
    )
    commit.replace_text(name, sorted_df.select(report_entry()))


def sink_text_report(
    report: DataFrame,
    output: str | None,
    mode: SaveMode = "overwrite",
    order: Sequence[str] = ("report_key",),
) -> Store:
    """Publish a report to `output`. If it already exists, overwrite or fail according to `mode`."""
    store = open_output(report.sparkSession, output, mode)
    with store.commit() as commit:
        write_report(commit, report, order)
    return store


def read_report(store: Store) -> DataFrame:
    """Read the lines of the published report into a `report_line` column."""
    return store.spark.read.text(store.folder(REPORT_DIR), lineSep="\n").toDF(
        "report_line"
    )


def read_entries(store: Store, pattern: str) -> DataFrame:
    """Read the published report into a `report_entry` column, using a regex matching one entry.

    Entries may span multiple lines, so each file (the output of one task) is read whole.
    """
    files = store.spark.read.text(store.folder(REPORT_DIR), wholetext=True)
    entries = F.regexp_extract_all("value", F.lit(f"({pattern})\n"), 1)
    return files.select(F.explode(entries).alias("report_entry"))
