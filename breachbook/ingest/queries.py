"""Entry points for the load and export jobs.

`source` is a CSV file, a folder of CSV files, or a folder containing the `incident_lines` table.
If `output` is omitted, the job writes to a new folder under the shared work folder.
"""

from pyspark.sql import DataFrame, SparkSession

from breachbook.ingest.corrections import CORRECTIONS, diff_delivery_records
from breachbook.ingest.deliveries import (
    Period,
    describe_loaded_paths,
    sync_deliveries,
    with_line_counts,
)
from breachbook.ingest.export import export_csv
from breachbook.ingest.gate import validate_and_publish_files
from breachbook.ingest.landing import land_lines
from breachbook.ingest.loading import QUARANTINE, RECORDS, load_lines
from breachbook.operators.batches import split_by_time
from breachbook.sources.csv_files import read_csv_lines
from breachbook.sources.records import (
    select_bad_lines,
    classify_lines,
    read_quoted_records,
)
from breachbook.sources.store import SaveMode, open_output
from breachbook.sources.tables import read_incidents, read_lines, read_table


def land_delivered_files(
    spark: SparkSession, source: str, output: str | None = None, numbered: bool = False
) -> DataFrame:
    """Ingest text files with LF, CRLF or CR line endings into the `incident_lines` table."""
    landed = land_lines(
        read_csv_lines(spark, source), open_output(spark, output), numbered
    )
    return landed.select("file_id", "byte_offset", "line")


def load_incident_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load delivered lines into a typed table partitioned by year, quarantining bad lines."""
    store = open_output(spark, output)
    with store.commit() as commit:
        load_lines(commit, read_lines(spark, source))
    return store.read(RECORDS)


def quarantine_bad_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine each bad line with its rejection reason so that the sender can fix it."""
    bad_lines = select_bad_lines(classify_lines(read_lines(spark, source)))
    return open_output(spark, output).replace(QUARANTINE, bad_lines)


def require_valid_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish records from deliveries with no bad lines, and list the rejected deliveries."""
    files = read_table(spark, data_dir, "incident_files")
    lines = read_table(spark, data_dir, "incident_lines")
    validation = validate_and_publish_files(
        files, lines, open_output(spark, output), strict
    )
    return validation.select(
        "file_id", "record_count", "bad_count", "first_bad_offset", "accepted"
    )


def scan_quoted_csv(spark: SparkSession, source: str) -> DataFrame:
    """Parse deliveries as quoted CSV, recovering incidents that a plain comma split misparses."""
    return read_quoted_records(read_lines(spark, source))


def export_incident_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mode: SaveMode = "overwrite",
) -> DataFrame:
    """Export the archive as CSV for the report jobs, rejecting rows the format cannot represent."""
    return export_csv(read_incidents(spark, data_dir), open_output(spark, output, mode))


def load_latest_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = 2,
    period: Period = "year",
) -> DataFrame:
    """Sync a table with the latest delivery of each path, in `batches` commits."""
    store = open_output(spark, output)
    lines = read_table(spark, data_dir, "incident_lines")
    files = with_line_counts(read_table(spark, data_dir, "incident_files"), lines)
    for batch in split_by_time(files, "received_at", batches):
        sync_deliveries(batch, lines, store, period)
    return describe_loaded_paths(store)


def delivery_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a change log of the records added or removed by each redelivered file."""
    files = read_table(spark, data_dir, "incident_files")
    changes = diff_delivery_records(
        files, read_table(spark, data_dir, "incident_lines")
    )
    return open_output(spark, output).replace(CORRECTIONS, changes)
