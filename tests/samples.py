"""Helpers for building small test inputs and reading outputs. All incidents are synthetic."""

import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from breachbook.ingest.export import CSV_HEADER
from breachbook.schema import TABLE_SCHEMAS
from breachbook.sources.tables import table_path

FEED_START = datetime(2025, 12, 1, tzinfo=timezone.utc)

# Thirteen incidents with tied means and counts, a missing year, a zero loss and labels with spaces.
GOLDEN_LINES = [
    CSV_HEADER,
    "Brazil,2015,DDoS,Banking,10.50,1000,Insider,Zero-day,Firewall,10",
    "Brazil,2015,DDoS,IT,20.50,3000,Insider,Zero-day,Firewall,20",
    "Brazil,2015,Malware,IT,40.00,2000,Hacker Group,Zero-day,Encryption,15",
    "Brazil,2017,DDoS,Banking,29.00,500,Unknown,Weak Passwords,Antivirus,40",
    "UK,2015,Malware,Banking,60.00,9000,Hacker Group,Zero-day,Encryption,35",
    "UK,2015,Phishing,Education,5.25,100,Nation-state,Social Engineering,AI-based Detection,8",
    "UK,2015,Phishing,Education,6.75,200,Nation-state,Social Engineering,AI-based Detection,9",
    "UK,2015,DDoS,IT,20.00,700,Insider,Unpatched Software,Firewall,30",
    "UK,2016,DDoS,IT,20.00,800,Unknown,Zero-day,Antivirus,50",
    "New Zealand,2015,Phishing,Banking,1.00,50,Unknown,Social Engineering,Antivirus,13",
    "New Zealand,2016,Phishing,Education,2.00,60,Insider,Zero-day,Firewall,4",
    "New Zealand,2016,Phishing,IT,3.00,70,Insider,Zero-day,Firewall,6",
    "China,2017,Ransomware,Education,0.00,0,Unknown,Weak Passwords,Antivirus,72",
]


def make_df(spark: SparkSession, rows: list, schema: str | StructType) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Fields omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, TABLE_SCHEMAS[table_name])


def make_line_rows(
    lines: list[str], file_id: int = 1, line_ending: str = "\n", feed: str = "desk"
) -> list[dict]:
    """Build the `incident_lines` rows for one file."""
    rows, offset = [], 0
    for line in lines:
        rows.append(
            {"file_id": file_id, "byte_offset": offset, "feed": feed, "line": line}
        )
        offset += len((line + line_ending).encode())
    return rows


def make_lines_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    return make_table_df(spark, "incident_lines", make_line_rows(lines))


def update(
    update_id: int,
    incident_id: int,
    change_type: str,
    offset_minutes: float,
    delay: float = 0,
    **fields,
) -> dict:
    """Build a change event at `offset_minutes` after `FEED_START`, received `delay` hours later."""
    changed_at = FEED_START + timedelta(minutes=offset_minutes)
    return {
        "update_id": update_id,
        "incident_id": incident_id,
        "change_type": change_type,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay),
        **fields,
    }


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Append rows to the tables in `data_dir` as new Parquet files."""
    for table_name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        for file_index in range(files):
            arrow_table = _to_arrow_table(
                rows[file_index::files], TABLE_SCHEMAS[table_name]
            )
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def list_part_files(directory: str | Path) -> list[Path]:
    """Recursively list the part files under a directory, sorted by path."""
    return sorted(Path(directory).rglob("part-*"))


def corrupt_files(files: Iterable[Path]) -> None:
    """Deliberately corrupt files so that a job fails if it reads any of them."""
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)


def read_folder_text(directory: str | Path) -> str:
    return "".join(file.read_bytes().decode() for file in list_part_files(directory))


def _to_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
