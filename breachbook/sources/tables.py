"""Read the input tables, `<data_dir>/<name>.parquet`, with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachbook.schema import TABLE_SCHEMAS
from breachbook.sources.csv_files import read_csv_lines, read_csv_text
from breachbook.sources.filesystem import SharedPath


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which is either a Parquet file or a directory of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed incident archive."""
    return read_table(spark, data_dir, "incidents")


def lines_path(spark: SparkSession, source: str) -> str:
    """Return the path of the `incident_lines` table under `source`, falling back to `source`."""
    nested_path = table_path(source, "incident_lines")
    is_dir = not SharedPath(spark, source).is_file()
    return (
        nested_path
        if is_dir and SharedPath(spark, nested_path).exists()
        else source.rstrip("/")
    )


def read_lines(spark: SparkSession, source: str, with_origin: bool = True) -> DataFrame:
    """Read raw lines from the `incident_lines` table, its parent directory, or CSV files.

    Jobs that don't need line provenance can disable `with_origin` to read CSV files faster.
    """
    path = lines_path(spark, source)
    if path.endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS["incident_lines"]).parquet(path)
    return read_csv_lines(spark, path) if with_origin else read_csv_text(spark, path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of all files under `paths` without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream that picks up new files in its directory."""
    path = table_path(data_dir, name)
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    # By default, Spark ignores files more than a week older than the latest one it has seen.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
