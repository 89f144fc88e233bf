"""Read delivered text files into the schema of the `incident_lines` table.

Lines end with LF, CRLF or a bare CR, and a leading byte order mark (BOM) is stripped. Both
readers scan the text in a single pass, split large files and require no shuffle.
"""

import gzip
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from io import BytesIO, TextIOWrapper
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachbook.errors import InvalidInputError
from breachbook.operators.ordering import row_index_in_partition
from breachbook.sources.filesystem import SharedPath, compression_suffixes

# Files up to this size are read whole, many per task, and split into lines one block at a time.
_SMALL_FILE_BYTES = 4 * 2**20
_BLOCK_BYTES = 128 * 2**10
_BATCH_BYTES = 2**20
# Spark's default open cost of 4 MB would limit each task to 32 files, however small they are.
_OPEN_COST_BYTES = 64 * 2**10

_LINES_SCHEMA = "file_path string, byte_offset bigint, line string"
_BLOCKS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "byte_offset": pa.list_(pa.int64()),
        "line": pa.list_(pa.binary()),
    }
)
_TEXT_INPUT = (
    "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
    "org.apache.hadoop.io.LongWritable",
    "org.apache.hadoop.io.Text",
)


def read_csv_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read `file_id`, `byte_offset`, `feed`, `line` and `file_path` for each line under `location`.

    `feed` is the file's parent directory name and `file_id` is a hash of its path. Offsets include
    the BOM and refer to uncompressed bytes. Small files, plain or gzipped, are packed into shared
    tasks. All other files are streamed, in splits if their compression codec is splittable.
    """
    if not SharedPath(spark, location).matches_anything():
        raise InvalidInputError(f"there is nothing at {location}")
    reader = _small_files_session(spark).read.format("binaryFile")
    files = reader.load(location, recursiveFileLookup=True)
    is_small = _is_small_file(spark)
    streamed_paths = [
        row.path for row in files.filter(~is_small).select("path").collect()
    ]
    # A union inherits the session of its left operand, which here is the caller's session.
    lines = _read_hadoop_lines(spark, streamed_paths).unionByName(
        _split_file_lines(files.filter(is_small))
    )
    path = F.col("file_path")
    return lines.select(
        F.xxhash64(path).alias("file_id"),
        "byte_offset",
        F.substring_index(F.substring_index(path, "/", -2), "/", 1).alias("feed"),
        _reject_parquet(path, F.col("line")).alias("line"),
        path,
    )


def read_csv_text(spark: SparkSession, location: str) -> DataFrame:
    """Read each `line`, with `byte_offset` set to 0 for a file's first line and null otherwise.

    This is enough for header detection and keeps the data in the JVM. A file's first line is the
    first row of the task that reads its first split, provided each task reads only one split. The
    result is bound to a session that enforces this, so don't join it into another DataFrame.
    """
    text = _single_split_session(spark).read.text(location, recursiveFileLookup=True)
    indexed = text.select("value", "_metadata", row_index_in_partition().alias("place"))
    is_first_line = (F.col("_metadata.file_block_start") == 0) & (F.col("place") == 0)
    line = _reject_parquet(F.col("_metadata.file_path"), F.col("value"))
    return indexed.select(
        F.when(is_first_line, 0).alias("byte_offset"), line.alias("line")
    )


def _is_small_file(spark: SparkSession) -> Column:
    """Check whether a file can be read whole, using only file listing metadata."""
    name = F.col("_metadata.file_name")
    size = F.col("_metadata.file_size")
    is_compressed = name.rlike(
        f"({'|'.join(map(re.escape, compression_suffixes(spark)))})$"
    )
    within_limit = size <= min(_SMALL_FILE_BYTES, spark._jconf.filesMaxPartitionBytes())
    return within_limit & (name.endswith(".gz") | ~is_compressed)


def _split_file_lines(files: DataFrame) -> DataFrame:
    """Split the `content` of each file into lines."""

    def iter_blocks(path: str, content: bytes) -> Iterator[tuple[int, dict]]:
        stream = (
            gzip.open(BytesIO(content)) if path.endswith(".gz") else BytesIO(content)
        )
        # Latin-1 maps each byte to one character, and `newline=""` preserves LF, CRLF and CR.
        reader = TextIOWrapper(stream, "latin-1", newline="")
        next_offset = 0
        while raw_lines := reader.readlines(_BLOCK_BYTES):
            *offsets, next_offset = accumulate(map(len, raw_lines), initial=next_offset)
            block = "".join(raw_lines).encode("latin-1")
            lines = (block if offsets[0] else block.removeprefix(BOM_UTF8)).splitlines()
            row = {
                "file_path": path,
                "byte_offset": offsets[: len(lines)],
                "line": lines,
            }
            yield len(block), row

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Transferring an Arrow batch costs more than splitting a small file, so combine files.
        for batch in batches:
            blocks, buffered_bytes = [], 0
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for size, block in iter_blocks(path, content.as_py()):
                    blocks.append(block)
                    buffered_bytes += size
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(blocks, _BLOCKS_SCHEMA)
                        blocks, buffered_bytes = [], 0
            if blocks:
                yield pa.RecordBatch.from_pylist(blocks, _BLOCKS_SCHEMA)

    schema = "file_path string, byte_offset array<bigint>, line array<binary>"
    line_blocks = files.select("path", "content").mapInArrow(split_files, schema)
    lines = line_blocks.select(
        "file_path", F.inline(F.arrays_zip("byte_offset", "line"))
    )
    return lines.withColumn("line", F.make_valid_utf8(F.col("line").cast("string")))


def _read_hadoop_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files with Hadoop's TextInputFormat, since Spark's text reader has no byte offsets."""
    if not paths:
        return spark.createDataFrame([], _LINES_SCHEMA).limit(0)
    # The setting is a comma-separated list of globs, so escape each path as a glob, then an item.
    patterns = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
    input_paths = ",".join(
        re.sub(r"[\\,]", r"\\\g<0>", pattern) for pattern in patterns
    )
    hadoop_conf = {"mapreduce.input.fileinputformat.inputdir": input_paths}
    lines_rdd = spark.sparkContext.newAPIHadoopRDD(*_TEXT_INPUT, conf=hadoop_conf)
    lines = spark.createDataFrame(
        lines_rdd, "byte_offset bigint, line string", verifySchema=False
    )
    return lines.withColumn("file_path", F.input_file_name())


def _small_files_session(spark: SparkSession) -> SparkSession:
    session = _clone_session(spark)
    session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    return session


def _single_split_session(spark: SparkSession) -> SparkSession:
    session = _clone_session(spark)
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def _reject_parquet(path: Column, line: Column) -> Column:
    format_error = F.raise_error(F.concat(F.lit("expected CSV text, but found "), path))
    return F.when(path.endswith(".parquet"), format_error).otherwise(line)
