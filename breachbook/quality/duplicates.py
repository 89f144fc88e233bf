"""Detect and remove duplicate file deliveries and duplicate incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import integer_divide
from breachbook.ingest.deliveries import get_latest_deliveries
from breachbook.operators.aggregates import ordered_points
from breachbook.operators.joins import lookup_join
from breachbook.operators.ordering import scan_in_order
from breachbook.schema import INCIDENT_FIELDS
from breachbook.session import materialize

# Line numbers are assigned in chunks of this many bytes, with one task per chunk.
_CHUNK_BYTES = 2**24
# Number of digests merged per hash tree node. Three levels cover four trillion lines.
_FAN_IN = 2**14
_HASH_TREE_LEVELS = 3


def find_duplicate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files with identical line sequences, each with the ID of its earliest copy.

    An order-independent checksum rules out most files without shuffling their lines. An exact
    content digest is computed only for files that share a checksum.
    """
    checksums = lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.bit_xor(F.xxhash64("line")).alias("checksum"),
    )
    file_stats = materialize(
        checksums.join(files.select("file_id", "received_at"), "file_id")
    )
    candidates = _filter_duplicate_files(file_stats, ["line_count", "checksum"]).select(
        file_stats.columns
    )

    candidate_lines = lookup_join(
        lines, candidates.select("file_id"), ["file_id"], "byte_offset", "semi"
    )
    file_digests = materialize(
        candidates.join(compute_content_digests(candidate_lines), "file_id")
    )
    return _filter_duplicate_files(file_digests, ["digest"]).select(
        "file_id", "first_file_id", "copies", "line_count"
    )


def deduplicate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of each path's latest delivery, keeping the earliest of identical files."""
    latest_files = materialize(get_latest_deliveries(files))
    duplicates = find_duplicate_deliveries(latest_files, lines)
    redundant_files = duplicates.filter(F.col("file_id") != F.col("first_file_id"))
    unique_files = materialize(
        latest_files.select("file_id").join(redundant_files, "file_id", "anti")
    )
    return lookup_join(lines, unique_files, ["file_id"], "byte_offset", "semi")


def _filter_duplicate_files(files: DataFrame, keys: list[str]) -> DataFrame:
    groups = files.groupBy(*keys).agg(
        F.min(F.struct("received_at", "file_id"))["file_id"].alias("first_file_id"),
        F.count("*").alias("copies"),
    )
    return lookup_join(
        files, materialize(groups.filter(F.col("copies") > 1)), keys, "file_id"
    )


def compute_content_digests(
    lines: DataFrame, chunk_bytes: int = _CHUNK_BYTES, fan_in: int = _FAN_IN
) -> DataFrame:
    """Compute the root of a SHA-256 hash tree over each file's lines, ordered by byte offset.

    The tree is built on line numbers, so the digest is independent of line endings. No task has
    to hold an entire file.
    """
    leaves = lines.select("file_id", "byte_offset", F.sha2("line", 256).alias("digest"))
    chunk_id = integer_divide("byte_offset", chunk_bytes)
    nodes = scan_in_order(
        leaves, ["file_id"], ["byte_offset"], chunk_id, {"place": F.lit(1)}
    )
    parent_digest = F.sha2(
        F.array_join(ordered_points("place", "digest")["digest"], ""), 256
    )
    for _ in range(_HASH_TREE_LEVELS - 1):
        parent = integer_divide("place", fan_in).alias("parent")
        nodes = nodes.groupBy("file_id", parent).agg(parent_digest.alias("digest"))
        nodes = nodes.withColumnRenamed("parent", "place")
    return nodes.groupBy("file_id").agg(parent_digest.alias("digest"))


def drop_duplicate_incidents(incidents: DataFrame) -> DataFrame:
    """Deduplicate incidents on all ten fields, keeping the earliest and adding a `copies` count.

    Records are ordered by `reported_at` with nulls last. Ties are broken by lowest `incident_id`.
    """
    is_undated = F.col("reported_at").isNull()
    earliest = F.min(
        F.struct(is_undated.alias("undated"), "reported_at", "incident_id")
    )
    grouped = incidents.groupBy(*INCIDENT_FIELDS)
    deduplicated = grouped.agg(earliest.alias("first"), F.count("*").alias("copies"))
    return deduplicated.select(
        "first.incident_id", *INCIDENT_FIELDS, "first.reported_at", "copies"
    )
