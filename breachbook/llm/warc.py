"""Read and write web pages as sharded, compressed WARC archives.

Output is byte-for-byte deterministic regardless of input order or partitioning: shard boundaries,
record ids and dates are all derived from the data and the arguments. Duplicates are detected by
digest, so page payloads are shuffled only once.
"""

import hashlib
import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachbook.errors import InvalidInputError
from breachbook.llm.shard_files import (
    ShardFolder,
    commit_manifest,
    read_manifest,
    require_uncommitted,
)
from breachbook.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    text_bytes,
)
from breachbook.llm.warc_records import (
    OriginalPage,
    build_warcinfo_record,
    build_page_record,
    parse_pages,
    sha256_hex,
)
from breachbook.operators.joins import lookup_join
from breachbook.session import temporary_stages

MANIFEST_SCHEMA = "name string, pages long, first_page_id long, last_page_id long, bytes long, sha256 string"
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, file string"
)
_HEADER_BYTES = 500
_MAX_SHARDS = 99_999
_SAMPLES_PER_SHARD = 20
_ROW_BATCH_SIZE = 256


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 10**9,
    shard_bytes: int = 4 * 10**9,
    min_shards: int = 64,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes
    the response record and the rest become revisit records. Pages are range-partitioned by id into
    `min_shards` shards, or more if a shard would exceed `shard_bytes` uncompressed. A shard rolls
    over to a new file when the next record would push it past `max_file_bytes`; a record larger
    than that limit gets its own file.

    Null HTML is written as an empty payload. A null or empty URL is read back as null, and
    whitespace and non-ASCII characters in URLs are percent-encoded. Rows with duplicate ids are
    all written; rows with a null id are dropped. Other columns are ignored. Empty input produces
    no archives.
    """
    spark = pages.sparkSession
    require_uncommitted(spark, folder)
    pages = pages.filter(F.col("page_id").isNotNull())
    pages = pages.select("page_id", "url", text_bytes("html").alias("payload"))

    def write_shards(batches: Batches) -> Iterator[Columns]:
        for shard_id, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            records = _iter_page_records(rows, date)
            yield list(
                zip(
                    *_write_rolling_files(
                        ShardFolder(folder), shard_id, records, date, max_file_bytes
                    )
                )
            )

    with temporary_stages(spark) as stage:
        size = F.length("payload").alias("size")
        digest = F.sha2("payload", 256).alias("digest")
        digests = stage(pages.select("page_id", "url", size, digest))
        dedup_candidates = digests.filter(F.col("size") >= min_revisit_bytes)
        revisit_refs = _revisit_references(
            dedup_candidates, stage(_find_original_pages(dedup_candidates))
        )
        # Revisit references have a null payload, so each sorts just before the page it applies to.
        rows = pages.unionByName(revisit_refs, allowMissingColumns=True)
        rows = rows.withColumn(
            "shard", _page_shard_id(digests, shard_bytes, min_shards)
        )
        sort_keys = ["shard", "page_id", "payload", "url"]
        sorted_rows = rows.repartition("shard").sortWithinPartitions(*sort_keys)
        commit_manifest(
            map_partitions(sorted_rows, write_shards, MANIFEST_SCHEMA), folder
        )
    return read_manifest(spark, folder, MANIFEST_SCHEMA)


def _find_original_pages(digests: DataFrame) -> DataFrame:
    """Return the page with the lowest id for each duplicated payload."""
    first_page = F.min(F.struct("page_id", "url")).alias("original")
    groups = digests.groupBy("digest").agg(first_page, F.count("*").alias("copies"))
    return groups.filter(F.col("copies") > 1).drop("copies")


def _revisit_references(digests: DataFrame, originals: DataFrame) -> DataFrame:
    duplicates = lookup_join(
        digests.select("page_id", "digest"), originals, ["digest"], "page_id"
    )
    return duplicates.filter(F.col("page_id") != F.col("original.page_id"))


def _page_shard_id(digests: DataFrame, shard_bytes: int, min_shards: int) -> Column:
    """Return a shard id column that splits `page_id` into ranges of roughly equal byte size.

    Spark's range partition bounds vary between runs, so these come from a deterministic,
    size-weighted sample based on a hash of the id. About 20 pages are sampled per shard, for at
    most `_MAX_SHARDS` shards.
    """
    weight = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = digests.agg(F.sum(weight)).first()[0] or 1
    n_shards = min(max(math.ceil(total_bytes / shard_bytes), min_shards), _MAX_SHARDS)
    uniform_hash = F.shiftrightunsigned(F.xxhash64("page_id"), 11) / 2**53
    sample = digests.filter(
        uniform_hash < weight * (n_shards * _SAMPLES_PER_SHARD / total_bytes)
    )
    sample_ids = np.sort(sample.select("page_id").toArrow()["page_id"].to_numpy())
    split_indices = np.arange(1, n_shards) * len(sample_ids) // n_shards
    bounds = np.unique(sample_ids[split_indices[split_indices < len(sample_ids)]])

    @F.arrow_udf("long")
    def assign_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, page_ids.to_numpy(), side="right"))

    return assign_shard("page_id")


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch[start : start + _ROW_BATCH_SIZE].to_pylist()


def _iter_page_records(rows: Iterable[dict], date: str) -> Iterator[tuple[int, bytes]]:
    for page_id, page_rows in groupby(rows, itemgetter("page_id")):
        originals, digest_counts = {}, Counter()
        for row in page_rows:
            if row["original"]:
                originals[row["digest"]] = OriginalPage(**row["original"])
                continue
            digest = sha256_hex(row["payload"])
            page = page_id, row["url"], row["payload"], digest
            yield page_id, build_page_record(
                *page, digest_counts[digest], originals.get(digest), date
            )
            digest_counts[digest] += 1


def _write_rolling_files(
    folder: ShardFolder,
    shard_id: int,
    records: Iterator[tuple[int, bytes]],
    date: str,
    max_bytes: int,
) -> Iterator[tuple]:
    """Write one shard's files, yielding a manifest row for each."""
    file_index, (page_id, record) = 0, next(records)
    while record:
        name = f"pages-{shard_id:05}-{file_index:05}.warc.gz"
        warcinfo = build_warcinfo_record(name, date)
        checksum = hashlib.sha256(warcinfo)
        n_pages = 0
        first_id = page_id
        with folder.create(name) as file:
            size = file.write(warcinfo)
            while record and (n_pages == 0 or size + len(record) <= max_bytes):
                size += file.write(record)
                checksum.update(record)
                n_pages, last_id = n_pages + 1, page_id
                page_id, record = next(records, (None, None))
        yield name, n_pages, first_id, last_id, size, checksum.hexdigest()
        file_index += 1


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed archives, streaming the records from each file.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes`, `payload_digest`,
    `payload` (null for revisits) and `file`. A corrupt record or truncated file fails the job.
    """

    def read_files(batches: Batches) -> Iterator[Columns]:
        for entry in _iter_rows(batches):
            yield from _read_file(ShardFolder(folder), entry["name"], entry["bytes"])

    return map_partitions(
        read_manifest(spark, folder, MANIFEST_SCHEMA), read_files, _PAGE_SCHEMA
    )


def _read_file(
    folder: ShardFolder, name: str, expected_bytes: int
) -> Iterator[Columns]:
    with folder.open(name) as file:
        if file.size() != expected_bytes:
            raise InvalidInputError(
                f"{name} has {file.size()} bytes instead of {expected_bytes}"
            )
        pages, buffered_bytes = [], 0
        for page in parse_pages(
            io.BufferedReader(pa.CompressedInputStream(file, "gzip"), 2**20)
        ):
            pages.append((*page, name))
            buffered_bytes += page.payload_bytes + _HEADER_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield list(zip(*pages))
                pages, buffered_bytes = [], 0
        if pages:
            yield list(zip(*pages))
