"""Read and write token ids as flat binary files that can be memory-mapped for training.

Each shard consists of three headerless little-endian arrays:

    <name>.tokens     concatenated token ids of its documents; uint16 if they fit, else uint32
    <name>.offsets    uint64: each document's start offset in the shard, plus the final end offset
    <name>.doc_ids    int64: document ids in ascending order

The manifest records each shard's `base`, the total token count of all preceding shards.
Concatenating the `.tokens` files in name order produces the full corpus.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachbook.errors import InvalidInputError
from breachbook.llm.packing import END_ID
from breachbook.llm.ragged import Ragged
from breachbook.llm.shard_files import (
    ShardFolder,
    commit_manifest,
    read_manifest,
    require_uncommitted,
)
from breachbook.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    text_bytes,
    text_slices,
)
from breachbook.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID,
    broadcast_tokenizer,
    library_encoder,
)

_SHARD_SCHEMA = "name string, id_bytes int, documents long, tokens long"
MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, base long"
_OFFSET = np.dtype("<u8")
_DOC_ID = np.dtype("<i8")
_TOKENS_PER_READ = 2**21

_Slices = Iterable[tuple[np.ndarray, Ragged]]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_tokens: int = 2**29,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, write in `doc_id` order and return the manifest.

    Each task writes one `doc_id` range, rolling over to a new shard once the current one reaches
    `shard_tokens`. Null or empty text produces only `end_id`. Rows with duplicate ids are all
    written, ordered by text; rows with a null id are dropped. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    require_uncommitted(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    dtype = _smallest_token_dtype(json.loads(tokenizer.value), end_id)

    def write_shards(batches: Batches) -> Iterator[Columns]:
        slices = (
            (
                rows["doc_id"].to_numpy(),
                library_encoder(tokenizer.value).encode(texts, end_id),
            )
            for rows, texts in text_slices(
                batches, min(ENCODING_SLICE_BYTES, shard_tokens)
            )
        )
        for shard_index, first_slice in zip(count(), slices):
            name = f"shard-{TaskContext.get().partitionId():07}-{shard_index:05}"
            pending = chain([first_slice], slices)
            documents, tokens = _write_shard(
                ShardFolder(folder), name, pending, dtype, shard_tokens
            )
            yield [name], [dtype.itemsize], [documents], [tokens]

    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", text_bytes().alias("text")
    )
    sorted_rows = rows.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = map_partitions(sorted_rows, write_shards, _SHARD_SCHEMA)
    # The unpartitioned window is safe here: it only processes one small row per shard.
    base_offset = F.sum("tokens").over(Window.orderBy("name")) - F.col("tokens")
    commit_manifest(shards.withColumn("base", base_offset), folder)
    return read_manifest(spark, folder, MANIFEST_SCHEMA)


def _smallest_token_dtype(settings: dict, end_id: int) -> np.dtype:
    vocabulary = settings["model"]["vocab"]
    ids = vocabulary.values() if isinstance(vocabulary, dict) else [len(vocabulary) - 1]
    max_id = max(end_id, *ids, *(token["id"] for token in settings["added_tokens"]))
    return np.dtype("<u2" if max_id < 2**16 else "<u4")


def _write_shard(
    folder: ShardFolder, name: str, slices: _Slices, dtype: np.dtype, shard_tokens: int
) -> tuple[int, int]:
    documents = tokens = 0
    with (
        folder.create(f"{name}.tokens") as token_file,
        folder.create(f"{name}.offsets") as offset_file,
        folder.create(f"{name}.doc_ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET))
        for doc_ids, ids in slices:
            token_file.write(ids.values.astype(dtype))
            offset_file.write((tokens + ids.offsets[1:]).astype(_OFFSET))
            doc_id_file.write(doc_ids.astype(_DOC_ID))
            documents, tokens = documents + len(ids), tokens + len(ids.values)
            if tokens >= shard_tokens:
                break
    return documents, tokens


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    Token ids are returned as little-endian 32-bit integers, regardless of their stored width.
    The job fails if a file's size doesn't match the manifest.
    """

    def read_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(ShardFolder(folder), **shard)

    shards = read_manifest(spark, folder, MANIFEST_SCHEMA)
    return map_partitions(
        shards, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shard(
    folder: ShardFolder,
    name: str,
    id_bytes: int,
    documents: int,
    tokens: int,
    base: int,
) -> Iterator[Columns]:
    def open_array(suffix: str, size: int) -> pa.NativeFile:
        file = folder.open(f"{name}.{suffix}")
        if file.size() != size:
            raise InvalidInputError(
                f"{name}.{suffix} has {file.size()} bytes instead of {size}"
            )
        return file

    with (
        open_array("tokens", tokens * id_bytes) as token_file,
        open_array("offsets", (documents + 1) * _OFFSET.itemsize) as offset_file,
        open_array("doc_ids", documents * _DOC_ID.itemsize) as doc_id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET)
        doc_ids = np.frombuffer(doc_id_file.read_buffer(), _DOC_ID)
        start = 0
        while start < documents:
            stop = int(np.searchsorted(offsets, offsets[start] + _TOKENS_PER_READ))
            bounds = offsets[start : stop + 1].astype(np.int64)
            buffer = token_file.read_buffer((bounds[-1] - bounds[0]) * id_bytes)
            ids = Ragged(
                np.frombuffer(buffer, f"<u{id_bytes}").astype(TOKEN_ID),
                bounds - bounds[0],
            )
            yield doc_ids[start:stop].copy(), base + bounds[
                :-1
            ], ids.lengths, ids.to_binary()
            start = stop
