"""Pack tokenized documents into fixed-length sequences using shortest-pack-first packing.

The packing plan is computed from the histogram of chunk lengths (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021). Its size depends only on the sequence length, not on
the corpus size. Chunks are then assigned to slots in the plan by rank.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.llm.ragged import Ragged, offsets_of
from breachbook.llm.tasks import Columns, map_texts
from breachbook.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID,
    broadcast_tokenizer,
    library_encoder,
)
from breachbook.operators.ordering import number_rows
from breachbook.session import stage

SEQUENCE_LENGTH = 2048
END_ID = 1

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "per_pack",
    "first_sequence",
    "first_offset",
)


@dataclass
class PackingPattern:
    """A pack layout (`pieces`, the chunk count per length) and the number of `packs` using it."""

    pieces: Counter
    packs: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into chunks of at most `max_length` tokens.

    Each chunk has `doc_id`, `start`, `length`, `doc_tokens` and its `ids` as little-endian 32-bit
    integers. A null or empty text produces only the EOS token. Every row is processed, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batch(doc_ids: pa.Array, texts: Ragged) -> Columns:
        ids = library_encoder(tokenizer.value).encode(texts, eos_id)
        chunk_counts = -(-ids.lengths // max_length)
        doc = np.repeat(np.arange(len(ids)), chunk_counts)
        starts = (np.arange(len(doc)) - offsets_of(chunk_counts)[doc]) * max_length
        chunks = Ragged(
            ids.values, np.append(ids.offsets[doc] + starts, len(ids.values))
        )
        return (
            doc_ids.take(doc),
            starts,
            chunks.lengths,
            ids.lengths[doc],
            chunks.to_binary(),
        )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(docs, chunk_batch, schema, ENCODING_SLICE_BYTES)


def plan_packs(histogram: Mapping[int, int], max_length: int) -> list[PackingPattern]:
    """Assign chunks, longest first, to the shortest packs, or to new packs if they don't fit.

    Each length splits at most one pattern and adds at most two more, so there are at most
    `3 * max_length` patterns.
    """
    patterns: list[PackingPattern] = []
    heap: list[tuple[int, int]] = []

    def add_pattern(chunk_counts: Counter, n_packs: int) -> None:
        pack_length = sum(length * count for length, count in chunk_counts.items())
        if n_packs and pack_length:
            heapq.heappush(heap, (pack_length, len(patterns)))
            patterns.append(PackingPattern(chunk_counts, n_packs))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0][0] + length <= max_length:
            pack_length, index = heap[0]
            shortest = patterns[index]
            if shortest.packs > remaining:
                shortest.packs -= remaining
                add_pattern(shortest.pieces + Counter([length]), remaining)
                remaining = 0
            else:
                shortest.pieces[length] += 1
                heapq.heapreplace(heap, (pack_length + length, index))
                remaining -= shortest.packs
        per_pack = max_length // length
        add_pattern(Counter({length: per_pack}), remaining // per_pack)
        add_pattern(Counter({length: remaining % per_pack}), 1)
    return patterns


def _allocate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Assign a range of chunk ranks to each pattern slot. Ranks are 1-based, shortest first."""
    slots, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, per_pack in pattern.pieces.items():
            slots.append((length, first_sequence, offset, per_pack, pattern.packs))
            offset += length * per_pack
        first_sequence += pattern.packs
    assigned = 0
    for length, first_sequence, offset, per_pack, n_packs in sorted(slots):
        yield length, assigned + 1, assigned + per_pack * n_packs, per_pack, first_sequence, offset
        assigned += per_pack * n_packs


def assign_chunks_to_sequences(
    chunks: DataFrame, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add each chunk's 0-based `sequence_id` and its `offset` in that sequence, leaving no gaps.

    Chunks are ranked by `length`, `doc_id`, `start` and a row hash, so the result doesn't depend
    on input partitioning. Range partitioning spreads a common length across many tasks. Existing
    `sequence_id` and `offset` columns are replaced, and all others are preserved. Raises
    `ValueError` if a length is not between 1 and `max_length`.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, max_length), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )
    plan = np.array(list(_allocate_slots(plan_packs(histogram, max_length))), np.int64)
    columns = dict(zip(_SLOT_COLUMNS, plan.reshape(-1, len(_SLOT_COLUMNS)).T))
    slots = chunks.sparkSession.createDataFrame(pa.table(columns))

    order_by = ["length", "piece.doc_id", "piece.start", F.xxhash64("piece")]
    ranked = number_rows(
        chunks.select("length", F.struct("*").alias("piece")), order_by, "rank"
    )
    assigned = ranked.join(F.broadcast(slots), "length")
    assigned = assigned.filter(
        F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    )
    return assigned.select(
        "piece.*",
        F.expr("first_sequence + (rank - first_rank) div per_pack").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_pack * length").alias(
            "offset"
        ),
    )


def build_sequences(
    assigned_chunks: DataFrame, max_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate assigned chunks into `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    The ids are padded to `max_length` with `pad_id`, unless the token count is a power of two.
    """
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    n_tokens = F.col("n_tokens")
    n_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(max_length)
        * TOKEN_ID.itemsize
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array(pad_id, TOKEN_ID).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(ids, n_bytes.cast("int"), padding).alias("ids"),
    )
