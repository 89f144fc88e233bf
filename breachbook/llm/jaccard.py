"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

1. A fixed-size table of hashed counts orders all shingles by ascending frequency.
2. Documents with identical shingle sets are grouped by digest and reduced to one representative.
3. Each shingle found in at least two documents' prefixes is assigned a *candidate group* (the
   `home` column). Documents are added to the groups of their prefix shingles, so every similar
   pair shares a group. Prefixes include some slack, which lets a document skip the groups of a
   few shingles shared by chance; most documents then belong to no group.
4. Tasks join *tiles* of bounded size using the filters in `shingles`. When computing components,
   they return only a spanning forest instead of all pairs.

A group too large for one tile is split into blocks, and adjacent blocks are first joined in a
ring. That connects most of the group, so only members outside its largest component then need to
be compared with all the others.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from breachbook.llm.ragged import Ragged
from breachbook.llm.shingles import (
    similarity_join_labels,
    similarity_join_pairs,
    rarest_prefixes,
    shingle_sets,
    prefix_slack,
)
from breachbook.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_texts,
    text_bytes,
    text_slices,
    rebatch_by_key,
)
from breachbook.operators.components import connected_components
from breachbook.operators.joins import broadcast_if_small
from breachbook.session import stage, temporary_stages

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK_SHINGLES = 2**19

_STRIPES, _STRIPE_CELLS = 1024, 4096
# Fixed cost of each document in a tile, added to its shingle count.
_DOCUMENT_OVERHEAD = 64

_Stage = Callable[[DataFrame], DataFrame]


def near_duplicate_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Two documents are connected if their `width`-word shingle sets have a Jaccard similarity of at
    least `percent`%. A tile holds two blocks of about `block_shingles` shingles each; this setting
    doesn't affect the result.

    A null or wordless text has no shingles and no edges. Rows with the same id form one node with
    the union of their edges. A row with a null id has no edges and a null component. Other columns
    are ignored.
    """
    with temporary_stages(docs.sparkSession) as stage_temp:
        join = _SimilarityJoin(docs, width, percent, block_shingles, stage_temp)
        roots = connected_components(
            join.copies.union(join.forests(_ring_tiles(join.members)))
        )
        # With up to three blocks, the ring has already compared every pair of blocks.
        pending = join.members.filter(F.col("blocks") > 3)
        if not pending.isEmpty():
            tiles = _cross_component_tiles(
                stage_temp(_with_component_labels(pending, roots)),
                block_shingles,
                stage_temp,
            )
            roots = connected_components(roots.union(join.forests(tiles)))
        return stage(
            _with_component_labels(join.sizes, roots).withColumnRenamed(
                "label", "component_id"
            )
        )


def similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the edges of `near_duplicate_components`: `doc_id`, `linked` (smaller id), `is_copy`.

    Documents with identical shingle sets are paired only with the smallest id among them, which
    represents them in all other pairs. Near duplicates are all paired with each other, so a large
    cluster produces a large result.
    """
    with temporary_stages(docs.sparkSession) as stage_temp:
        join = _SimilarityJoin(docs, width, percent, block_shingles, stage_temp)
        singletons = join.members.withColumn("label", F.col("doc_id"))
        pairs = join.pairs(
            _cross_component_tiles(singletons, block_shingles, stage_temp)
        )
        near_duplicates = pairs.filter(F.col("doc_id") != F.col("linked")).distinct()
        duplicates = join.copies.withColumn("is_copy", F.lit(True))
        return stage(
            duplicates.union(near_duplicates.withColumn("is_copy", F.lit(False)))
        )


def deduplicate_by_component(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, one with the smallest text is kept. All null-id rows are kept.
    """
    components = near_duplicate_components(docs, width, percent)
    canonical = components.filter(F.col("doc_id") == F.col("component_id"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical, "doc_id", "semi"
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    deduplicated = (
        rows.withColumn("place", rank).filter(F.col("place") == 1).select("row.*")
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


class _SimilarityJoin:
    """Holds set `sizes`, duplicate edges (`copies`) and group `members`, and runs tile joins."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        percent: int,
        block_shingles: int,
        stage_temp: _Stage,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")
        frequencies = docs.sparkSession.sparkContext.broadcast(
            _count_shingles(docs, width)
        )
        self._docs = docs.select("doc_id", "text")
        self._frequencies = frequencies
        self._width, self._percent = width, percent

        def compute_signatures(doc_ids: pa.Array, texts: Ragged) -> Columns:
            sets = shingle_sets(texts, width)
            prefixes = rarest_prefixes(sets, frequencies.value, percent)
            return (
                doc_ids,
                sets.lengths,
                list(map(xxh3_128_digest, sets)),
                prefixes.to_lists(),
            )

        schema = "doc_id long, n_shingles long, digest binary, prefix array<long>"
        signatures = stage_temp(map_texts(docs, compute_signatures, schema))
        valid = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        canonical = stage_temp(
            valid.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
        )
        matches = valid.join(
            canonical.select("digest", F.col("doc_id").alias("linked")), "digest"
        )
        self.sizes = signatures.select("doc_id", "n_shingles")
        self.copies = matches.filter(F.col("doc_id") != F.col("linked")).select(
            "doc_id", "linked"
        )
        self.members = stage_temp(
            _build_candidate_groups(
                valid, canonical, percent, block_shingles, stage_temp
            )
        )

    def forests(self, tiles: DataFrame) -> DataFrame:
        """Return a spanning forest per tile, linking each label to its component's smallest."""

        def find_edges(
            sets: Ragged, labels: np.ndarray, *join_args: object
        ) -> Iterator[Columns]:
            roots = similarity_join_labels(sets, labels, *join_args)
            yield np.unique(np.array([labels, roots])[:, labels != roots], axis=1)

        return self._map_tiles(tiles, find_edges)

    def pairs(self, tiles: DataFrame) -> DataFrame:
        """Return the label pairs of all similar documents within each tile."""

        def find_edges(
            sets: Ragged, labels: np.ndarray, *join_args: object
        ) -> Iterator[Columns]:
            for row, matches in similarity_join_pairs(sets, *join_args):
                endpoints = labels[row], labels[matches]
                yield np.maximum(*endpoints), np.minimum(*endpoints)

        return self._map_tiles(tiles, find_edges)

    def _map_tiles(
        self, tiles: DataFrame, join_fn: Callable[..., Iterator[Columns]]
    ) -> DataFrame:
        """Shuffle texts by tile and call `join_fn(sets, labels, frequencies, percent)` per tile."""
        frequencies = self._frequencies
        width = self._width
        percent = self._percent

        def process_partition(batches: Batches) -> Iterator[Columns]:
            for rows in rebatch_by_key(batches, "tile"):
                slices = (
                    shingle_sets(texts, width) for _, texts in text_slices([rows])
                )
                sets = Ragged.from_rows(
                    [row for chunk in slices for row in chunk], np.int64
                )
                yield from join_fn(
                    sets, rows["label"].to_numpy(), frequencies.value, percent
                )

        doc_tiles = stage(
            tiles.groupBy("doc_id", "label").agg(F.collect_set("tile").alias("tiles"))
        )
        joined = self._docs.join(broadcast_if_small(doc_tiles), "doc_id")
        rows = joined.select(
            F.explode("tiles").alias("tile"), "label", text_bytes().alias("text")
        )
        sorted_rows = rows.repartition("tile").sortWithinPartitions("tile")
        return map_partitions(
            sorted_rows, process_partition, "doc_id long, linked long"
        )


def _count_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Return log-scaled shingle counts for the corpus in a fixed number of hash buckets.

    The join is correct under any shingle ordering; a good one only reduces the candidate count.
    """

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buckets = np.zeros(_STRIPES * _STRIPE_CELLS, np.uint32)
        for _, texts in text_slices(batches):
            np.add.at(
                buckets, shingle_sets(texts, width).values % len(buckets), np.uint32(1)
            )
        stripes = buckets.reshape(_STRIPES, -1)
        used = np.flatnonzero(stripes.any(axis=1))
        yield used, [
            row.astype(np.min_scalar_type(row.max())).tobytes() for row in stripes[used]
        ]

    def sum_counts(batches: Batches) -> Iterator[Columns]:
        totals = defaultdict(partial(np.zeros, _STRIPE_CELLS))
        for batch in batches:
            for stripe, counts in zip(*batch.to_pydict().values()):
                totals[stripe] += np.frombuffer(
                    counts, f"u{len(counts) // _STRIPE_CELLS}"
                )
        scaled = (
            np.minimum(np.log1p(total) * 2048, 2**16 - 1) for total in totals.values()
        )
        yield list(totals), [row.astype(np.uint16).tobytes() for row in scaled]

    schema = "stripe int, counts binary"
    partials = map_partitions(
        docs.select(text_bytes().alias("text")), count_partition, schema
    )
    frequencies = np.zeros((_STRIPES, _STRIPE_CELLS), np.uint16)
    for stripe, counts in map_partitions(
        partials.repartition("stripe"), sum_counts, schema
    ).collect():
        frequencies[stripe] = np.frombuffer(counts, np.uint16)
    return frequencies.ravel()


def _build_candidate_groups(
    sets: DataFrame,
    canonical: DataFrame,
    percent: int,
    block_shingles: int,
    stage_temp: _Stage,
) -> DataFrame:
    """Return `home`, its `blocks` count, `doc_id` and `weight` for groups of two or more sets.

    A shingle's group key (`home`) is the smallest `doc_id` whose prefix contains it, so near
    duplicates, which share many shingles, fall into few groups. Both sides of each join are
    materialized, which lets Spark split skewed partitions.
    """
    postings = sets.select("doc_id", F.explode("prefix").alias("token"))
    tokens = postings.groupBy("token").agg(
        F.min("doc_id").alias("home"), F.count("*").alias("n")
    )
    groups = stage_temp(tokens.filter(F.col("n") > 1).drop("n"))
    hits = (
        postings.join(groups, "token")
        .groupBy("doc_id", "home")
        .count()
        .join(canonical, "doc_id")
    )
    by_hit_count = Window.partitionBy("doc_id", "digest").orderBy("count", "home")
    exceeds_slack = F.sum("count").over(by_hit_count) > prefix_slack(
        F.col("n_shingles"), percent
    )
    candidates = hits.withColumn("is_needed", exceeds_slack).filter("is_needed")
    weight = (F.col("n_shingles") + _DOCUMENT_OVERHEAD).alias("weight")
    members = stage_temp(candidates.select("home", "doc_id", weight))

    n_blocks = _block_count(F.sum("weight"), F.count("*"), block_shingles)
    sizes = members.groupBy("home").agg(
        n_blocks.alias("blocks"), F.count("*").alias("n")
    )
    return members.join(stage_temp(sizes.filter(F.col("n") > 1).drop("n")), "home")


def _block_count(weight: Column, n_members: Column, block_shingles: int) -> Column:
    return F.least(F.ceil(weight / block_shingles), n_members)


def _with_component_labels(docs: DataFrame, roots: DataFrame) -> DataFrame:
    joined = docs.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("label", F.coalesce("root", "doc_id")).drop("root")


def _ring_tiles(members: DataFrame) -> DataFrame:
    """Assign a small group to one tile; in larger groups, pair adjacent blocks in a ring."""
    n_tiles = F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1)
    block = F.pmod(F.xxhash64("doc_id"), n_tiles)
    tiles = F.array_distinct(
        F.array(*(F.xxhash64("home", (block + n) % n_tiles) for n in (0, 1)))
    )
    return members.select(
        "doc_id", F.col("doc_id").alias("label"), F.explode(tiles).alias("tile")
    )


def _cross_component_tiles(
    members: DataFrame, block_shingles: int, stage_temp: _Stage
) -> DataFrame:
    """Pair each block outside a group's largest component with every block in the group."""
    weight = F.sum("weight").alias("weight")
    size = F.count("*").alias("size")
    components = members.groupBy("home", "label").agg(weight, size)
    largest = F.max(F.struct("weight", "label", "size"))
    remainder = F.sum("weight") - largest["weight"], F.sum("size") - largest["size"]
    groups = components.groupBy("home").agg(
        largest["label"].alias("main"),
        _block_count(*remainder, block_shingles).alias("outer"),
        _block_count(largest["weight"], largest["size"], block_shingles).alias("inner"),
    )
    outer = F.col("outer")
    inner = F.col("inner")
    doc_hash = F.xxhash64("doc_id")
    is_outside = F.col("label") != F.col("main")
    block = F.when(is_outside, F.pmod(doc_hash, outer)).otherwise(
        outer + F.pmod(doc_hash, inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outside, outer + inner).otherwise(outer) - 1
    )
    paired = members.join(stage_temp(groups.filter(outer > 0)), "home")
    paired = paired.withColumn("partner", F.explode(paired_blocks))
    tile = F.xxhash64("home", F.least(block, "partner"), F.greatest(block, "partner"))
    return paired.select("doc_id", "label", tile.alias("tile"))
