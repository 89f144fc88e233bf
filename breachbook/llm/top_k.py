"""Exact top-k maximum inner product search over integer vectors.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size; neither
side is broadcast. Each task runs a tiled matrix multiplication of one block and one shard, keeping
only the top `k` per query. These partial results are combined by tree aggregation, so no step holds
more than a few top-k lists per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.llm.ragged import Ragged, offsets_of
from breachbook.llm.tasks import ship_package
from breachbook.session import shuffle_partitions

_SCORES_PER_TILE = 2**21
# Inner products are exact in float64 as long as both norms are below this threshold.
_MAX_EXACT_NORM = 2.0**26
_MAX_SCORE = np.iinfo(np.int64).max
_NO_SCORE = np.iinfo(np.int64).min


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each `embedding` component x to floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    Components are clamped to the 64-bit range. Other columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = 2**21,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs use the schema returned by `quantize`. Ties are broken by ascending id, and
    self-matches are excluded by id. Shorter vectors are zero-padded, and scores are clamped to the
    64-bit range. Identical rows are deduplicated. Distinct vectors that share an id are separate
    candidates, but form a single query that takes the top scores across all of them. If either
    input is empty, the result is empty.

    Each block or shard holds about `block_values` components. Partial top-k lists are merged
    `fan_in` at a time.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    ship_package(queries.sparkSession)
    n_blocks = _partition_count(queries, block_values)
    n_tasks = shuffle_partitions(queries.sparkSession)
    n_shards = max(
        _partition_count(candidates, block_values), math.ceil(n_tasks / n_blocks)
    )
    query_groups = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    candidate_groups = _partition_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda key, block, shard: _search_shard(key[1], block, shard, k),
        "query_id long, shard long, negated array<long>, vec_id array<long>",
    )
    partials = hits.select(
        "query_id", "shard", F.arrays_zip("negated", "vec_id").alias("best")
    )
    top_k = _tree_merge(partials, n_shards, k, fan_in).select(
        "query_id", F.posexplode("best")
    )
    rank = (F.col("pos") + 1).alias("rank")
    score = (-F.col("col.negated")).alias("score")
    return top_k.select("query_id", rank, "col.vec_id", score)


def _partition_count(vectors: DataFrame, block_values: int) -> int:
    n_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(math.ceil(n_rows * (width or 1) / block_values), 1)


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each vector a hash partition and replicate it to every partition of the other side."""
    return vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).alias(partition_col),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))).alias(
            replica_col
        ),
        F.col("vec_id").alias("id"),
        F.col("vector").alias("components"),
    )


def _tree_merge(partials: DataFrame, n_shards: int, k: int, fan_in: int) -> DataFrame:
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
    merged = partials.groupBy(
        "query_id", F.expr(f"shard div {fan_in}").alias("shard")
    ).agg(top_k)
    if n_shards <= fan_in:
        return merged
    return _tree_merge(merged, math.ceil(n_shards / fan_in), k, fan_in)


def _search_shard(
    shard_id: pa.Scalar, block: pa.Table, shard: pa.Table, k: int
) -> pa.Table:
    """Return each query's top `k` in one shard, negating scores so that the highest sort first."""
    lengths = (pc.list_value_length(table["components"]) for table in (block, shard))
    as_matrix = partial(
        _to_matrix, width=max(pc.max(dims).as_py() or 1 for dims in lengths)
    )
    (query_ids, queries), (vec_ids, candidates) = as_matrix(block), as_matrix(shard)
    k = min(k, len(vec_ids))
    scores, indices = np.empty((2, len(query_ids), k), np.int64)
    rows_per_tile = max(_SCORES_PER_TILE // max(len(vec_ids), 1), 1)
    for start in range(0, len(query_ids) if k else 0, rows_per_tile):
        rows = slice(start, start + rows_per_tile)
        tile = _inner_products(queries[rows], candidates)
        tile[query_ids[rows, None] == vec_ids] = _NO_SCORE
        scores[rows], indices[rows] = _select_top_k(tile, k)
    has_score = scores != _NO_SCORE
    offsets = offsets_of(has_score.sum(axis=1))
    columns = {"query_id": query_ids, "shard": pa.repeat(shard_id, len(query_ids))}
    for name, values in (("negated", -scores), ("vec_id", vec_ids[indices])):
        columns[name] = (
            Ragged(values[has_score], offsets).to_lists().cast(pa.list_(pa.int64()))
        )
    return pa.table(columns)


def _to_matrix(vectors: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate rows and return their ids and zero-padded vectors, sorted by id."""
    vectors = vectors.sort_by("id")
    rows = np.zeros((len(vectors), 1 + width), np.int64)
    rows[:, 0] = vectors["id"].to_numpy()
    has_value = (
        np.arange(width)
        < pc.list_value_length(vectors["components"]).to_numpy()[:, None]
    )
    rows[:, 1:][has_value] = pc.list_flatten(vectors["components"]).to_numpy()
    if (rows[1:, 0] == rows[:-1, 0]).any():
        rows = np.unique(rows, axis=0)
    return rows[:, 0], rows[:, 1:]


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute inner products in float64, using Python ints for the rare large-norm vectors."""
    left = queries.astype(float)
    right = candidates.astype(float)
    large_left, large_right = (
        np.einsum("ij,ij->i", x, x) >= _MAX_EXACT_NORM**2 for x in (left, right)
    )
    left[large_left], right[large_right] = 0, 0
    scores = (left @ right.T).astype(np.int64)
    if large_left.any():
        scores[large_left] = _bigint_inner_products(queries[large_left], candidates)
    if large_right.any():
        scores[:, large_right] = _bigint_inner_products(
            queries, candidates[large_right]
        )
    return scores


def _bigint_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.clip(
        queries.astype(object) @ candidates.astype(object).T, -_MAX_SCORE, _MAX_SCORE
    )


def _select_top_k(tile: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top `k` scores and their column indices, avoiding a full sort.

    Ties are broken by ascending column index.
    """
    cutoff = np.partition(tile, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(tile >= cutoff)
    order = np.lexsort((~tile[rows, columns], rows))
    top_indices = order[
        np.searchsorted(rows, np.arange(len(tile)))[:, None] + np.arange(k)
    ]
    return tile[rows[top_indices], columns[top_indices]], columns[top_indices]
