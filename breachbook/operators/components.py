"""Connected components, with an iteration count that grows far slower than the graph diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.operators.joins import fits_broadcast, lookup_join
from breachbook.session import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each connected non-root `node` to its `root`, the smallest node in its component.

    `edge_list` has two columns of node ids. Each iteration connects nodes to their smallest
    neighbors until the graph is a star forest, without collecting adjacency lists (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014).
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = stage(edges.filter(F.col("node") != F.col("root")).distinct())
    # The edge count never grows, so one size check covers all iterations.
    can_broadcast = fits_broadcast(edges)
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges, can_broadcast), can_broadcast))
    return edges


def _with_smallest_neighbor(
    edges: DataFrame, join_key: str, salt_by: str, can_broadcast: bool
) -> DataFrame:
    """Add `smallest`: the minimum neighbor with a lower id than the `join_key` node, if any."""
    min_neighbors = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )
    return lookup_join(edges, min_neighbors, [join_key], salt_by, "left", can_broadcast)


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbors to its smallest neighbor, if it has a smaller one."""
    joined = _with_smallest_neighbor(edges, "root", "node", can_broadcast)
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = _with_smallest_neighbor(edges, "node", "root", can_broadcast)
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has at most one root and no root has an outgoing edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "node").alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("edges") > 1)).isEmpty()
