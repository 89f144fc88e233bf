"""Cluster misspelled and truncated labels into connected components at edit distance 1.

Signatures avoid pairwise comparison. Each label gets one signature per gap (wildcard) position:
in place of each character, and between characters. Two distinct labels share a signature if and
only if they differ by one substitution, insertion or deletion. Linking each label to the minimum
node ID with the same signature therefore yields the same clusters as comparing all pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachbook.operators.components import connected_components
from breachbook.operators.joins import lookup_join
from breachbook.quality.labels import most_frequent_label, count_labels
from breachbook.session import materialize, shuffle_partitions

# Fixed-vocabulary columns. Strain names and vulnerability IDs can validly differ by one character.
FUZZY_MATCH_FIELDS = (
    "country",
    "target_industry",
    "attack_source",
    "defense_mechanism",
)

# Signatures contain a literal chunk of this many characters; the rest of the label is hashed.
_CHUNK_LENGTH = 48


def cluster_spellings(
    incidents: DataFrame, columns: Sequence[str] = FUZZY_MATCH_FIELDS
) -> DataFrame:
    """Return each non-empty label with its cluster's most frequent label and size."""
    label_counts = count_labels(incidents, columns).filter(F.col("label") != "")
    labels = materialize(
        label_counts.withColumn("node", F.monotonically_increasing_id())
    )
    members = labels.join(
        connected_components(_build_similarity_edges(labels)), "node", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "node"))
    clusters = members.groupBy("root").agg(
        most_frequent_label().alias("suggested_label"),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(members, materialize(clusters), ["root"], "node").drop(
        "root", "node"
    )


def _build_similarity_edges(labels: DataFrame) -> DataFrame:
    """Link labels that share a signature. The alphabet size bounds the labels per signature."""
    chunk = F.col("stretch")
    gap = F.col("gap")
    gap_width = F.col("skipped")
    gap_positions = F.sequence(F.lit(0), F.length(chunk) - gap_width)
    signatures = (
        _split_into_chunks(labels)
        .withColumn("gap", F.explode(gap_positions))
        .select(
            "node",
            "context",
            F.left(chunk, gap).alias("before"),
            F.substr(chunk, gap + gap_width + 1).alias("after"),
        )
    )
    min_node = F.min("node").over(Window.partitionBy("context", "before", "after"))
    return signatures.select("node", min_node.alias("smallest"))


def _split_into_chunks(labels: DataFrame) -> DataFrame:
    """Split labels into chunks, each with a hash of the surrounding text as its `context`.

    `skipped` is 1 if the gap will replace a character and 0 if it will be inserted between two.
    Chunking avoids copying a very long label, such as pasted text, once per character.
    """
    label = F.col("label")
    start = F.col("start")
    gap_width = F.col("skipped")
    chunk_width = gap_width + _CHUNK_LENGTH
    gapless_length = F.length(label) - gap_width
    surrounding = [F.left(label, start), F.substr(label, start + chunk_width + 1)]
    context_hash = F.sha2(
        F.concat_ws(":", "field_name", gapless_length, start, *surrounding), 256
    )
    return (
        labels.repartition(shuffle_partitions(labels.sparkSession), "node")
        .withColumn("skipped", F.explode(F.lit([0, 1])))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), gapless_length, F.lit(_CHUNK_LENGTH))),
        )
        .select(
            "node",
            "skipped",
            F.unhex(context_hash).alias("context"),
            F.substr(label, start + 1, chunk_width).alias("stretch"),
        )
    )
