"""Compute each incident's anomaly score relative to its peers: incidents of the same attack type.

Each feature is binned: categorical features by exact value, including null, and numeric features by
order of magnitude. A feature's surprisal is the log ratio of the modal bin's frequency to that of
the incident's bin within the peer group, and the score is the sum over features (Goldstein and
Dengel, "Histogram-based Outlier Score", 2012). Every peer group is smoothed with a small prior
drawn from the whole archive, so an incident without peers is scored against the global distribution.
"""

from collections.abc import Collection
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import sum_or_zero
from breachbook.operators.aggregates import group_count
from breachbook.operators.filters import drop_nulls
from breachbook.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from breachbook.schema import LABEL_FIELDS
from breachbook.session import shuffle_partitions, stage

PRIOR_INCIDENTS = 20
ROWS_PER_TASK = 500_000

# Estimated broadcast size of a cell and its surprisal, excluding string data.
_CELL_BYTES = 128


def score_incidents(
    incidents: DataFrame,
    prior_incidents: int = PRIOR_INCIDENTS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each incident's `unusual_score` and its top contributing feature, `main_reason`.

    A null numeric feature contributes nothing. An incident that is typical in every feature scores
    0 and has a null reason. Regardless of archive size, each task joins or aggregates at most about
    `rows_per_task` rows.
    """
    features = _feature_bins()
    binned = incidents.select(
        "incident_id",
        "attack_type",
        *(value.alias(name) for name, value in features.items()),
    )
    surprisals = _compute_surprisal(_explode_cells(binned, features), prior_incidents)
    scored = _join_surprisal(binned, features, surprisals, rows_per_task)
    max_surprisal = F.greatest(*features)
    reasons = (F.when(F.col(name) == max_surprisal, name) for name in features)
    return scored.select(
        "incident_id",
        "attack_type",
        sum(map(F.col, features)).alias("unusual_score"),
        F.when(max_surprisal > 0, F.coalesce(*reasons)).alias("main_reason"),
    )


def _feature_bins() -> dict[str, Column]:
    """Return each feature's bin as a string column. Only missing numeric values get a null bin."""
    labels = [name for name in LABEL_FIELDS if name != "attack_type"]
    dollars = F.col("financial_loss").cast("double") * 1e6
    users = F.col("affected_users")
    return {name: F.concat_ws("=", F.lit(""), name) for name in labels} | {
        "financial_loss": _log2_bin(dollars),
        "affected_users": _log2_bin(users),
        "resolution_hours": _log2_bin(F.col("resolution_hours")),
        "loss_per_user": _log2_bin(F.when(users > 0, dollars / users)),
    }


def _log2_bin(value: Column) -> Column:
    """Bin a value by powers of two, with separate bins for negative values."""
    exponent = F.floor(F.log2(1 + F.abs(value.cast("double"))))
    return (exponent * 2 + (value < 0).cast("int")).cast("string")


def _cell(feature: Column, bin_col: str) -> Column:
    return F.struct(
        "attack_type", feature.alias("trait"), F.col(bin_col).alias("bin")
    ).alias("cell")


def _explode_cells(binned: DataFrame, features: Collection[str]) -> DataFrame:
    """Explode each incident into one row per histogram `cell`: (attack type, feature, bin)."""
    bins = F.posexplode(F.array(*features)).alias("trait", "bin")
    non_null = drop_nulls(binned.select("incident_id", "attack_type", bins), ["bin"])
    return non_null.select("incident_id", _cell(F.col("trait"), "bin"))


def _compute_surprisal(cells: DataFrame, prior_incidents: int) -> DataFrame:
    """Compute the row count (`rows`) and surprisal (`surprise`) of each observed cell."""
    counts = stage(
        group_count(cells, ["cell"], "rows").withColumns(
            {
                "anywhere": F.struct("cell.trait", "cell.bin"),
                "histogram": F.struct("cell.attack_type", "cell.trait"),
            }
        )
    )
    global_counts = stage(
        counts.groupBy("anywhere").agg(F.sum("rows").alias("overall_rows"))
    )
    # Small enough to broadcast: one row for each of the nine features.
    feature_stats = global_counts.groupBy("anywhere.trait").agg(
        F.sum("overall_rows").alias("all_rows"),
        F.max("overall_rows").alias("commonest_rows"),
    )
    joined = lookup_join(counts, global_counts, ["anywhere"], "histogram")
    joined = joined.join(
        F.broadcast(feature_stats), F.col("cell.trait") == F.col("trait")
    )
    prior = prior_incidents / F.col("all_rows")
    support = F.col("rows") - 1 + prior * F.col("overall_rows")
    modal_support = F.max(F.greatest(support, prior * F.col("commonest_rows"))).alias(
        "usual"
    )
    peer_stats = stage(
        joined.groupBy("histogram").agg(modal_support, F.sum("rows").alias("peer_rows"))
    )
    with_peer_stats = lookup_join(
        joined, peer_stats, ["histogram"], "anywhere", same_keys_as=counts
    )
    # Weight an incident's contribution to its own bin by its peer group's share of the archive.
    self_weight = F.col("peer_rows") / F.col("all_rows")
    surprisal = F.log((F.col("usual") + self_weight) / (support + self_weight))
    return stage(with_peer_stats.select("cell", "rows", surprisal.alias("surprise")))


def _join_surprisal(
    binned: DataFrame,
    features: Collection[str],
    surprisals: DataFrame,
    rows_per_task: int,
) -> DataFrame:
    """Replace each bin with its surprisal, taking the maximum per incident ID and attack type.

    Common cells are broadcast, so an incident is shuffled as one row plus one for each rare cell.
    A cell is common if its share of all rows is at least its share of the broadcast size limit.
    This guarantees that the common cells fit within the limit and that no rare cell is a hot key.
    """
    row_count = F.col("rows")
    feature_index = F.col("cell.trait")
    total_rows = surprisals.agg(sum_or_zero(row_count)).first()[0]
    cell_bytes = _CELL_BYTES + F.octet_length(
        F.concat_ws("", "cell.attack_type", "cell.bin")
    )
    is_common = row_count >= cell_bytes * (total_rows / MAX_BROADCAST_BYTES)
    # The first feature is categorical, so every incident has a bin for it.
    incident_rows, rare_rows = surprisals.agg(
        sum_or_zero(F.when(feature_index == 0, row_count)),
        sum_or_zero(F.when(~is_common, row_count)),
    ).first()

    def repartition_by_size(df: DataFrame, key: str, num_rows: int) -> DataFrame:
        num_partitions = max(
            shuffle_partitions(df.sparkSession), ceil(num_rows / rows_per_task)
        )
        return df.repartition(num_partitions, key)

    common = F.broadcast(surprisals.filter(is_common).select("cell", "surprise"))
    common_scores = binned
    for index, name in enumerate(features):
        joined = common_scores.select("*", _cell(F.lit(index), name)).join(
            common, "cell", "left"
        )
        common_scores = joined.withColumn(name, F.col("surprise")).select(
            binned.columns
        )

    rare = repartition_by_size(surprisals.filter(~is_common), "cell", rare_rows).hint(
        "merge"
    )
    # A stored struct has nullable fields. An implicit cast in the join would add another shuffle.
    nullable_cell = F.col("cell").cast(surprisals.schema["cell"].dataType)
    rare_cells = (
        _explode_cells(binned, features)
        .join(common, "cell", "anti")
        .withColumn("cell", nullable_cell)
    )
    rare_joined = repartition_by_size(rare_cells, "cell", rare_rows).join(rare, "cell")
    rare_scores = rare_joined.select(
        "incident_id",
        "cell.attack_type",
        *(
            F.when(feature_index == i, F.col("surprise")).alias(name)
            for i, name in enumerate(features)
        ),
    )
    partial_scores = repartition_by_size(
        common_scores.unionByName(rare_scores), "incident_id", incident_rows + rare_rows
    )
    return partial_scores.groupBy("incident_id", "attack_type").agg(
        *(F.coalesce(F.max(name), F.lit(0.0)).alias(name) for name in features)
    )
