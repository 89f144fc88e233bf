"""Per-group argmax, argmin and top-k. Ties are broken by ascending label, with nulls last."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ColumnOrName
from breachbook.session import shuffle_partitions


def ascending(columns: Sequence[ColumnOrName]) -> list[Column]:
    """Return ascending sort expressions with nulls last. Strings sort in code point order."""
    return [F.asc_nulls_last(column) for column in columns]


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Keep each group's first `k` rows by `order_by`, with an optional one-based `rank` column.

    No task processes a whole group. For small `k`, Spark limits each group to `k` rows before the
    shuffle. For larger `k`, an extra step salts the groups and limits each salted subgroup first.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def limit_per_group(
        input_df: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("_place", row_number).filter(F.col("_place") <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(spark)))
        )
    top_k_df = limit_per_group(df, *keys)
    return (
        top_k_df.withColumnRenamed("_place", rank) if rank else top_k_df.drop("_place")
    )


def argmax_per_group(
    df: DataFrame, keys: Sequence[str], score: ColumnOrName, label: str
) -> DataFrame:
    """Keep the row with the highest score in each group."""
    return first_per_group(df, keys, [F.desc(score), *ascending([label])])


def argmin_per_group(
    df: DataFrame, keys: Sequence[str], score: ColumnOrName, label: str
) -> DataFrame:
    """Keep the row with the lowest score in each group."""
    return first_per_group(df, keys, ascending([score, label]))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    score: ColumnOrName,
    labels: Sequence[str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep each group's top `k` rows by score. Ranks start at 1 and are unique, even for ties."""
    return first_per_group(df, keys, [F.desc(score), *ascending(labels)], k, rank)


def top_k_distinct_scores(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    labels: Sequence[str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep one row for each of a group's `k` highest distinct scores."""
    deduplicated = first_per_group(df, [*keys, score], ascending(labels))
    return top_k_per_group(deduplicated, keys, score, [], k, rank)
