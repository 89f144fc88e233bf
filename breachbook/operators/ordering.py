"""Sorting, row numbering and running totals that never shuffle a whole table or group to one task."""

from collections.abc import Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ColumnOrName
from breachbook.operators.ranking import ascending
from breachbook.session import materialize, shuffle_partitions

# Part files are numbered with five digits; beyond that, file names don't sort in partition order.
_MAX_RANGE_PARTITIONS = 100_000
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based row index within each partition."""
    return F.monotonically_increasing_id() % 2**_ROW_BITS


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort lexicographically by one key cast to string, so the year 21 sorts after 2025."""
    return df.orderBy(*ascending([F.col(key).cast("string")]))


def sort_by_composite_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by each key column in turn, which differs from sorting by the concatenated key."""
    return df.orderBy(*ascending(keys))


def range_partition(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Sort `df` into roughly equal range partitions and add the partition id as `slice`.

    Range boundaries are sampled and differ between runs, so the result is checkpointed.
    """
    sort_order = ascending(keys)
    if shuffle_partitions(df.sparkSession) > _MAX_RANGE_PARTITIONS:
        partitioned_df = df.repartitionByRange(_MAX_RANGE_PARTITIONS, *sort_order)
    else:
        partitioned_df = df.repartitionByRange(*sort_order)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_order)
    return materialize(sorted_df.withColumn("slice", F.spark_partition_id()))


def number_rows(
    df: DataFrame, keys: Sequence[str], name: str = "position"
) -> DataFrame:
    """Sort `df` and add a one-based global row number. Writing it as is keeps the files in order.

    Each partition offsets its local row index by the sizes of the preceding partitions. Only those
    sizes are collected to the driver: one count for each of up to `_MAX_RANGE_PARTITIONS` ranges.
    """
    partitioned_df = range_partition(df, keys)
    sizes = partitioned_df.groupBy("slice").count().toArrow().sort_by("slice")
    offsets = pc.subtract(pc.cumulative_sum(sizes["count"]), sizes["count"])
    offsets_df = df.sparkSession.createDataFrame(sizes.set_column(1, "_start", offsets))
    indexed_df = partitioned_df.withColumn("_row", row_index_in_partition())
    joined = indexed_df.join(F.broadcast(offsets_df), "slice", "left")
    return joined.select(*df.columns, (F.col("_start") + F.col("_row") + 1).alias(name))


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk_id: Column,
    running: Mapping[str, Column],
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and lead values within groups that are too large for one task.

    The `order_by` columns must be unique within a group. `chunk_id` splits each group into chunks
    of bounded size and must be non-decreasing in that order. Each chunk is scanned independently,
    then adjusted using one summary row per chunk.

    Each entry in `running` adds a cumulative sum through the current row, plus the group total
    as `<name>_total`. Each entry in `following` adds the expression's value from the next row in
    the group.
    """
    following = following or {}
    chunked_df = df.withColumn("_piece", F.struct(*keys, chunk_id.alias("_number")))

    chunk_summaries = chunked_df.groupBy("_piece").agg(
        *(F.sum(value).alias(name) for name, value in running.items()),
        *(
            F.min_by(value, F.struct(*order_by)).alias(name)
            for name, value in following.items()
        ),
    )
    group_window = Window.partitionBy(*(F.col("_piece")[key] for key in keys)).orderBy(
        "_piece._number"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover_df = chunk_summaries.select(
        "_piece",
        *(F.sum(name).over(preceding_window).alias(name) for name in running),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in running),
        *(F.lead(name).over(group_window).alias(name) for name in following),
    )

    # The join and the window share one shuffle. Prefixing the key with a hash speeds up sorting.
    chunked_df, carryover_df = (
        side.withColumn("_hash", F.xxhash64("_piece"))
        for side in (chunked_df, carryover_df)
    )
    chunk_window = Window.partitionBy("_hash", "_piece").orderBy(*order_by)
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_next = F.lead(F.lit(True)).over(chunk_window)
    running_sums = {
        name: F.coalesce(name, F.lit(0))
        + F.coalesce(F.sum(value).over(running_window), F.lit(0))
        for name, value in running.items()
    }
    lead_values = {
        name: F.when(has_next, F.lead(value).over(chunk_window)).otherwise(F.col(name))
        for name, value in following.items()
    }
    return (
        chunked_df.join(carryover_df, ["_hash", "_piece"])
        .withColumns(running_sums | lead_values)
        .drop("_hash", "_piece")
    )
