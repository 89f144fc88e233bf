"""Find frequent keys (heavy hitters) without counting every distinct key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.operators.aggregates import grand_total, group_count

# Hash buckets per possible heavy key. More buckets mean fewer false positives from rare keys.
_BUCKETS_PER_HEAVY_KEY = 32


def hash_bucket(keys: Sequence[str], support_denominator: int) -> Column:
    """Return the hash bucket that `find_heavy_buckets` assigns to a row."""
    # Unlike modulo, a bitmask is non-nullable, so joining on it adds no null filter to the scan.
    # Such a filter would prevent Spark from reusing the scan for the grand total.
    bits = (support_denominator * _BUCKETS_PER_HEAVY_KEY).bit_length()
    return F.xxhash64(*keys).bitwiseAND(2**bits - 1)


def find_heavy_buckets(
    df: DataFrame, keys: Sequence[str], support_denominator: int
) -> DataFrame:
    """Return the hash buckets that hold at least 1/`support_denominator` of the rows.

    Every key with that support falls in one of these buckets. The result is safe to broadcast: at
    most `support_denominator` rows of three numbers (`_cell`, `_cell_rows` and `_all_rows`).
    """
    buckets = group_count(
        df.select(hash_bucket(keys, support_denominator).alias("_cell")),
        ["_cell"],
        "_cell_rows",
    )
    with_total = buckets.withColumn("_all_rows", grand_total(buckets, "_cell_rows"))
    return with_total.filter(
        F.col("_cell_rows") * support_denominator >= F.col("_all_rows")
    )


def find_frequent_keys(
    df: DataFrame,
    keys: Sequence[str],
    support_denominator: int,
    name: str = "incident_count",
) -> DataFrame:
    """Return exact counts for keys that occur in at least 1/`support_denominator` of the rows.

    The first pass counts a fixed number of hash buckets; the second counts only the keys in heavy
    buckets (coarse counting, from Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    hashed = df.select(*keys, hash_bucket(keys, support_denominator).alias("_cell"))
    candidates = hashed.join(
        F.broadcast(find_heavy_buckets(df, keys, support_denominator)), "_cell"
    )
    counts = group_count(candidates, [*keys, "_all_rows"], name)
    return counts.filter(F.col(name) * support_denominator >= F.col("_all_rows")).drop(
        "_all_rows"
    )
