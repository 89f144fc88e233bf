"""Null-safe joins and skew-tolerant lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampType,
)

from breachbook.functions.arithmetic import sum_or_zero
from breachbook.operators.frequent import hash_bucket, find_heavy_buckets
from breachbook.session import materialize, shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_VALUE = 16
# Hot keys get several salts per task's worth of rows, since some salts hash to the same partition.
_SALTS_PER_TASK = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast limit.

    This triggers a Spark job, so pass a stored or checkpointed table. Always returns False if
    broadcast joins are disabled for the session.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return df.agg(sum_or_zero(F.lit(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (NumericType, BooleanType, TimestampType, DateType)):
        return _BYTES_PER_VALUE
    return _BYTES_PER_VALUE + F.coalesce(F.octet_length(value.cast("string")), F.lit(0))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast limit; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null join keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    is_small: bool | None = None,
    same_keys_as: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on a large table whose join keys may be skewed.

    A small lookup table is broadcast; iterative callers can check `fits_broadcast` once and pass
    the result as `is_small`. Otherwise, keys with more than one task's share of the fact rows are
    salted using the `salt_by` column, which must vary within a key, and only the lookup rows needed
    for those keys are replicated. Pass `same_keys_as` to detect hot keys from a table that is
    cheaper to scan than `facts`.
    """
    if fits_broadcast(lookup) if is_small is None else is_small:
        return facts.join(F.broadcast(lookup), list(keys), how)

    num_partitions = shuffle_partitions(facts.sparkSession)
    heavy_buckets = find_heavy_buckets(
        facts if same_keys_as is None else same_keys_as, keys, num_partitions
    )
    salts_per_bucket = (
        F.ceil(F.col("_cell_rows") * num_partitions / F.col("_all_rows"))
        * _SALTS_PER_TASK
    )
    salt_counts = F.broadcast(
        materialize(heavy_buckets.select("_cell", salts_per_bucket.alias("_salts")))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_cell", hash_bucket(keys, num_partitions)).join(
            salt_counts, "_cell", "left"
        )

    salted_facts = with_salt_count(facts).withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted_facts.join(
        replicated_lookup.drop("_cell", "_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_cell", "_salts", "_salt")
