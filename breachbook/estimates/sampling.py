"""Deterministic stratified sampling with a fixed sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ratio
from breachbook.operators.aggregates import group_count
from breachbook.operators.joins import null_safe_join
from breachbook.operators.ranking import ascending, first_per_group


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows per stratum without replacement; add `stratum_size` and `weight`.

    Selecting the rows with the smallest seeded ID hashes yields a uniform sample that is
    independent of row order, partitioning and task retries.
    """
    id_hash = F.xxhash64(F.lit(seed).cast("bigint"), id_column)
    sampled = first_per_group(df, strata, ascending([id_hash, id_column]), size)
    joined = null_safe_join(sampled, group_count(df, strata, "stratum_size"), strata)
    return joined.withColumn(
        "weight", ratio("stratum_size", F.least("stratum_size", F.lit(size)))
    )
