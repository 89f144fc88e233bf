"""Split a backlog into batches that can be committed separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` on a non-null timestamp into up to `num_batches` adjacent ranges, oldest first."""
    if num_batches < 1:
        raise ValueError(f"batches must be at least 1, not {num_batches}")
    if num_batches == 1:
        return [df]
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles = df.agg(
        F.percentile_approx(F.unix_micros(timestamp_col), fractions, 100)
    ).first()[0]
    batches, remaining_df = [], df
    for cutoff_micros in sorted(set(quantiles or [])):
        within_cutoff = F.col(timestamp_col) <= F.timestamp_micros(F.lit(cutoff_micros))
        batches.append(remaining_df.filter(within_cutoff))
        remaining_df = df.filter(~within_cutoff)
    return [*batches, remaining_df]
