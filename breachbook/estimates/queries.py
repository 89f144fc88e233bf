"""Entry points for the estimation jobs."""

from pyspark.sql import DataFrame, SparkSession

from breachbook.estimates import adjustment, clipping, resampling, sampling, sketches
from breachbook.sources.store import open_output
from breachbook.sources.tables import read_incidents

PATTERN_SKETCHES = "pattern_sketches"


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 loss per country and year, within 0.2% rank error."""
    return sketches.loss_quantiles(read_incidents(spark, data_dir))


def approx_distinct_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per country and year, and estimate each country's distinct pattern count."""
    yearly = sketches.sketch_patterns(read_incidents(spark, data_dir))
    return sketches.distinct_patterns(
        open_output(spark, output).replace(PATTERN_SKETCHES, yearly)
    )


def approx_frequent_patterns(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find frequent combinations of country and pattern without counting the long tail."""
    return sketches.find_heavy_hitters(read_incidents(spark, data_dir), one_in)


def stratified_incident_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a deterministic, weighted audit sample of up to `size` incidents per country."""
    incidents = read_incidents(spark, data_dir).select("incident_id", "country")
    return sampling.stratified_sample(incidents, ["country"], "incident_id", size, seed)


def best_defense_confidence(
    spark: SparkSession, data_dir: str, resamples: int = 256, seed: int = 0
) -> DataFrame:
    """Estimate confidence in each country's best defense by bootstrap resampling."""
    return resampling.win_probabilities(
        read_incidents(spark, data_dir), resamples, seed
    )


def adjusted_defense_hours(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Adjust each defense's mean resolution time for attack type and vulnerability type."""
    return adjustment.adjusted_defense_hours(read_incidents(spark, data_dir), sweeps)


def clipped_mean_resolution(
    spark: SparkSession, data_dir: str, deviations: int = 3
) -> DataFrame:
    """Compute the sigma-clipped mean resolution time per country and defense."""
    keys = ["country", "defense_mechanism"]
    incidents = read_incidents(spark, data_dir)
    clipped = clipping.sigma_clipped_means(
        incidents, keys, "resolution_hours", deviations
    )
    return clipped.withColumnRenamed("mean", "avg_hours")
