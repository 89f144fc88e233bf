"""Entry points for the data quality jobs.

If `output` is omitted, jobs that write tables use a new directory under the shared work directory.
"""

from pyspark.sql import DataFrame, SparkSession

from breachbook.quality.duplicates import (
    drop_duplicate_incidents,
    find_duplicate_deliveries,
)
from breachbook.quality.labels import (
    audit_lost_keys,
    build_label_mapping,
    replace_labels,
)
from breachbook.quality.profiles import profile_fields, score_feeds
from breachbook.quality.spelling import cluster_spellings
from breachbook.sources.store import open_output
from breachbook.sources.tables import read_incidents, read_lines, read_table

INCIDENTS_TABLE = "incidents"
LABEL_MAPPING_TABLE = "label_mapping"


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered with identical content, which would cause double counting."""
    files = read_table(spark, data_dir, "incident_files")
    return find_duplicate_deliveries(
        files, read_table(spark, data_dir, "incident_lines")
    )


def dedupe_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incidents that were re-entered under a different ID and write the result."""
    deduplicated = drop_duplicate_incidents(read_incidents(spark, data_dir))
    stored = open_output(spark, output).replace(INCIDENTS_TABLE, deduplicated)
    return stored.select("incident_id", "reported_at", "copies")


def field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the ten raw fields for missing values, padding, invalid numbers and cardinality."""
    return profile_fields(read_lines(spark, source))


def feed_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed per delivery year on bad lines, duplicate records and late reporting."""
    files = read_table(spark, data_dir, "incident_files")
    return score_feeds(files, read_table(spark, data_dir, "incident_lines"))


def harmonize_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize labels that differ only in case, padding or Unicode form and return the mapping."""
    store = open_output(spark, output)
    incidents = read_incidents(spark, data_dir)
    with store.commit() as commit:
        commit.replace(LABEL_MAPPING_TABLE, build_label_mapping(incidents))
        commit.replace(
            INCIDENTS_TABLE, replace_labels(incidents, commit.read(LABEL_MAPPING_TABLE))
        )
    return store.read(LABEL_MAPPING_TABLE)


def lost_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels that compat-mode reports drop, with the number of incidents affected."""
    return audit_lost_keys(read_incidents(spark, data_dir))


def label_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled and truncated labels and suggest the most frequent spelling for each."""
    return cluster_spellings(read_incidents(spark, data_dir))
