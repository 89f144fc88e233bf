"""Build the curated incident table: apply updates, normalize labels and deduplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.maintenance.changes import get_latest_states, drop_retracted
from breachbook.operators.joins import lookup_join
from breachbook.quality.duplicates import drop_duplicate_incidents
from breachbook.quality.labels import build_label_mapping, replace_labels
from breachbook.schema import INCIDENT_FIELDS
from breachbook.session import temporary_stages
from breachbook.sources.store import Store

INCIDENTS_TABLE = "incidents"
REMOVED_TABLE = "removed"


def curate(archive: DataFrame, updates: DataFrame, store: Store) -> None:
    """Publish the curated incidents and a table of removed IDs, each with its `reason`.

    The reason is "retracted", or "copy" for a duplicate of `kept_incident_id`. Both tables are
    fully rebuilt from the inputs, so the job is idempotent.
    """
    with temporary_stages(store.spark) as stage, store.commit() as commit:
        changes = stage(get_latest_states(updates))
        current = stage(_apply_changes(archive, changes))
        normalized = replace_labels(current, stage(build_label_mapping(current)))
        commit.replace(
            INCIDENTS_TABLE, drop_duplicate_incidents(normalized).drop("reported_at")
        )

        retracted = changes.filter("retracted").select("incident_id")
        removed = retracted.withColumn("reason", F.lit("retracted")).unionByName(
            _find_removed_duplicates(normalized, commit.read(INCIDENTS_TABLE)),
            allowMissingColumns=True,
        )
        commit.replace(REMOVED_TABLE, removed)


def _apply_changes(archive: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the current incidents, keeping `reported_at` from the archive."""
    joined = archive.alias("old").join(changes.alias("new"), "incident_id", "full")
    is_changed = F.col("last_update_id").isNotNull()
    fields = (
        F.when(is_changed, F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in INCIDENT_FIELDS
    )
    retracted = (is_changed & F.col("retracted")).alias("retracted")
    return drop_retracted(
        joined.select("incident_id", *fields, "reported_at", retracted)
    ).drop("retracted")


def _find_removed_duplicates(
    incidents: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    content = F.struct(*INCIDENT_FIELDS).alias("content")
    with_duplicates = deduplicated.filter(F.col("copies") > 1)
    originals = with_duplicates.select(
        content, F.col("incident_id").alias("kept_incident_id")
    )
    candidates = incidents.select("incident_id", content)
    matched = lookup_join(candidates, originals, ["content"], "incident_id")
    duplicates = matched.filter(F.col("incident_id") != F.col("kept_incident_id"))
    return duplicates.select(
        "incident_id", F.lit("copy").alias("reason"), "kept_incident_id"
    )
