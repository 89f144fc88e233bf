"""Entry points for the maintenance jobs.

Given the `output` of a previous run, a job resumes from the state stored there, first re-ingesting
the archive if its files have changed. Without `output`, it starts in a new directory under the
shared work directory.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from breachbook.maintenance import (
    backfill,
    changes,
    curation,
    history,
    refresh,
    summaries,
)
from breachbook.operators.batches import split_by_time
from breachbook.operators.filters import drop_nulls
from breachbook.plans.analyses import stats_by_country_attack
from breachbook.session import materialize
from breachbook.sources.records import read_records
from breachbook.sources.store import open_output
from breachbook.sources.tables import (
    fingerprint,
    read_incidents,
    read_table,
    table_path,
)

PUBLICATION_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)
MID_DECEMBER = datetime(2025, 12, 15, tzinfo=timezone.utc)


def _fingerprint_archive(spark: SparkSession, data_dir: str) -> str:
    return fingerprint(spark, table_path(data_dir, "incidents"))


def summary_table_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the summary per country, year and attack type, and read the result back from it."""
    store = open_output(spark, output)
    yearly = summaries.summarize_years(read_incidents(spark, data_dir))
    store.replace(summaries.YEARLY_SUMMARY_TABLE, yearly)
    return summaries.read_yearly_summary(store)


def merge_summaries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str = "delivered",
    replace: bool = False,
) -> DataFrame:
    """Merge the archive's summary per defense and source with that of a delivered batch.

    Fails if a different summary is already stored under the batch name, unless `replace` is set.
    """
    store = open_output(spark, output)
    name = f"lines-{batch}"
    delivered = read_records(read_table(spark, data_dir, "incident_lines"))
    batches = {
        "archive": summaries.summarize_batch(
            read_incidents(spark, data_dir), "archive"
        ),
        name: materialize(summaries.summarize_batch(delivered, "delivered")),
    }
    if not replace:
        summaries.check_batch_conflict(store, name, batches[name])
    return summaries.merge_batches(store, batches)


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incidents with non-null year, loss and hours by country, attack type and year."""
    required_columns = ["year", "financial_loss", "resolution_hours"]
    complete = drop_nulls(read_incidents(spark, data_dir), required_columns)
    return summaries.roll_up(summaries.summarize_years(complete))


def upsert_incident_updates(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the change feed into a copy of the archive, in `batches` commits by arrival time."""
    store = open_output(spark, output)
    changes.store_archive(
        store, read_incidents(spark, data_dir), _fingerprint_archive(spark, data_dir)
    )
    updates = read_table(spark, data_dir, "incident_updates")
    for batch in split_by_time(updates, "received_at", batches):
        changes.apply_updates(store, batch)
    return changes.read_current_incidents(store)


def refresh_summary_after_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored summary per country and attack type after corrections and retractions."""
    store = open_output(spark, output)
    archive = read_incidents(spark, data_dir)
    refresh.store_archive_summary(store, archive, _fingerprint_archive(spark, data_dir))
    refresh.refresh_summary(store, read_table(spark, data_dir, "incident_updates"))
    return refresh.read_summary(store)


def curate_incident_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the normalized, deduplicated current incidents and a table of removed IDs."""
    store = open_output(spark, output)
    updates = read_table(spark, data_dir, "incident_updates")
    curation.curate(read_incidents(spark, data_dir), updates, store)
    return store.read(curation.INCIDENTS_TABLE)


def incident_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the incident history and return each version's validity period, loss and hours."""
    updates = read_table(spark, data_dir, "incident_updates")
    versions = history.build_history(read_incidents(spark, data_dir), updates)
    stored = open_output(spark, output).replace(history.HISTORY_TABLE, versions)
    return stored.select(
        "incident_id",
        "version_number",
        "update_id",
        "valid_from",
        "valid_to",
        "financial_loss",
        "resolution_hours",
    )


def past_country_attack_stats(
    spark: SparkSession, data_dir: str, instant: datetime = MID_DECEMBER
) -> DataFrame:
    """Compute point-in-time statistics per country and attack type as of `instant`."""
    updates = read_table(spark, data_dir, "incident_updates")
    incidents = history.get_incidents_as_of(
        read_incidents(spark, data_dir), updates, instant
    )
    return stats_by_country_attack(incidents)


def backfill_late_incidents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = PUBLICATION_CUTOFF,
) -> DataFrame:
    """Restate the yearly counts published at `cutoff`, rewriting only years with late reports."""
    store = open_output(spark, output)
    incidents = read_incidents(spark, data_dir)
    backfill.publish_counts(
        store, incidents, cutoff, _fingerprint_archive(spark, data_dir)
    )
    backfill.backfill(store, incidents, cutoff)
    return store.read(backfill.YEARLY_COUNTS_TABLE)
