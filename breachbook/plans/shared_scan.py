"""Aggregate input lines for any number of report jobs in a single scan.

Reading, splitting and parsing text dominates a job's cost, so it is done once. Each line is then
exploded into one narrow row per job, and a single aggregation combines the rows map-side before
the shuffle. A quarantined line is emitted once, regardless of how many jobs reject it, which
avoids a second scan. Partitioning by `job` puts summaries and quarantined lines in separate files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.reuse import built_once
from breachbook.operators.aggregates import group_summary
from breachbook.operators.filters import drop_nulls
from breachbook.plans.analyses import Measure
from breachbook.plans.jobs import ReportJob
from breachbook.sources.policies import FATAL, USED, LINE_STATUSES, read_fields
from breachbook.sources.records import lineage_columns

JOB_COLUMN = "job"

# Sentinel value of the `job` column for quarantined lines.
_QUARANTINE_INDEX = -1


class SharedScan:
    """Builds one aggregate table for several jobs and extracts each job's rows from it.

    An aggregate row holds the `job` index, that job's grouping keys as strings, a count and
    measures. A quarantine row instead holds the raw line, its lineage, and a `fatal_to` bitmask
    with one bit per job.
    """

    def __init__(self, jobs: Sequence[ReportJob]):
        self.jobs = list(jobs)
        max_keys = max(len(job.analysis.keys) for job in jobs)
        self._keys = [f"key_{index}" for index in range(max_keys)]
        self._measures = {
            slot: measure
            for job in jobs
            for slot, measure in _measure_slots(job).items()
        }

    def tally(self, lines: DataFrame) -> DataFrame:
        """Aggregate the lines for all jobs in a single scan."""
        classified = _with_job_statuses(lines, self.jobs)
        mappings = list(map(self._sources, self.jobs))
        job_indices = [
            F.when(F.col(job.name) == USED, self.jobs.index(job)) for job in self.jobs
        ]
        line_columns = []
        if quarantine_jobs := [job for job in self.jobs if job.policy.quarantines]:
            bits = [
                (F.col(job.name) == FATAL).cast("long") * self._bit(job)
                for job in quarantine_jobs
            ]
            classified = classified.withColumn("fatal_to", sum(bits))
            line_columns = ["fatal_to", *lineage_columns(lines), "line"]
            mappings.append({name: name for name in line_columns})
            job_indices.append(F.when(F.col("fatal_to") > 0, _QUARANTINE_INDEX))

        slots = [*self._keys, *self._measures, *line_columns]
        job_structs = (
            F.struct(
                index.alias(JOB_COLUMN),
                *(_slot_column(slot, mapping.get(slot)) for slot in slots),
            )
            for index, mapping in zip(job_indices, mappings)
        )
        exploded = drop_nulls(
            classified.select(F.inline(F.array(*job_structs))), [JOB_COLUMN]
        )
        return self._combine(exploded, F.count("*"), line_columns)

    def merge(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Merge two aggregate tables, excluding their quarantined lines."""
        combined = left.unionByName(right, allowMissingColumns=True)
        return self._combine(
            combined.filter(F.col(JOB_COLUMN) != _QUARANTINE_INDEX),
            F.sum("incident_count"),
            [],
        )

    def summary(self, aggregates: DataFrame, job: ReportJob) -> DataFrame:
        """Extract the summary used as input to a job's analysis."""
        columns = [F.col("incident_count")]
        for slot, key in zip(self._keys, job.analysis.keys):
            is_integer = job.policy.field(key).kind == "integer"
            columns.append(
                (F.col(slot).try_cast("int") if is_integer else F.col(slot)).alias(key)
            )
        columns += [
            F.col(slot).alias(measure.name)
            for slot, measure in _measure_slots(job).items()
        ]
        return aggregates.filter(F.col(JOB_COLUMN) == self.jobs.index(job)).select(
            columns
        )

    def quarantined(self, aggregates: DataFrame, job: ReportJob) -> DataFrame:
        """Return a job's quarantined lines with their source file and offset."""
        is_fatal = (F.col(JOB_COLUMN) == _QUARANTINE_INDEX) & (
            F.col("fatal_to").bitwiseAND(self._bit(job)) > 0
        )
        return aggregates.filter(is_fatal).select(*lineage_columns(aggregates), "line")

    def _bit(self, job: ReportJob) -> int:
        return 1 << self.jobs.index(job)

    def _combine(
        self, df: DataFrame, count_expr: Column, line_columns: list[str]
    ) -> DataFrame:
        measures = {
            slot: measure.aggregate(F.col(slot))
            for slot, measure in self._measures.items()
        }
        keys = [JOB_COLUMN, *self._keys, *line_columns]
        return group_summary(df, keys, {"incident_count": count_expr, **measures})

    def _sources(self, job: ReportJob) -> dict[str, str]:
        """Map each slot (shared column) used by a job to its source column in the parsed lines."""
        fields = dict(zip(self._keys, job.analysis.keys))
        fields |= {slot: measure.field for slot, measure in _measure_slots(job).items()}
        return {slot: job.policy.field(name).column for slot, name in fields.items()}


@built_once
def _slot_column(name: str, source: str | None) -> Column:
    value = F.lit(None) if source is None else F.col(source)
    return (value.cast("string") if name.startswith("key_") else value).alias(name)


def audit_policies(lines: DataFrame, jobs: Sequence[ReportJob]) -> DataFrame:
    """Count the lines that each job would skip as headers, drop, quarantine or use."""

    def count_statuses(job: ReportJob) -> Column:
        status_col = F.col(job.name)
        counts = (
            F.count_if(status_col == status).alias(f"{status}_lines")
            for status in LINE_STATUSES
        )
        return F.struct(F.lit(job.name).alias("analysis"), *counts)

    audits = _with_job_statuses(lines, jobs).agg(
        F.array(*map(count_statuses, jobs)).alias("audits")
    )
    return audits.select(F.inline("audits"))


def _with_job_statuses(lines: DataFrame, jobs: Sequence[ReportJob]) -> DataFrame:
    """Parse the fields the jobs need and add a line status column named after each job."""
    parsed = read_fields(lines, [job.policy for job in jobs])
    return parsed.withColumns({job.name: job.policy.verdict() for job in jobs})


def _measure_slots(job: ReportJob) -> dict[str, Measure]:
    """Map shared column names to a job's measures.

    Names include the field type because hours are integers in most jobs but fractional in one.
    """
    measures = job.analysis.measures
    return {
        f"{measure.name}_{job.policy.field(measure.field).kind}": measure
        for measure in measures
    }
