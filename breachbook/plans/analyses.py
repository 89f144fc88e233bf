"""The twelve standard analyses, as functions of a typed incident DataFrame.

    best_defense_by_country(incidents)
    top_patterns_by_year(incidents, k=5)

Each aggregates incidents into a summary of counts, sums and maxima per key, then computes its
result from that summary alone. Summaries are mergeable, so the same analysis can run on a table, a
CSV scan shared with other analyses, or a stream. Results are lazy, unrounded and unsorted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import update_wrapper

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import (
    growth_percent,
    ratio,
    ratio_sort_key,
    trend_direction,
)
from breachbook.operators.aggregates import (
    endpoint_measures,
    group_count,
    group_summary,
    ordered_points,
)
from breachbook.operators.filters import (
    drop_nulls,
    filter_groups,
    filter_simple_keys,
    match_any_column,
)
from breachbook.operators.ranking import (
    argmax_per_group,
    argmin_per_group,
    top_k_distinct_scores,
    top_k_per_group,
)
from breachbook.schema import INCIDENT_FIELDS, PATTERN_FIELDS

DEFAULT_TOKEN = "Brazil"

# Delimiters for the concatenated keys in the pattern and trend reports.
PATTERN_SEPARATOR = ":"
TREND_SEPARATOR = "|"


@dataclass(frozen=True)
class Measure:
    """A summary column that aggregates one incident field."""

    name: str
    field: str
    aggregate: Callable[[Column], Column]


def _decimal_sum(values: Column) -> Column:
    """Sum as decimal, since a trillion incidents with millions of users each overflow 64 bits."""
    return F.sum(values.cast("decimal(28,0)")).cast("decimal(28,0)")


TOTAL_HOURS = Measure("total_hours", "resolution_hours", F.sum)
TOTAL_LOSS = Measure("total_loss", "financial_loss", F.sum)
TOTAL_USERS = Measure("total_users", "affected_users", _decimal_sum)
MAX_USERS = Measure("most_users", "affected_users", F.max)
OCCURRENCES = Measure("occurrences", "matches", F.sum)


@dataclass
class Analysis:
    """An analysis defined by grouping keys, measures, output columns and a summary transform."""

    keys: Sequence[str]
    measures: Sequence[Measure]
    columns: Sequence[str]
    from_summary: Callable[..., DataFrame]

    def summarize(self, incidents: DataFrame) -> DataFrame:
        """Aggregate incidents whose measure fields (and year, if it is a key) are all non-null.

        An incident contributes to all measures or to none. Null labels form their own group.
        """
        required_cols = [measure.field for measure in self.measures]
        required_cols += ["year"] if "year" in self.keys else []
        aggregates = {
            measure.name: measure.aggregate(F.col(measure.field))
            for measure in self.measures
        }
        return group_summary(
            drop_nulls(incidents, required_cols),
            self.keys,
            {"incident_count": F.count("*"), **aggregates},
        )

    def details(self, incidents: DataFrame, **options) -> DataFrame:
        """Return the result with the exact totals that reports use to compute rounded means."""
        return self.from_summary(self.summarize(incidents), **options)

    def __call__(self, incidents: DataFrame, **options) -> DataFrame:
        return self.details(incidents, **options).select(*self.columns)


def analysis(
    keys: Sequence[str], columns: Sequence[str], measures: Sequence[Measure] = ()
) -> Callable[[Callable[..., DataFrame]], Analysis]:
    """Decorate a summary transform as an `Analysis` that first aggregates `measures` by `keys`."""
    return lambda func: update_wrapper(Analysis(keys, measures, columns, func), func)


def _with_avg_hours(summary: DataFrame) -> DataFrame:
    return summary.withColumn("avg_hours", ratio("total_hours", "incident_count"))


def _with_avg_loss(summary: DataFrame) -> DataFrame:
    return summary.withColumn("avg_loss", ratio("total_loss", "incident_count"))


@analysis(keys=["country"], columns=["country", "incident_count"])
def incidents_by_country(summary: DataFrame) -> DataFrame:
    """Count incidents per country."""
    return summary


@analysis(keys=["attack_type"], columns=["attack_type", "incident_count"])
def incidents_by_attack_type(summary: DataFrame) -> DataFrame:
    """Count incidents per attack type."""
    return summary


def token_occurrences(incidents: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Count exact matches of `token` across all incident fields. Return no rows if none match."""
    matches = match_any_column(incidents, token, INCIDENT_FIELDS)
    return group_count(matches, ["token"], "occurrences")


@analysis(keys=[], measures=[OCCURRENCES], columns=["token", "occurrences"])
def token_total(summary: DataFrame, token: str) -> DataFrame:
    """Compute `token_occurrences` from rows with a precomputed `matches` count, such as lines."""
    return filter_groups(summary, F.col("occurrences") > 0).withColumn(
        "token", F.lit(token)
    )


@analysis(keys=["year"], measures=[MAX_USERS], columns=["year", "max_affected_users"])
def max_affected_users_by_year(summary: DataFrame) -> DataFrame:
    """Return the maximum number of users affected by a single incident per year, floored at 0."""
    return summary.withColumn(
        "max_affected_users", F.greatest("most_users", F.lit(0)).cast("long")
    )


@analysis(
    keys=["vulnerability_type"],
    measures=[TOTAL_HOURS],
    columns=["vulnerability_type", "avg_hours", "incident_count"],
)
def resolution_by_vulnerability(summary: DataFrame) -> DataFrame:
    """Return the mean resolution time and the incident count per vulnerability."""
    return _with_avg_hours(summary)


@analysis(
    keys=["target_industry"],
    measures=[TOTAL_USERS, TOTAL_LOSS],
    columns=["target_industry", "avg_users", "avg_loss"],
)
def impact_by_industry(summary: DataFrame) -> DataFrame:
    """Return the mean number of affected users and the mean loss per industry."""
    return _with_avg_loss(summary).withColumn(
        "avg_users", ratio("total_users", "incident_count")
    )


@analysis(
    keys=["country", "attack_type"],
    measures=[TOTAL_HOURS, TOTAL_LOSS],
    columns=["country", "attack_type", "avg_hours", "total_loss", "incident_count"],
)
def stats_by_country_attack(summary: DataFrame) -> DataFrame:
    """Return the mean resolution time, total loss and count per country and attack type."""
    return _with_avg_hours(summary)


@analysis(
    keys=["defense_mechanism", "attack_source"],
    measures=[TOTAL_HOURS],
    columns=["defense_mechanism", "attack_source", "avg_hours", "incident_count"],
)
def resolution_by_defense_source(summary: DataFrame) -> DataFrame:
    """Return the mean resolution time and the count per defense and attack source."""
    return _with_avg_hours(summary)


@analysis(
    keys=["attack_type", "country"],
    measures=[TOTAL_LOSS],
    columns=["attack_type", "country", "avg_loss"],
)
def costliest_country_by_attack(summary: DataFrame) -> DataFrame:
    """Return the country with the highest positive mean loss for each attack type."""
    positive_loss_df = filter_groups(summary, F.col("total_loss") > 0)
    mean_loss = ratio_sort_key("total_loss", "incident_count")
    return _with_avg_loss(
        argmax_per_group(positive_loss_df, ["attack_type"], mean_loss, "country")
    )


@analysis(
    keys=["country", "defense_mechanism"],
    measures=[TOTAL_HOURS],
    columns=["country", "defense_mechanism", "avg_hours"],
)
def best_defense_by_country(summary: DataFrame) -> DataFrame:
    """Return the defense with the lowest mean resolution time for each country."""
    mean_hours = ratio_sort_key("total_hours", "incident_count")
    return _with_avg_hours(
        argmin_per_group(summary, ["country"], mean_hours, "defense_mechanism")
    )


@analysis(
    keys=["year", *PATTERN_FIELDS],
    measures=[TOTAL_HOURS],
    columns=["year", "pattern_rank", *PATTERN_FIELDS, "incident_count", "avg_hours"],
)
def top_patterns_by_year(
    summary: DataFrame, k: int = 3, compat: bool = False
) -> DataFrame:
    """Rank each year's `k` most frequent pairs of attack type and vulnerability.

    `compat` reproduces reports built with concatenated string keys: labels containing whitespace or
    a colon are dropped, and only the first pattern is kept when counts tie.
    """
    if compat:
        summary = filter_simple_keys(
            summary, ["year", *PATTERN_FIELDS], PATTERN_SEPARATOR
        )
    top_k = top_k_distinct_scores if compat else top_k_per_group
    return _with_avg_hours(
        top_k(summary, ["year"], "incident_count", PATTERN_FIELDS, k, "pattern_rank")
    )


@analysis(
    keys=["country", "attack_type", "year"],
    columns=[
        "country",
        "attack_type",
        "first_year",
        "last_year",
        "total_count",
        "first_count",
        "last_count",
        "growth_pct",
        "direction",
    ],
)
def attack_trends(
    summary: DataFrame, min_years: int = 2, compat: bool = False
) -> DataFrame:
    """Compute growth from the first to the last observed year per country and attack type.

    A series needs at least `min_years` observed years; gaps aren't filled. `compat` reproduces
    reports built with concatenated string keys: labels containing whitespace or a pipe are dropped.
    """
    series_keys = ["country", "attack_type"]
    if compat:
        summary = filter_simple_keys(summary, series_keys, TREND_SEPARATOR)
    measures = endpoint_measures("year", "count") | {
        "series": ordered_points("year", "count")
    }
    trends = group_summary(
        summary.withColumnRenamed("incident_count", "count"), series_keys, measures
    )
    growth = growth_percent("first_count", "last_count")
    return filter_groups(trends, F.col("periods") >= min_years).withColumns(
        {"growth_pct": growth, "direction": trend_direction(growth)}
    )
