"""Standard report job definitions: the input policy, layout and save mode of each analysis.

The policies differ intentionally. Each report has established rules for headers, whitespace and
malformed lines, and preserving them keeps its figures comparable with earlier editions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.parsing import has_invalid_key_chars
from breachbook.plans import analyses, reports
from breachbook.schema import ATTACK_TYPE_HEADER
from breachbook.sources.policies import (
    FATAL,
    Field,
    InputPolicy,
    TokenCount,
    labelled_as_heading,
    mentions_heading,
    no_line,
    raw_field,
)
from breachbook.sources.store import SaveMode


@dataclass(frozen=True)
class ReportLayout:
    """A report's render function, the regex that matches one entry, and the entry sort order."""

    render: Callable[..., DataFrame]
    entry_pattern: str
    order: Sequence[str] = ("report_key",)

    @property
    def line_per_row(self) -> bool:
        return self.entry_pattern == reports.LINE_ENTRY_REGEX


def _single_line_layout(keys: Sequence[str], template: str) -> ReportLayout:
    render = partial(reports.report_summary, keys=keys, template=template)
    return ReportLayout(render, reports.LINE_ENTRY_REGEX, order=keys)


@dataclass(frozen=True)
class ReportJob:
    """A report definition, from CSV input to text output. `options` are passed to the analysis."""

    name: str
    policy: InputPolicy
    analysis: analyses.Analysis
    layout: ReportLayout
    mode: SaveMode = "overwrite"
    options: Mapping[str, object] = field(default_factory=dict)

    def answer(self, summary: DataFrame) -> DataFrame:
        """Compute the analysis result, including the exact totals needed for rendering."""
        return self.analysis.from_summary(summary, **self.options)

    def with_options(self, **options) -> "ReportJob":
        """Return a copy of the job with the given options overridden."""
        return replace(self, options={**self.options, **options})


INCIDENTS_BY_COUNTRY = ReportJob(
    "incidents_by_country",
    InputPolicy((Field("country", trim=True),), min_fields=1),
    analyses.incidents_by_country,
    _single_line_layout(["country"], reports.COUNT_TEMPLATE),
    mode="errorifexists",
)

INCIDENTS_BY_ATTACK_TYPE = ReportJob(
    "incidents_by_attack_type",
    InputPolicy(
        (Field("attack_type", trim=True),), header=labelled_as_heading, min_fields=3
    ),
    analyses.incidents_by_attack_type,
    _single_line_layout(["attack_type"], reports.COUNT_TEMPLATE),
    mode="errorifexists",
)


def token_search(token: str = analyses.DEFAULT_TOKEN) -> ReportJob:
    """Build a job that counts the cells equal to `token` in all lines, including headers."""
    return ReportJob(
        "token_occurrences",
        InputPolicy((TokenCount(token=token),), header=no_line),
        analyses.token_total,
        _single_line_layout(["token"], reports.OCCURRENCES_TEMPLATE),
        mode="errorifexists",
        options={"token": token},
    )


MAX_AFFECTED_USERS_BY_YEAR = ReportJob(
    "max_affected_users_by_year",
    InputPolicy(
        (Field("year", trim=True), Field("affected_users", "integer", trim=True)),
        header=mentions_heading,
        min_fields=6,
        on_bad_number=FATAL,
    ),
    analyses.max_affected_users_by_year,
    _single_line_layout(["year"], reports.MAX_USERS_TEMPLATE),
    mode="errorifexists",
)

RESOLUTION_BY_VULNERABILITY = ReportJob(
    "resolution_by_vulnerability",
    InputPolicy(
        (Field("vulnerability_type"), Field("resolution_hours", "integer")),
        on_bad_number=FATAL,
    ),
    analyses.resolution_by_vulnerability,
    _single_line_layout(["vulnerability_type"], reports.VULNERABILITY_TEMPLATE),
)

IMPACT_BY_INDUSTRY = ReportJob(
    "impact_by_industry",
    InputPolicy(
        (
            Field("target_industry"),
            Field("financial_loss", "loss"),
            Field("affected_users", "integer"),
        ),
        on_bad_number=FATAL,
    ),
    analyses.impact_by_industry,
    _single_line_layout(["target_industry"], reports.INDUSTRY_TEMPLATE),
)

STATS_BY_COUNTRY_ATTACK = ReportJob(
    "stats_by_country_attack",
    InputPolicy(
        (
            Field("country", trim=True),
            Field("attack_type", trim=True),
            Field("financial_loss", "loss"),
            Field("resolution_hours", "integer", trim=True),
        )
    ),
    analyses.stats_by_country_attack,
    _single_line_layout(["country", "attack_type"], reports.COUNTRY_ATTACK_TEMPLATE),
)

RESOLUTION_BY_DEFENSE_SOURCE = ReportJob(
    "resolution_by_defense_source",
    InputPolicy(
        (
            Field("defense_mechanism", trim=True),
            Field("attack_source", trim=True),
            Field("resolution_hours", "integer", trim=True),
        )
    ),
    analyses.resolution_by_defense_source,
    _single_line_layout(
        ["defense_mechanism", "attack_source"], reports.DEFENSE_SOURCE_TEMPLATE
    ),
)

COSTLIEST_COUNTRY_BY_ATTACK = ReportJob(
    "costliest_country_by_attack",
    InputPolicy(
        (Field("attack_type"), Field("country"), Field("financial_loss", "loss")),
        on_bad_number=FATAL,
    ),
    analyses.costliest_country_by_attack,
    _single_line_layout(["attack_type"], reports.COSTLIEST_COUNTRY_TEMPLATE),
)

BEST_DEFENSE_BY_COUNTRY = ReportJob(
    "best_defense_by_country",
    InputPolicy(
        (
            Field("country"),
            Field("defense_mechanism"),
            Field("resolution_hours", "integer"),
        ),
        on_bad_number=FATAL,
    ),
    analyses.best_defense_by_country,
    _single_line_layout(["country"], reports.BEST_DEFENSE_TEMPLATE),
)

TOP_PATTERNS_BY_YEAR = ReportJob(
    "top_patterns_by_year",
    InputPolicy(
        (
            Field("year"),
            Field("attack_type"),
            Field("vulnerability_type"),
            Field("resolution_hours", "number"),
        )
    ),
    analyses.top_patterns_by_year,
    ReportLayout(reports.report_ranking, reports.RANKING_ENTRY_REGEX),
)

TOP_PATTERNS_BY_YEAR_COMPAT = replace(
    TOP_PATTERNS_BY_YEAR, name="top_patterns_by_year_compat", options={"compat": True}
)


def _is_repeated_header() -> Column:
    return raw_field("attack_type") == ATTACK_TYPE_HEADER


ATTACK_TRENDS = ReportJob(
    "attack_trends",
    InputPolicy(
        (Field("country"), Field("attack_type"), Field("year", "integer")),
        min_fields=4,
        exclude=_is_repeated_header,
        on_bad_number=FATAL,
    ),
    analyses.attack_trends,
    ReportLayout(reports.report_trend, reports.TREND_ENTRY_REGEX),
)


def _has_invalid_trend_key() -> Column:
    """Flag lines with an invalid composite key. They skip year validation, so are never fatal."""
    key = F.concat(raw_field("country"), raw_field("year"), raw_field("attack_type"))
    return has_invalid_key_chars(key, analyses.TREND_SEPARATOR) | (
        raw_field("attack_type") == ""
    )


ATTACK_TRENDS_COMPAT = replace(
    ATTACK_TRENDS,
    name="attack_trends_compat",
    policy=replace(ATTACK_TRENDS.policy, exclude=_has_invalid_trend_key),
    options={"compat": True},
)


def standard_jobs(
    names: Sequence[str] | None = None, token: str = analyses.DEFAULT_TOKEN
) -> list[ReportJob]:
    """Return the twelve standard jobs, optionally filtered by name."""
    jobs = [
        INCIDENTS_BY_COUNTRY,
        INCIDENTS_BY_ATTACK_TYPE,
        token_search(token),
        MAX_AFFECTED_USERS_BY_YEAR,
        RESOLUTION_BY_VULNERABILITY,
        IMPACT_BY_INDUSTRY,
        STATS_BY_COUNTRY_ATTACK,
        RESOLUTION_BY_DEFENSE_SOURCE,
        COSTLIEST_COUNTRY_BY_ATTACK,
        BEST_DEFENSE_BY_COUNTRY,
        TOP_PATTERNS_BY_YEAR,
        ATTACK_TRENDS,
    ]
    if unknown := set(names or ()) - {job.name for job in jobs}:
        raise ValueError(f"unknown analyses: {', '.join(sorted(unknown))}")
    return [job for job in jobs if not names or job.name in names]
