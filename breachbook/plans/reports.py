"""Report layouts. Each renders an analysis result as `report_key` and `report_text` columns."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.formatting import (
    as_text,
    format_measure,
    format_ratio,
    key_label,
)
from breachbook.functions.reuse import built_once
from breachbook.operators.aggregates import ordered_points
from breachbook.plans.analyses import TREND_SEPARATOR

# Report templates. Downstream consumers depend on the exact wording. Placeholders are column names.
COUNT_TEMPLATE = "{incident_count}"
OCCURRENCES_TEMPLATE = "{occurrences}"
MAX_USERS_TEMPLATE = "{max_affected_users}"
VULNERABILITY_TEMPLATE = (
    "Avg Resolution Time: {avg_hours} hours, Total Attacks: {incident_count}"
)
INDUSTRY_TEMPLATE = "Avg Users: {avg_users}, Avg Loss: {avg_loss}M"
COUNTRY_ATTACK_TEMPLATE = (
    "Avg Resolution Time: {avg_hours} hours, Total Loss: ${total_loss}M, "
    "Total Incidents: {incident_count}"
)
DEFENSE_SOURCE_TEMPLATE = "Avg Time: {avg_hours} h | Incidents: {incident_count}"
COSTLIEST_COUNTRY_TEMPLATE = "Top Country: {country} (Avg Loss: ${avg_loss}M)"
BEST_DEFENSE_TEMPLATE = (
    "Best Defense: {defense_mechanism} (Avg Time: {avg_hours} hours)"
)
RANK_TEMPLATE = "\n{pattern_rank}. {attack_type} with {vulnerability_type} (Avg Resolution: {avg_hours} hours)"
TREND_TEMPLATE = (
    "\nPeriod: {first_year}-{last_year}\n"
    "Total Occurrences: {total_count}\n"
    "Yearly Breakdown:\n{breakdown}"
    "Trend: {direction} {growth_size}% ({first_count} → {last_count})\n"
)
TREND_YEAR_TEMPLATE = "  {year}: {count} attacks\n"
KEY_SEPARATOR = " - "

# Regexes matching one entry of each layout in a report file, excluding the trailing newline.
LINE_ENTRY_REGEX = r"[^\n]*+"
RANKING_ENTRY_REGEX = r"[^\n]*+(?:\n[^\n]*+(?<=\)))*+"
TREND_ENTRY_REGEX = r"(?:[^\n]++\n)++"

# Format averages from exact totals, since floating-point error can cross a rounding boundary.
_AVG_TO_TOTAL_COLUMN = {
    "avg_hours": "total_hours",
    "avg_loss": "total_loss",
    "avg_users": "total_users",
}


@built_once
def _format_column(column: str, decimal_mark: str) -> Column:
    if column in _AVG_TO_TOTAL_COLUMN:
        return format_ratio(
            _AVG_TO_TOTAL_COLUMN[column], "incident_count", 2, decimal_mark
        )
    if column == "total_loss":
        return format_measure(column, 2, decimal_mark)
    if column == "growth_size":
        abs_change = F.abs(F.col("last_count") - F.col("first_count"))
        return format_ratio(abs_change * 100, "first_count", 1, decimal_mark)
    return as_text(column)


def _render_template(template: str, decimal_mark: str, **values: Column) -> Column:
    """Fill each placeholder from `values`, falling back to the column of the same name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(
                as_text(values[name])
                if name in values
                else _format_column(name, decimal_mark)
            )
    return F.concat(*parts)


def report_summary(
    result: DataFrame, keys: Sequence[str], template: str, decimal_mark: str = "."
) -> DataFrame:
    """Render one line per row. `decimal_mark` applies only to numbers, not to labels."""
    return result.withColumns(
        {
            "report_key": key_label(keys, KEY_SEPARATOR),
            "report_text": _render_template(template, decimal_mark),
        }
    )


def report_ranking(ranked: DataFrame, decimal_mark: str = ".") -> DataFrame:
    """Render each year's top patterns as one numbered list that starts on a new line."""
    items = ranked.withColumn("item", _render_template(RANK_TEMPLATE, decimal_mark))
    ranking_text = F.array_join(ordered_points("pattern_rank", "item")["item"], "")
    yearly_rankings = items.groupBy("year").agg(ranking_text.alias("report_text"))
    return yearly_rankings.withColumn("report_key", as_text("year"))


def report_trend(trends: DataFrame, decimal_mark: str = ".") -> DataFrame:
    """Render each series as a block with its period, total, yearly breakdown and growth."""
    breakdown_lines = F.transform(
        "series",
        lambda point: _render_template(
            TREND_YEAR_TEMPLATE, decimal_mark, year=point["year"], count=point["count"]
        ),
    )
    text = _render_template(
        TREND_TEMPLATE, decimal_mark, breakdown=F.array_join(breakdown_lines, "")
    )
    key = key_label(["country", "attack_type"], TREND_SEPARATOR)
    return trends.withColumns({"report_key": key, "report_text": text})
