"""Exploratory queries over the raw input lines and the incident archive.

Each is built on one operator or function and doubles as its usage example. The line-level queries
help debug why a report included or excluded a line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachbook.functions import arithmetic, formatting, parsing
from breachbook.ingest.gate import filter_accepted_lines, validate_files
from breachbook.insights.trends import yearly_counts
from breachbook.operators import aggregates, filters, ordering, ranking
from breachbook.plans import analyses, reports
from breachbook.schema import (
    FIELD_POSITIONS,
    INCIDENT_FIELDS,
    LABEL_FIELDS,
    PATTERN_FIELDS,
)
from breachbook.session import materialize
from breachbook.sources.records import NUMBER_PARSERS, is_header_line
from breachbook.sources.store import SaveMode
from breachbook.sources.tables import read_incidents, read_lines, read_table
from breachbook.sources.text_reports import read_report, sink_text_report

_LINEAGE_COLUMNS = ("file_id", "byte_offset")
_NUMBER_POSITIONS = {name: FIELD_POSITIONS[name] for name in NUMBER_PARSERS}


def line_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Return each line's field count, first field and last field."""
    return filters.with_fields(read_lines(spark, source)).select(
        *_LINEAGE_COLUMNS,
        F.size("fields").alias("field_count"),
        F.get("fields", 0).alias("first_field"),
        F.get("fields", F.size("fields") - 1).alias("last_field"),
    )


def named_fields(spark: SparkSession, source: str) -> DataFrame:
    """Return each line's ten raw fields as named string columns."""
    fields = filters.project_fields(
        filters.with_fields(read_lines(spark, source)), FIELD_POSITIONS
    )
    return fields.select(*_LINEAGE_COLUMNS, *INCIDENT_FIELDS)


def data_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return all non-header lines."""
    split_lines = filters.with_fields(read_lines(spark, source))
    return filters.drop_header(split_lines, is_header_line()).select(
        *_LINEAGE_COLUMNS, "line"
    )


def complete_lines(spark: SparkSession, source: str, min_fields: int = 10) -> DataFrame:
    """Return the lines with at least `min_fields` fields."""
    split_lines = filters.with_fields(read_lines(spark, source))
    return filters.drop_short_rows(split_lines, min_fields).select(
        *_LINEAGE_COLUMNS, "line"
    )


def _select_raw_numeric_fields(df: DataFrame) -> DataFrame:
    return filters.project_fields(df, _NUMBER_POSITIONS).select(
        *_LINEAGE_COLUMNS, *NUMBER_PARSERS
    )


def parsed_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Parse each line's year, loss, users and hours; invalid values become null."""
    raw = _select_raw_numeric_fields(filters.with_fields(read_lines(spark, source)))
    return raw.withColumns(
        {name: parse(F.col(name)) for name, parse in NUMBER_PARSERS.items()}
    )


def valid_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Return year, loss, users and hours for the lines where all four are valid."""
    raw = _select_raw_numeric_fields(filters.with_fields(read_lines(spark, source)))
    return filters.drop_unparsable_rows(raw, NUMBER_PARSERS)


def accepted_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numeric fields of files that pass validation, failing on any invalid value."""
    lines = read_table(spark, data_dir, "incident_lines")
    validation = materialize(
        validate_files(read_table(spark, data_dir, "incident_files"), lines)
    )
    split_lines = filters.with_fields(filter_accepted_lines(lines, validation))
    raw = _select_raw_numeric_fields(filters.drop_header(split_lines, is_header_line()))
    return filters.require_valid_rows(raw, NUMBER_PARSERS)


def trimmed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's labels with surrounding whitespace trimmed."""
    labels = (parsing.trim_field(F.col(name)).alias(name) for name in LABEL_FIELDS)
    return read_incidents(spark, data_dir).select("incident_id", *labels)


def packable_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents whose pattern is included in the compat-mode pattern report."""
    patterns = read_incidents(spark, data_dir).select("incident_id", *PATTERN_FIELDS)
    return filters.filter_simple_keys(
        patterns, PATTERN_FIELDS, analyses.PATTERN_SEPARATOR
    )


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per attack source and industry."""
    keys = ["attack_source", "target_industry"]
    return aggregates.group_count(read_incidents(spark, data_dir), keys)


def source_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the financial loss per attack source; null if none was reported."""
    incidents = read_incidents(spark, data_dir)
    return aggregates.group_sum(
        incidents, ["attack_source"], "financial_loss", "total_loss"
    )


def attack_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean resolution time per attack type."""
    incidents = read_incidents(spark, data_dir)
    return aggregates.group_mean(
        incidents, ["attack_type"], "resolution_hours", "avg_hours"
    )


def attack_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum affected user count per attack type, floored at 0."""
    incidents = read_incidents(spark, data_dir)
    return aggregates.group_max(
        incidents, ["attack_type"], "affected_users", name="most_users"
    )


def industry_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, total loss, mean hours and maximum affected users per industry in one pass."""
    measures = {
        "incident_count": F.count("*"),
        "total_loss": arithmetic.sum_losses(),
        "avg_hours": arithmetic.ratio(
            F.sum("resolution_hours"), F.count("resolution_hours")
        ),
        "most_users": F.max("affected_users"),
    }
    return aggregates.group_summary(
        read_incidents(spark, data_dir), ["target_industry"], measures
    )


def vulnerability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reported loss per vulnerability, or 0 if none was reported."""
    mean = arithmetic.safe_mean(F.sum("financial_loss"), F.count("financial_loss"))
    measures = {"loss_count": F.count("financial_loss"), "avg_loss": mean}
    incidents = read_incidents(spark, data_dir)
    return aggregates.group_summary(incidents, ["vulnerability_type"], measures)


def series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the yearly counts to a total per country and attack type."""
    keys = ["country", "attack_type"]
    yearly = yearly_counts(read_incidents(spark, data_dir), keys)
    return aggregates.reaggregate(yearly, keys, ["incident_count"])


def _yearly_count_endpoints(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    yearly = yearly_counts(read_incidents(spark, data_dir), [key]).toDF(
        key, "year", "count"
    )
    return aggregates.series_endpoints(yearly, [key], "year", "count")


def vulnerability_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year each vulnerability was exploited, with counts for both."""
    return _yearly_count_endpoints(spark, data_dir, "vulnerability_type")


def recurring_vulnerabilities(
    spark: SparkSession, data_dir: str, min_years: int = 2
) -> DataFrame:
    """Return the vulnerabilities exploited in at least `min_years` distinct years."""
    lifespans = vulnerability_lifespans(spark, data_dir)
    recurring = filters.filter_groups(lifespans, F.col("periods") >= min_years)
    return recurring.select("vulnerability_type", "periods", "total_count")


def industry_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change in each industry's incident count from first to last year."""
    growth = arithmetic.growth_percent("first_count", "last_count")
    return _yearly_count_endpoints(spark, data_dir, "target_industry").select(
        "target_industry", "first_count", "last_count", growth.alias("growth_pct")
    )


def source_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attack source's trend direction and absolute percent change."""
    growth = arithmetic.growth_percent("first_count", "last_count")
    return _yearly_count_endpoints(spark, data_dir, "attack_source").select(
        "attack_source",
        arithmetic.trend_direction(growth).alias("direction"),
        F.abs(growth).alias("magnitude"),
    )


def main_source_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent attack source per industry."""
    counts = source_counts(spark, data_dir)
    return ranking.argmax_per_group(
        counts, ["target_industry"], "incident_count", "attack_source"
    )


def fastest_defense_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defense with the lowest mean resolution time for each attack type."""
    incidents = filters.drop_nulls(
        read_incidents(spark, data_dir), ["resolution_hours"]
    )
    keys = ["attack_type", "defense_mechanism"]
    means = aggregates.group_mean(incidents, keys, "resolution_hours", "avg_hours")
    return ranking.argmin_per_group(
        means, ["attack_type"], "avg_hours", "defense_mechanism"
    )


def _vulnerability_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["country", "vulnerability_type"]
    return aggregates.group_count(read_incidents(spark, data_dir), keys)


def top_vulnerabilities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank each country's top `k` vulnerabilities by incident count."""
    counts = _vulnerability_counts(spark, data_dir)
    return ranking.top_k_per_group(
        counts, ["country"], "incident_count", ["vulnerability_type"], k
    )


def vulnerability_tiers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each country's top `k` distinct vulnerability counts, with one example of each."""
    counts = _vulnerability_counts(spark, data_dir)
    labels = ["vulnerability_type"]
    return ranking.top_k_distinct_scores(
        counts, ["country"], "incident_count", labels, k
    )


def series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend report's display label for each country and attack type."""
    keys = ["country", "attack_type"]
    counts = aggregates.group_count(read_incidents(spark, data_dir), keys)
    return counts.withColumn(
        "label", formatting.key_label(keys, analyses.TREND_SEPARATOR)
    )


def country_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per country, with row numbers in report order."""
    counts = analyses.incidents_by_country(read_incidents(spark, data_dir))
    return ordering.sort_by_key(ordering.number_rows(counts, ["country"]), "country")


def printed_losses(
    spark: SparkSession, data_dir: str, decimal_mark: str = ","
) -> DataFrame:
    """Format each incident's loss to one decimal place."""
    loss_text = formatting.format_measure("financial_loss", 1, decimal_mark)
    return read_incidents(spark, data_dir).select(
        "incident_id", loss_text.alias("loss_text")
    )


def published_rankings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive's yearly pattern rankings as a text report and return its lines."""
    ranked = analyses.top_patterns_by_year.details(read_incidents(spark, data_dir))
    return read_report(sink_text_report(reports.report_ranking(ranked), output))


def published_maxima(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mode: SaveMode = "errorifexists",
) -> DataFrame:
    """Write the yearly max affected users report in the given save mode and return its lines."""
    maxima = analyses.max_affected_users_by_year(read_incidents(spark, data_dir))
    report = reports.report_summary(maxima, ["year"], reports.MAX_USERS_TEMPLATE)
    return read_report(sink_text_report(report, output, mode))
