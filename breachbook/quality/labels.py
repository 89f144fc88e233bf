"""Normalize label variants that split report groups, and audit labels dropped in compat mode."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import ratio
from breachbook.functions.parsing import has_invalid_key_chars
from breachbook.operators.aggregates import group_count
from breachbook.operators.filters import unpivot_cells
from breachbook.operators.joins import fits_broadcast, lookup_join
from breachbook.plans.analyses import PATTERN_SEPARATOR, TREND_SEPARATOR
from breachbook.schema import LABEL_FIELDS, PATTERN_FIELDS
from breachbook.session import materialize

# The label columns and separator that make up each report's concatenated key.
_PACKED_KEYS = {
    "patterns": (PATTERN_FIELDS, PATTERN_SEPARATOR),
    "trends": (("country", "attack_type"), TREND_SEPARATOR),
}


def count_labels(
    incidents: DataFrame, columns: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Count incidents per `field_name` and non-null `label`, for several columns in one scan."""
    return group_count(unpivot_cells(incidents, columns), ["field_name", "label"])


def find_frequent_labels(
    incidents: DataFrame, columns: Sequence[str], inverse_support: int
) -> dict[str, list[str]]:
    """Return each column's labels found in at least 1 / `inverse_support` of all incidents.

    Labels are sorted by descending frequency. Each column yields at most `inverse_support` labels,
    regardless of its cardinality.
    """
    is_frequent = (
        F.col("incident_count") * inverse_support
        >= incidents.agg(F.count("*")).scalar()
    )
    rows = count_labels(incidents, columns).where(is_frequent).collect()
    rows.sort(key=lambda row: (-row.incident_count, row.label))
    return {
        name: [row.label for row in rows if row.field_name == name] for name in columns
    }


def most_frequent_label() -> Column:
    """Aggregate label counts to the most frequent label, breaking ties by the smallest label."""
    return F.min(F.struct(-F.col("incident_count"), "label"))["label"]


def normalize_label(label: Column) -> Column:
    """Trim padding and no-break spaces, normalize to NFC, and lowercase independently of locale.

    Uses a pandas UDF because Spark has no Unicode normalization, so apply it to distinct labels.
    """
    trim_chars = "".join(map(chr, range(0x21))) + "\N{NO-BREAK SPACE}"

    @F.pandas_udf("string")
    def normalize(labels: pd.Series) -> pd.Series:
        return labels.map(
            lambda text: unicodedata.normalize("NFC", text.strip(trim_chars)).lower()
        )

    return normalize(label)


def build_label_mapping(incidents: DataFrame) -> DataFrame:
    """Map each label to the most frequent label in its column with the same normalized form.

    Blank labels map to null.
    """
    normalized = materialize(
        count_labels(incidents).withColumn("form", normalize_label(F.col("label")))
    )
    canonical = (
        normalized.where(F.col("form") != "")
        .groupBy("field_name", "form")
        .agg(most_frequent_label().alias("canonical_label"))
    )
    return normalized.join(canonical, ["field_name", "form"], "left").drop("form")


def replace_labels(incidents: DataFrame, mapping: DataFrame) -> DataFrame:
    """Canonicalize incident labels using a materialized result of `build_label_mapping`."""
    changes = mapping.where(~F.col("label").eqNullSafe(F.col("canonical_label")))
    can_broadcast = fits_broadcast(changes)
    result = incidents
    for name in LABEL_FIELDS:
        lookup = changes.where(F.col("field_name") == name).select(
            F.col("label").alias(name), "canonical_label", F.lit(True).alias("changes")
        )
        result = lookup_join(
            result,
            lookup,
            [name],
            "incident_id",
            "left",
            can_broadcast,
            same_keys_as=incidents,
        )
        label = F.when(F.col("changes"), F.col("canonical_label")).otherwise(
            F.col(name)
        )
        result = result.withColumn(name, label).select(incidents.columns)
    return result


def audit_lost_keys(incidents: DataFrame) -> DataFrame:
    """Return labels dropped by the compat pattern and trend reports, with their incident share."""
    key_columns = sorted({name for names, _ in _PACKED_KEYS.values() for name in names})
    affected_reports = [
        F.when(
            F.col("field_name").isin(*names)
            & has_invalid_key_chars(F.col("label"), separator),
            report,
        )
        for report, (names, separator) in _PACKED_KEYS.items()
    ]
    return count_labels(incidents, key_columns).select(
        F.explode(F.array_compact(F.array(*affected_reports))).alias("analysis"),
        "*",
        ratio("incident_count", incidents.agg(F.count("*")).scalar()).alias("share"),
    )
