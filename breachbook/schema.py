"""The ten incident fields and the declared schemas of the input tables."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOSS_TYPE = DecimalType(18, 2)
TOTAL_LOSS_TYPE = DecimalType(28, 2)

# Incident fields, in CSV column order.
INCIDENT_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("year", IntegerType()),
        StructField("attack_type", StringType()),
        StructField("target_industry", StringType()),
        StructField("financial_loss", LOSS_TYPE),
        StructField("affected_users", LongType()),
        StructField("attack_source", StringType()),
        StructField("vulnerability_type", StringType()),
        StructField("defense_mechanism", StringType()),
        StructField("resolution_hours", IntegerType()),
    ]
)

INCIDENT_FIELDS = tuple(INCIDENT_SCHEMA.names)
FIELD_POSITIONS = {name: position for position, name in enumerate(INCIDENT_FIELDS)}
LABEL_FIELDS = tuple(
    field.name for field in INCIDENT_SCHEMA if field.dataType == StringType()
)

# An attack pattern is an attack type combined with the vulnerability it exploited.
PATTERN_FIELDS = ("attack_type", "vulnerability_type")

# Names of the first and third CSV columns, used to detect header lines.
COUNTRY_HEADER = "Country"
ATTACK_TYPE_HEADER = "Attack Type"

# Special values of change_type; any other value is treated as an update to the incident.
OPEN = "open"
RETRACT = "retract"

TABLE_SCHEMAS = {
    "incident_lines": StructType(
        [
            StructField("file_id", LongType()),
            StructField("byte_offset", LongType()),
            StructField("feed", StringType()),
            StructField("line", StringType()),
        ]
    ),
    "incident_files": StructType(
        [
            StructField("file_id", LongType()),
            StructField("file_path", StringType()),
            StructField("received_at", TimestampType()),
        ]
    ),
    "incidents": StructType(
        [
            StructField("incident_id", LongType()),
            *INCIDENT_SCHEMA,
            StructField("reported_at", TimestampType()),
        ]
    ),
    "incident_updates": StructType(
        [
            StructField("update_id", LongType()),
            StructField("incident_id", LongType()),
            StructField("change_type", StringType()),
            StructField("changed_at", TimestampType()),
            StructField("received_at", TimestampType()),
            *INCIDENT_SCHEMA,
        ]
    ),
    "watch_tokens": StructType(
        [StructField("watchlist", StringType()), StructField("token", StringType())]
    ),
}
