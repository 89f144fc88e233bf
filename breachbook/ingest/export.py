"""Write typed incidents as the unquoted ten-field CSV files that the report jobs read."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachbook.functions.formatting import key_label
from breachbook.schema import INCIDENT_FIELDS, LABEL_FIELDS
from breachbook.session import run_concurrently
from breachbook.sources.store import Store

CSV_FILES = "csv"
REJECTS = "rejects"

CSV_HEADER = ",".join(name.replace("_", " ").title() for name in INCIDENT_FIELDS)


def export_csv(incidents: DataFrame, store: Store) -> DataFrame:
    """Write the CSV files and rejected rows in one commit, and return `incident_id` and `line`.

    The format has no quoting, so incidents with a comma or line break in a label are rejected.
    Values are not trimmed, and nulls are written as empty fields.
    """
    has_delimiter = F.concat_ws("", *LABEL_FIELDS).rlike(r"[,\r\n]")
    lines = incidents.filter(~has_delimiter).select(
        "incident_id", key_label(INCIDENT_FIELDS, ",").alias("line")
    )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            partial(commit.replace_text, CSV_FILES, lines.select("line"), CSV_HEADER),
            partial(commit.replace, REJECTS, incidents.filter(has_delimiter)),
        )
    return lines
