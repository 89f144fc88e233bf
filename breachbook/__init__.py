"""Security-incident analytics on Apache Spark: ingestion, reports, maintenance, streaming, ML."""

__version__ = "0.1.0"
