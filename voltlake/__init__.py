"""Power grid telemetry on Spark: ingestion, validation, star schema and analytics."""

__version__ = "0.1.0"
