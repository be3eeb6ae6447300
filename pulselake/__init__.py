"""Service-event analytics on Spark: from raw JSON lines to clean tables, metrics and reports."""

__version__ = "0.1.0"
