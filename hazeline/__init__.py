"""Air-quality ingestion, alerting, reporting and data-quality jobs on Apache Spark."""

__version__ = "0.1.0"
