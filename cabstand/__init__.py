"""Spark pipelines for taxi trip ingestion, modeling, data quality checks and reporting."""

__version__ = "0.1.0"
