"""Spark ingestion, modelling, data quality checks and analytics for yearly summary claims."""

__version__ = "0.1.0"
