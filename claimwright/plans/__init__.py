"""Batch jobs that orchestrate sources, models and data quality checks and persist the results."""
