"""Data-quality checks over the raw tables and the models."""
