"""Storage for job output: Parquet tables, the data lake and the raw tables."""
