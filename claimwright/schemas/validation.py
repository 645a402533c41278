"""Validation of a delivery's columns against its dataset's required columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import DATASETS, Dataset
from claimwright.functions.text import concat_sorted


def _columns_for_dataset(get_columns: Callable[[Dataset], list[str]]) -> Column:
    """Return an array of column names for the row's ``dataset``, or null if the dataset is unknown."""
    return F.coalesce(
        *[
            F.when(F.col("dataset") == dataset.name, F.lit(get_columns(dataset)))
            for dataset in DATASETS
        ]
    )


def with_schema_validation(deliveries: DataFrame) -> DataFrame:
    """Validate each row's lowercase ``columns`` against the required columns of its ``dataset``.

    Adds ``status`` ('accepted', 'missing_columns' or 'unknown_dataset') and the sorted lists
    ``missing_columns`` and ``unexpected_columns``. Unexpected columns never cause a rejection.
    """
    required = _columns_for_dataset(lambda dataset: dataset.required_columns)
    missing = F.array_except(required, "columns")
    status = F.when(required.isNull(), "unknown_dataset").when(
        F.size(missing) > 0, "missing_columns"
    )
    return deliveries.select(
        "*",
        status.otherwise("accepted").alias("status"),
        concat_sorted(missing).alias("missing_columns"),
        concat_sorted(F.array_except("columns", required)).alias("unexpected_columns"),
    )


def unexpected_columns(accepted_pulls: DataFrame) -> DataFrame:
    """Count the pulls containing each non-required column, per run."""
    extra_columns = F.array_except(
        "columns", _columns_for_dataset(lambda dataset: dataset.required_columns)
    )
    exploded = accepted_pulls.select(
        "dataset", "run_date", F.explode(extra_columns).alias("column_name")
    )
    return exploded.groupBy(*exploded.columns).agg(F.count("*").alias("pull_count"))


def find_schema_gaps(accepted_pulls: DataFrame) -> DataFrame:
    """Count accepted pulls that lack a known column or contain an unknown one, per run and column.

    Validation only enforces the required columns, so other missing columns would reach staging as nulls.
    """
    known = _columns_for_dataset(lambda dataset: dataset.raw_columns)
    expected = _columns_for_dataset(lambda dataset: dataset.expected_columns)
    mismatched = F.concat(
        F.array_except(known, "columns"), F.array_except("columns", known)
    )
    finding = (
        F.when(F.array_contains(expected, F.col("column_name")), "expected_absent")
        .when(F.array_contains(known, F.col("column_name")), "staged_absent")
        .otherwise("unknown")
    )
    return (
        accepted_pulls.withColumn("column_name", F.explode(mismatched))
        .groupBy("dataset", "run_date", "column_name", finding.alias("finding"))
        .agg(F.count("*").alias("pull_count"), F.min("pull_id").alias("first_pull_id"))
    )
