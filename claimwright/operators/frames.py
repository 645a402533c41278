"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimwright.errors import MissingColumnsError
from claimwright.storage.scratch import checkpoint_with_metrics

_MAX_IN_LIST_KEYS = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All inputs must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a run report, via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_small_scan(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan before expensive work if it has so few splits that most cores would be idle.

    A large table has many more splits than there are cores, and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, unique_key)
        if 2 * rows.rdd.getNumPartitions() < cores
        else rows
    )


def checkpoint_with_range(rows: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Checkpoint ``rows`` and return the result with a min/max range predicate on ``key``.

    Applying the predicate to the other table before joining on ``key`` preserves all matches and
    lets its scan skip files and row groups outside the range.
    """
    checkpointed, bounds = checkpoint_with_metrics(
        rows, lowest=F.min(key), highest=F.max(key)
    )
    return checkpointed, F.col(key).between(
        F.lit(bounds["lowest"]), F.lit(bounds["highest"])
    )


def checkpoint_with_values(rows: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """Checkpoint ``rows`` and return the result with an IN predicate on the distinct values of ``column``.

    The values are collected to the driver, so use this for low-cardinality partition columns such as year or day.
    """
    checkpointed, metrics = checkpoint_with_metrics(rows, values=F.collect_set(column))
    return checkpointed, F.col(column).isin(metrics["values"])


def data_skipping_filter(rows: DataFrame, key: str) -> Column:
    """Build a pre-join filter for a table sorted by ``key``, matching every key in the materialized ``rows``.

    A small key set becomes an IN list, so the scan reads only the matching Parquet pages. A large set would
    touch most pages anyway, so the filter is a literal true. The join result is the same either way.
    """
    keys = [
        value for (value,) in rows.select(key).distinct().take(_MAX_IN_LIST_KEYS + 1)
    ]
    return F.col(key).isin(keys) if len(keys) <= _MAX_IN_LIST_KEYS else F.lit(True)


def require_columns(rows: DataFrame, required: Iterable[str], source_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any missing required columns. Column case in ``rows`` is ignored."""
    missing = sorted(set(required) - {column.lower() for column in rows.columns})
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing)}"
        )
