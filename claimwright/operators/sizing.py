"""Helpers for choosing an execution plan based on measured DataFrame and group sizes."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from claimwright.storage.scratch import checkpoint_with_metrics

BROADCAST_BYTES_SETTING = "spark.claimwright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

GROUP_ROWS_SETTING = "spark.claimwright.groupRows"
DEFAULT_GROUP_ROWS = 50_000

_FIXED_FIELD_BYTES = 16

# During a sort, rows take roughly 20 times their Parquet size.
_STORED_BYTES_PER_TASK = 4 * 1024 * 1024
_MAX_TASKS_PER_SPLIT = 32


class SizedDataFrame(NamedTuple):
    """A checkpointed DataFrame, its row count, and whether it is small enough to broadcast."""

    rows: DataFrame
    row_count: int
    fits_broadcast: bool


def _broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def group_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort or collect."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed in-memory size of a row in bytes."""
    size_exprs = [f"{_FIXED_FIELD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"zeroifnull(octet_length(`{field.name}`))")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(f"zeroifnull(octet_length(to_json(`{field.name}`)))")
    return F.expr(" + ".join(size_exprs))


def measure(df: DataFrame) -> SizedDataFrame:
    """Checkpoint ``df`` and measure its size in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, count=F.count("*"), bytes=F.sum(_estimate_row_bytes(df.schema))
    )
    return SizedDataFrame(
        checkpointed_df,
        metrics["count"],
        (metrics["bytes"] or 0) < _broadcast_limit(df.sparkSession),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows it. Intended for join keys that cannot be skewed."""
    measured = measure(df)
    return F.broadcast(measured.rows) if measured.fits_broadcast else measured.rows


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ahead of a window over ``keys``, scaling the partition count with the stored size.

    Larger inputs get more tasks, whereas the session's fixed partition count would lead to larger sorts.
    The window needs no further shuffle. Small inputs are returned as is. ``df`` should be a scan or a checkpoint.
    """
    spark = df.sparkSession
    num_partitions = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        // _STORED_BYTES_PER_TASK
    )
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        return df
    # Cap the partition count because Spark reports a huge estimate when the size is unknown.
    return df.repartition(
        min(num_partitions, _MAX_TASKS_PER_SPLIT * max(df.rdd.getNumPartitions(), 1)),
        *keys,
    )


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
    group_sizes_df: DataFrame | None = None,
) -> DataFrame:
    """Route each group to one of two equivalent transforms based on its size, and union the results.

    ``transform_small`` receives only groups within the row limit, so it may sort or collect each
    in one task. ``transform_large`` must handle groups of any size. Null keys form groups too.
    ``df`` is read up to three times, so it should be a scan or a checkpoint. To save one pass,
    provide ``group_sizes_df`` with a precomputed ``row_count`` for each group.
    """
    row_limit = group_row_limit(df.sparkSession)
    # Structs compare null fields as equal, which makes the join null-safe.
    group_key = F.struct(*keys)
    group_sizes_df = (
        df.groupBy(*keys).agg(F.count("*").alias("row_count"))
        if group_sizes_df is None
        else group_sizes_df
    )
    large_groups = measure(
        group_sizes_df.where(f"row_count > {row_limit}").select(
            group_key.alias("_group")
        )
    )
    if large_groups.row_count == 0:
        return transform_small(df)
    if not large_groups.fits_broadcast:
        return transform_large(df)

    def join_large_groups(how: str) -> DataFrame:
        return df.join(
            F.broadcast(large_groups.rows), group_key == F.col("_group"), how
        )

    return transform_small(join_large_groups("left_anti")).unionByName(
        transform_large(join_large_groups("left_semi"))
    )
