"""Running totals and maxima over groups that are too large for one task.

A window partitioned by the group key would sort a skewed group on a single core. Instead, the rows are
range-partitioned, sorted and split into small buckets. One window runs within each bucket, and a second
runs over per-bucket aggregates to cover the preceding buckets. Spark samples range boundaries randomly, so
the bucketed rows are checkpointed to give both windows, and any retried task, the same buckets.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimwright.operators.sizing import dispatch_by_group_size, group_row_limit
from claimwright.storage.scratch import checkpoint

type Order = Sequence[Column | str]

# Keep buckets well below the per-task row limit so that hash partitioning distributes them evenly.
_BUCKETS_PER_GROUP_LIMIT = 10


def preceding_rows_window(keys: Sequence[Column | str], order_by: Order) -> WindowSpec:
    """Return a window over the preceding rows in each group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add the bucket ID ``_band``, a struct of the keys and a ``_number`` that increases in sort order."""
    bucket_size = max(group_row_limit(df.sparkSession) // _BUCKETS_PER_GROUP_LIMIT, 1)
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered_df = checkpoint(
        sorted_df.withColumn(
            "_number", F.expr(f"monotonically_increasing_id() div {bucket_size}")
        )
    )
    # Structs compare null fields as equal, so groups with a null key need no null-safe join.
    return numbered_df.withColumn("_band", F.struct(*keys, "_number"))


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_func: Callable[[str], Column],
    columns: Mapping[str, str],
    group_sums: Mapping[str, Column],
) -> DataFrame:
    """Aggregate ``columns`` over preceding buckets (``<name>_carried``) and in-bucket rows (``<name>_inside``)."""
    bucketed_df = _with_range_buckets(df, keys, order_by)
    group_cols = [F.col("_band")[key] for key in keys]
    cross_bucket_window = preceding_rows_window(group_cols, ["_band._number"])
    in_bucket_window = preceding_rows_window(["_band"], order_by)
    bucket_aggs_df = bucketed_df.groupBy("_band").agg(
        *[agg_func(column).alias(name) for name, column in columns.items()],
        *[F.sum(expr).alias(name) for name, expr in group_sums.items()],
    )
    cross_bucket_df = bucket_aggs_df.select(
        "_band",
        *[
            agg_func(name).over(cross_bucket_window).alias(f"{name}_carried")
            for name in columns
        ],
        *[
            F.sum(name).over(Window.partitionBy(*group_cols)).alias(name)
            for name in group_sums
        ],
    )
    in_bucket_cols = {
        f"{name}_inside": agg_func(column).over(in_bucket_window)
        for name, column in columns.items()
    }
    return bucketed_df.withColumns(in_bucket_cols).join(cross_bucket_df, "_band")


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    totals: Mapping[str, str],
    group_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals over the preceding rows in each group, or 0 if there are none.

    ``totals`` maps output names to input columns. ``order_by`` must be unique within a group.
    ``group_sums`` adds extra columns, each summed over the whole group.
    """
    group_sums = group_sums or {}
    partials_df = _aggregate_preceding_rows(
        df, keys, order_by, F.sum, totals, group_sums
    )
    total_cols = [
        F.expr(f"zeroifnull({name}_carried) + zeroifnull({name}_inside) AS {name}")
        for name in totals
    ]
    return partials_df.select(*df.columns, *total_cols, *group_sums)


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` over the group's preceding rows (null for the first row).

    ``order_by`` must be unique within a group. ``df`` should be a scan or a checkpoint.
    """

    def max_with_window(small_groups_df: DataFrame) -> DataFrame:
        return small_groups_df.withColumn(
            output_col, F.max(value_col).over(preceding_rows_window(keys, order_by))
        )

    def max_with_buckets(large_groups_df: DataFrame) -> DataFrame:
        partials_df = _aggregate_preceding_rows(
            large_groups_df, keys, order_by, F.max, {output_col: value_col}, {}
        )
        return partials_df.select(
            *df.columns,
            F.greatest(f"{output_col}_carried", f"{output_col}_inside").alias(
                output_col
            ),
        )

    return dispatch_by_group_size(df, keys, max_with_window, max_with_buckets)
