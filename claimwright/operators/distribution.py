"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. ``of`` instead
computes cumulative weights within each group, and the statistics are ordinary aggregates over its output::

    distribution.of(claims, ["hcpcs_code"], "avg_medicare_payment")
        .groupBy("hcpcs_code")
        .agg(distribution.percentile(0.5), distribution.stddev())
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.operators.lookup import join_lookup
from claimwright.operators.running import preceding_rows_window, with_preceding_totals
from claimwright.operators.sizing import dispatch_by_group_size

# Monotonic log-scale binning. A bin spans under 1% of a large value, so it holds few of a group's values.
_BIN_EXPR = "floor(sign(value) * log1p(abs(value)) * 128)"


def _group_sums() -> dict[str, Column]:
    return {
        "group_weight": F.col("weight"),
        "group_sum": F.expr("double(value) * weight"),
    }


def large_group_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Compute ``of`` for known large groups by aggregating equal values, then taking a distributed running total."""
    values = (
        df.where(F.isnotnull(value_col))
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.expr(f"sum({weight}) AS weight"))
    )
    return with_preceding_totals(
        values, keys, ["value"], {"weight_below": "weight"}, _group_sums()
    )


def _small_group_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    preceding_window = preceding_rows_window(keys, ["value"])
    group_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = df.where(F.isnotnull(value_col)).selectExpr(
        *keys, f"{value_col} AS value", f"bigint({weight}) AS weight"
    )
    return values.select(
        "*",
        F.zeroifnull(F.sum("weight").over(preceding_window)).alias("weight_below"),
        *[
            F.sum(expr).over(group_window).alias(name)
            for name, expr in _group_sums().items()
        ],
    )


def of(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return each group's non-null values with their weight and the cumulative weight of preceding values.

    ``weight`` is a SQL expression for the row's frequency weight, a positive integer. ``df`` should
    be a scan or a checkpoint.
    """
    return dispatch_by_group_size(
        df,
        keys,
        lambda small_df: _small_group_distribution(small_df, keys, value_col, weight),
        lambda large_df: large_group_distribution(large_df, keys, value_col, weight),
    )


def percentile(fraction: float) -> Column:
    """Return the exact percentile as a double, interpolated linearly between adjacent values."""
    position = f"(group_weight - 1) * {fraction!r}D"
    lower = f"max(IF(weight_below <= floor({position}), double(value), NULL))"
    upper = f"max(IF(weight_below <= ceil({position}), double(value), NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")


def medians_of_large_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute ``medians`` for known large groups without shuffling all their rows.

    The first pass builds a histogram to find the one or two bins containing each group's median and the number
    of preceding values. The second pass computes distributed running counts for only the values in those bins.
    """
    values = df.where(F.isnotnull(value_col)).selectExpr(
        *keys, f"double({value_col}) AS value"
    )
    binned = values.withColumn("_bin", F.expr(_BIN_EXPR))
    # Structs compare null fields as equal, which makes the join null-safe.
    bin_key = F.struct(*keys, "_bin").alias("_place")
    preceding_count = F.zeroifnull(
        F.sum("count").over(preceding_rows_window(keys, ["_bin"]))
    ).alias("before_bin")
    group_weight = F.sum("count").over(Window.partitionBy(*keys)).alias("group_weight")
    bins = (
        binned.groupBy(*keys, "_bin")
        .count()
        .select(bin_key, "count", preceding_count, group_weight)
    )
    median_bins = bins.where(
        "before_bin <= group_weight div 2 AND before_bin + count > (group_weight - 1) div 2"
    )
    candidates = join_lookup(
        binned.select("*", bin_key), median_bins.drop("count"), ["_place"]
    )
    value_counts = candidates.groupBy(
        *keys, "_bin", "before_bin", "group_weight", "value"
    ).count()
    return (
        with_preceding_totals(
            value_counts, [*keys, "_bin"], ["value"], {"within_bin": "count"}
        )
        .withColumn("weight_below", F.expr("before_bin + within_bin"))
        .groupBy(*keys)
        .agg(percentile(0.5).alias(output_col))
    )


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, which must not include NaN.

    ``df`` should be a scan or a checkpoint.
    """
    return dispatch_by_group_size(
        df,
        keys,
        lambda small_df: _small_group_distribution(small_df, keys, value_col, "1")
        .groupBy(*keys)
        .agg(percentile(0.5).alias(output_col)),
        lambda large_df: medians_of_large_groups(large_df, keys, value_col, output_col),
    )


def discrete_percentile(percent: int) -> Column:
    """Return the smallest value whose cumulative weight reaches ``percent`` percent of the group's total."""
    return F.expr(
        f"min(IF((weight_below + weight) * 100 >= group_weight * {percent:d}, value, NULL))"
    )


def mean() -> Column:
    """Return the weighted mean, avoiding rounding error when all values are equal."""
    return F.expr(
        "IF(min(value) = max(value), double(min(value)), max(group_sum / group_weight))"
    )


def stddev() -> Column:
    """Return the sample standard deviation: null for one observation, exactly 0 for identical values."""
    sum_of_squares = "sum(weight * pow(double(value) - group_sum / group_weight, 2))"
    return F.expr(
        f"CASE WHEN min(value) < max(value) THEN sqrt({sum_of_squares} / (sum(weight) - 1)) WHEN sum(weight) > 1 THEN 0D END"
    )
