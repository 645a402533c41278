"""Specialty benchmarks with iterative outlier trimming, so extreme outliers do not mask smaller ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.statistics import (
    OUTLIER_Z_THRESHOLD,
    is_outlier,
    mean,
    outlier_margin,
    sample_stddev,
    z_score,
)
from claimwright.models.features import SPECIALTY_YEAR
from claimwright.operators.frames import union_all
from claimwright.operators.lookup import LookupJoin
from claimwright.operators.sizing import dispatch_by_group_size, measure
from claimwright.operators.versions import deduplicate_by_max
from claimwright.storage.scratch import checkpoint

MAX_TRIM_ITERATIONS = 10


def _summarize_groups(payments: DataFrame, z_threshold: float) -> DataFrame:
    """Compute each group's summary statistics and the bounds for the next trimming iteration."""
    margin = F.zeroifnull(outlier_margin("trimmed_stddev_payment", z_threshold))
    center = F.col("trimmed_avg_payment")
    return (
        payments.groupBy(*SPECIALTY_YEAR)
        .agg(
            F.count("*").alias("kept_count"),
            mean("avg_payment").alias("trimmed_avg_payment"),
            sample_stddev("avg_payment").alias("trimmed_stddev_payment"),
            F.min("avg_payment").alias("least"),
            F.max("avg_payment").alias("greatest"),
        )
        .withColumns(
            {
                "low": F.greatest(center - margin, "least"),
                "high": F.least(center + margin, "greatest"),
            }
        )
        .withColumn("converged", F.expr("low = least AND high = greatest"))
    )


def _trim_large_groups(
    payments: DataFrame, z_threshold: float, max_iterations: int
) -> DataFrame:
    """Trim outliers using one aggregation per iteration.

    A group's retained values always form a contiguous range, so each iteration checkpoints only one
    summary row per unconverged group and never rewrites the payments.
    """
    initial_summary = measure(_summarize_groups(payments, z_threshold))
    lookup_join = LookupJoin.choose(payments, initial_summary, SPECIALTY_YEAR)
    summaries = [initial_summary.rows]
    for _ in range(max_iterations):
        bounds = (
            summaries[-1].where("NOT converged").select(*SPECIALTY_YEAR, "low", "high")
        )
        if bounds.isEmpty():
            break
        remaining = lookup_join.join(payments, bounds).where(
            "avg_payment BETWEEN low AND high"
        )
        summaries.append(checkpoint(_summarize_groups(remaining, z_threshold)))

    summary_cols = ["trimmed_avg_payment", "trimmed_stddev_payment", "converged"]
    history = union_all(
        summary.withColumn("rounds", F.lit(iteration))
        for iteration, summary in enumerate(summaries)
    )
    initial_count = F.max("kept_count").alias("provider_count")
    final_summary = deduplicate_by_max(
        history, SPECIALTY_YEAR, ["rounds", "kept_count", *summary_cols], initial_count
    )
    return final_summary.select(
        *SPECIALTY_YEAR, "provider_count", "kept_count", "rounds", *summary_cols
    )


def _trim_small_groups(
    payments: DataFrame, z_threshold: float, max_iterations: int
) -> DataFrame:
    """Trim outliers using a single shuffle and one window per iteration. An extra iteration checks convergence."""
    group_window = Window.partitionBy(*SPECIALTY_YEAR)
    remaining = F.expr("IF(removed_by IS NULL, avg_payment, NULL)")
    z = z_score(
        remaining,
        F.avg(remaining).over(group_window),
        F.stddev(remaining).over(group_window),
    )
    outlier_condition = is_outlier(z, z_threshold)
    flagged_df = payments.selectExpr("*", "int(NULL) AS removed_by")
    for iteration in range(1, max_iterations + 2):
        flagged_df = flagged_df.withColumn(
            "removed_by", F.coalesce("removed_by", F.when(outlier_condition, iteration))
        )

    retained_payment = F.expr(
        f"IF(removed_by <= {max_iterations:d}, NULL, avg_payment)"
    )
    return flagged_df.groupBy(*SPECIALTY_YEAR).agg(
        F.count("*").alias("provider_count"),
        F.count(retained_payment).alias("kept_count"),
        F.expr(f"least(zeroifnull(max(removed_by)), {max_iterations:d}) AS rounds"),
        mean(retained_payment).alias("trimmed_avg_payment"),
        sample_stddev(retained_payment).alias("trimmed_stddev_payment"),
        F.expr(f"zeroifnull(max(removed_by)) <= {max_iterations:d} AS converged"),
    )


def compute_trimmed_benchmarks(
    stats: DataFrame,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
    max_iterations: int = MAX_TRIM_ITERATIONS,
) -> DataFrame:
    """Compute the payment mean and standard deviation per specialty and year after iterative outlier trimming."""
    return dispatch_by_group_size(
        checkpoint(
            stats.select(*SPECIALTY_YEAR, "avg_payment").where(
                "provider_specialty IS NOT NULL"
            )
        ),
        SPECIALTY_YEAR,
        lambda small_groups: _trim_small_groups(
            small_groups, z_threshold, max_iterations
        ),
        lambda large_groups: _trim_large_groups(
            large_groups, z_threshold, max_iterations
        ),
    )
