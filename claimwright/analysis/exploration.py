"""Exploratory data analysis of claims: column profiles, distributions and correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.datasets import PART_A, PART_B
from claimwright.functions.numbers import money_ratio, ratio, total_amount
from claimwright.models.features import NUMERIC_FEATURES
from claimwright.models.intermediate import total_physician_payment
from claimwright.operators import distribution
from claimwright.operators.frames import create_small_dataframe, union_all
from claimwright.storage.scratch import checkpoint

BINS_PER_DECADE = 4


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column in one pass: data type and null, empty string and exact distinct counts."""
    string_values = F.array(*[F.col(name).cast("string") for name in df.columns])
    counts = (
        df.select(F.posexplode(string_values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("sum(count) FILTER (WHERE value = '') AS empty_count"),
            F.expr("count(value) AS distinct_count"),
        )
    )
    fields = [
        (index, name, data_type) for index, (name, data_type) in enumerate(df.dtypes)
    ]
    schema_df = create_small_dataframe(
        df.sparkSession, fields, "place int, column_name string, data_type string"
    )
    profile = schema_df.join(counts, "place", "left").drop("place").fillna(0)
    return profile.withColumn("null_share", ratio("null_count", "row_count"))


def profile_staged_columns(
    inpatient_claims: DataFrame, physician_claims: DataFrame
) -> DataFrame:
    """Run ``column_profile`` on both staged tables, excluding audit columns."""
    profiles = {
        PART_A.staged_model: column_profile(
            inpatient_claims.selectExpr(*PART_A.staged_columns)
        ),
        PART_B.staged_model: column_profile(
            physician_claims.selectExpr(*PART_B.staged_columns)
        ),
    }
    return union_all(
        profile.select(F.lit(name).alias("model_name"), "*")
        for name, profile in profiles.items()
    )


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    values = F.array(*[F.col(name).cast("double") for name in columns])
    counts = checkpoint(
        df.select(F.posexplode(values).alias("place", "number"))
        .groupBy("place", "number")
        .count()
    )
    stats = (
        distribution.of(counts, ["place"], "number", weight="count")
        .groupBy("place")
        .agg(
            F.sum("weight").alias("value_count"),
            distribution.mean().alias("mean_value"),
            distribution.stddev().alias("stddev_value"),
            F.min("value").alias("min_value"),
            *[
                distribution.percentile(percent / 100).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ],
            F.max("value").alias("max_value"),
        )
    )
    column_names_df = create_small_dataframe(
        df.sparkSession, enumerate(columns), "place int, column_name string"
    )
    return (
        column_names_df.join(stats, "place", "left")
        .drop("place")
        .fillna(0, ["value_count"])
    )


def _log_bin(amount: Column) -> Column:
    """Return a positive amount's log-scale bin, clamped by digit count to guard against log10 rounding errors."""
    cents = (amount * 100).cast("decimal(38,0)")
    first_bin = (F.length(cents.cast("string")) - 3) * BINS_PER_DECADE
    estimated_bin = F.floor(F.log10(amount) * BINS_PER_DECADE).cast("int")
    return F.greatest(
        first_bin, F.least(estimated_bin, first_bin + BINS_PER_DECADE - 1)
    )


def build_payment_histogram(claim_lines: DataFrame) -> DataFrame:
    """Build a log-scale histogram of total payment per claim line. Non-positive totals go in the null bin."""
    # Each window partition has only one row per bin.
    total_row_count = F.sum("row_count").over(Window.partitionBy("claim_type"))
    return (
        claim_lines.selectExpr("claim_type", "volume * avg_payment AS total")
        .groupBy(
            "claim_type",
            F.when(F.col("total") > 0, _log_bin(F.col("total"))).alias("bin_number"),
        )
        .agg(F.count("*").alias("row_count"), F.sum("total").alias("total_payment"))
        .select(
            "claim_type",
            "bin_number",
            F.pow(10.0, F.col("bin_number") / BINS_PER_DECADE).alias("lower_bound"),
            F.pow(10.0, (F.col("bin_number") + 1) / BINS_PER_DECADE).alias(
                "upper_bound"
            ),
            "row_count",
            (F.col("row_count") / total_row_count).alias("row_share"),
            "total_payment",
        )
    )


def aggregate_payments_by_state(physician_claims: DataFrame) -> DataFrame:
    """Aggregate providers, services and payments by state, with the ratio of actual to standardized payments."""
    standardized_col = "avg_medicare_standardized_amount"
    comparable_payment = total_amount(
        "total_services",
        F.when(F.isnotnull(standardized_col), F.col("avg_medicare_payment")),
    )
    state_totals = checkpoint(
        physician_claims.groupBy("provider_state").agg(
            F.count_distinct("provider_npi").alias("provider_count"),
            F.sum("total_services").alias("total_services"),
            total_physician_payment().alias("total_payment"),
            money_ratio(
                comparable_payment, total_amount("total_services", standardized_col)
            ).alias("price_index"),
        )
    )
    return state_totals.select(
        "provider_state",
        "provider_count",
        "total_services",
        "total_payment",
        money_ratio("total_payment", "total_services").alias("payment_per_service"),
        ratio("total_payment", state_totals.agg(F.sum("total_payment")).scalar()).alias(
            "payment_share"
        ),
        "price_index",
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, using rows where both are non-null.

    Only the upper triangle of the matrix is computed. Partial aggregation reduces each task's rows
    to running moments, so each task shuffles one row per column pair.
    """
    upper_triangle = (
        df.select(
            F.array(*[F.col(name).cast("double") for name in columns]).alias("numbers")
        )
        .select("numbers", F.posexplode("numbers").alias("i", "x"))
        .select("i", "x", F.posexplode("numbers").alias("j", "y"))
        .where("i <= j AND x IS NOT NULL AND y IS NOT NULL")
        .groupBy(F.expr(f"i * {len(columns)} + j AS cell"))
        .agg(
            F.count("*").alias("pair_count"),
            F.expr(
                """IF(min(x) < max(x) AND min(y) < max(y),
                      try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))), NULL) AS coefficient"""
            ),
        )
    )
    cells = [
        (col_a, col_b, min(i, j) * len(columns) + max(i, j))
        for i, col_a in enumerate(columns)
        for j, col_b in enumerate(columns)
    ]
    matrix = create_small_dataframe(
        df.sparkSession, cells, "feature_a string, feature_b string, cell int"
    )
    return matrix.join(upper_triangle, "cell", "left").selectExpr(
        "feature_a",
        "feature_b",
        "zeroifnull(pair_count) AS pair_count",
        "IF(feature_a = feature_b OR abs(coefficient) > 1, sign(coefficient), coefficient) AS correlation",
    )


def compute_feature_correlations(features: DataFrame) -> DataFrame:
    """Run ``compute_correlations`` on the feature table's numeric features."""
    return compute_correlations(features, NUMERIC_FEATURES)
