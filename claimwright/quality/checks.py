"""Data-quality checks. Each reads its input tables by name, whether or not they are materialized."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.datasets import DATASETS, FIRST_CLAIM_YEAR, Dataset
from claimwright.functions.identifiers import npi_invalid_reason
from claimwright.functions.text import concat_matching_labels
from claimwright.models.features import PROVIDER_YEAR, STATS_KEY
from claimwright.models.intermediate import CLAIM_IDENTITY
from claimwright.operators.frames import union_all
from claimwright.session import run_concurrently
from claimwright.sources.inputs import Tables
from claimwright.storage.scratch import checkpoint

MIN_STAGED_ROWS = 800_000
MIN_PAYMENT = 0
MAX_PAYMENT = 1_000_000
DRUG_INDICATORS = ["Y", "N"]
MAX_VOLUME_DROP_RATIO = 0.5
SMALL_BASE_CLAIMS = 10

# Keys and critical fields, which must not be null.
NOT_NULL_COLUMNS = {
    "stg_claims_parta": [
        "provider_ccn",
        "provider_state",
        "drg_code",
        "total_discharges",
        "avg_medicare_payment",
    ],
    "stg_claims_partb": [
        "provider_npi",
        "provider_specialty",
        "provider_state",
        "hcpcs_code",
        "total_services",
        "avg_medicare_payment",
    ],
    "mart_provider_utilization": ["provider_npi", "specialty", "state"],
    "mart_procedure_benchmarks": ["hcpcs_code", "claim_year"],
    "mart_ml_features": ["provider_npi", "provider_specialty", "claim_year"],
}

# Primary key columns: the provider ID, optionally followed by a second key column and the year.
PRIMARY_KEYS = {
    "stg_claims_parta": ["provider_ccn", "drg_code", "claim_year"],
    "stg_claims_partb": ["provider_npi", "hcpcs_code", "claim_year"],
    "mart_ml_features": ["provider_npi", "provider_specialty", "claim_year"],
    "mart_provider_utilization": ["provider_npi"],
}

# The column in each model that is validated against the state code lookup table.
STATE_COLUMNS = {
    "stg_claims_parta": "provider_state",
    "stg_claims_partb": "provider_state",
    "mart_ml_features": "provider_state",
    "mart_provider_utilization": "state",
}


def _count_rows_where(df: DataFrame, condition: str = "true") -> Column:
    """Return an aggregate that counts rows matching ``condition``, weighted by ``row_weight`` if present."""
    weight = "row_weight" if "row_weight" in df.columns else "1L"
    return F.expr(f"zeroifnull(sum(IF({condition}, {weight}, 0)))")


def tally(name: str, df: DataFrame) -> DataFrame:
    """Pre-aggregate a model in one pass into two sets of weighted rows that give the same check results.

    Rows where ``tally`` is 'values' feed the null, value, row count and NPI checks; 'keys' rows feed the uniqueness check.
    """
    candidate_columns = (
        "provider_npi",
        "claim_year",
        STATE_COLUMNS[name],
        "is_drug_indicator",
    )
    value_columns = [column for column in candidate_columns if column in df.columns]
    keys = PRIMARY_KEYS[name]

    def build_grouping_expr(column: str) -> Column:
        """Build a column's grouping expression, using a placeholder for values that are only checked for nulls."""
        placeholder = F.when(
            F.isnotnull(column), F.lit(0).cast(df.schema[column].dataType)
        )
        values_case = F.when(
            F.col("tally") == "values",
            F.col(column) if column in value_columns else placeholder,
        )
        return values_case.otherwise(F.col(column) if column in keys else None).alias(
            column
        )

    exploded = df.withColumn("tally", F.explode(F.lit(["values", "keys"])))
    grouped = exploded.groupBy(
        "tally",
        *map(
            build_grouping_expr,
            dict.fromkeys([*value_columns, *NOT_NULL_COLUMNS[name], *keys]),
        ),
    )
    return grouped.agg(F.count("*").alias("row_weight")).where(
        "tally = 'values' OR row_weight > 1"
    )


def _run_check_per_model(
    tables: Tables, names: Iterable[str], check: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Union a check's results across models, tagged with ``model_name``. Unmaterialized models are built concurrently."""

    def run_check(name: str) -> DataFrame:
        return check(name, tables.read(name)).select(
            F.lit(name).alias("model_name"), "*"
        )

    return union_all(
        run_concurrently(tables.spark, [partial(run_check, name) for name in names])
    )


def null_counts(tables: Tables) -> DataFrame:
    """Count nulls in each key and critical field, in one pass per model."""

    def check(name: str, df: DataFrame) -> DataFrame:
        null_aggs = [
            _count_rows_where(df, f"{column} IS NULL").alias(column)
            for column in NOT_NULL_COLUMNS[name]
        ]
        counts = df.agg(_count_rows_where(df).alias("row_count"), *null_aggs)
        return counts.unpivot(
            "row_count", NOT_NULL_COLUMNS[name], "column_name", "null_count"
        ).selectExpr(
            "column_name", "row_count", "null_count", "null_count = 0 AS passed"
        )

    return _run_check_per_model(tables, NOT_NULL_COLUMNS, check)


def repeated_keys(tables: Tables) -> DataFrame:
    """Return duplicate primary keys. Keys containing a null are left to ``null_counts``."""

    def check(name: str, df: DataFrame) -> DataFrame:
        keys = PRIMARY_KEYS[name]
        second_key, year = keys[1:] or ("string(NULL)", "int(NULL)")
        duplicates = (
            df.dropna(subset=keys)
            .groupBy(*keys)
            .agg(_count_rows_where(df).alias("count"))
            .where("count > 1")
        )
        return duplicates.selectExpr(
            f"{keys[0]} AS provider_id",
            f"{second_key} AS second_key",
            f"{year} AS claim_year",
            "count AS row_count",
        )

    return _run_check_per_model(tables, PRIMARY_KEYS, check)


def unaccepted_values(tables: Tables) -> DataFrame:
    """Return non-null states and drug indicators outside the accepted values, with their row counts."""
    valid_states = tables.read("state_codes").select(
        F.col("state_code").alias("bad_value")
    )

    def count_values(df: DataFrame, column: str) -> DataFrame:
        values = df.dropna(subset=column).selectExpr(
            "*", f"'{column}' AS column_name", f"{column} AS bad_value"
        )
        return values.groupBy("column_name", "bad_value").agg(
            _count_rows_where(df).alias("row_count")
        )

    def check(name: str, df: DataFrame) -> DataFrame:
        violations = count_values(df, STATE_COLUMNS[name]).join(
            valid_states, "bad_value", "left_anti"
        )
        if "is_drug_indicator" in df.columns:
            indicator_counts = count_values(df, "is_drug_indicator")
            violations = violations.unionByName(
                indicator_counts.where(~F.col("bad_value").isin(DRUG_INDICATORS))
            )
        return violations.select("column_name", "bad_value", "row_count")

    return _run_check_per_model(tables, STATE_COLUMNS, check)


def row_counts(tables: Tables, threshold: int = MIN_STAGED_ROWS) -> DataFrame:
    """Check that each staged table has the minimum row count expected from a successful ingestion."""

    def check(_: str, df: DataFrame) -> DataFrame:
        counts = df.agg(
            _count_rows_where(df).alias("row_count"),
            F.lit(threshold).cast("bigint").alias("threshold"),
        )
        return counts.selectExpr(
            "*",
            "greatest(threshold - row_count, 0) AS shortfall",
            "row_count >= threshold AS passed",
        )

    return _run_check_per_model(
        tables, [dataset.staged_model for dataset in DATASETS], check
    )


def volume_drops(
    claim_lines: DataFrame, max_drop_ratio: float = MAX_VOLUME_DROP_RATIO
) -> DataFrame:
    """Return state-years whose row or distinct claim count fell by more than ``max_drop_ratio`` year over year.

    A table can pass ``row_counts`` despite a partially loaded year. A drop in rows alone means the previous
    year just had more duplicate loads. ``is_small_base`` flags a previous year with so few claims that the
    drop may be noise. Years after a claim type's latest year are not expected yet and are skipped.
    """
    keys = ["claim_type", "provider_state", "claim_year"]
    in_range_lines = claim_lines.where(
        f"claim_year BETWEEN {FIRST_CLAIM_YEAR} AND year(current_date())"
    )
    claims = in_range_lines.groupBy(
        *CLAIM_IDENTITY, F.col("claim_state").alias("provider_state")
    ).count()
    counts = checkpoint(
        claims.groupBy(*keys).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("claim_count")
        )
    )
    # Safe to broadcast: one row per claim type.
    latest_years = F.broadcast(
        counts.groupBy("claim_type").agg(F.max("claim_year").alias("latest_year"))
    )
    count_columns = ["row_count", "previous_rows", "claim_count", "previous_claims"]
    return (
        counts.join(latest_years, "claim_type")
        .where("claim_year < latest_year")
        .withColumn("claim_year", F.col("claim_year") + 1)
        .withColumnsRenamed(
            {"row_count": "previous_rows", "claim_count": "previous_claims"}
        )
        .unionByName(counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[F.zeroifnull(F.sum(column)).alias(column) for column in count_columns])
        .selectExpr(
            "*",
            "1 - try_divide(row_count, previous_rows) AS lost_share",
            "1 - try_divide(claim_count, previous_claims) AS lost_claim_share",
            f"previous_claims < {SMALL_BASE_CLAIMS} AS is_small_base",
        )
        .where(F.greatest("lost_share", "lost_claim_share") > max_drop_ratio)
    )


def incomplete_claim_ids(tables: Tables) -> DataFrame:
    """Return raw rows with a null in the claim's natural key (provider, code and year)."""

    def check(dataset: Dataset) -> DataFrame:
        claim_keys = tables.read(dataset.raw_table).selectExpr(
            f"'{dataset.name}' AS dataset",
            f"{dataset.provider} AS provider_id",
            f"{dataset.code} AS service_code",
            "year",
            "run_date",
        )
        missing_fields = concat_matching_labels(
            {key: F.isnull(key) for key in ("provider_id", "service_code", "year")}
        )
        incomplete_keys = claim_keys.where(
            "provider_id IS NULL OR service_code IS NULL OR year IS NULL"
        )
        return incomplete_keys.withColumn("missing_fields", missing_fields)

    return union_all(map(check, DATASETS))


def invalid_npis(physician_claims: DataFrame) -> DataFrame:
    """Return the staged provider identifiers that are not valid NPIs, with the failure reason."""
    providers = physician_claims.groupBy("provider_npi").agg(
        _count_rows_where(physician_claims).alias("row_count"),
        F.min("claim_year").alias("first_year"),
        F.max("claim_year").alias("last_year"),
    )
    # Unlike a filter, explode is not pushed below the aggregate, so validation runs per provider, not per claim.
    reason = F.explode(
        F.array_compact(F.array(npi_invalid_reason(F.col("provider_npi"))))
    )
    return providers.select(
        "provider_npi", reason.alias("reason"), "row_count", "first_year", "last_year"
    )


def implausible_payments(
    claim_lines: DataFrame,
    min_payment: int = MIN_PAYMENT,
    max_payment: int = MAX_PAYMENT,
) -> DataFrame:
    """Return claim lines whose payment is out of range or above the allowed amount."""
    payment = F.col("avg_payment")
    reason = (
        F.when(payment < min_payment, "below_range")
        .when(payment > max_payment, "above_range")
        .when(payment > F.col("avg_allowed_amount"), "above_allowed")
    )
    checked_lines = claim_lines.select(
        *CLAIM_IDENTITY, "avg_payment", "avg_allowed_amount", reason.alias("reason")
    )
    return checked_lines.where("reason IS NOT NULL")


def feature_grain_violations(physician_claims: DataFrame) -> DataFrame:
    """Return the provider-years that will fan out in the feature table, without building the table."""

    def count_distinct_with_null(column: str) -> Column:
        return F.count_distinct(column) + F.max(F.isnull(column).cast("int"))

    # Each window partition has only one row per year.
    previous_year_window = (
        Window.partitionBy("provider_npi").orderBy("claim_year").rangeBetween(-1, -1)
    )
    return (
        physician_claims.select(*STATS_KEY)
        .distinct()
        .groupBy(*PROVIDER_YEAR)
        .agg(
            F.count("*").alias("current_rows"),
            count_distinct_with_null("provider_name").alias("name_count"),
            count_distinct_with_null("provider_specialty").alias("specialty_count"),
            count_distinct_with_null("provider_state").alias("state_count"),
        )
        .withColumn(
            "previous_rows",
            F.zeroifnull(F.max("current_rows").over(previous_year_window)),
        )
        .selectExpr(
            *PROVIDER_YEAR,
            "current_rows",
            "previous_rows",
            "current_rows * current_rows * greatest(previous_rows, 1) AS feature_rows",
            "name_count",
            "specialty_count",
            "state_count",
        )
        .where("feature_rows > 1")
    )
