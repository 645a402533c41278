"""Intermediate models: the union of both claim types, rollups and provider history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwright.datasets import PART_A, PART_B
from claimwright.functions.identifiers import surrogate_key
from claimwright.functions.numbers import AMOUNT_TYPE, money_ratio, total_amount
from claimwright.functions.text import nulls_last_sort_fields
from claimwright.models.staging import PROVIDER_ATTRIBUTES, read_staged
from claimwright.operators.lookup import join_lookup
from claimwright.operators.streaks import with_streak_number
from claimwright.operators.versions import deduplicate_by_max
from claimwright.sources.inputs import Data

CLAIM_IDENTITY = ["claim_type", "provider_id", "service_code", "claim_year"]
INPATIENT_CLAIM_KEY = ["provider_ccn", "drg_code", "claim_year"]
PHYSICIAN_CLAIM_KEY = ["provider_npi", "hcpcs_code", "claim_year"]
PROCEDURE_YEAR = ["hcpcs_code", "claim_year"]

# When a physician claim is loaded more than once, keep the version that sorts highest on these columns.
CLAIM_VERSION_ORDER = ["run_date", "total_services", "avg_medicare_payment"]

PAYMENT_VARIANCE = f"try_cast(avg_medicare_allowed_amount - avg_medicare_payment AS {AMOUNT_TYPE}) AS payment_variance"


def total_physician_payment() -> Column:
    """Return the aggregate expression for total Medicare payments over staged physician claims."""
    return total_amount("total_services", "avg_medicare_payment")


def get_latest_claims(staged_claims: DataFrame) -> DataFrame:
    """Return the latest version of each physician claim. The input must include ``run_date``."""
    return deduplicate_by_max(staged_claims, PHYSICIAN_CLAIM_KEY, CLAIM_VERSION_ORDER)


def _inpatient_lines(inpatient_claims: DataFrame) -> DataFrame:
    return inpatient_claims.selectExpr(
        "'part_a' AS claim_type",
        "provider_ccn AS provider_id",
        "drg_code AS service_code",
        "claim_year",
        "provider_name",
        "string(NULL) AS provider_specialty",
        "provider_state",
        "provider_state AS claim_state",
        "total_discharges AS volume",
        "avg_covered_charge AS avg_charge",
        f"cast(NULL AS {AMOUNT_TYPE}) AS avg_allowed_amount",
        "avg_medicare_payment AS avg_payment",
        f"cast(NULL AS {AMOUNT_TYPE}) AS payment_variance",
    )


def _physician_lines(physician_claims: DataFrame) -> DataFrame:
    return physician_claims.selectExpr(
        "'part_b' AS claim_type",
        "provider_npi AS provider_id",
        "hcpcs_code AS service_code",
        "claim_year",
        "provider_state AS claim_state",
        "total_services AS volume",
        "avg_submitted_charge AS avg_charge",
        "avg_medicare_allowed_amount AS avg_allowed_amount",
        "avg_medicare_payment AS avg_payment",
        PAYMENT_VARIANCE,
    )


def claim_lines(inpatient_claims: DataFrame, physician_claims: DataFrame) -> DataFrame:
    """Return the rows of ``claims_joined`` without provider attributes, avoiding the provider join."""
    inpatient = _inpatient_lines(inpatient_claims).drop(*PROVIDER_ATTRIBUTES)
    return inpatient.unionByName(_physician_lines(physician_claims))


def read_claim_lines(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Build ``claim_lines`` from the raw tables in an input folder."""
    return claim_lines(
        read_staged(spark, data_dir, PART_A), read_staged(spark, data_dir, PART_B)
    )


def claims_joined(
    inpatient_claims: DataFrame, physician_claims: DataFrame, providers: DataFrame
) -> DataFrame:
    """Combine all staged claims, enriching physician rows with the latest name, specialty and state.

    The two claim types share no provider key, so they are unioned rather than joined.
    """
    provider_lookup = providers.select(
        F.col("provider_npi").alias("provider_id"), *PROVIDER_ATTRIBUTES
    )
    physician = join_lookup(
        _physician_lines(physician_claims), provider_lookup, ["provider_id"], "left"
    )
    return _inpatient_lines(inpatient_claims).unionByName(physician)


def claim_keys(lines: DataFrame) -> DataFrame:
    """Generate a deterministic surrogate key for each natural key, since the source has no claim ID."""
    key_counts = lines.groupBy(*CLAIM_IDENTITY).agg(F.count("*").alias("row_count"))
    return key_counts.select(
        *CLAIM_IDENTITY, surrogate_key(*CLAIM_IDENTITY).alias("claim_key"), "row_count"
    )


def state_year_activity(lines: DataFrame) -> DataFrame:
    """Aggregate provider counts, volume and payments per state and year, pivoted by claim type."""
    keys = ["provider_state", "claim_year"]
    per_type = lines.groupBy(
        F.col("claim_state").alias("provider_state"), "claim_year", "claim_type"
    ).agg(
        F.count_distinct("provider_id").alias("providers"),
        F.sum("volume").alias("volume"),
        total_amount("volume", "avg_payment").alias("payment"),
    )

    def sum_for_type(claim_type: str, metric: str) -> Column:
        return F.sum(F.when(F.col("claim_type") == claim_type, F.col(metric)))

    inpatient_payment = F.zeroifnull("part_a_payment")
    physician_payment = F.zeroifnull("part_b_payment")
    return (
        per_type.groupBy(*keys)
        .agg(
            sum_for_type("part_a", "providers").alias("hospital_count"),
            sum_for_type("part_a", "volume").alias("total_discharges"),
            sum_for_type("part_a", "payment").alias("part_a_payment"),
            sum_for_type("part_b", "providers").alias("physician_count"),
            sum_for_type("part_b", "volume").alias("total_services"),
            sum_for_type("part_b", "payment").alias("part_b_payment"),
        )
        .fillna(0, ["hospital_count", "physician_count"])
        .withColumn(
            "part_a_share",
            money_ratio(inpatient_payment, inpatient_payment + physician_payment),
        )
    )


def procedure_totals(physician_claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate volume and amounts by ``keys``, keeping the most frequent non-null description."""
    metrics = {
        "row_count": F.count("*"),
        "total_services": F.sum("total_services"),
        "total_beneficiaries": F.sum("total_beneficiaries"),
        "total_payment": total_physician_payment(),
        "total_allowed_amount": total_amount(
            "total_services", "avg_medicare_allowed_amount"
        ),
        "total_submitted_charge": total_amount(
            "total_services", "avg_submitted_charge"
        ),
    }
    per_description = physician_claims.groupBy(*keys, "hcpcs_description").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    frequency_order = F.when(
        F.isnotnull("hcpcs_description"),
        F.struct(-F.col("row_count"), "hcpcs_description"),
    )
    return per_description.groupBy(*keys).agg(
        F.min(frequency_order)["hcpcs_description"].alias("hcpcs_description"),
        *[F.sum(name).alias(name) for name in metrics],
    )


def provider_counts(physician_claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct NPIs by ``keys``.

    Counting separately from other metrics limits the large shuffle to the keys and the NPI, and
    also distributes a high-volume procedure across all tasks.
    """
    return physician_claims.groupBy(*keys).agg(
        F.count_distinct("provider_npi").alias("provider_count")
    )


def procedure_rollup(physician_claims: DataFrame) -> DataFrame:
    """Aggregate provider counts, volume and amounts to one row per procedure and year."""
    totals = procedure_totals(physician_claims, PROCEDURE_YEAR)
    return totals.join(
        provider_counts(physician_claims, PROCEDURE_YEAR), PROCEDURE_YEAR
    ).select(
        *PROCEDURE_YEAR,
        "hcpcs_description",
        "row_count",
        "provider_count",
        "total_services",
        "total_beneficiaries",
        "total_payment",
        "total_allowed_amount",
        "total_submitted_charge",
        money_ratio("total_payment", "total_services").alias("avg_payment_per_service"),
    )


def provider_history(physician_claims: DataFrame) -> DataFrame:
    """Build SCD Type 2 provider history: one row per year range with the same name, specialty and state."""
    yearly_attributes = (
        physician_claims.groupBy("provider_npi", "claim_year")
        .agg(
            F.min(F.struct(*nulls_last_sort_fields(*PROVIDER_ATTRIBUTES))).alias(
                "chosen"
            )
        )
        .select("provider_npi", "claim_year", "chosen.*")
    )
    latest_version = F.max("streak").over(Window.partitionBy("provider_npi"))
    return (
        with_streak_number(
            yearly_attributes, "provider_npi", "claim_year", same=PROVIDER_ATTRIBUTES
        )
        .groupBy("provider_npi", "streak", *PROVIDER_ATTRIBUTES)
        .agg(
            F.min("claim_year").alias("from_year"), F.max("claim_year").alias("to_year")
        )
        .select(
            "provider_npi",
            "from_year",
            "to_year",
            F.col("streak").alias("version_number"),
            *PROVIDER_ATTRIBUTES,
            (F.col("streak") == latest_version).alias("is_current"),
        )
    )
