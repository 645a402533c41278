"""Cost analysis: top procedures, spending growth decomposition, cost indexes and payment variance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.numbers import money_ratio, prorate, ratio, total_amount
from claimwright.models.intermediate import (
    PAYMENT_VARIANCE,
    PROCEDURE_YEAR,
    procedure_totals,
    provider_counts,
)
from claimwright.models.marts import filter_paid_stays
from claimwright.operators.lookup import join_lookup
from claimwright.storage.scratch import checkpoint

TOP_PROCEDURES = 20


def aggregate_procedure_totals(physician_claims: DataFrame) -> DataFrame:
    """Aggregate services and payments per procedure across all years and checkpoint the result."""
    output_cols = ["hcpcs_code", "hcpcs_description", "total_services", "total_payment"]
    return checkpoint(
        procedure_totals(physician_claims, ["hcpcs_code"]).select(*output_cols)
    )


def _rank_top_procedures(
    physician_claims: DataFrame,
    metric_col: str,
    share_col: str,
    count: int,
    totals: DataFrame | None,
) -> DataFrame:
    totals = aggregate_procedure_totals(physician_claims) if totals is None else totals
    top_procedures = totals.orderBy(F.desc(metric_col), "hcpcs_code").limit(count)
    # Run the expensive distinct count only for the top procedures. There are at most ``count`` of
    # them, which bounds the size of both the broadcasts and the collected list used for ranking.
    matched_claims = physician_claims.join(
        F.broadcast(top_procedures.select("hcpcs_code")), "hcpcs_code", "left_semi"
    )
    ranking_struct = F.struct(
        (-F.col(metric_col)).alias("sort_key"), *totals.columns, "provider_count"
    )
    return (
        provider_counts(matched_claims, ["hcpcs_code"])
        .join(F.broadcast(top_procedures), "hcpcs_code")
        .agg(F.sort_array(F.collect_list(ranking_struct)).alias("entries"))
        .select(F.posexplode("entries").alias("position", "entry"))
        .selectExpr("position + 1 AS place", "entry.*")
        .withColumn(
            share_col, ratio(metric_col, totals.agg(F.sum(metric_col)).scalar())
        )
        .drop("sort_key")
    )


def top_procedures_by_cost(
    physician_claims: DataFrame,
    count: int = TOP_PROCEDURES,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the top procedures by total payment across all years, with their share of all payments."""
    return _rank_top_procedures(
        physician_claims, "total_payment", "payment_share", count, totals
    )


def top_procedures_by_volume(
    physician_claims: DataFrame,
    count: int = TOP_PROCEDURES,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the top procedures by service count across all years, with their share of all services."""
    return _rank_top_procedures(
        physician_claims, "total_services", "service_share", count, totals
    )


def decompose_cost_growth(yearly_totals: DataFrame) -> DataFrame:
    """Decompose each procedure's year-over-year spending change into volume and price effects.

    The volume effect is the change in services at the previous year's price. The price effect is
    the remainder, so the two sum exactly to the total change.
    """
    # Each window partition has only one row per year.
    prev_year_window = (
        Window.partitionBy("hcpcs_code").orderBy("claim_year").rangeBetween(-1, -1)
    )
    service_delta = F.col("total_services") - F.col("prev_services")
    return (
        yearly_totals.select(
            *PROCEDURE_YEAR,
            "total_services",
            F.max("total_services").over(prev_year_window).alias("prev_services"),
            "total_payment",
            F.max("total_payment").over(prev_year_window).alias("prev_payment"),
        )
        .where("prev_services IS NOT NULL")
        .withColumn("payment_change", F.col("total_payment") - F.col("prev_payment"))
        .withColumn(
            "volume_effect",
            prorate(F.col("prev_payment"), service_delta, F.col("prev_services")),
        )
        .withColumn("price_effect", F.col("payment_change") - F.col("volume_effect"))
        .withColumn("payment_growth", money_ratio("payment_change", "prev_payment"))
    )


def _compute_cost_index(
    claims: DataFrame, provider_col: str, code_col: str, volume_col: str
) -> DataFrame:
    price_keys = [code_col, "claim_year"]
    claims = claims.select(
        provider_col, *price_keys, volume_col, "avg_medicare_payment"
    )
    total_payment = total_amount(volume_col, "avg_medicare_payment")
    prices = claims.groupBy(*price_keys).agg(
        money_ratio(total_payment, F.sum(volume_col)).alias("national_price")
    )
    return (
        join_lookup(claims, prices, price_keys)
        .groupBy(provider_col, "claim_year")
        .agg(
            F.sum(volume_col).alias(volume_col),
            total_payment.alias("actual_payment"),
            total_amount(volume_col, "national_price").alias("expected_payment"),
        )
        .withColumn("cost_index", ratio("actual_payment", "expected_payment"))
    )


def provider_cost_index(physician_claims: DataFrame) -> DataFrame:
    """Compute the ratio of each provider's yearly payments to the cost of the same services at national prices."""
    return _compute_cost_index(
        physician_claims, "provider_npi", "hcpcs_code", "total_services"
    )


def compute_hospital_cost_index(inpatient_claims: DataFrame) -> DataFrame:
    """Compute the ratio of each hospital's yearly payments to the cost of the same case mix at national prices."""
    return _compute_cost_index(
        filter_paid_stays(inpatient_claims),
        "provider_ccn",
        "drg_code",
        "total_discharges",
    )


def compute_specialty_payment_variance(physician_claims: DataFrame) -> DataFrame:
    """Compute the portion of the allowed amount left to patients and other payers, per specialty and year.

    Claims are attributed to the specialty they were billed under, not the provider's current specialty.
    """
    return (
        physician_claims.selectExpr("*", PAYMENT_VARIANCE)
        .where("payment_variance IS NOT NULL")
        .groupBy("provider_specialty", "claim_year")
        .agg(
            F.sum("total_services").alias("total_services"),
            total_amount("total_services", "avg_medicare_allowed_amount").alias(
                "total_allowed_amount"
            ),
            total_amount("total_services", "payment_variance").alias("total_variance"),
            F.expr("count_if(payment_variance < 0) AS overpaid_rows"),
        )
        .withColumn(
            "variance_share", money_ratio("total_variance", "total_allowed_amount")
        )
    )
