"""Utilization and benchmark marts for physicians, procedures, hospitals and diagnosis groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.numbers import (
    AMOUNT_TYPE,
    money_ratio,
    prorate,
    ratio,
    total_amount,
)
from claimwright.functions.statistics import median_of_sorted, sample_stddev
from claimwright.models import staging
from claimwright.models.intermediate import (
    PHYSICIAN_CLAIM_KEY,
    PROCEDURE_YEAR,
    total_physician_payment,
    provider_counts,
)
from claimwright.operators import distribution
from claimwright.operators.lookup import join_lookup
from claimwright.operators.ranking import with_rank
from claimwright.operators.sizing import dispatch_by_group_size
from claimwright.storage.scratch import checkpoint

PROCEDURE_AREA = [*PROCEDURE_YEAR, "geo_level", "geo_name"]

_PROVIDER_COLUMNS = [
    "provider_npi",
    "provider_name",
    "provider_specialty AS specialty",
    "provider_state AS state",
]


def _provider_metrics() -> dict[str, Column]:
    total_claims = F.sum("total_services")
    return {
        "total_claims": total_claims,
        "total_allowed_amount": total_amount(
            "total_services", "avg_medicare_allowed_amount"
        ),
        "avg_payment_per_claim": prorate(
            total_physician_payment(), F.lit(1), total_claims
        ).cast(AMOUNT_TYPE),
        # The set is bounded by the number of procedure codes. With count_distinct, the sums would be
        # partially aggregated per code (nearly one row per claim) and shuffled twice.
        "unique_procedures": F.size(F.collect_set("hcpcs_code")).cast("bigint"),
    }


def provider_totals(physician_claims: DataFrame) -> DataFrame:
    """Aggregate volume, cost and distinct procedures per NPI over all years. Each service counts as a claim."""
    metrics = [metric.alias(name) for name, metric in _provider_metrics().items()]
    return physician_claims.groupBy("provider_npi").agg(*metrics)


def provider_utilization_keys(providers: DataFrame) -> DataFrame:
    """The rows of ``provider_utilization`` without the figures."""
    return providers.selectExpr(*_PROVIDER_COLUMNS)


def provider_utilization(
    physician_claims: DataFrame, providers: DataFrame
) -> DataFrame:
    """Join ``provider_totals`` to provider attributes and rank by allowed amount within each specialty."""
    utilization = provider_utilization_keys(providers).join(
        provider_totals(physician_claims), "provider_npi"
    )
    return with_rank(
        utilization, ["specialty"], "total_allowed_amount", "rank_in_specialty"
    )


def provider_utilization_in_one_pass(physician_claims: DataFrame) -> DataFrame:
    """``provider_utilization`` where there is no provider directory yet: one aggregate finds both."""
    metrics = _provider_metrics()
    utilization = staging.providers(physician_claims, **metrics).selectExpr(
        *_PROVIDER_COLUMNS, *metrics
    )
    return with_rank(
        utilization, ["specialty"], "total_allowed_amount", "rank_in_specialty"
    )


def select_price_columns(physician_claims: DataFrame) -> DataFrame:
    """Select the columns required by ``procedure_benchmarks``."""
    return physician_claims.select(
        *PHYSICIAN_CLAIM_KEY, "provider_state", "total_services", "avg_medicare_payment"
    )


def _with_region(claims: DataFrame, state_codes: DataFrame) -> DataFrame:
    regions = state_codes.selectExpr("state_code AS provider_state", "region_name")
    return join_lookup(claims, regions, ["provider_state"], "left")


def _explode_geo_levels(claims: DataFrame) -> DataFrame:
    """Explode each claim into a national row, plus region and state rows if it has a ``region_name``."""
    geo_expr = """stack(3, 'national', 'ALL', 'region', region_name,
                     'state', IF(region_name IS NULL, NULL, provider_state)) AS (geo_level, geo_name)"""
    return claims.selectExpr("*", geo_expr).where("geo_name IS NOT NULL")


def _with_national_ratio(benchmarks: DataFrame) -> DataFrame:
    # Each window partition is small, with one row per listed state and region.
    national = F.expr("max(IF(geo_level = 'national', avg_payment, NULL))").over(
        Window.partitionBy(*PROCEDURE_YEAR)
    )
    return benchmarks.withColumn("ratio_to_national", ratio("avg_payment", national))


def _benchmark_small_procedure_groups(claims: DataFrame) -> DataFrame:
    """Benchmark small groups in one shuffle, computing all geographic levels of a procedure-year in one task."""
    benchmarks = (
        _explode_geo_levels(claims.repartition(*PROCEDURE_YEAR))
        .groupBy(*PROCEDURE_AREA)
        .agg(
            F.size(F.collect_set("provider_npi"))
            .cast("bigint")
            .alias("provider_count"),
            F.sum("total_services").alias("total_services"),
            money_ratio(total_physician_payment(), F.sum("total_services")).alias(
                "avg_payment"
            ),
            median_of_sorted(
                F.expr("sort_array(collect_list(double(avg_medicare_payment)))")
            ).alias("median_payment"),
            sample_stddev("avg_medicare_payment").alias("stddev_payment"),
        )
    )
    return _with_national_ratio(benchmarks)


def _benchmark_large_procedure_groups(claims: DataFrame) -> DataFrame:
    """Benchmark large groups, pre-aggregating sums and stddevs map-side and distributing provider counts by NPI."""
    exploded = _explode_geo_levels(claims)
    payments = exploded.groupBy(*PROCEDURE_AREA).agg(
        F.sum("total_services").alias("total_services"),
        money_ratio(total_physician_payment(), F.sum("total_services")).alias(
            "avg_payment"
        ),
        sample_stddev("avg_medicare_payment").alias("stddev_payment"),
    )
    medians = distribution.medians_of_large_groups(
        exploded, PROCEDURE_AREA, "avg_medicare_payment", "median_payment"
    )
    benchmarks = (
        provider_counts(exploded, PROCEDURE_AREA)
        .join(payments, PROCEDURE_AREA)
        .join(medians, PROCEDURE_AREA)
    )
    metric_columns = [
        "provider_count",
        "total_services",
        "avg_payment",
        "median_payment",
        "stddev_payment",
    ]
    return _with_national_ratio(benchmarks.select(*PROCEDURE_AREA, *metric_columns))


def procedure_benchmarks(
    physician_claims: DataFrame, state_codes: DataFrame, rollup: DataFrame | None = None
) -> DataFrame:
    """Compute payment benchmarks per procedure and year at the national, regional and state levels.

    Claims with a null or unlisted state count only nationally. The claims are read more than once, so they
    should be stored or checkpointed. Pass their ``procedure_rollup`` to skip the scan for high-volume procedures.
    """
    enriched = _with_region(select_price_columns(physician_claims), state_codes)
    return dispatch_by_group_size(
        enriched,
        PROCEDURE_YEAR,
        _benchmark_small_procedure_groups,
        _benchmark_large_procedure_groups,
        rollup,
    )


def procedure_benchmark_keys(
    physician_claims: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Return the keys of ``procedure_benchmarks`` without computing its metrics."""
    enriched = _with_region(
        physician_claims.select(*PROCEDURE_YEAR, "provider_state"), state_codes
    )
    return _explode_geo_levels(enriched).select(*PROCEDURE_AREA).distinct()


def filter_paid_stays(inpatient_claims: DataFrame) -> DataFrame:
    """Drop inpatient rows with invalid discharges, payment or year, which staging retains for data quality tests."""
    return inpatient_claims.where(
        "total_discharges > 0 AND avg_medicare_payment >= 0 AND claim_year IS NOT NULL"
    )


def hospital_totals(inpatient_claims: DataFrame) -> DataFrame:
    """Aggregate discharges, payments and markup per hospital and year."""
    discharges = F.sum("total_discharges")
    payment = total_amount("total_discharges", "avg_medicare_payment")
    charged = total_amount(
        "total_discharges",
        F.when(F.isnotnull("avg_total_payment"), F.col("avg_covered_charge")),
    )
    received = total_amount(
        "total_discharges",
        F.when(F.isnotnull("avg_covered_charge"), F.col("avg_total_payment")),
    )
    return (
        filter_paid_stays(inpatient_claims)
        .groupBy("provider_ccn", "claim_year")
        .agg(
            F.min("provider_state").alias("provider_state"),
            F.count_distinct("drg_code").alias("drg_count"),
            discharges.alias("total_discharges"),
            payment.alias("total_payment"),
            money_ratio(payment, discharges).alias("payment_per_discharge"),
            money_ratio(charged, received).alias("markup_ratio"),
        )
    )


def hospital_utilization(inpatient_claims: DataFrame) -> DataFrame:
    """Rank ``hospital_totals`` by total payment within each state and year."""
    hospitals = hospital_totals(inpatient_claims)
    return with_rank(
        hospitals, ["provider_state", "claim_year"], "total_payment", "rank_in_state"
    )


def drg_benchmarks(inpatient_claims: DataFrame) -> DataFrame:
    """Compute hospital payment benchmarks per DRG and year, with percentiles weighted by discharges."""
    keys = ["drg_code", "claim_year"]
    value_columns = ["provider_ccn", "avg_medicare_payment", "total_discharges"]
    stays = checkpoint(
        filter_paid_stays(inpatient_claims).select(*keys, *value_columns)
    )
    hospital_counts = stays.groupBy(*keys).agg(
        F.count_distinct("provider_ccn").alias("hospital_count")
    )
    payments = (
        distribution.of(stays, keys, "avg_medicare_payment", "total_discharges")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("total_discharges"),
            money_ratio(total_amount("weight", "value"), F.sum("weight")).alias(
                "avg_payment"
            ),
            distribution.discrete_percentile(10).alias("p10_payment"),
            distribution.discrete_percentile(50).alias("median_payment"),
            distribution.discrete_percentile(90).alias("p90_payment"),
        )
    )
    return hospital_counts.join(payments, keys)
