"""Peer-group outlier detection for provider payments, volume and markup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numbers import mean_amount, money_ratio, ratio
from claimwright.functions.statistics import OUTLIER_Z_THRESHOLD, is_outlier
from claimwright.models.features import PROVIDER_YEAR, SPECIALTY_YEAR, STATS_KEY
from claimwright.models.intermediate import PHYSICIAN_CLAIM_KEY, PROCEDURE_YEAR
from claimwright.models.marts import filter_paid_stays
from claimwright.operators import distribution
from claimwright.operators.lookup import join_lookup
from claimwright.operators.peers import with_peer_z_score
from claimwright.operators.streaks import with_streak_number
from claimwright.storage.scratch import checkpoint

OVERBILLING_FACTOR = 2.0
MIN_PERSISTENT_YEARS = 2


def find_payment_outliers(
    utilization: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return provider mart rows whose payment per claim is an outlier for their specialty, highest z-score first."""
    return (
        with_peer_z_score(utilization, ["specialty"], "avg_payment_per_claim")
        .where(is_outlier("z_score", z_threshold))
        .select(
            *utilization.columns, F.col("peer_avg").alias("mean_payment"), "z_score"
        )
        .orderBy(F.desc("z_score"))
    )


def utilization_outliers(
    stats: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return provider-years whose service count is an outlier for their specialty and year."""
    volumes = checkpoint(
        stats.select(*STATS_KEY, "total_services").where(
            "provider_specialty IS NOT NULL"
        )
    )
    return (
        with_peer_z_score(volumes, SPECIALTY_YEAR, "total_services")
        .where(is_outlier("z_score", z_threshold))
        .selectExpr(
            *volumes.columns,
            "peer_count",
            "peer_avg AS peer_avg_services",
            "peer_stddev AS peer_stddev_services",
            "z_score",
            "IF(z_score > 0, 'high', 'low') AS direction",
        )
    )


def _find_price_outliers(
    claims: DataFrame,
    provider_col: str,
    code_col: str,
    volume_col: str,
    z_threshold: float,
) -> DataFrame:
    provider_payments = checkpoint(
        claims.groupBy(provider_col, code_col, "claim_year").agg(
            F.sum(volume_col).alias(volume_col),
            mean_amount("avg_medicare_payment").alias("payment"),
        )
    )
    return (
        with_peer_z_score(provider_payments, [code_col, "claim_year"], "payment")
        .where(is_outlier("z_score", z_threshold))
        .selectExpr(
            *provider_payments.columns,
            "peer_count",
            "peer_avg AS peer_avg_payment",
            "peer_stddev AS peer_stddev_payment",
            "z_score",
            f"{volume_col} * (payment - peer_avg) AS excess_payment",
        )
    )


def procedure_outliers(
    physician_claims: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return providers whose average payment is a high or low outlier for the procedure and year."""
    return _find_price_outliers(
        physician_claims, "provider_npi", "hcpcs_code", "total_services", z_threshold
    )


def find_drg_outliers(
    inpatient_claims: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return hospitals whose average payment is a high or low outlier for the diagnosis-related group and year."""
    return _find_price_outliers(
        filter_paid_stays(inpatient_claims),
        "provider_ccn",
        "drg_code",
        "total_discharges",
        z_threshold,
    )


def detect_overbilling(
    physician_claims: DataFrame,
    factor: float = OVERBILLING_FACTOR,
    stored: bool = False,
) -> DataFrame:
    """Return provider-years with a claim whose markup exceeds ``factor`` times the procedure's yearly median.

    Set ``stored`` to skip the checkpoint when the claims are already materialized and cheap to re-read.
    """
    markup = money_ratio("avg_submitted_charge", "avg_medicare_allowed_amount").alias(
        "markup"
    )
    claims_with_markup = physician_claims.select(
        *PHYSICIAN_CLAIM_KEY, "total_services", markup
    )
    markups = (claims_with_markup if stored else checkpoint(claims_with_markup)).where(
        "markup > 0"
    )
    medians = distribution.medians(markups, PROCEDURE_YEAR, "markup", "median_markup")
    relative_markup = ratio("markup", "median_markup")
    # Round so that floating-point error does not flag a markup exactly at the threshold.
    is_flagged = (relative_markup > factor) & (F.round(relative_markup, 6) > factor)
    flagged_services = F.sum(F.when(is_flagged, F.col("total_services")))
    return (
        join_lookup(markups, medians, PROCEDURE_YEAR)
        .groupBy(*PROVIDER_YEAR)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_flagged).alias("flagged_rows"),
            ratio(flagged_services, F.sum("total_services")).alias(
                "flagged_service_share"
            ),
            F.max(relative_markup).alias("max_relative_markup"),
        )
        .where("flagged_rows > 0")
    )


def persistent_outliers(
    stats: DataFrame, min_years: int = MIN_PERSISTENT_YEARS
) -> DataFrame:
    """Return streaks of consecutive years in which a provider has the feature table's outlier label.

    The label depends only on ``provider_stats``, so the feature table's growth joins are skipped.
    """
    payments = checkpoint(
        stats.select(*PROVIDER_YEAR, "provider_specialty", "avg_payment")
    )
    flagged_years = (
        with_peer_z_score(payments, SPECIALTY_YEAR, "avg_payment")
        .where(is_outlier("z_score"))
        .groupBy(*PROVIDER_YEAR)
        .agg(F.max(F.abs("z_score")).alias("peak"))
    )
    return (
        with_streak_number(flagged_years, "provider_npi", "claim_year")
        .groupBy("provider_npi", "streak")
        .agg(
            F.min("claim_year").alias("first_year"),
            F.max("claim_year").alias("last_year"),
            F.count("*").cast("int").alias("year_count"),
            F.max("peak").alias("peak_abs_z_score"),
        )
        .where(F.col("year_count") >= min_years)
        .drop("streak")
    )
