"""Provider features for cost prediction and anomaly detection."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from claimwright.functions.numbers import (
    growth_rate,
    mean_amount,
    money_ratio,
    ratio,
    total_amount,
)
from claimwright.functions.statistics import is_outlier, sample_stddev, z_score
from claimwright.models.intermediate import total_physician_payment
from claimwright.models.staging import PROVIDER_ATTRIBUTES
from claimwright.operators import distribution
from claimwright.operators.lookup import LookupJoin, join_lookup
from claimwright.operators.peers import with_peer_z_score
from claimwright.operators.ranking import with_rank
from claimwright.operators.sizing import SizedDataFrame, repartition_by_size, measure
from claimwright.storage.scratch import checkpoint

PROVIDER_YEAR = ["provider_npi", "claim_year"]
SPECIALTY_YEAR = ["provider_specialty", "claim_year"]
STATS_KEY = ["provider_npi", *PROVIDER_ATTRIBUTES, "claim_year"]
FEATURE_GRAIN = ["provider_npi", "provider_specialty", "claim_year"]

# Numeric columns of the feature table, in schema order.
NUMERIC_FEATURES = [
    "procedure_diversity",
    "total_services",
    "total_beneficiaries",
    "avg_services_per_procedure",
    "avg_payment",
    "stddev_payment",
    "min_payment",
    "max_payment",
    "avg_allowed_amount",
    "markup_ratio",
    "cost_per_beneficiary",
    "specialty_avg_payment",
    "specialty_median_payment",
    "payment_z_score",
    "yoy_service_growth",
    "yoy_payment_growth",
]


def _provider_measures() -> list[Column]:
    """Return aggregate expressions over a provider's claims. Means are over rows, not weighted by services."""
    avg_allowed = mean_amount("avg_medicare_allowed_amount")
    avg_charge = mean_amount("avg_submitted_charge")
    services = F.sum("total_services")
    beneficiaries = F.sum("total_beneficiaries")
    return [
        services.alias("total_services"),
        beneficiaries.alias("total_beneficiaries"),
        ratio(services, F.count("*")).alias("avg_services_per_procedure"),
        mean_amount("avg_medicare_payment").alias("avg_payment"),
        sample_stddev("avg_medicare_payment").alias("stddev_payment"),
        F.min("avg_medicare_payment").alias("min_payment"),
        F.max("avg_medicare_payment").alias("max_payment"),
        avg_allowed.alias("avg_allowed_amount"),
        avg_charge.alias("avg_submitted_charge"),
        ratio(avg_charge, avg_allowed).alias("markup_ratio"),
        money_ratio(total_physician_payment(), beneficiaries).alias(
            "cost_per_beneficiary"
        ),
    ]


def _group_with_first_code_flag(
    physician_claims: DataFrame, keys: list[str]
) -> GroupedData:
    """Group claims by ``keys``, flagging the first row of each procedure code in a group as ``is_new_code``.

    This shuffles the raw rows once. A distinct count would instead partially aggregate every other measure
    per code, producing nearly as many rows at several times the width, and shuffle them twice.
    """
    previous_code = F.lag("hcpcs_code").over(
        Window.partitionBy(*keys).orderBy(F.asc_nulls_first("hcpcs_code"))
    )
    claims = repartition_by_size(physician_claims, keys)
    return claims.withColumn(
        "is_new_code", ~previous_code.eqNullSafe(F.col("hcpcs_code"))
    ).groupBy(*keys)


def _procedure_diversity() -> Column:
    return F.count_if("is_new_code").alias("procedure_diversity")


def provider_stats(physician_claims: DataFrame) -> DataFrame:
    """Aggregate procedure diversity, volume, payment and markup by NPI, name, specialty, state and year."""
    return _group_with_first_code_flag(physician_claims, STATS_KEY).agg(
        _procedure_diversity(), *_provider_measures()
    )


def provider_metrics(physician_claims: DataFrame) -> DataFrame:
    """Return ``provider_stats`` without ``procedure_diversity``, which avoids the window over procedure codes."""
    return physician_claims.groupBy(*STATS_KEY).agg(*_provider_measures())


def specialty_benchmarks(stats: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and exact median of providers' average payments per specialty and year.

    ``stats`` is read more than once, so it should be materialized or checkpointed.
    """
    return (
        distribution.of(stats, SPECIALTY_YEAR, "avg_payment")
        .groupBy(*SPECIALTY_YEAR)
        .agg(
            distribution.mean().alias("specialty_avg_payment"),
            distribution.stddev().alias("specialty_stddev_payment"),
            distribution.percentile(0.5).alias("specialty_median_payment"),
        )
    )


def _as_current_year(stats: DataFrame) -> DataFrame:
    return stats.selectExpr(
        *PROVIDER_YEAR,
        "total_services AS curr_total_services",
        "avg_payment AS curr_payment",
    )


def _as_previous_year(stats: DataFrame) -> DataFrame:
    """Shift ``claim_year`` forward by one so the metrics join to the next year as its previous-year values."""
    return stats.selectExpr(
        "provider_npi",
        "claim_year + 1 AS claim_year",
        "total_services AS prev_total_services",
        "avg_payment AS prev_payment",
    )


def _growth_rates() -> dict[str, Column]:
    return {
        "yoy_service_growth": growth_rate("curr_total_services", "prev_total_services"),
        "yoy_payment_growth": growth_rate("curr_payment", "prev_payment"),
    }


def year_over_year(stats: DataFrame) -> DataFrame:
    """Compute the growth of each ``provider_stats`` row against each of the NPI's rows in the previous calendar year.

    A row with no previous-year match appears once, with nulls.
    """
    yearly_stats = measure(
        stats.select(*PROVIDER_YEAR, "total_services", "avg_payment")
    )
    provider_join = LookupJoin.choose(
        yearly_stats.rows, yearly_stats, PROVIDER_YEAR, fan_out=1
    )
    year_pairs = provider_join.join(
        _as_current_year(yearly_stats.rows),
        _as_previous_year(yearly_stats.rows),
        "left",
    )
    return year_pairs.withColumns(_growth_rates()).drop("curr_payment", "prev_payment")


def _join_year_over_year(df: DataFrame, stats: SizedDataFrame) -> DataFrame:
    """Join each row to every ``year_over_year`` pair for its NPI and year."""
    provider_join = LookupJoin.choose(stats.rows, stats, PROVIDER_YEAR, fan_out=2)
    return provider_join.join_each(
        df,
        [
            (_as_current_year(stats.rows), "inner"),
            (_as_previous_year(stats.rows), "left"),
        ],
    )


def ml_features(physician_claims: DataFrame) -> DataFrame:
    """Build the flat feature table: provider metrics, specialty z-scores, growth rates and the outlier label.

    Growth is joined on NPI and year only, so the join can fan out. An NPI with k variants of its name,
    specialty or state in one year and p in the previous year produces k * k * max(p, 1) rows.
    ``quality.checks.feature_grain_violations`` warns about these, and ``provider_year_features`` avoids them.
    """
    stats = measure(provider_stats(physician_claims))
    with_benchmarks = join_lookup(
        stats.rows, specialty_benchmarks(stats.rows), SPECIALTY_YEAR, "left"
    )
    with_yoy = _join_year_over_year(with_benchmarks, stats)
    payment_z_score = z_score(
        "avg_payment", "specialty_avg_payment", "specialty_stddev_payment"
    )
    derived_columns = {
        "payment_z_score": payment_z_score,
        "is_high_cost_outlier": is_outlier(payment_z_score),
        **_growth_rates(),
    }
    return with_yoy.withColumns(derived_columns).selectExpr(
        *STATS_KEY, *NUMERIC_FEATURES, "is_high_cost_outlier"
    )


def ml_feature_keys(physician_claims: DataFrame) -> DataFrame:
    """Return the distinct keys of ``ml_features``, with each key's row count in that table as ``row_weight``."""
    keys = checkpoint(physician_claims.select(*STATS_KEY).distinct())
    # Each window partition has only one row per year.
    previous_year_window = (
        Window.partitionBy("provider_npi").orderBy("claim_year").rangeBetween(-1, -1)
    )
    pair_count = F.col("count") * F.coalesce(
        F.max("count").over(previous_year_window), F.lit(1)
    )
    weights = (
        keys.groupBy(*PROVIDER_YEAR)
        .count()
        .select(*PROVIDER_YEAR, pair_count.alias("row_weight"))
    )
    return join_lookup(keys, weights, PROVIDER_YEAR)


def provider_year_measures(physician_claims: DataFrame) -> DataFrame:
    """Compute, in one aggregation, the ``provider_year_features`` measures that do not depend on other groups."""
    return _group_with_first_code_flag(physician_claims, FEATURE_GRAIN).agg(
        F.min("provider_state").alias("provider_state"),
        _procedure_diversity(),
        *_provider_measures(),
        total_amount("total_services", "avg_medicare_allowed_amount").alias(
            "total_allowed_amount"
        ),
    )


def provider_year_metrics(physician_claims: DataFrame) -> DataFrame:
    """Compute ``provider_metrics`` per NPI, specialty and year, with partial aggregation before the shuffle."""
    return physician_claims.groupBy(*FEATURE_GRAIN).agg(*_provider_measures())


def with_outlier_label(measures: DataFrame) -> DataFrame:
    """Add ``payment_z_score`` within the specialty and year, and ``is_high_cost_outlier``."""
    return with_peer_z_score(measures, SPECIALTY_YEAR, "avg_payment").select(
        *measures.columns,
        F.col("z_score").alias("payment_z_score"),
        is_outlier("z_score").alias("is_high_cost_outlier"),
    )


def provider_year_features(physician_claims: DataFrame) -> DataFrame:
    """Build features with exactly one row per NPI, specialty and year, and no leakage from later years."""
    measure_columns = [
        "provider_state",
        "procedure_diversity",
        "total_services",
        "avg_payment",
        "stddev_payment",
        "avg_allowed_amount",
        "markup_ratio",
        "cost_per_beneficiary",
        "total_allowed_amount",
    ]
    # Skew is not a concern: after aggregation, each NPI has only one row per specialty and year.
    history_window = Window.partitionBy("provider_npi").orderBy("claim_year")
    previous_year_window = (
        Window.partitionBy("provider_npi", "provider_specialty")
        .orderBy("claim_year")
        .rangeBetween(-1, -1)
    )
    yearly_features = (
        provider_year_measures(physician_claims)
        .select(
            *FEATURE_GRAIN,
            *measure_columns,
            F.dense_rank().over(history_window).alias("years_active"),
        )
        .withColumn(
            "yoy_volume_change",
            growth_rate(
                "total_services", F.max("total_services").over(previous_year_window)
            ),
        )
    )
    ranked = with_rank(
        yearly_features, SPECIALTY_YEAR, "total_allowed_amount", "rank_in_specialty"
    )
    return with_outlier_label(ranked).select(
        *FEATURE_GRAIN,
        *measure_columns,
        "rank_in_specialty",
        "years_active",
        "yoy_volume_change",
        "payment_z_score",
        "is_high_cost_outlier",
    )
