"""Clean patient stays, label readmissions, and enrich the stays with provider metrics from the claims."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.text import concat_matching_labels
from claimwright.models.features import (
    FEATURE_GRAIN,
    provider_year_metrics,
    with_outlier_label,
)
from claimwright.models.marts import hospital_totals
from claimwright.operators.lookup import join_lookup
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

FEATURES_TABLE = "stay_readmission_features"
QUARANTINE_TABLE = "quarantined_stays"
READMISSION_DAYS = 30
HISTORY_DAYS = 365

_STAY_KEY = ["patient_id", "admitted_on", "discharged_on"]
_TEXT_COLUMNS = ["provider_ccn", "attending_npi", "drg_code"]
_REJECTION_RULES = {
    "no_patient": "patient_id IS NULL",
    "no_date": "admitted_on IS NULL OR discharged_on IS NULL",
    "discharged_before_admission": "discharged_on < admitted_on",
}
_DERIVED_COLUMNS = [
    "stay_days",
    "prior_stays",
    "hospital_discharges",
    "hospital_payment",
    "physician_services",
]


def _with_rejection_reasons(raw_stays: DataFrame) -> DataFrame:
    return raw_stays.withColumn(
        "reasons",
        concat_matching_labels(
            {name: F.expr(condition) for name, condition in _REJECTION_RULES.items()}
        ),
    )


def deduplicate_valid_stays(raw_stays: DataFrame) -> DataFrame:
    """Drop invalid stays, trim text columns, and deduplicate by patient and dates, keeping the lowest ``stay_id``."""
    valid_stays = (
        _with_rejection_reasons(raw_stays)
        .where("reasons = ''")
        .withColumns({name: F.trim(name) for name in _TEXT_COLUMNS})
    )
    first_record = F.min(F.struct("stay_id", *_TEXT_COLUMNS, "age")).alias("first")
    return (
        valid_stays.groupBy(*_STAY_KEY)
        .agg(first_record)
        .select(*_STAY_KEY, "first.*")
        .select(*raw_stays.columns)
    )


def with_patient_history(stays: DataFrame) -> DataFrame:
    """Add ``prior_stays`` (the patient's discharges in the 365 days before admission) and the ``readmitted`` label.

    A readmission is an admission 1 to 30 days after discharge; a same-day admission is a transfer.
    ``readmitted`` is null (right-censored) if none is found and the data ends before the follow-up period does.
    ``stays`` is read more than once, so it should be materialized or checkpointed.
    """
    events = stays.selectExpr(
        "patient_id",
        "stack(2, admitted_on, 1, 0, discharged_on, 0, 1) AS (day, came, went)",
    )
    # Pre-aggregate by day to limit skew: a placeholder ID with millions of stays reduces to one row per day.
    daily_counts = events.groupBy("patient_id", "day").agg(
        F.sum("came").alias("came"), F.sum("went").alias("went")
    )
    patient_window = Window.partitionBy("patient_id").orderBy(F.unix_date("day"))
    rolling_counts = checkpoint(
        daily_counts.select(
            "*",
            F.zeroifnull(
                F.sum("went").over(patient_window.rangeBetween(-HISTORY_DAYS, -1))
            ).alias("prior_stays"),
            F.sum("came")
            .over(patient_window.rangeBetween(1, READMISSION_DAYS))
            .alias("returns"),
        )
    )
    prior_stay_counts = rolling_counts.where("came > 0").selectExpr(
        "patient_id", "day AS admitted_on", "prior_stays"
    )
    readmission_counts = rolling_counts.where("went > 0").selectExpr(
        "patient_id", "day AS discharged_on", "returns"
    )
    is_follow_up_complete = (
        F.date_add("discharged_on", READMISSION_DAYS)
        <= stays.agg(F.max("admitted_on")).scalar()
    )
    with_prior_stays = join_lookup(
        stays, prior_stay_counts, ["patient_id", "admitted_on"]
    )
    return join_lookup(
        with_prior_stays, readmission_counts, ["patient_id", "discharged_on"]
    ).select(
        *stays.columns,
        "prior_stays",
        F.when(F.col("returns") > 0, True)
        .when(is_follow_up_complete, False)
        .alias("readmitted")
    )


def _with_provider_metrics(
    stays: DataFrame, inpatient_claims: DataFrame, physician_claims: DataFrame
) -> DataFrame:
    """Add hospital and attending physician metrics from the calendar year before admission."""
    hospital_metrics = hospital_totals(inpatient_claims).selectExpr(
        "provider_ccn",
        "claim_year",
        "total_discharges AS hospital_discharges",
        "payment_per_discharge AS hospital_payment",
    )
    measures = provider_year_metrics(physician_claims).select(
        *FEATURE_GRAIN, "total_services", "avg_payment"
    )
    physician_metrics = (
        with_outlier_label(checkpoint(measures))
        .groupBy(F.col("provider_npi").alias("attending_npi"), "claim_year")
        .agg(
            F.sum("total_services").alias("physician_services"),
            F.bool_or("is_high_cost_outlier").alias("physician_outlier"),
        )
    )
    with_lookup_year = stays.withColumn("claim_year", F.year("admitted_on") - 1)
    with_hospital = join_lookup(
        with_lookup_year, hospital_metrics, ["provider_ccn", "claim_year"], "left"
    )
    return join_lookup(
        with_hospital, physician_metrics, ["attending_npi", "claim_year"], "left"
    )


def store_stay_features(
    raw_stays: DataFrame,
    inpatient_claims: DataFrame,
    physician_claims: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Quarantine invalid ``patient_stays`` rows and store one labelled feature row per stay."""
    warehouse.table(QUARANTINE_TABLE).replace(
        _with_rejection_reasons(raw_stays).where("reasons <> ''")
    )
    stays = checkpoint(
        deduplicate_valid_stays(raw_stays).withColumn(
            "stay_days", F.datediff("discharged_on", "admitted_on")
        )
    )
    stay_features = _with_provider_metrics(
        with_patient_history(stays), inpatient_claims, physician_claims
    )
    return warehouse.store(
        FEATURES_TABLE,
        stay_features.select(
            *raw_stays.columns, *_DERIVED_COLUMNS, "physician_outlier", "readmitted"
        ),
    )
