"""Predict the risk of hospital readmission within 30 days of discharge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.ml import classification
from claimwright.ml.holdout import latest_year, report_holdout_metrics
from claimwright.operators.lookup import join_lookup
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

MODEL_NAME = "readmission_risk"

# Additive smoothing: shrink small samples towards this prior rate, weighted as this many extra stays.
_USUAL_RATE, _PRIOR_STAYS = 0.15, 30

# Features available at discharge, as SQL expressions over the stay features and historical readmission rates.
FEATURES = (
    "IF(age BETWEEN 0 AND 120, age / 10, NULL)",
    "log1p(stay_days)",
    "log1p(prior_stays)",
    "log1p(hospital_discharges)",
    "log1p(hospital_payment)",
    "log1p(physician_services)",
    "int(physician_outlier)",
    "drg_code_rate",
    "provider_ccn_rate",
)


def _with_historical_readmission_rate(stays: DataFrame, key: str) -> DataFrame:
    """Add ``<key>_rate``, the smoothed readmission rate per key over all prior years."""
    count_exprs = [
        F.count_if("readmitted").alias("hits"),
        F.count("readmitted").alias("n"),
    ]
    yearly_counts = stays.groupBy(key, "claim_year").agg(*count_exprs)
    # Each window partition has only one row per year.
    prior_years_window = (
        Window.partitionBy(key)
        .orderBy("claim_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_rate = (
        F.sum("hits").over(prior_years_window) + _USUAL_RATE * _PRIOR_STAYS
    ) / (F.sum("n").over(prior_years_window) + _PRIOR_STAYS)
    return join_lookup(
        stays,
        yearly_counts.select(key, "claim_year", smoothed_rate.alias(f"{key}_rate")),
        [key, "claim_year"],
        "left",
    )


def score_latest_year(stay_features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train on all but the latest discharge year, and use the saved model to score the holdout year."""
    with_year = stay_features.withColumn("claim_year", F.year("discharged_on"))
    feature_exprs = [
        F.expr(f"double({sql_func}({feature}))")
        for feature in FEATURES
        for sql_func in ("zeroifnull", "isnull")
    ]
    passthrough_columns = [
        "stay_id",
        "patient_id",
        "provider_ccn",
        "drg_code",
        "discharged_on",
        "claim_year",
        "readmitted",
    ]
    with_rates = _with_historical_readmission_rate(
        _with_historical_readmission_rate(with_year, "drg_code"), "provider_ccn"
    )
    examples = checkpoint(
        with_rates.select(*passthrough_columns, F.array(*feature_exprs).alias("inputs"))
    )
    is_holdout = F.col("claim_year") == latest_year(examples)
    model_path = f"{warehouse.root}/{MODEL_NAME}/model"
    classification.train_classifier(
        examples.where(~is_holdout), "readmitted", len(feature_exprs), model_path
    )

    scored = classification.with_score(
        examples.where(is_holdout), model_path, "risk_score"
    )
    scores = warehouse.store(f"{MODEL_NAME}/scores", scored)
    report_holdout_metrics(
        warehouse,
        MODEL_NAME,
        classification.compute_roc_auc(scores, "readmitted", "risk_score"),
    )
    return scores
