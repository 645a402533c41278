"""Predict each provider's total annual payments from its prior years."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.numbers import clamp
from claimwright.functions.statistics import mean_absolute_log_error
from claimwright.ml.holdout import (
    latest_year,
    log_prediction_to_amount,
    report_holdout_metrics,
)
from claimwright.models.features import PROVIDER_YEAR
from claimwright.models.intermediate import total_physician_payment
from claimwright.operators import distribution
from claimwright.operators.frames import create_small_dataframe
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

MODEL_NAME = "provider_cost"

# Log growth is clamped to +/- this limit in both training and prediction, so that the few providers
# who open or close a practice do not dominate the fit.
MAX_LOG_GROWTH = 1.5

# Features for predicting the following year, as SQL expressions evaluated in ``_build_provider_history``.
FEATURES = (
    "usual_log_total - log_total",
    "ln(row_count / procedure_diversity)",
    "ln(usual_diversity / procedure_diversity)",
    "ln(procedure_diversity)",
    "1 / years_active",
)


def _build_provider_history(physician_claims: DataFrame) -> DataFrame:
    """Return each provider's yearly total with lagged features and the previous calendar year's total, if any."""
    # Each window partition has only one row per year.
    history_window = Window.partitionBy("provider_npi").orderBy("claim_year")
    is_consecutive_year = (
        F.lag("claim_year").over(history_window) == F.col("claim_year") - 1
    )
    return (
        physician_claims.groupBy(*PROVIDER_YEAR)
        .agg(
            total_physician_payment().alias("total"),
            F.log1p(total_physician_payment()).alias("log_total"),
            F.count("*").alias("row_count"),
            F.count_distinct("hcpcs_code").alias("procedure_diversity"),
        )
        .withColumns(
            {
                "usual_log_total": F.avg("log_total").over(history_window),
                "usual_diversity": F.avg("procedure_diversity").over(history_window),
                "years_active": F.count("*").over(history_window),
            }
        )
        .select(
            *PROVIDER_YEAR,
            F.when(is_consecutive_year, F.lag("total").over(history_window)).alias(
                "previous_total"
            ),
            F.col("total").alias("actual_total"),
            F.lag(F.array(*map(F.expr, FEATURES))).over(history_window).alias("known"),
        )
    )


def _fit_regression(train_df: DataFrame) -> LinearRegressionModel:
    log_growth = clamp(
        F.log1p("actual_total") - F.log1p("previous_total"), MAX_LOG_GROWTH
    )
    # Add one synthetic zero-growth example so the model can be fitted even when there is no history.
    prior = create_small_dataframe(
        train_df.sparkSession,
        [([0.0] * len(FEATURES), 0.0)],
        "known array<double>, label double",
    )
    examples = train_df.select("known", log_growth.alias("label")).unionByName(prior)
    regression = LinearRegression(solver="normal", regParam=0.01)
    return regression.fit(examples.withColumn("features", array_to_vector("known")))


def predict_latest_year(physician_claims: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train on all but the latest year, save the model, and use the saved model to predict the holdout year.

    The model error is reported against a no-change baseline and a global median baseline.
    """
    provider_history = checkpoint(_build_provider_history(physician_claims))
    is_holdout = F.col("claim_year") == latest_year(provider_history)
    examples = provider_history.where("previous_total IS NOT NULL")
    model_path = f"{warehouse.root}/{MODEL_NAME}/model"
    _fit_regression(examples.where(~is_holdout)).write().overwrite().save(model_path)

    holdout_df = examples.where(is_holdout).withColumn(
        "features", array_to_vector("known")
    )
    predicted_total = log_prediction_to_amount(
        F.log1p("previous_total") + clamp(F.col("prediction"), MAX_LOG_GROWTH)
    )
    scored = (
        LinearRegressionModel.load(model_path)
        .transform(holdout_df)
        .select(
            *PROVIDER_YEAR,
            "previous_total",
            "actual_total",
            predicted_total.alias("predicted_total"),
        )
    )
    predictions = warehouse.store(f"{MODEL_NAME}/predictions", scored)

    median = distribution.of(predictions, ["claim_year"], "previous_total").agg(
        distribution.percentile(0.5)
    )
    error_metrics = predictions.withColumn("median_total", median.scalar()).agg(
        mean_absolute_log_error("predicted_total", "actual_total").alias("model_error"),
        mean_absolute_log_error("median_total", "actual_total").alias(
            "median_baseline_error"
        ),
        mean_absolute_log_error("previous_total", "actual_total").alias(
            "no_change_baseline_error"
        ),
    )
    report_holdout_metrics(warehouse, MODEL_NAME, error_metrics)
    return predictions
