"""Predict the payment a provider receives for a procedure.

Prices are multiplicative: each procedure has a base price that grows yearly and varies by state and
provider. Log payment is therefore modelled as a linear trend plus procedure, state and provider effects.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import FIRST_CLAIM_YEAR
from claimwright.functions.numbers import mean_amount
from claimwright.functions.statistics import mean_absolute_log_error
from claimwright.ml.effects import Factor, fit_effects
from claimwright.ml.holdout import (
    latest_year,
    log_prediction_to_amount,
    report_holdout_metrics,
)
from claimwright.models.intermediate import PHYSICIAN_CLAIM_KEY
from claimwright.operators import distribution
from claimwright.operators.frames import create_small_dataframe
from claimwright.operators.lookup import join_lookup
from claimwright.session import run_concurrently
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

MODEL_NAME = "procedure_payment"
NUM_SWEEPS = 2
FACTORS = (
    Factor("procedure_effect", ("hcpcs_code",)),
    Factor("state_effect", ("provider_state",), shrinkage=20),
    Factor("provider_effect", ("provider_npi",), shrinkage=1),
)

_TREND_SCHEMA = "level double, yearly_change double"
_UNKNOWN_STATE = {"provider_state": ""}


def _linear_trend(level: float, yearly_change: float) -> Column:
    return (F.col("claim_year") - FIRST_CLAIM_YEAR) * yearly_change + level


@dataclass(frozen=True)
class PaymentModel:
    """Additive model of ln(1 + payment): first-year intercept ``level``, slope ``yearly_change`` and factor effects."""

    level: float
    yearly_change: float
    effects: dict[Factor, DataFrame]

    @classmethod
    def fit(cls, physician_claims: DataFrame) -> "PaymentModel":
        """Fit the model on paid claims only, since unpaid claims carry no price information."""
        paid_claims = physician_claims.where("avg_medicare_payment > 0").fillna(
            _UNKNOWN_STATE
        )
        log_payments = paid_claims.selectExpr(
            "*",
            "log1p(avg_medicare_payment) AS y",
            f"claim_year - {FIRST_CLAIM_YEAR} AS x",
        )
        # Pool the within-procedure slopes so that a shift in procedure mix is not mistaken for inflation.
        procedure_stats = log_payments.groupBy("hcpcs_code").agg(
            *map(
                F.expr,
                [
                    "count(*) n",
                    "sum(x) x",
                    "sum(y) y",
                    "regr_sxy(y, x) xy",
                    "regr_sxx(y, x) xx",
                ],
            )
        )
        slope_sql = "IF(sum(xx) > 0.25, sum(xy) / sum(xx), 0)"
        level, yearly_change = procedure_stats.selectExpr(
            f"zeroifnull((sum(y) - {slope_sql} * sum(x)) / sum(n))", slope_sql
        ).first()
        residual_totals = log_payments.groupBy(
            "provider_npi", "hcpcs_code", "provider_state"
        ).agg(
            F.count("*").alias("row_count"),
            F.sum(F.col("y") - _linear_trend(level, yearly_change)).alias("total"),
        )
        return cls(
            level,
            yearly_change,
            fit_effects(checkpoint(residual_totals), FACTORS, NUM_SWEEPS),
        )

    def save(self, warehouse: Warehouse) -> None:
        tables = {factor.name: effects for factor, effects in self.effects.items()}
        tables["trend"] = create_small_dataframe(
            warehouse.spark, [(self.level, self.yearly_change)], _TREND_SCHEMA
        )
        writes = [
            partial(warehouse.table(f"{MODEL_NAME}/model/{name}").replace, df)
            for name, df in tables.items()
        ]
        run_concurrently(warehouse.spark, writes)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "PaymentModel":
        effects = {
            factor: warehouse.read(f"{MODEL_NAME}/model/{factor.name}")
            for factor in FACTORS
        }
        return cls(*warehouse.read(f"{MODEL_NAME}/model/trend").first(), effects)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_payment`` based on NPI, procedure code, state and year. Unseen keys get a zero effect."""
        joined = rows.fillna(_UNKNOWN_STATE)
        log_prediction = _linear_trend(self.level, self.yearly_change)
        for factor, effects in self.effects.items():
            joined = join_lookup(joined, effects.drop("row_count"), factor.keys, "left")
            log_prediction += F.zeroifnull(factor.name)
        return joined.select(
            *rows.columns,
            log_prediction_to_amount(log_prediction).alias("predicted_payment"),
        )


def _median_payments(train_df: DataFrame) -> DataFrame:
    """Return the median payment per procedure code, plus the overall median in a row with a null code."""
    exploded = train_df.selectExpr(
        "explode(array(hcpcs_code, NULL)) AS hcpcs_code", "avg_medicare_payment"
    )
    return checkpoint(
        distribution.medians(
            exploded, ["hcpcs_code"], "avg_medicare_payment", "median_payment"
        )
    )


def predict_latest_year(
    physician_claims: DataFrame, warehouse: Warehouse, stored: bool = False
) -> DataFrame:
    """Train on all but the latest year, save the model, and use the saved model to predict the holdout year.

    The model error is reported against a baseline of each code's median payment. Set ``stored`` to
    skip the checkpoint when the claims are already materialized and cheap to re-read.
    """
    payments = physician_claims.select(
        *PHYSICIAN_CLAIM_KEY, "provider_state", "avg_medicare_payment"
    )
    claims = payments if stored else checkpoint(payments)
    is_holdout = F.col("claim_year") == latest_year(claims)
    train_df = claims.where(~is_holdout)
    _, medians = run_concurrently(
        warehouse.spark,
        [
            lambda: PaymentModel.fit(train_df).save(warehouse),
            lambda: _median_payments(train_df),
        ],
    )
    holdout_df = (
        claims.where(is_holdout & F.lit(not medians.isEmpty()))
        .groupBy(*PHYSICIAN_CLAIM_KEY)
        .agg(
            F.min("provider_state").alias("provider_state"),
            mean_amount("avg_medicare_payment").alias("actual_payment"),
        )
    )
    scored = PaymentModel.load(warehouse).predict(holdout_df).drop("provider_state")
    predictions = warehouse.store(f"{MODEL_NAME}/predictions", scored)

    overall_median = (
        medians.where("hcpcs_code IS NULL").agg(F.max("median_payment")).scalar()
    )
    error_metrics = (
        join_lookup(predictions, medians, ["hcpcs_code"], "left")
        .withColumn("baseline", F.coalesce("median_payment", overall_median))
        .agg(
            mean_absolute_log_error("predicted_payment", "actual_payment").alias(
                "model_error"
            ),
            mean_absolute_log_error("baseline", "actual_payment").alias(
                "baseline_error"
            ),
        )
    )
    report_holdout_metrics(warehouse, MODEL_NAME, error_metrics)
    return predictions
