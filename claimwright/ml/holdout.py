"""Shared helpers for evaluating predictive models with the latest year as the holdout set."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import FIRST_CLAIM_YEAR
from claimwright.storage.tables import Warehouse

log = logging.getLogger(__name__)


def latest_year(df: DataFrame) -> int:
    """Return the maximum ``claim_year``, or ``FIRST_CLAIM_YEAR`` as an arbitrary default for empty input."""
    return df.agg(F.max("claim_year")).first()[0] or FIRST_CLAIM_YEAR


def log_prediction_to_amount(log_prediction: Column) -> Column:
    """Convert a log1p prediction to an amount, rounded to cents so that it does not depend on summation order."""
    return F.round(F.greatest(F.expm1(log_prediction), F.lit(0.0)), 2)


def report_holdout_metrics(
    warehouse: Warehouse, model_name: str, metrics: DataFrame
) -> None:
    """Store and log a model's single row of holdout metrics."""
    log.info(
        "%s: %s",
        model_name,
        warehouse.store(f"{model_name}/accuracy", metrics).first().asDict(),
    )
