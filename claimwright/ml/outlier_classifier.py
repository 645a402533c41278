"""Predict the probability that a provider is a payment outlier, without using average payment as a feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numbers import clamp
from claimwright.functions.statistics import is_outlier, mean, sample_stddev, z_score
from claimwright.ml import classification
from claimwright.ml.holdout import latest_year, report_holdout_metrics
from claimwright.models.features import FEATURE_GRAIN, SPECIALTY_YEAR
from claimwright.operators.lookup import join_lookup
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

MODEL_NAME = "high_cost_outlier"
LABEL_COLUMN = "is_high_cost_outlier"

# Each feature is encoded as the positive and negative parts of its specialty-year z-score, plus a null indicator.
FEATURE_COLUMNS = (
    "avg_allowed_amount",
    "stddev_payment",
    "cost_per_beneficiary",
    "procedure_diversity",
)
INPUTS_PER_FEATURE = 3
MAX_Z_SCORE = 4.0


def _build_examples(measures: DataFrame) -> DataFrame:
    """Build the label and feature array for each provider-year with a non-null specialty."""
    measure_cols = ("avg_payment", *FEATURE_COLUMNS)
    provider_years = checkpoint(
        measures.where("provider_specialty IS NOT NULL").select(
            *FEATURE_GRAIN, *measure_cols
        )
    )
    peer_stats = provider_years.groupBy(*SPECIALTY_YEAR).agg(
        *[mean(name).alias(f"{name}_mean") for name in measure_cols],
        *[sample_stddev(name).alias(f"{name}_spread") for name in measure_cols],
    )
    z_scores = {
        name: z_score(name, f"{name}_mean", f"{name}_spread") for name in measure_cols
    }
    inputs = []
    for name in FEATURE_COLUMNS:
        clamped_z = clamp(F.col(name), MAX_Z_SCORE)
        inputs += [
            F.greatest(clamped_z, F.lit(0.0)),
            F.greatest(-clamped_z, F.lit(0.0)),
            F.isnull(name).cast("double"),
        ]
    return (
        join_lookup(provider_years, peer_stats, SPECIALTY_YEAR)
        .withColumns(z_scores)
        .select(
            *FEATURE_GRAIN,
            is_outlier("avg_payment").alias(LABEL_COLUMN),
            F.array(*inputs).alias("inputs"),
        )
    )


def score_latest_year(measures: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train on all years but the latest, save the model, and score the latest year with the saved model.

    ``measures`` is ``provider_year_features`` or its subset ``provider_year_measures``.
    """
    examples = checkpoint(_build_examples(measures))
    is_held_out = F.col("claim_year") == latest_year(examples)
    model_path = f"{warehouse.root}/{MODEL_NAME}/model"
    classification.train_classifier(
        examples.where(~is_held_out),
        LABEL_COLUMN,
        INPUTS_PER_FEATURE * len(FEATURE_COLUMNS),
        model_path,
    )

    predictions = classification.with_score(
        examples.where(is_held_out), model_path, "outlier_score"
    )
    scores = warehouse.store(f"{MODEL_NAME}/scores", predictions)
    report_holdout_metrics(
        warehouse,
        MODEL_NAME,
        classification.compute_roc_auc(scores, LABEL_COLUMN, "outlier_score"),
    )
    return scores
