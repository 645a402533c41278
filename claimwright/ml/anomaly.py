"""Detect anomalous providers by their Mahalanobis distance from each year's feature distribution."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from claimwright.models.features import FEATURE_GRAIN
from claimwright.operators.frames import create_small_dataframe
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

MODEL_NAME = "provider_anomaly"
FEATURE_COLUMNS = (
    "total_services",
    "procedure_diversity",
    "avg_payment",
    "markup_ratio",
)
MAHALANOBIS_THRESHOLD = 4.0
MIN_PROVIDERS = 10
MIN_DETERMINANT = 1e-9


def _fit_gaussian(features: DataFrame) -> DataFrame:
    """Compute each year's mean vector and sample covariance matrix, flattened in row-major order."""
    covariances = ", ".join(
        f"covar_samp({col_a}, {col_b})"
        for col_a, col_b in product(FEATURE_COLUMNS, repeat=2)
    )
    return features.groupBy("claim_year").agg(
        F.count("*").alias("row_count"),
        F.expr(
            " AND ".join(f"min({name}) < max({name})" for name in FEATURE_COLUMNS)
        ).alias("all_vary"),
        F.array(*map(F.avg, FEATURE_COLUMNS)).alias("means"),
        F.expr(f"array({covariances})").alias("covariances"),
    )


def _compute_whitening_matrix(stats: Row) -> list[list[float]] | None:
    """Return the matrix that decorrelates deviations and scales them to unit variance, or None if not estimable."""
    if stats.row_count < MIN_PROVIDERS or not stats.all_vary:
        return None
    covariance = np.reshape(stats.covariances, (len(FEATURE_COLUMNS), -1))
    stddevs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddevs, stddevs)
    if not np.linalg.det(correlation) >= MIN_DETERMINANT:
        return None
    return (np.linalg.inv(np.linalg.cholesky(correlation)) / stddevs).tolist()


def score_anomalies(
    measures: DataFrame, warehouse: Warehouse, threshold: float = MAHALANOBIS_THRESHOLD
) -> DataFrame:
    """Fit a Gaussian per year to log volume, diversity, payment and markup, and store it and each row's distance.

    ``measures`` is ``provider_year_features`` or its subset ``provider_year_measures``. Years with
    too few providers or a near-singular covariance matrix get null scores.
    """
    log_columns = [F.log(name).alias(name) for name in FEATURE_COLUMNS]
    features = checkpoint(
        measures.where("avg_payment > 0 AND markup_ratio > 0").select(
            *FEATURE_GRAIN, *log_columns
        )
    )
    # One row per calendar year, which bounds both the collect and the broadcast.
    yearly_stats = warehouse.store(
        f"{MODEL_NAME}/model", _fit_gaussian(features)
    ).collect()
    transforms = create_small_dataframe(
        warehouse.spark,
        [
            (stats.claim_year, stats.means, _compute_whitening_matrix(stats))
            for stats in yearly_stats
        ],
        "claim_year int, means array<double>, whitening array<array<double>>",
    )
    whitened_exprs = (
        " + ".join(
            f"whitening[{i}][{j}] * ({name} - means[{j}])"
            for j, name in enumerate(FEATURE_COLUMNS)
        )
        for i in range(len(FEATURE_COLUMNS))
    )
    distance = F.sqrt(
        sum(F.expr(f"pow({component}, 2)") for component in whitened_exprs)
    )
    scores = (
        features.join(F.broadcast(transforms), "claim_year")
        .select(*FEATURE_GRAIN, distance.alias("anomaly_score"))
        .withColumn("is_anomaly", (F.col("anomaly_score") > threshold).eqNullSafe(True))
    )
    return warehouse.store(f"{MODEL_NAME}/scores", scores)
