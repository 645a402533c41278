"""Shared helpers to train, save, apply and evaluate logistic regression classifiers."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.operators.frames import create_small_dataframe
from claimwright.operators.running import with_preceding_totals

# Further digits are nondeterministic because they depend on task completion order during training.
_SCORE_DECIMALS = 6


def train_classifier(
    examples: DataFrame, label_col: str, num_features: int, model_path: str
) -> None:
    """Train and save a model that predicts the boolean ``label_col`` from ``inputs`` arrays of size ``num_features``."""
    training_data = examples.where(F.isnotnull(label_col)).select(
        "inputs", F.col(label_col).cast("double").alias("label")
    )
    if not training_data.agg(F.min("label") < F.max("label")).first()[0]:
        # With fewer than two classes, fit identical inputs with opposite labels to get a constant model.
        dummy_rows = [([0.0] * num_features, 0.0), ([0.0] * num_features, 1.0)]
        training_data = create_small_dataframe(
            examples.sparkSession, dummy_rows, "inputs array<double>, label double"
        )
    estimator = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
    estimator.fit(
        training_data.withColumn("features", array_to_vector("inputs"))
    ).write().overwrite().save(model_path)


def with_score(examples: DataFrame, model_path: str, score_col: str) -> DataFrame:
    """Replace ``inputs`` with ``score_col``, the saved model's positive-class probability."""
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(
        examples.withColumn("features", array_to_vector("inputs"))
    )
    score = F.round(vector_to_array("probability")[1], _SCORE_DECIMALS)
    return predictions.select(*examples.drop("inputs").columns, score.alias(score_col))


def compute_roc_auc(scores: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return ROC AUC as one row, ranking positives against negatives within ``claim_year``. Ties count as half."""
    counts_by_score = scores.groupBy("claim_year", score_col).agg(
        F.count_if(label_col).alias("hits"),
        F.count_if(~F.col(label_col)).alias("others"),
    )
    return with_preceding_totals(
        counts_by_score, ["claim_year"], [score_col], {"others_below": "others"}
    ).selectExpr(
        "try_divide(sum(hits * (others_below + others / 2)), double(sum(hits)) * sum(others)) AS roc_auc"
    )
