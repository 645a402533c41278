"""Entry points for running the ML models on a directory of input tables or on ``LoadedInputs``.

Models, results and evaluation metrics are written to ``output``, or to a new directory under the shared root.
If ``output`` already contains loaded or staged claims, the models are trained on those.
"""

from pyspark.sql import DataFrame, SparkSession

from claimwright.datasets import PART_A, PART_B
from claimwright.ml import (
    anomaly,
    effects,
    outlier_classifier,
    peer_groups,
    procedure_payment,
    provider_cost,
    readmission,
    stays,
)
from claimwright.models.features import provider_year_measures
from claimwright.models.marts import provider_totals
from claimwright.models.staging import read_staged
from claimwright.sources.inputs import Data, LoadedInputs
from claimwright.storage.tables import Warehouse


def _load_claims_and_warehouse(
    spark: SparkSession, data_dir: Data, output: str | None
) -> tuple[DataFrame, Warehouse]:
    warehouse = Warehouse(spark, output)
    return read_staged(spark, LoadedInputs(data_dir, warehouse), PART_B), warehouse


def provider_price_effects(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate each provider's price effect, controlling for its procedure mix."""
    return effects.fit_provider_price_effects(read_staged(spark, data_dir, PART_B))


def predict_procedure_payment(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Predict the latest year's payment per provider and procedure from prior years."""
    claims, warehouse = _load_claims_and_warehouse(spark, data_dir, output)
    return procedure_payment.predict_latest_year(claims, warehouse)


def predict_provider_cost(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Predict each provider's total payments in the latest year from its prior years."""
    claims, warehouse = _load_claims_and_warehouse(spark, data_dir, output)
    return provider_cost.predict_latest_year(claims, warehouse)


def classify_high_cost_outliers(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Train on prior years and score each provider's probability of being a payment outlier in the latest year."""
    claims, warehouse = _load_claims_and_warehouse(spark, data_dir, output)
    measures = provider_year_measures(claims)
    return outlier_classifier.score_latest_year(measures, warehouse)


def provider_anomaly_scores(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Score providers by distance from the year's joint distribution of volume, diversity, payment and markup."""
    claims, warehouse = _load_claims_and_warehouse(spark, data_dir, output)
    measures = provider_year_measures(claims)
    return anomaly.score_anomalies(measures, warehouse)


def provider_peer_groups(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Cluster providers into eight peer groups by volume, procedure diversity and price."""
    claims, warehouse = _load_claims_and_warehouse(spark, data_dir, output)
    return peer_groups.peer_groups(provider_totals(claims), warehouse)


def _build_stay_features(data_dir: Data, warehouse: Warehouse) -> DataFrame:
    inputs = LoadedInputs(data_dir, warehouse)
    claims = [
        read_staged(warehouse.spark, inputs, dataset) for dataset in (PART_A, PART_B)
    ]
    return stays.store_stay_features(inputs.read("patient_stays"), *claims, warehouse)


def stay_readmission_features(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Store each valid stay with its patient history, provider metrics and readmission label."""
    return _build_stay_features(data_dir, Warehouse(spark, output))


def readmission_risk_scores(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Train on prior years and score the readmission risk of each stay in the latest year."""
    warehouse = Warehouse(spark, output)
    return readmission.score_latest_year(
        _build_stay_features(data_dir, warehouse), warehouse
    )
