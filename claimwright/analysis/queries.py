"""Outlier, cost and exploration queries that read from a directory of input tables or from ``LoadedInputs``."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.analysis import costs, exploration, outliers, sketches, trimming
from claimwright.datasets import PART_A, PART_B
from claimwright.models.catalog import AvailableModels
from claimwright.models.features import provider_metrics
from claimwright.models.intermediate import (
    PROCEDURE_YEAR,
    procedure_totals,
    read_claim_lines,
)
from claimwright.models.staging import read_staged
from claimwright.sources.inputs import Data, InputFolder, LoadedInputs
from claimwright.storage.tables import Warehouse


def provider_outliers(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Find providers whose payment per claim is more than two standard deviations from their specialty's mean."""
    return outliers.find_payment_outliers(
        AvailableModels(InputFolder.of(spark, data_dir)).read(
            "mart_provider_utilization"
        )
    )


def utilization_outliers(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Find providers whose yearly service count is more than two standard deviations from their specialty's mean."""
    return outliers.utilization_outliers(
        provider_metrics(read_staged(spark, data_dir, PART_B))
    )


def procedure_outliers(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Find providers with unusually high or low payments for a procedure and year."""
    return outliers.procedure_outliers(read_staged(spark, data_dir, PART_B))


def drg_outliers(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Find hospitals with unusually high or low payments for a diagnosis-related group (DRG) and year."""
    return outliers.find_drg_outliers(read_staged(spark, data_dir, PART_A))


def overbilling_providers(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Find providers whose markup is more than twice the median for the procedure."""
    return outliers.detect_overbilling(read_staged(spark, data_dir, PART_B))


def persistent_outliers(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Find providers who are payment outliers in consecutive years."""
    return outliers.persistent_outliers(
        provider_metrics(read_staged(spark, data_dir, PART_B))
    )


def trimmed_specialty_benchmarks(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute specialty benchmarks after iterative outlier removal."""
    return trimming.compute_trimmed_benchmarks(
        provider_metrics(read_staged(spark, data_dir, PART_B))
    )


def provider_cost_index(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compare each provider's yearly payments with the same procedure mix at national prices."""
    return costs.provider_cost_index(read_staged(spark, data_dir, PART_B))


def hospital_cost_index(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compare each hospital's yearly payments with the same case mix at national prices."""
    return costs.compute_hospital_cost_index(read_staged(spark, data_dir, PART_A))


def specialty_payment_variance(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute the portion of the allowed amount not paid by the insurer, per specialty and year."""
    return costs.compute_specialty_payment_variance(
        read_staged(spark, data_dir, PART_B)
    )


def top_procedures_by_cost(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the top 20 procedures by total payment."""
    return costs.top_procedures_by_cost(read_staged(spark, data_dir, PART_B))


def top_procedures_by_volume(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the top 20 procedures by service count."""
    return costs.top_procedures_by_volume(read_staged(spark, data_dir, PART_B))


def procedure_cost_growth(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Decompose each procedure's year-over-year spending change into volume and price effects."""
    return costs.decompose_cost_growth(
        procedure_totals(read_staged(spark, data_dir, PART_B), PROCEDURE_YEAR)
    )


def eda_column_profile(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Profile the data type, null count and distinct count of every column in both staged tables."""
    inpatient = read_staged(spark, data_dir, PART_A)
    physician = read_staged(spark, data_dir, PART_B)
    return exploration.profile_staged_columns(inpatient, physician)


def eda_numeric_summary(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each physician claim measure."""
    measure_cols = [
        field.staged
        for field in PART_B.fields
        if field.kind != "text" and field.staged != "claim_year"
    ]
    return exploration.summarize_numeric_columns(
        read_staged(spark, data_dir, PART_B), measure_cols
    )


def eda_payment_histogram(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Build a log-scale histogram of total payment per claim line for both claim types."""
    return exploration.build_payment_histogram(read_claim_lines(spark, data_dir))


def eda_state_payment(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Aggregate physician payments by state for plotting on a map."""
    return exploration.aggregate_payments_by_state(read_staged(spark, data_dir, PART_B))


def eda_correlations(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute the correlation matrix of the feature table's numeric features."""
    return exploration.compute_feature_correlations(
        AvailableModels(InputFolder.of(spark, data_dir)).read("mart_ml_features")
    )


def approx_payment_percentiles(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate payment percentiles for every procedure and year."""
    return sketches.estimate_payment_percentiles(read_staged(spark, data_dir, PART_B))


def approx_distinct_providers(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Store HyperLogLog sketches per procedure and year, and estimate distinct provider counts from them."""
    warehouse = Warehouse(spark, output)
    yearly_sketches = sketches.build_provider_sketches(
        read_staged(spark, LoadedInputs(data_dir, warehouse), PART_B)
    )
    return sketches.estimate_distinct_providers(
        warehouse.store("procedure_provider_sketches", yearly_sketches)
    )
