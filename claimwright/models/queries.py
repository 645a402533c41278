"""Entry points that run each model from a folder of input tables or from ``LoadedInputs``.

Functions that write a table take an ``output`` folder, which defaults to a new one under the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from claimwright.datasets import DATASETS, PART_A, PART_B
from claimwright.models import features, intermediate, marts, staging
from claimwright.models.catalog import MODELS, LazyModels
from claimwright.operators.frames import union_all
from claimwright.sources.inputs import Data, InputFolder, LoadedInputs
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse


def _materialize_model(
    spark: SparkSession, data_dir: Data, output: str | None, model_name: str
) -> DataFrame:
    """Build and write a model, preferring the warehouse's raw tables so that every loaded run is included."""
    warehouse = Warehouse(spark, output)
    model_df = LazyModels(LoadedInputs(data_dir, warehouse)).read(model_name)
    return (
        MODELS[model_name]
        .write(warehouse, model_df)
        .read()
        .selectExpr(*model_df.columns)
    )


def stg_claims_parta(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Rename, trim, cast and write inpatient claims, dropping rows with missing identifiers."""
    return _materialize_model(spark, data_dir, output, "stg_claims_parta")


def stg_claims_partb(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Rename, trim, cast and write physician claims, dropping invalid rows."""
    return _materialize_model(spark, data_dir, output, "stg_claims_partb")


def stg_providers(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return each physician's latest name, specialty and location, and their active billing years."""
    return staging.providers(staging.read_staged(spark, data_dir, PART_B))


def staging_rejects(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Quarantine the physician rows that staging rejects, and count them per reason."""
    warehouse = Warehouse(spark, output)
    raw = LoadedInputs(data_dir, warehouse).read(PART_B.raw_table)
    rejected = warehouse.store(
        "quarantined_claims", staging.rejected_claims(raw, PART_B)
    )
    warehouse.store(
        "quarantined_claims_per_reason", staging.count_rejects_by_reason(rejected)
    )
    return rejected.select(
        "rndrng_npi",
        "hcpcs_cd",
        "tot_srvcs",
        "avg_mdcr_pymt_amt",
        "year",
        "run_date",
        "reasons",
    )


def staging_cast_failures(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the raw values in both datasets that fail numeric casts."""
    inputs = InputFolder.of(spark, data_dir)
    return union_all(
        staging.cast_failures(inputs.read(dataset.raw_table), dataset)
        for dataset in DATASETS
    )


def int_claims_joined(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Union inpatient and physician claims, adding provider attributes and payment variance."""
    return LazyModels(InputFolder.of(spark, data_dir)).read("int_claims_joined")


def claim_surrogate_keys(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Generate a deterministic surrogate key for each claim type, provider, code and year."""
    return intermediate.claim_keys(intermediate.read_claim_lines(spark, data_dir))


def claims_state_year(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Aggregate inpatient and physician activity to one row per state and year."""
    return intermediate.state_year_activity(
        intermediate.read_claim_lines(spark, data_dir)
    )


def int_procedure_rollup(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Roll up physician claims to one row per procedure and year."""
    return intermediate.procedure_rollup(staging.read_staged(spark, data_dir, PART_B))


def provider_history(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Build SCD Type 2 provider history for point-in-time joins with claims."""
    return intermediate.provider_history(staging.read_staged(spark, data_dir, PART_B))


def provider_stats(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute each provider's yearly volume, payment, markup and cost per beneficiary."""
    return features.provider_stats(staging.read_staged(spark, data_dir, PART_B))


def specialty_benchmarks(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute the mean, standard deviation and median of providers' average payments per specialty and year."""
    metrics = features.provider_metrics(staging.read_staged(spark, data_dir, PART_B))
    return features.specialty_benchmarks(
        checkpoint(metrics.select(*features.SPECIALTY_YEAR, "avg_payment"))
    )


def provider_yoy(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute each provider's year-over-year growth in services and average payment."""
    return features.year_over_year(
        features.provider_metrics(staging.read_staged(spark, data_dir, PART_B))
    )


def mart_ml_features(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Write the flat feature table with specialty z-scores, growth rates and the outlier label."""
    return _materialize_model(spark, data_dir, output, "mart_ml_features")


def provider_year_features(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Write one feature row per provider, specialty and year, including rank and years active."""
    warehouse = Warehouse(spark, output)
    df = features.provider_year_features(
        LazyModels(LoadedInputs(data_dir, warehouse)).read("stg_claims_partb")
    )
    return warehouse.store("provider_year_features", df)


def mart_provider_utilization(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Write each provider's volume, cost and rank within their specialty."""
    return _materialize_model(spark, data_dir, output, "mart_provider_utilization")


def mart_procedure_benchmarks(
    spark: SparkSession, data_dir: Data, output: str | None = None
) -> DataFrame:
    """Write each procedure's yearly payment benchmarks at the national, regional and state levels."""
    return _materialize_model(spark, data_dir, output, "mart_procedure_benchmarks")


def hospital_utilization(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute each hospital's yearly discharges, payments, markup and rank within its state."""
    return marts.hospital_utilization(staging.read_staged(spark, data_dir, PART_A))


def drg_benchmarks(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Compute hospital payment averages and percentiles per DRG and year."""
    return marts.drg_benchmarks(staging.read_staged(spark, data_dir, PART_A))
