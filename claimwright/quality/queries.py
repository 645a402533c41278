"""Data-quality check entry points. Each reads from a directory of input tables or from ``LoadedInputs``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimwright.datasets import DATASETS, PART_B
from claimwright.models.catalog import MODELS, AvailableModels
from claimwright.models.intermediate import read_claim_lines
from claimwright.models.staging import read_staged
from claimwright.operators.frames import union_all
from claimwright.quality import benchmark_keys, checks, loads
from claimwright.quality.freshness import (
    FRESHNESS_LIMIT_HOURS,
    freshness,
    require_fresh,
)
from claimwright.sources.inputs import Data, InputFolder, LoadedInputs
from claimwright.sources.landing import LandingZone
from claimwright.storage.tables import Warehouse

YEAR_END_RUN_2024 = datetime(2024, 12, 31, 6, tzinfo=UTC)


def dq_not_null(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count nulls in the keys and critical fields of the staged tables and marts."""
    return checks.null_counts(
        AvailableModels(InputFolder.of(spark, data_dir), keys_only=True)
    )


def dq_claim_ids(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return raw claims with a null provider, code or year."""
    return checks.incomplete_claim_ids(InputFolder.of(spark, data_dir))


def dq_unique(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return duplicate primary keys in the staged tables and provider marts."""
    return checks.repeated_keys(
        AvailableModels(InputFolder.of(spark, data_dir), keys_only=True)
    )


def dq_feature_grain(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return provider-years that will fan out to multiple rows in the feature table."""
    return checks.feature_grain_violations(read_staged(spark, data_dir, PART_B))


def dq_accepted_values(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return states and drug indicators outside their accepted values."""
    return checks.unaccepted_values(
        AvailableModels(InputFolder.of(spark, data_dir), keys_only=True)
    )


def dq_row_count(
    spark: SparkSession, data_dir: Data, threshold: int = checks.MIN_STAGED_ROWS
) -> DataFrame:
    """Check that each staged table has enough rows to rule out a failed ingestion."""
    return checks.row_counts(
        AvailableModels(InputFolder.of(spark, data_dir)), threshold
    )


def dq_volume_drops(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return state-years with less than half the previous year's volume, which suggests a partial load."""
    return checks.volume_drops(read_claim_lines(spark, data_dir))


def dq_npi_validity(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return provider NPIs with an invalid format or check digit."""
    return checks.invalid_npis(read_staged(spark, data_dir, PART_B))


def dq_payment_range(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return claims whose payment is negative, implausibly high or above the allowed amount."""
    return checks.implausible_payments(read_claim_lines(spark, data_dir))


def dq_repeated_loads(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Measure how much duplicate loads inflate each year's row counts and payments."""
    return loads.repeated_loads(read_staged(spark, data_dir, PART_B, keep=["run_date"]))


def run_restatements(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return physician claims that the source added, removed or restated between each year's last two runs."""
    return loads.find_restatements(LandingZone.of(InputFolder.of(spark, data_dir)))


def load_reconciliation(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Reconcile each run's landed records against its rows in the raw tables."""
    inputs = InputFolder.of(spark, data_dir)
    zone = LandingZone.of(inputs)
    return union_all(
        loads.reconcile_loads(zone, inputs.read(dataset.raw_table), dataset)
        for dataset in DATASETS
    )


def source_freshness(
    spark: SparkSession,
    data_dir: Data,
    as_of: datetime = YEAR_END_RUN_2024,
    limit_hours: float = FRESHNESS_LIMIT_HOURS,
    strict: bool = False,
) -> DataFrame:
    """Check that both raw tables were loaded within ``limit_hours``. Raise on a stale table if ``strict``."""
    report = freshness(InputFolder.of(spark, data_dir), as_of, limit_hours)
    if strict:
        require_fresh(report)
    return report


def dq_benchmark_keys(
    spark: SparkSession, data_dir: Data, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate the benchmark mart's keys, materializing the mart if it is missing. Raise on failure if ``strict``."""
    warehouse = Warehouse(spark, output)
    model = MODELS[benchmark_keys.MART]
    inputs = LoadedInputs(data_dir, warehouse)
    if not model.table(warehouse).exists():
        model.write(warehouse, AvailableModels(inputs).read(model.name))
    return benchmark_keys.check_stored_mart(
        warehouse, inputs.read("state_codes"), strict
    )
