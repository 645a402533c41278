"""Batch job entry points. Each reads a directory of input tables and writes to the warehouse at ``output``.

If ``output`` is omitted, the job uses a new subdirectory of the shared directory. Raw tables missing
from the warehouse are initialized from the input directory.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.datasets import DATASETS, PART_B
from claimwright.models.catalog import MODELS, LazyModels
from claimwright.operators.frames import create_small_dataframe, union_all
from claimwright.plans import extract, incremental, load, publish, review
from claimwright.plans.build import StoredModels
from claimwright.plans.daily import REPORT_SCHEMA, DailyRun
from claimwright.plans.report import write_profile_report
from claimwright.plans.wide_lake import WideLake
from claimwright.quality.suite import require_passed, run_tests
from claimwright.session import run_concurrently
from claimwright.sources.inputs import EmptyInputs, InputFolder, LoadedInputs
from claimwright.sources.landing import LandingZone
from claimwright.storage.lake import Lake
from claimwright.storage.raw import RawTable
from claimwright.storage.tables import Warehouse

NOVEMBER_2024 = datetime(2024, 11, 1, tzinfo=UTC)


class SimulatedFailure(Exception):
    """Failure injected into a job to test its recovery."""


def _latest_run_date(inputs: InputFolder) -> date | None:
    return inputs.read("api_pulls").agg(F.max("run_date")).first()[0]


def _extract_and_run(
    job: Callable[[Lake, list[RawTable]], DataFrame],
    inputs: InputFolder,
    warehouse: Warehouse,
) -> DataFrame:
    lake, raw_tables = run_concurrently(
        warehouse.spark,
        [
            lambda: extract.extract_pages(LandingZone.of(inputs), warehouse),
            lambda: load.create_raw_tables(warehouse, inputs),
        ],
    )
    return job(lake, raw_tables)


def daily_claims_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run all stages for ``run_date`` (default: the latest pull date) and return the run report."""
    inputs = InputFolder(spark, data_dir)
    run_date = run_date or _latest_run_date(inputs)
    if run_date is None:
        return create_small_dataframe(spark, [], REPORT_SCHEMA)
    return DailyRun(inputs, Warehouse(spark, output), run_date).run()


def extract_to_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract all landed JSON pages into the validated lake. Return one report row per dataset and run."""
    zone = LandingZone.of(InputFolder(spark, data_dir))
    return extract.extraction_report(
        zone, extract.extract_pages(zone, Warehouse(spark, output))
    )


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV files into the lake, quarantining invalid files and records. Return one row per file."""
    return extract.ingest_csv(
        InputFolder(spark, data_dir).read("csv_files"), Warehouse(spark, output)
    )


def load_raw_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract all pulls and append each lake record exactly once. Return one report row per dataset and year."""
    return _extract_and_run(
        load.load_lake, InputFolder(spark, data_dir), Warehouse(spark, output)
    )


def replace_year_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract all pulls and overwrite each year's raw rows with that year's latest usable run."""
    return _extract_and_run(
        load.replace_years, InputFolder(spark, data_dir), Warehouse(spark, output)
    )


def backfill_missed_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill runs that were never loaded into the raw tables, optionally within a date range."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output)
    load.create_raw_tables(warehouse, inputs)
    return load.backfill(LandingZone.of(inputs), warehouse, first, last)


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layer: str | None = None,
) -> DataFrame:
    """Materialize all models, or a single layer. Return each model's row count and control total."""
    models = StoredModels(Warehouse(spark, output), InputFolder(spark, data_dir))
    return models.summary(models.build(layer).require_success().built)


def run_model_tests(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Test the materialized models, building them first if any is missing. Raise on failure if ``strict``."""
    warehouse = Warehouse(spark, output)
    models = StoredModels(warehouse, InputFolder(spark, data_dir))
    if not all(model.table(warehouse).exists() for model in MODELS.values()):
        models.build().require_success()
    report = run_tests(models, warehouse)
    if strict:
        require_passed(report)
    return report


def claims_profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six tables of the profiling report. Return one summary row per table."""
    warehouse = Warehouse(spark, output)
    return write_profile_report(
        LazyModels(LoadedInputs(data_dir, warehouse), stage_once=True), warehouse
    )


def merge_claims_partb(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the landed physician records into the current-claims table, and return that table."""
    inputs = InputFolder(spark, data_dir)
    target = incremental.CurrentClaims(Warehouse(spark, output))
    _, records = run_concurrently(
        spark,
        [
            lambda: target.create(inputs.read(PART_B.raw_table)),
            lambda: LandingZone.of(inputs).records(PART_B),
        ],
    )
    target.merge(records)
    return target.table.read()


def refresh_ml_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = NOVEMBER_2024,
) -> DataFrame:
    """Incrementally refresh the feature table and return it with the rewritten years flagged.

    If the table does not exist, it is first built from the rows loaded before ``cutoff``.
    """
    warehouse = Warehouse(spark, output)
    raw_claims = LoadedInputs(data_dir, warehouse).read(PART_B.raw_table)
    model = MODELS["mart_ml_features"]
    if not model.table(warehouse).exists():
        incremental.refresh_features(raw_claims, warehouse, before=cutoff)
    refreshed_years = incremental.refresh_features(raw_claims, warehouse)
    features = model.table(warehouse).read().drop(model.audit_column)
    return features.withColumn("refreshed", F.col("claim_year").isin(refreshed_years))


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_after: str = "load: part_b copied",
) -> DataFrame:
    """Test recovery by interrupting the latest daily run after a step and restarting it.

    By default the run stops after the physician rows are copied but before their load is recorded. The
    restart relies only on warehouse state. Return the provider mart, or no rows if the extract stage fails.
    """
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output)
    run_date = _latest_run_date(inputs)

    def stop_at_step(step: str) -> None:
        if step == stop_after:
            raise SimulatedFailure(step)

    if run_date is not None:
        with suppress(SimulatedFailure):
            DailyRun(inputs, warehouse, run_date, progress=stop_at_step).run(
                through="models"
            )
        report = DailyRun(inputs, Warehouse(spark, warehouse.root), run_date).run(
            through="models"
        )
        if report.where("stage = 'extract' AND status = 'failed'").isEmpty():
            return warehouse.read("mart_provider_utilization")
    return LazyModels(EmptyInputs(spark)).read("mart_provider_utilization")


def rebuild_failed_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = "stg_providers",
) -> DataFrame:
    """Test recovery by failing one model in a full build, then rebuilding only it and its downstream models."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output)

    def fail_build(*_: DataFrame) -> DataFrame:
        raise SimulatedFailure("stopped on purpose for a recovery drill")

    if model in MODELS:
        StoredModels(
            warehouse,
            inputs,
            MODELS | {model: replace(MODELS[model], build=fail_build)},
        ).build()
    models = StoredModels(warehouse, inputs)
    rebuilt_models = models.rebuild(model).require_success().built
    action = F.when(F.col("model_name").isin(*rebuilt_models), "rebuilt").otherwise(
        "kept"
    )
    return models.summary().select(
        "model_name", action.alias("action"), "row_count", "control_total"
    )


def review_stored_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest run, build the models, and return the providers flagged by any outlier or anomaly analysis."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output)
    if (run_date := _latest_run_date(inputs)) is not None:
        report = DailyRun(inputs, warehouse, run_date).run(through="models")
        if report.where("stage = 'extract' AND status = 'failed'").isEmpty():
            return review.review_providers(warehouse)
    return create_small_dataframe(spark, [], review.REVIEW_SCHEMA)


def publish_named_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish raw tables, models, test failures, reports and scores, then read each by name to count its rows."""
    return publish.publish(InputFolder(spark, data_dir), Warehouse(spark, output))


def evolve_lake_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest records with schema evolution, retaining every source column, and profile each column per run."""
    zone = LandingZone.of(InputFolder(spark, data_dir))
    warehouse = Warehouse(spark, output)
    extract.report_unexpected_columns(zone.accepted_pulls, warehouse)
    lakes = [WideLake(warehouse, dataset) for dataset in DATASETS]
    run_concurrently(spark, [partial(lake.land, zone) for lake in lakes])
    return union_all(lake.column_profile() for lake in lakes)
