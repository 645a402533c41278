"""Load the raw tables from the lake by appending runs, overwriting years or backfilling missed runs."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import DATASET_NAMES, DATASETS
from claimwright.models.staging import passes_staging_rules, with_typed_columns
from claimwright.operators.frames import union_all
from claimwright.plans.extract import extract_pages
from claimwright.session import run_concurrently
from claimwright.sources.inputs import Tables
from claimwright.sources.landing import LandingZone
from claimwright.storage.lake import Lake
from claimwright.storage.raw import INITIAL_LOAD, RawTable
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse


def create_raw_tables(
    warehouse: Warehouse, seed_source: Tables | None = None
) -> list[RawTable]:
    """Return both raw tables. Missing tables are created and seeded from ``seed_source``, if provided."""
    raw_tables = [RawTable(warehouse, dataset) for dataset in DATASETS]

    def create_table(raw_table: RawTable) -> None:
        raw_table.create(
            seed_source.read(raw_table.dataset.raw_table) if seed_source else None
        )

    run_concurrently(
        warehouse.spark,
        [
            partial(create_table, raw_table)
            for raw_table in raw_tables
            if not raw_table.table.exists()
        ],
    )
    return raw_tables


def _union_raw_tables(
    raw_tables: list[RawTable], read_func: Callable[[RawTable], DataFrame]
) -> DataFrame:
    return union_all(
        read_func(raw_table).withColumn("dataset", F.lit(raw_table.dataset.name))
        for raw_table in raw_tables
    )


def _aggregate_by_year(raw_tables: list[RawTable], *agg_exprs: str) -> DataFrame:
    def read_common_columns(raw_table: RawTable) -> DataFrame:
        return raw_table.read().selectExpr(
            "lake_year",
            "load_id",
            "run_date",
            f"{raw_table.dataset.provider} AS provider",
        )

    return (
        _union_raw_tables(raw_tables, read_common_columns)
        .groupBy("dataset", "lake_year")
        .agg(*map(F.expr, agg_exprs))
    )


def load_lake(lake: Lake, raw_tables: list[RawTable]) -> DataFrame:
    """Append pending runs from the lake, and return the initial and added row counts per dataset and year."""
    run_concurrently(
        lake.spark, [partial(raw_table.load, lake) for raw_table in raw_tables]
    )
    return _aggregate_by_year(
        raw_tables,
        f"count_if(load_id = '{INITIAL_LOAD}') AS rows_before",
        f"count_if(load_id <> '{INITIAL_LOAD}') AS rows_added",
        "count(*) AS rows_after",
        "count(DISTINCT provider) AS provider_count",
    )


def replace_years(lake: Lake, raw_tables: list[RawTable]) -> DataFrame:
    """Overwrite each year with its latest run, and return the source run and before/after row counts per year."""
    before_df = checkpoint(_aggregate_by_year(raw_tables, "count(*) AS rows_before"))
    run_concurrently(
        lake.spark, [partial(raw_table.replace_years, lake) for raw_table in raw_tables]
    )
    after_df = _aggregate_by_year(
        raw_tables,
        f"max(IF(startswith(load_id, '{lake.channel}'), run_date, NULL)) AS source_run_date",
        "count(*) AS rows_after",
        "count(DISTINCT provider) AS provider_count",
    )
    report_df = after_df.join(before_df, ["dataset", "lake_year"], "left").fillna(
        0, ["rows_before"]
    )
    return report_df.select(
        "dataset",
        "lake_year",
        "source_run_date",
        "rows_before",
        "rows_after",
        "provider_count",
    )


def find_missed_runs(pulls_df: DataFrame, raw_tables: list[RawTable]) -> DataFrame:
    """Return the (dataset, run date) pairs that were pulled but have no rows in the raw tables."""
    loaded_runs_df = _union_raw_tables(
        raw_tables, lambda raw_table: raw_table.read().select("run_date")
    ).distinct()
    pulled_runs_df = (
        pulls_df.where(F.col("dataset").isin(DATASET_NAMES))
        .select("dataset", "run_date")
        .distinct()
    )
    return pulled_runs_df.join(loaded_runs_df, ["dataset", "run_date"], "left_anti")


def backfill(
    landing_zone: LandingZone,
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Extract and load all missed runs from ``first`` through ``last`` in one job.

    Returns one row per missed run. Runs that are 'empty' or 'refused' are reported without raising an error.
    """
    raw_tables = create_raw_tables(warehouse)
    missed_dates: dict[str, list[date]] = {name: [] for name in DATASET_NAMES}
    # Safe to collect: at most two rows per calendar day.
    for run in find_missed_runs(landing_zone.pulls, raw_tables).collect():
        if (first or date.min) <= run.run_date <= (last or date.max):
            missed_dates[run.dataset].append(run.run_date)
    missed_run_filters = [
        (F.col("dataset") == name) & F.col("run_date").isin(dates)
        for name, dates in missed_dates.items()
    ]
    backfill_zone = landing_zone.where(reduce(or_, missed_run_filters))

    lake = extract_pages(backfill_zone, warehouse)
    run_concurrently(
        landing_zone.spark,
        [
            partial(raw_table.load, lake, missed_dates[raw_table.dataset.name])
            for raw_table in raw_tables
        ],
    )

    def read_backfilled_rows(raw_table: RawTable) -> DataFrame:
        df = raw_table.read().where(
            (F.col("load_id") != INITIAL_LOAD)
            & F.col("run_date").isin(missed_dates[raw_table.dataset.name])
        )
        return with_typed_columns(df, raw_table.dataset).select(
            "run_date", passes_staging_rules(raw_table.dataset).alias("kept")
        )

    counts_df = (
        _union_raw_tables(raw_tables, read_backfilled_rows)
        .groupBy("dataset", "run_date")
        .agg(F.count("*").alias("rows_loaded"), F.count_if("kept").alias("rows_staged"))
    )
    return (
        backfill_zone.verdicts.groupBy("dataset", "run_date")
        .agg(F.expr("every(outcome = 'empty') AS all_empty"))
        .join(counts_df, ["dataset", "run_date"], "left")
        .selectExpr(
            "dataset",
            "run_date",
            "CASE WHEN rows_loaded > 0 THEN 'loaded' WHEN all_empty THEN 'empty' ELSE 'refused' END AS status",
            "zeroifnull(rows_loaded) AS rows_loaded",
            "zeroifnull(rows_staged) AS rows_staged",
        )
    )
