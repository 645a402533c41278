"""Daily pipeline: extract, load, build the models, test them and check freshness."""

import logging
from collections.abc import Callable
from datetime import UTC, date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import DATASET_NAMES, DATASETS
from claimwright.operators.frames import create_small_dataframe
from claimwright.plans.build import StoredModels
from claimwright.plans.extract import extract_pages
from claimwright.plans.load import create_raw_tables
from claimwright.quality.freshness import freshness
from claimwright.quality.suite import ModelTest, run_tests, standard_tests
from claimwright.sources.inputs import Tables
from claimwright.sources.landing import LandingZone
from claimwright.storage.lake import Lake
from claimwright.storage.tables import Warehouse

log = logging.getLogger(__name__)

STAGES = ("extract", "load", "models", "tests", "freshness")
RUN_TIME = time(6, tzinfo=UTC)
REPORT_TABLE = "run_reports"
REPORT_SCHEMA = (
    "run_date date, stage string, item string, status string, quantity bigint"
)


class StageItemResult(NamedTuple):
    """Result of one item in a stage, with status 'passed', 'failed' or 'skipped'."""

    name: str
    status: str
    quantity: int | None = None


def _make_item_result(
    name: str, passed: bool, quantity: int | None = None
) -> StageItemResult:
    return StageItemResult(name, "passed" if passed else "failed", quantity)


class DailyRun:
    """Runs the pipeline stages for a single run date.

    Each stage's report is persisted as soon as the stage ends. A rerun skips the stages that have
    passed and resumes from the first that has not, which is safe to retry wherever it was interrupted.
    The ``progress`` callback is invoked at each step, for logging and heartbeats.
    """

    def __init__(
        self,
        sources: Tables,
        warehouse: Warehouse,
        run_date: date,
        tests: list[ModelTest] | None = None,
        progress: Callable[[str], None] = log.info,
    ):
        self.sources = sources
        self.warehouse = warehouse
        self.run_date = run_date
        self.tests = standard_tests() if tests is None else tests
        self.progress = progress
        self.stored = StoredModels(warehouse, sources)
        self._reports = warehouse.table(REPORT_TABLE, ["run_date", "stage"])

    def run(self, through: str = STAGES[-1], force_rerun: bool = False) -> DataFrame:
        """Run the stages up to ``through`` and return the report; ``force_rerun`` also reruns passed stages.

        Each stage runs all of its items. If any item fails, the later stages are reported as skipped.
        """
        stage_specs = {
            "extract": (self._extract, DATASET_NAMES),
            "load": (self._load, DATASET_NAMES),
            "models": (self._build_models, list(self.stored.models)),
            "tests": (self._test_models, [test.name for test in self.tests]),
            "freshness": (self._check_freshness, DATASET_NAMES),
        }
        passed_stages = set() if force_rerun else self._passed_stages()
        all_passed = True
        for stage in STAGES[: STAGES.index(through) + 1]:
            if stage in passed_stages:
                continue
            run_stage, item_names = stage_specs[stage]
            results = (
                run_stage()
                if all_passed
                else [StageItemResult(name, "skipped") for name in item_names]
            )
            all_passed = all_passed and all(
                result.status == "passed" for result in results
            )
            self._record(stage, results)
            self.progress(f"{stage}: recorded")
        return self.report()

    def report(self) -> DataFrame:
        """Return the stored report for this run date, with one row per stage and item, in stage order."""
        stage_order = F.array_position(F.lit(list(STAGES)), F.col("stage"))
        return (
            self._reports.read().where(self._of_this_run()).orderBy(stage_order, "item")
        )

    def _of_this_run(self) -> Column:
        return F.col("run_date") == F.lit(self.run_date)

    def _passed_stages(self) -> set[str]:
        if not self._reports.exists():
            return set()
        stage_status_df = (
            self.report()
            .groupBy("stage")
            .agg(F.expr("every(status = 'passed') AS passed"))
        )
        return {row.stage for row in stage_status_df.where("passed").collect()}

    def _record(self, stage: str, results: list[StageItemResult]) -> None:
        """Persist a stage's results and clear any stale results that earlier attempts left for later stages."""
        results_df = create_small_dataframe(
            self.warehouse.spark,
            [(self.run_date, stage, *result) for result in results],
            REPORT_SCHEMA,
        )
        stale_partitions = [
            (self.run_date, stale_stage)
            for stale_stage in STAGES[STAGES.index(stage) :]
        ]
        self._reports.replace_partitions(results_df.coalesce(1), stale_partitions)

    def _extract(self) -> list[StageItemResult]:
        lake = extract_pages(
            LandingZone.of(self.sources).where(self._of_this_run()), self.warehouse
        )
        row_counts = {
            dataset.name: lake.read(dataset).where(self._of_this_run()).count()
            for dataset in DATASETS
        }
        return [
            _make_item_result(name, count > 0, count)
            for name, count in row_counts.items()
        ]

    def _load(self) -> list[StageItemResult]:
        lake, results = Lake(self.warehouse), []
        for raw_table in create_raw_tables(self.warehouse, self.sources):
            pending_runs = raw_table.pending_runs(lake, [self.run_date])
            raw_table.copy_runs(lake, pending_runs)
            self.progress(f"load: {raw_table.dataset.name} copied")
            raw_table.record_runs(lake, pending_runs)
            results.append(
                StageItemResult(
                    raw_table.dataset.name, "passed", raw_table.read().count()
                )
            )
        return results

    def _build_models(self) -> list[StageItemResult]:
        result = self.stored.build()
        return [
            *[
                StageItemResult(name, "passed", row_count)
                for name, row_count in result.built.items()
            ],
            *[StageItemResult(name, "failed") for name in result.failed],
            *[StageItemResult(name, "skipped") for name in result.skipped],
        ]

    def _test_models(self) -> list[StageItemResult]:
        report_df = run_tests(self.stored, self.warehouse, self.tests)
        return [
            _make_item_result(row.test_name, row.passed, row.failures)
            for row in report_df.collect()
        ]

    def _check_freshness(self) -> list[StageItemResult]:
        report_df = freshness(self.warehouse, datetime.combine(self.run_date, RUN_TIME))
        return [
            _make_item_result(row.dataset, row.status == "fresh")
            for row in report_df.collect()
        ]
