"""Data-quality test suite that gates a build. Runs every test and writes its failing rows to the warehouse."""

from collections.abc import Callable
from functools import partial
from threading import Lock
from types import SimpleNamespace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import DATASETS
from claimwright.errors import QualityError
from claimwright.operators.frames import create_small_dataframe
from claimwright.quality import checks
from claimwright.session import run_concurrently
from claimwright.sources.inputs import Tables
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

REPORT_TABLE = "test_report"

_REPORT_SCHEMA = (
    "test_name string, failures bigint, passed boolean, suite_passed boolean"
)


class _PreaggregatedTables:
    """Wraps a table source, replacing each staged claims table with one grouping set of its cached pre-aggregate."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self._tallies: dict[str, DataFrame] = {}
        self._locks = {dataset.staged_model: Lock() for dataset in DATASETS}

    def of_kind(self, kind: str) -> Tables:
        return SimpleNamespace(spark=self._tables.spark, read=partial(self._read, kind))

    def _read(self, kind: str, name: str) -> DataFrame:
        if name not in self._locks:
            return self._tables.read(name)
        with self._locks[name]:
            if name not in self._tallies:
                self._tallies[name] = checkpoint(
                    checks.tally(name, self._tables.read(name))
                )
            return self._tallies[name].where(F.col("tally") == kind)


class ModelTest(NamedTuple):
    """A data-quality test that passes when the ``failures`` aggregate over ``failing_rows`` is zero.

    Tests that set ``tally`` ('values' or 'keys') share a single pre-aggregation of each staged claims table.
    """

    name: str
    failing_rows: Callable[[Tables], DataFrame]
    failures: str = "count(*)"
    tally: str | None = None


def standard_tests(min_rows: int = checks.MIN_STAGED_ROWS) -> list[ModelTest]:
    """Return the daily run's tests. ``min_rows`` is the minimum row count for a staged table."""
    values_test = partial(ModelTest, tally="values")
    return [
        values_test(
            "dq_not_null",
            lambda tables: checks.null_counts(tables).where("NOT passed"),
            "sum(null_count)",
        ),
        ModelTest("dq_claim_ids", checks.incomplete_claim_ids),
        ModelTest("dq_unique", checks.repeated_keys, tally="keys"),
        values_test("dq_accepted_values", checks.unaccepted_values),
        values_test(
            "dq_row_count",
            lambda tables: checks.row_counts(tables, min_rows).where("NOT passed"),
        ),
        values_test(
            "dq_npi_validity",
            lambda tables: checks.invalid_npis(tables.read("stg_claims_partb")),
        ),
        ModelTest(
            "dq_payment_range",
            lambda tables: checks.implausible_payments(
                tables.read("int_claims_joined")
            ),
        ),
    ]


def run_tests(
    tables: Tables, warehouse: Warehouse, tests: list[ModelTest] | None = None
) -> DataFrame:
    """Test ``tables``, write failing rows under ``test_failures/``, and write and return the report."""
    tests = standard_tests() if tests is None else tests
    preaggregated_tables = _PreaggregatedTables(tables)

    def count_failures(test: ModelTest) -> int:
        failing_rows = test.failing_rows(
            preaggregated_tables.of_kind(test.tally) if test.tally else tables
        )
        stored_failures = warehouse.store(f"test_failures/{test.name}", failing_rows)
        return stored_failures.agg(F.expr(test.failures)).first()[0] or 0

    counts = run_concurrently(
        warehouse.spark, [partial(count_failures, test) for test in tests]
    )
    report = [
        (test.name, count, count == 0, not any(counts))
        for test, count in zip(tests, counts, strict=True)
    ]
    return warehouse.store(
        REPORT_TABLE,
        create_small_dataframe(warehouse.spark, report, _REPORT_SCHEMA).coalesce(1),
    )


def require_passed(report: DataFrame) -> None:
    """Raise if a ``run_tests`` report has a failed test."""
    if failed_tests := [
        f"{row.test_name} ({row.failures})"
        for row in report.where("NOT passed").collect()
    ]:
        raise QualityError(f"failed tests: {', '.join(sorted(failed_tests))}")
