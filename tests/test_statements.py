"""Parity tests: every query with DuckDB reference SQL must return the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from claimwright.duckdb_sql import has_statement
from claimwright.registry import discover_queries
from tests.comparing import assert_same_rows, expected_rows

QUERIES = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}

# Queries that switch plans for large groups or large lookup tables.
SIZE_AWARE_QUERIES = [
    "drg_benchmarks",
    "hospital_utilization",
    "landed_records_partb",
    "mart_ml_features",
    "mart_procedure_benchmarks",
    "overbilling_providers",
    "provider_year_features",
    "schema_drift",
    "schema_history_diff",
    "trimmed_specialty_benchmarks",
]
JOIN_QUERIES = [
    "int_claims_joined",
    "load_reconciliation",
    "page_completeness",
    "provider_cost_index",
    "provider_outliers",
    "provider_yoy",
    "schema_type_check",
    "stream_page_ingest",
]
# Queries that return rows on empty input, plus one of each kind that writes tables.
EMPTY_INPUT_QUERIES = [
    "claims_profile_report",
    "eda_numeric_summary",
    "load_raw_tables",
    "refresh_ml_features",
    "run_model_tests",
    "source_freshness",
    "stream_provider_totals",
]


class QueryCase(NamedTuple):
    """A query name and the names of the fixtures that provide its input data and Spark session."""

    query: str
    data: str
    session: str = "spark"


QUERY_CASES = [
    *[
        QueryCase(name, data_fixture)
        for data_fixture in ("small_data", "awkward_data")
        for name in QUERIES
    ],
    *[
        QueryCase(name, "awkward_data", "spark_with_hot_groups")
        for name in SIZE_AWARE_QUERIES
    ],
    *[
        QueryCase(name, "awkward_data", "spark_at_scale")
        for name in SIZE_AWARE_QUERIES + JOIN_QUERIES
    ],
    *[QueryCase(name, "empty_data") for name in EMPTY_INPUT_QUERIES],
]


def _run_query(name: str, spark: SparkSession, data_dir: str) -> pa.Table:
    return QUERIES[name](spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[QueryCase, Future]]:
    """Run the selected cases concurrently, since one query cannot saturate the cores on inputs this small."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(
            _run_query, case.query, get_fixture(case.session), get_fixture(case.data)
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", QUERY_CASES, ids="-".join)
def test_query_matches_duckdb_reference(case, results, request):
    assert_same_rows(
        results[case].result(),
        expected_rows(case.query, request.getfixturevalue(case.data)),
    )
