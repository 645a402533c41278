"""Idempotency tests: rerunning a job against the same warehouse must return the same rows."""

from functools import partial

import pyarrow as pa
import pytest

from claimwright.registry import discover_queries
from claimwright.session import run_concurrently
from claimwright.storage.tables import Warehouse
from tests.comparing import assert_same_rows

# One job for each write pattern whose reruns are not already covered by other tests.
JOBS = [
    "build_all_models",
    "claims_profile_report",
    "load_raw_tables",
    "predict_provider_cost",
    "schema_snapshot_append",
    "staging_rejects",
    "stream_upsert_parta",
]


@pytest.fixture(scope="module")
def results(spark, awkward_data) -> dict[str, list[pa.Table]]:
    def run_twice(name: str) -> list[pa.Table]:
        output_dir = Warehouse(spark).root
        return [
            discover_queries()[name](spark, awkward_data, output_dir).toArrow()
            for _ in range(2)
        ]

    return dict(
        zip(JOBS, run_concurrently(spark, [partial(run_twice, name) for name in JOBS]))
    )


@pytest.mark.parametrize("name", JOBS)
def test_rerun_returns_same_rows(name, results):
    first_run, second_run = results[name]
    assert first_run.num_rows > 0
    assert_same_rows(second_run, first_run)
