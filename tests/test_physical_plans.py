"""Tests for the physical plan properties that determine job cost on large inputs."""

import re
from datetime import timedelta

import pytest

from claimwright.datasets import PART_B
from claimwright.models import marts
from claimwright.models import queries as models
from claimwright.models.staging import read_staged
from claimwright.plans import queries as plans
from claimwright.plans.daily import DailyRun
from claimwright.plans.extract import extract_pages
from claimwright.plans.incremental import CurrentClaims
from claimwright.quality import queries as quality
from claimwright.sources import queries as sources
from claimwright.sources.inputs import InputFolder
from claimwright.sources.landing import LandingZone
from claimwright.storage.tables import Warehouse
from claimwright.streaming.claims import ProviderTotals
from tests.builders import (
    RUN_DATE,
    make_df,
    make_valid_tables,
    raw_physician_row,
    to_sorted_tuples,
    write_inputs,
)
from tests.scans import ScanLog

# The JVM does not JIT-compile methods above this size, so they would be interpreted for every row.
MAX_COMPILED_METHOD_BYTES = 8000
# A Parquet page holds 20,000 rows at most.
PAGE_ROWS = 20_000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def _get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):\w", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_staging_uses_single_codegen_stage_and_pushes_down_null_filters(
    spark, small_data, plan_of
):
    staged_df = read_staged(spark, small_data, PART_B, keep=["run_date", "loaded_at"])
    assert _count_shuffles(plan_of(staged_df)) == 0
    assert "PushedFilters: [IsNotNull(rndrng_npi), IsNotNull(hcpcs_cd)]" in plan_of(
        staged_df
    )
    (method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(staged_df, "codegen")
    )
    assert int(method_size) < MAX_COMPILED_METHOD_BYTES


def test_narrow_query_prunes_to_selected_and_filter_columns(spark, small_data, plan_of):
    scanned_columns = _get_scanned_columns(
        plan_of(quality.dq_npi_validity(spark, small_data))
    )
    assert scanned_columns == {
        "rndrng_npi",
        "hcpcs_cd",
        "tot_srvcs",
        "avg_mdcr_pymt_amt",
        "year",
    }


def test_retry_audit_prunes_body_column(spark, small_data, plan_of):
    assert "body" not in _get_scanned_columns(
        plan_of(sources.fetch_retry_audit(spark, small_data))
    )


def test_year_filter_prunes_staged_table_partitions(spark, small_data, plan_of):
    single_year_df = models.stg_claims_partb(spark, small_data).where(
        "claim_year = 2020"
    )
    assert re.search(
        r"PartitionFilters: .*claim_year#\d+ = 2020", plan_of(single_year_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        models.provider_stats,
        models.provider_year_features,
        models.mart_ml_features,
        models.mart_provider_utilization,
        models.mart_procedure_benchmarks,
        models.drg_benchmarks,
        plans.claims_profile_report,
    ],
    ids=lambda query: query.__name__,
)
def test_query_scans_raw_claims_once_across_all_jobs_even_with_skew(
    spark_with_hot_groups, awkward_data, tmp_path, query
):
    table = "claims_part_a" if query is models.drg_benchmarks else "claims_part_b"
    with ScanLog(spark_with_hot_groups, tmp_path) as log:
        query(spark_with_hot_groups, awkward_data).collect()
    assert (
        log.rows_read(table)
        == InputFolder(spark_with_hot_groups, awkward_data).read(table).count()
    )


def test_procedure_benchmarks_use_single_shuffle_without_skew(
    spark, small_data, plan_of
):
    states_df = InputFolder(spark, small_data).read("state_codes")
    assert (
        _count_shuffles(
            plan_of(
                marts.procedure_benchmarks(
                    read_staged(spark, small_data, PART_B), states_df
                )
            )
        )
        == 1
    )


def test_daily_run_scans_staged_physician_claims_at_most_eight_times(
    spark, warehouse, tmp_path
):
    inputs = InputFolder(
        spark, write_inputs(tmp_path / "inputs", **make_valid_tables())
    )
    with ScanLog(spark, tmp_path / "events") as log:
        report_df = DailyRun(inputs, warehouse, RUN_DATE).run(through="tests")
    assert report_df.where("status = 'skipped'").isEmpty()
    assert (
        0
        < log.rows_read("stg_claims_partb")
        <= 8 * warehouse.read("stg_claims_partb").count()
    )


def test_extract_scans_pages_twice_and_never_reads_its_output(
    spark, warehouse, awkward_data, tmp_path
):
    inputs = InputFolder(spark, awkward_data)
    with ScanLog(spark, tmp_path / "events") as log:
        extract_pages(LandingZone.of(inputs), warehouse)
    assert log.rows_read("api_pages") == 2 * inputs.read("api_pages").count()
    assert log.rows_read("lake/") == 0


def test_small_batch_reads_only_parquet_pages_with_matching_providers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    initial_df = make_df(session, "claims_part_b", [raw_physician_row()]).drop(
        "rndrng_npi"
    )
    initial_df = initial_df.selectExpr(
        "*",
        f"explode(cast(sequence(1, {5 * PAGE_ROWS}) AS array<string>)) AS rndrng_npi",
    )
    restated_df = make_df(
        session,
        "claims_part_b",
        [raw_physician_row("777", services="4", run_date=RUN_DATE + timedelta(1))],
    )
    warehouse = Warehouse(session, tmp_path / "warehouse")
    totals_job = ProviderTotals(warehouse)
    current_claims = CurrentClaims(warehouse).create(initial_df)
    totals_job.write_batch(totals_job.transform(initial_df), 0)
    with ScanLog(session, tmp_path / "events") as log:
        totals_job.write_batch(totals_job.transform(restated_df), 1)
        current_claims.merge(restated_df)
    # The totals job also reads the row that this batch just wrote.
    assert 0 < log.rows_read("provider_totals_claims") <= PAGE_ROWS + 1
    assert 0 < log.rows_read("current_claims_part_b") <= PAGE_ROWS
    for result_df in (totals_job.result(), current_claims.table.read()):
        assert to_sorted_tuples(
            result_df.where("total_services <> 10"), "provider_npi", "total_services"
        ) == [("777", 4)]
