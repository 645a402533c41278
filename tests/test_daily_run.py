"""Tests for the daily run's quality gates and recovery from interruption. The small inputs are synthetic."""

import shutil
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from claimwright.datasets import DATASETS
from claimwright.duckdb_sql import statement
from claimwright.errors import ClaimsError
from claimwright.plans import queries
from claimwright.plans.daily import STAGES, DailyRun
from claimwright.plans.review import review_providers
from claimwright.quality.suite import standard_tests
from claimwright.session import run_concurrently
from claimwright.sources.inputs import InputFolder
from tests.builders import (
    RUN_DATE,
    get_parquet_mtimes,
    make_valid_tables,
    pull,
    to_sorted_tuples,
    write_inputs,
)
from tests.comparing import assert_same_rows, connect_duckdb, expected_rows


@pytest.fixture(scope="module")
def loaded_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a copy of the input directory with the latest run appended to the raw tables using DuckDB."""
    loaded_dir = tmp_path_factory.mktemp("loaded")
    for table_path in Path(small_data).glob("*.parquet"):
        shutil.copyfile(table_path, loaded_dir / table_path.name)
    with connect_duckdb(small_data) as connection:
        for dataset, query_name in zip(
            DATASETS, ("landed_records_parta", "landed_records_partb")
        ):
            connection.sql(
                f"""FROM {dataset.raw_table} UNION ALL BY NAME
                    SELECT * EXCLUDE (pull_id, record_number) FROM ({statement(query_name)})
                    WHERE run_date = (SELECT max(run_date) FROM api_pulls)"""
            ).write_parquet(str(loaded_dir / f"{dataset.raw_table}.parquet"))
    return loaded_dir


def test_report_counts_match_loaded_tables(spark, small_data, loaded_data):
    report = queries.daily_claims_run(spark, small_data).collect()

    def get_stage_counts(stage: str) -> dict[str, int]:
        return {row.item: row.quantity for row in report if row.stage == stage}

    def count_raw_rows(data_dir) -> dict[str, int]:
        return {
            dataset.name: InputFolder(spark, data_dir).read(dataset.raw_table).count()
            for dataset in DATASETS
        }

    counts_before = count_raw_rows(small_data)
    counts_after = count_raw_rows(loaded_data)
    models, tests = (
        expected_rows(name, loaded_data).to_pylist()
        for name in ("build_all_models", "run_model_tests")
    )
    assert get_stage_counts("extract") == {
        name: counts_after[name] - counts_before[name] for name in counts_after
    }
    assert get_stage_counts("load") == counts_after
    assert get_stage_counts("models") == {
        row["model_name"]: row["row_count"] for row in models
    }
    assert get_stage_counts("tests") == {
        row["test_name"]: row["failures"] for row in tests
    }
    assert {row.status for row in report if row.stage == "freshness"} == {"skipped"}


def test_resumed_run_produces_same_mart_as_uninterrupted_run(
    spark, small_data, loaded_data
):
    steps = ["extract: recorded", "load: part_a copied", "load: part_b copied"]
    resume_jobs = [
        partial(queries.resume_stopped_run, spark, small_data, stop_after=step)
        for step in steps
    ]
    for mart_df in run_concurrently(spark, resume_jobs):
        assert_same_rows(
            mart_df, expected_rows("mart_provider_utilization", loaded_data)
        )


def test_valid_run_passes_all_stages_and_is_idempotent(spark, warehouse, tmp_path):
    inputs = InputFolder(
        spark, write_inputs(tmp_path / "inputs", **make_valid_tables())
    )
    report = to_sorted_tuples(
        DailyRun(inputs, warehouse, RUN_DATE, standard_tests(min_rows=1)).run()
    )
    assert {(stage, status) for _, stage, _, status, _ in report} == {
        (stage, "passed") for stage in STAGES
    }

    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert to_sorted_tuples(DailyRun(inputs, warehouse, RUN_DATE).run()) == report
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_empty_dataset_fails_run_before_load(spark, warehouse, tmp_path):
    tables = make_valid_tables() | {
        "api_pulls": [pull(1, "part_b"), pull(2, "part_a", run_date=date(2020, 1, 1))]
    }
    data_dir = write_inputs(tmp_path / "inputs", **tables)
    report_df = queries.daily_claims_run(spark, data_dir, warehouse.root)
    attempted = to_sorted_tuples(
        report_df.where("status <> 'skipped'"), "item", "status", "quantity"
    )
    assert attempted == [("part_a", "failed", 0), ("part_b", "passed", 3)]
    assert report_df.where("status = 'skipped' AND quantity IS NULL").count() == 19
    assert not warehouse.table("claims_part_b").exists()
    assert queries.resume_stopped_run(spark, data_dir).isEmpty()


def test_provider_review_counts_flags_per_analysis_on_loaded_claims(
    spark, warehouse, small_data, loaded_data
):
    with pytest.raises(ClaimsError, match="stg_claims_partb has not been built"):
        review_providers(warehouse)
    review_rows = queries.review_stored_models(
        spark, small_data, warehouse.root
    ).collect()
    analyses = [
        "utilization_outliers",
        "procedure_outliers",
        "overbilling_providers",
        "persistent_outliers",
    ]
    counts = [
        Counter(expected_rows(name, loaded_data)["provider_npi"].to_pylist())
        for name in analyses
    ]
    anomalies = warehouse.read("provider_anomaly/scores").where("is_anomaly").collect()
    counts.append(Counter(row.provider_npi for row in anomalies))
    z_scores = {
        row["provider_npi"]: row["z_score"]
        for row in expected_rows("provider_outliers", loaded_data).to_pylist()
    }
    assert sorted(row.provider_npi for row in review_rows) == sorted(
        set(z_scores).union(*counts)
    )
    for row in review_rows:
        flag_counts = tuple(counts_by_npi[row.provider_npi] for counts_by_npi in counts)
        assert row[6:] == (
            *flag_counts,
            sum(map(bool, flag_counts)) + (row.provider_npi in z_scores),
        )
        assert row.payment_z_score == pytest.approx(z_scores.get(row.provider_npi))
