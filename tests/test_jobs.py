"""Test batch job outputs, idempotency and incremental reruns. All claims are synthetic."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimwright.datasets import PART_B
from claimwright.errors import ModelBuildError, QualityError, StaleSourceError
from claimwright.models.catalog import MODELS
from claimwright.models.features import ml_features
from claimwright.plans import extract, load
from claimwright.plans.build import StoredModels
from claimwright.plans.incremental import CurrentClaims, refresh_features
from claimwright.quality.freshness import freshness, require_fresh
from claimwright.quality.suite import require_passed, run_tests, standard_tests
from claimwright.sources.inputs import InputFolder
from claimwright.sources.landing import LandingZone
from claimwright.storage.raw import RawTable
from tests.builders import (
    RUN_DATE,
    STARTED_AT,
    get_parquet_mtimes,
    make_df,
    raw_inpatient_row,
    inpatient_record,
    make_page_records,
    raw_physician_row,
    physician_record,
    pull,
    request,
    staged_physicians,
    to_sorted_tuples,
    write_inputs,
)
from tests.comparing import assert_same_rows
from tests.scans import ScanLog

LAST_YEAR = date(2023, 6, 1)
NEXT_DAY = RUN_DATE + timedelta(days=1)


def _make_landing_zone(spark, bodies: dict[date, list | str]) -> LandingZone:
    """Build a landing zone with one single-page physician pull per run date."""
    pulls = [
        pull(pull_id, page_size=50, run_date=run_date)
        for pull_id, run_date in enumerate(bodies)
    ]
    requests = [
        request(pull_id, 0, body) for pull_id, body in enumerate(bodies.values())
    ]
    return LandingZone(
        make_df(spark, "api_pulls", pulls), make_df(spark, "api_pages", requests)
    )


def _count_by_run_date(df) -> dict[date, int]:
    return dict(to_sorted_tuples(df.groupBy("run_date").count()))


def test_extract_rerun_overwrites_only_its_run_date_partitions(spark, warehouse):
    bodies = {
        LAST_YEAR: make_page_records(1),
        RUN_DATE: make_page_records(2),
        NEXT_DAY: make_page_records(3),
    }
    lake = extract.extract_pages(_make_landing_zone(spark, bodies), warehouse)
    other_partition = Path(lake.root, "year=2024", "part_b", f"run_date={NEXT_DAY}")
    mtimes_before = get_parquet_mtimes(other_partition)

    extract.extract_pages(
        _make_landing_zone(
            spark, {LAST_YEAR: "<html>", RUN_DATE: make_page_records(5)}
        ),
        warehouse,
    )
    assert _count_by_run_date(lake.read(PART_B)) == {RUN_DATE: 5, NEXT_DAY: 3}
    assert mtimes_before and get_parquet_mtimes(other_partition) == mtimes_before
    assert to_sorted_tuples(
        warehouse.read(extract.PULL_QUARANTINE), "run_date", "reason"
    ) == [(LAST_YEAR, "failed")]


def test_load_is_idempotent_and_replace_years_keeps_only_latest_run(spark, warehouse):
    lake = extract.extract_pages(
        _make_landing_zone(
            spark, {RUN_DATE: make_page_records(2), NEXT_DAY: make_page_records(3)}
        ),
        warehouse,
    )
    initial_df = make_df(
        spark,
        "claims_part_b",
        [raw_physician_row(), raw_physician_row(run_date=LAST_YEAR)],
    )
    raw_table = RawTable(warehouse, PART_B).create(initial_df)
    raw_table.copy_runs(lake, raw_table.pending_runs(lake))

    assert (raw_table.load(lake), raw_table.load(lake)) == ([RUN_DATE, NEXT_DAY], [])
    assert _count_by_run_date(raw_table.read()) == {
        LAST_YEAR: 1,
        RUN_DATE: 3,
        NEXT_DAY: 3,
    }
    raw_table.replace_years(lake)
    assert raw_table.load(lake) == []
    assert _count_by_run_date(raw_table.read()) == {LAST_YEAR: 1, NEXT_DAY: 3}


def test_backfill_respects_date_range_and_reports_unusable_runs(spark, warehouse):
    out_of_range_date = date(2020, 1, 1)
    zone = _make_landing_zone(
        spark,
        {
            out_of_range_date: make_page_records(1),
            LAST_YEAR: [],
            RUN_DATE: make_page_records(2),
            NEXT_DAY: [{"year": "2024"}],
        },
    )
    unusable_runs = [(LAST_YEAR, "empty", 0), (NEXT_DAY, "refused", 0)]
    for expected in ([*unusable_runs, (RUN_DATE, "loaded", 2)], unusable_runs):
        report = load.backfill(zone, warehouse, first=LAST_YEAR)
        assert to_sorted_tuples(report, "run_date", "status", "rows_loaded") == sorted(
            expected
        )
    assert _count_by_run_date(warehouse.read(PART_B.raw_table)) == {RUN_DATE: 2}


def test_rebuilds_only_failed_model_and_dependents_then_runs_quality_tests(
    spark, warehouse, tmp_path
):
    tables = {
        "claims_part_a": [raw_inpatient_row()],
        "claims_part_b": [
            raw_physician_row(),
            raw_physician_row("1234567894", payment="61"),
        ],
    }
    inputs = InputFolder(spark, write_inputs(tmp_path / "inputs", **tables))
    failing_model = replace(
        MODELS["stg_providers"],
        build=lambda claims_df: claims_df.select("no_such_column"),
    )
    result = StoredModels(
        warehouse, inputs, MODELS | {failing_model.name: failing_model}
    ).build()
    assert sorted(result.skipped) == ["int_claims_joined", "mart_provider_utilization"]
    with pytest.raises(ModelBuildError, match="stg_providers"):
        result.require_success()

    mtimes_before = get_parquet_mtimes(warehouse.root)
    models = StoredModels(warehouse, inputs)
    assert sorted(models.rebuild(failing_model.name).built) == [
        *sorted(result.skipped),
        failing_model.name,
    ]
    assert mtimes_before.items() < get_parquet_mtimes(warehouse.root).items()
    assert (
        models.read("stg_claims_partb").agg(F.count_distinct("loaded_at")).first()[0]
        == 1
    )

    report = run_tests(models, warehouse, standard_tests(min_rows=1))
    assert to_sorted_tuples(
        warehouse.read("test_failures/dq_npi_validity"), "reason"
    ) == [("check_digit",)]
    with pytest.raises(
        QualityError, match=r"tests: dq_npi_validity \(1\), dq_payment_range \(1\)$"
    ):
        require_passed(report)


def test_freshness_threshold_is_inclusive_and_empty_source_is_stale(spark, tmp_path):
    inputs = InputFolder(
        spark, write_inputs(tmp_path, claims_part_b=[raw_physician_row()])
    )
    cutoff = STARTED_AT + timedelta(hours=24)
    report_at_cutoff = to_sorted_tuples(
        freshness(inputs, cutoff), "dataset", "age_hours", "status"
    )
    assert report_at_cutoff == [("part_a", None, "stale"), ("part_b", 24, "fresh")]
    with pytest.raises(StaleSourceError, match="part_a, part_b"):
        require_fresh(freshness(inputs, cutoff + timedelta(microseconds=1)))


def test_merge_is_idempotent(spark, warehouse):
    codes = ["confirmed", "kept", "same run", "updated"]
    current_claims = CurrentClaims(warehouse).create(
        make_df(
            spark, "claims_part_b", [raw_physician_row(code=code) for code in codes]
        )
    )
    records = [
        raw_physician_row(code="confirmed", payment="5e1", run_date=NEXT_DAY),
        raw_physician_row(code="inserted", year="2019"),
        raw_physician_row(code="same run", payment="99"),
        raw_physician_row(code="updated", payment="7", run_date=NEXT_DAY),
    ]
    for _ in range(2):
        mtimes_before = get_parquet_mtimes(warehouse.root)
        current_claims.merge(make_df(spark, "claims_part_b", records))
        assert mtimes_before.items() <= get_parquet_mtimes(warehouse.root).items()
        assert to_sorted_tuples(
            current_claims.table.read(), "hcpcs_code", "action", "avg_medicare_payment"
        ) == [
            ("confirmed", "confirmed", Decimal(50)),
            ("inserted", "inserted", Decimal(50)),
            ("kept", "kept", Decimal(50)),
            ("same run", "kept", Decimal(50)),
            ("updated", "updated", Decimal(7)),
        ]


def test_refresh_rewrites_years_affected_by_late_load_with_old_timestamp(
    spark, warehouse
):
    rows = [raw_physician_row(year=str(year)) for year in (2018, 2019, 2020, 2021)]
    refresh_features(make_df(spark, "claims_part_b", rows), warehouse)
    mtimes_before = get_parquet_mtimes(warehouse.root)

    rows.append(
        raw_physician_row(
            code="C2", year="2019", loaded_at=STARTED_AT - timedelta(days=400)
        )
    )
    assert refresh_features(make_df(spark, "claims_part_b", rows), warehouse) == [
        2019,
        2020,
    ]
    assert refresh_features(make_df(spark, "claims_part_b", rows), warehouse) == []
    unchanged_files = mtimes_before.items() & get_parquet_mtimes(warehouse.root).items()
    assert {Path(path).parent.name for path, _ in unchanged_files} == {
        "claim_year=2018",
        "claim_year=2021",
    }
    assert_same_rows(
        warehouse.read("mart_ml_features").drop("updated_at"),
        ml_features(staged_physicians(spark, rows)),
    )


def test_refresh_scans_only_new_loads_and_no_claims_when_up_to_date(
    spark, warehouse, tmp_path
):
    raw_table = RawTable(warehouse, PART_B).create(
        make_df(spark, "claims_part_b", [raw_physician_row(year="2015")] * 5)
    )
    assert refresh_features(raw_table.read(), warehouse) == [2015, 2016]
    lake = extract.extract_pages(
        _make_landing_zone(spark, {NEXT_DAY: make_page_records(2)}), warehouse
    )
    raw_table.load(lake)
    for expected_years, row_count in (([2022, 2023], 2), ([], 0)):
        with ScanLog(spark, tmp_path / f"events_{row_count}") as log:
            assert refresh_features(raw_table.read(), warehouse) == expected_years
        assert (log.rows_read("claims_part_b"), log.rows_read("feature_claims")) == (
            row_count,
            2 * row_count,
        )
    raw_table.replace_years(lake)
    assert refresh_features(raw_table.read(), warehouse) == [2015, 2016]
    assert to_sorted_tuples(
        warehouse.read("mart_ml_features"), "claim_year", "total_services"
    ) == [(2022, 20)]


def test_extract_reports_all_unexpected_columns_for_both_datasets(
    spark, warehouse, caplog
):
    extra_columns = [f"a_{i}" for i in range(60)]
    bodies = [
        [inpatient_record(**dict.fromkeys(extra_columns, "x"))],
        [physician_record(**{"z,1": "x"})],
    ]
    pulls_df = make_df(spark, "api_pulls", [pull(0, "part_a"), pull(1, "part_b")])
    requests_df = make_df(
        spark,
        "api_pages",
        [request(pull_id, 0, body) for pull_id, body in enumerate(bodies)],
    )
    extract.extract_pages(LandingZone(pulls_df, requests_df), warehouse)
    reported = set(
        to_sorted_tuples(
            warehouse.read(extract.UNEXPECTED_COLUMNS), "dataset", "column_name"
        )
    )
    assert {
        ("part_b", "z,1"),
        *(("part_a", name) for name in extra_columns),
    } <= reported
    assert (
        "part_a has 65 columns" in caplog.text
        and "part_b has 11 columns" in caplog.text
    )
