"""Tests for schema drift and evolution as a source adds and drops columns. All pulls and records are synthetic."""

from datetime import date, timedelta

from claimwright.datasets import PART_A
from claimwright.plans.extract import extract_pages
from claimwright.plans.queries import evolve_lake_schema, extract_to_lake
from claimwright.plans.wide_lake import WideLake
from claimwright.schemas.queries import schema_snapshot_append
from claimwright.schemas.watch import check_pulls
from claimwright.sources.landing import LandingZone
from claimwright.storage.tables import Warehouse
from tests.builders import (
    RUN_DATE,
    STARTED_AT,
    get_parquet_mtimes,
    make_df,
    pull,
    request,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows, expected_rows

REQUIRED_FIELDS = dict.fromkeys(PART_A.required_columns, "1")
EXISTING_SNAPSHOT = {
    "file_name": "part_a_schema_20240301_060005.json",
    "dataset": "part_a",
    "captured_at": STARTED_AT + timedelta(seconds=5),
    "column_names": [*REQUIRED_FIELDS, "OLD"],
}
# pull_id -> (start offset in seconds, record, expected (snapshot second, saved_by, added columns, removed columns)).
DRIFT_CASES = {
    1: (0, REQUIRED_FIELDS, (None, None, "", "")),
    2: (5, REQUIRED_FIELDS | {"Ward": "a"}, ("05", None, "ward", "old")),
    3: (5.5, REQUIRED_FIELDS | {"bed": "b"}, ("05", 2, "bed", "ward")),
    4: (
        6,
        {"drg_cd": "1", "bed": "b"},
        ("05", 3, "", ",".join(sorted(REQUIRED_FIELDS.keys() - {"drg_cd"}))),
    ),
    5: (7, REQUIRED_FIELDS, ("05", 3, "", "bed")),
}


def _make_landing_zone(
    spark, pulls: list[dict], pages: list[list[dict]]
) -> LandingZone:
    requests = [request(row["pull_id"], 0, page) for row, page in zip(pulls, pages)]
    return LandingZone(
        make_df(spark, "api_pulls", pulls), make_df(spark, "api_pages", requests)
    )


def _make_drift_landing_zone(spark, *pull_ids: int) -> LandingZone:
    pulls = [
        pull(
            pull_id,
            "part_a",
            started_at=STARTED_AT + timedelta(seconds=DRIFT_CASES[pull_id][0]),
        )
        for pull_id in pull_ids
    ]
    return _make_landing_zone(
        spark, pulls, [[DRIFT_CASES[pull_id][1]] for pull_id in pull_ids]
    )


def _assert_drift(warehouse: Warehouse, *pull_ids: int) -> None:
    spark = warehouse.spark
    report_df = check_pulls(
        _make_drift_landing_zone(spark, *pull_ids),
        make_df(spark, "schema_snapshots", [EXISTING_SNAPSHOT]),
        warehouse,
    )
    actual_df = report_df.selectExpr(
        "pull_id", "substring(snapshot_file, -7, 2)", "saved_by", "added", "removed"
    )
    assert to_sorted_tuples(actual_df) == [
        (pull_id, *DRIFT_CASES[pull_id][2]) for pull_id in pull_ids
    ]


def test_drift_is_independent_of_pull_batching(warehouse):
    for pull_ids in ((1, 2), (3, 4, 5), (3, 4, 5), (1, 2, 3, 4, 5)):
        _assert_drift(warehouse, *pull_ids)


def test_drift_detection_uses_snapshots_saved_by_extract(spark, warehouse):
    extract_pages(_make_drift_landing_zone(spark, 2, 3), warehouse)
    _assert_drift(warehouse, 5)


def test_schema_history_keeps_initial_snapshots_when_extract_runs_first(
    spark, warehouse, awkward_data
):
    extract_to_lake(spark, awkward_data, warehouse.root)
    history_df = schema_snapshot_append(spark, awkward_data, warehouse.root)
    assert_same_rows(history_df, expected_rows("schema_snapshot_append", awkward_data))


def test_lake_schema_evolves_for_any_column_name_without_rewriting_other_runs(
    spark, warehouse
):
    lake = WideLake(warehouse, PART_A)
    earlier_run_date = date(2020, 1, 1)
    lake.land(
        _make_landing_zone(
            spark,
            [pull(1, "part_a", run_date=earlier_run_date)],
            [[REQUIRED_FIELDS | {"Retired": " x "}]],
        )
    )
    mtimes_before = get_parquet_mtimes(warehouse.root)
    records = [
        REQUIRED_FIELDS | {"run_date": "b", "a.b `c`": [1], "": None},
        REQUIRED_FIELDS | {"RUN_DATE": "a", "year": "FY"},
    ]
    for _ in range(2):
        lake.land(
            _make_landing_zone(spark, [pull(2, "part_a", page_size=9)], [records])
        )
    assert mtimes_before.items() < get_parquet_mtimes(warehouse.root).items()
    profile = {
        (row.run_date, row.column_name): row[3:]
        for row in lake.column_profile().collect()
    }
    assert len(profile) == 2 * (len(REQUIRED_FIELDS) + 5)
    assert profile[earlier_run_date, "retired"] == (1, 1, 1, " x ", " x ")
    assert profile[earlier_run_date, "run_date"] == (1, 0, 0, None, None)
    assert (
        profile[RUN_DATE, "retired"] == profile[RUN_DATE, ""] == (2, 0, 0, None, None)
    )
    assert profile[RUN_DATE, "run_date"] == (2, 2, 2, "a", "b")
    assert profile[RUN_DATE, "a.b `c`"] == (2, 1, 1, "[1]", "[1]")
    assert profile[RUN_DATE, "year"] == (2, 2, 2, "2024", "FY")


def test_empty_lake_has_empty_profile(spark, empty_data):
    assert evolve_lake_schema(spark, empty_data).collect() == []
