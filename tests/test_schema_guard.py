"""Tests for validating a DataFrame's columns and detecting schema drift against saved snapshots."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from claimwright.datasets import PART_A
from claimwright.errors import MissingColumnsError
from claimwright.schemas import guard
from claimwright.schemas.snapshots import HISTORY_TABLE, NO_SNAPSHOT_NOTE
from tests.builders import STARTED_AT, to_sorted_tuples


def _make_df_with_columns(spark, *column_names: str):
    return spark.range(1).select(*[F.lit("x").alias(name) for name in column_names])


def test_extra_columns_only_warn_and_snapshot_preserves_case(spark, warehouse, caplog):
    column_names = ["Ward", *map(str.upper, PART_A.required_columns)]
    guard.validate(
        _make_df_with_columns(spark, *column_names), "part_a", warehouse, STARTED_AT
    )
    assert "ward" in caplog.text
    snapshots = to_sorted_tuples(
        warehouse.read(HISTORY_TABLE), "file_name", "column_names"
    )
    assert snapshots == [("part_a_schema_20240301_060000.json", column_names)]


def test_failed_validation_saves_no_snapshot(spark, warehouse):
    invalid_df = _make_df_with_columns(spark, *PART_A.required_columns[:3])
    with pytest.raises(MissingColumnsError, match="avg_mdcr_pymt_amt, tot_dschrgs"):
        guard.validate(invalid_df, "part_a", warehouse)
    with pytest.raises(ValueError, match="unknown dataset"):
        guard.validate(invalid_df, "part_z", warehouse)
    assert guard.detect_drift(invalid_df, "part_a", warehouse) == (
        [],
        [],
        NO_SNAPSHOT_NOTE,
    )


def test_drift_detection_uses_latest_snapshot_regardless_of_write_order(
    spark, warehouse
):
    required_columns = PART_A.required_columns
    guard.validate(
        _make_df_with_columns(spark, *required_columns, "ward", "BED"),
        "part_a",
        warehouse,
        STARTED_AT,
    )
    guard.validate(
        _make_df_with_columns(spark, *required_columns, "wing"),
        "part_a",
        warehouse,
        STARTED_AT - timedelta(days=1),
    )
    drift = guard.detect_drift(
        _make_df_with_columns(spark, *required_columns, "bed", "wing"),
        "part_a",
        warehouse,
    )
    assert drift == (["wing"], ["ward"], None)
