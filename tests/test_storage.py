"""Tables must stay consistent no matter where a write is interrupted."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from claimwright.errors import ClaimsError
from claimwright.operators.versions import MergeSpec
from claimwright.storage import files, tables
from claimwright.storage.scratch import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    scratch_folder,
    shared_folder,
)
from claimwright.storage.tables import Table, Warehouse
from tests.builders import get_parquet_mtimes, to_sorted_tuples


def _make_partition_df(spark, *partition_values: int, figure: str = "1"):
    df = spark.range(5, numPartitions=1)
    return df.where(df.id.isin(list(partition_values))).selectExpr(
        "id AS part", f"int({figure}) AS figure"
    )


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_replace_removes_old_rows_and_empty_table_keeps_schema(
    spark, warehouse, partition_by
):
    table = warehouse.table("numbers", partition_by).replace(
        _make_partition_df(spark, 1, 2)
    )
    assert to_sorted_tuples(
        table.replace(_make_partition_df(spark, 2, 3, figure="7")).read()
    ) == [(2, 7), (3, 7)]
    empty_df = table.replace(_make_partition_df(spark)).read()
    assert (empty_df.count(), empty_df.dtypes) == (
        0,
        [("part", "bigint"), ("figure", "int")],
    )


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_failed_write_leaves_table_unchanged(spark, warehouse, partition_by):
    table = warehouse.table("numbers", partition_by)
    failing_df = _make_partition_df(
        spark, 1, 2, figure="IF(id = 2, raise_error('no'), 9)"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert not table.exists()
    table.replace(_make_partition_df(spark, 1, 2))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert to_sorted_tuples(table.read()) == [(1, 1), (2, 1)]


@pytest.mark.parametrize("written", [None, 0, 30])
def test_replace_interrupted_during_metadata_write_keeps_old_rows(
    spark, warehouse, monkeypatch, written
):
    table = (
        warehouse.table("numbers", ["part"])
        .replace(_make_partition_df(spark, 4))
        .replace(_make_partition_df(spark, 1, 2))
    )
    original_write_note = files.write_note

    def interrupt_write(session, path, text):
        if written is not None:
            original_write_note(session, path, text[:written])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_note", interrupt_write)
        table.replace(_make_partition_df(spark, 2, 3, figure="7"))
    assert to_sorted_tuples(table.read()) == [(1, 1), (2, 1)]
    assert to_sorted_tuples(table.replace(table.read().where("part = 2")).read()) == [
        (2, 1)
    ]


def test_add_changes_is_idempotent_and_preserves_existing_files_until_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_COMPACTION", 3)
    table = warehouse.table(
        "numbers", ["batch_id"], MergeSpec(["part"], ["figure"], ["versions"])
    )
    for batch_id, keys in enumerate([(1, 2), (2,), (), (2, 3)]):
        mtimes_before = get_parquet_mtimes(warehouse.root)
        for _ in range(2):
            table.add_changes(
                _make_partition_df(spark, *keys, figure=str(batch_id)).selectExpr(
                    "*", "1L AS versions"
                ),
                batch_id,
            )
        assert (
            batch_id == 3
            or mtimes_before.items() <= get_parquet_mtimes(warehouse.root).items()
        )
    assert to_sorted_tuples(warehouse.read("numbers")) == [
        (1, 0, 1),
        (2, 3, 3),
        (3, 3, 1),
    ]
    assert files.list_subfolders(spark, table.folder()) == ["batch_id=2", "batch_id=3"]


def test_partitions_outside_scope_are_not_rewritten(spark, warehouse):
    table = warehouse.table("numbers", ["part"]).replace(
        _make_partition_df(spark, 1, 2, 3)
    )
    mtimes_before = get_parquet_mtimes(f"{table.folder()}/part=3")
    table.replace_partitions(
        _make_partition_df(spark, 1, figure="7"), scope=[(1,), (2,)]
    )
    assert to_sorted_tuples(table.read()) == [(1, 7), (3, 1)]
    assert (
        mtimes_before
        and get_parquet_mtimes(f"{table.folder()}/part=3") == mtimes_before
    )


def test_revision_is_applied_exactly_once_after_interrupted_partition_swap(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("numbers", ["part"]).replace(
        _make_partition_df(spark, 1, 2)
    )
    original_replace_partitions = Table.replace_partitions

    def increment_values():
        return table.read().selectExpr("part", "figure + 1 AS figure")

    def replace_one_partition_then_crash(self, df, scope):
        original_replace_partitions(self, df.where("part = 1"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", replace_one_partition_then_crash)
        table.revise("first", increment_values)
    for _ in range(2):
        table.revise("first", increment_values)
        assert to_sorted_tuples(table.read()) == [(1, 2), (2, 2)]
    table.revise("second", increment_values)
    assert to_sorted_tuples(table.read()) == [(1, 3), (2, 3)]
    assert list(warehouse.table_names()) == ["numbers"]


def test_warehouse_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("not a table")
    with pytest.raises(ClaimsError, match="neither empty nor a warehouse"):
        Warehouse(spark, tmp_path)


def test_checkpoints_and_default_warehouses_use_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert checkpoint(spark.range(3)).count() == 3
    assert Path(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    ).is_relative_to(shared_dir)
    assert Path(Warehouse(spark).root).is_relative_to(shared_dir)


def test_scratch_folder_cleanup_preserves_other_folders(spark):
    warehouse_dir = Path(Warehouse(spark).root)
    with scratch_folder(spark) as scratch_dir:
        Path(scratch_dir, "rows").write_text("passing")
    assert warehouse_dir.exists() and not Path(scratch_dir).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ClaimsError, match=SHARED_FOLDER_SETTING):
        shared_folder(session)
