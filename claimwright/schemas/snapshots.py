"""Source schema snapshot history and drift detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.clock import format_utc_timestamp
from claimwright.functions.text import normalize_column_names, concat_sorted
from claimwright.operators.frames import create_small_dataframe
from claimwright.operators.running import with_preceding_max
from claimwright.operators.versions import MergeSpec, deduplicate_by_max
from claimwright.sources.inputs import SCHEMAS
from claimwright.storage.tables import Warehouse

HISTORY_TABLE = "schema_snapshots"
NO_SNAPSHOT_NOTE = "No prior snapshot found"

_HISTORY_SCHEMA = f"{SCHEMAS[HISTORY_TABLE]}, started_at timestamp, pull_id bigint"


def snapshot_name() -> Column:
    """Build the file name of a pull's schema snapshot."""
    return F.concat(
        "dataset", F.lit("_schema_"), format_utc_timestamp("started_at"), F.lit(".json")
    )


def build_snapshots(accepted_pulls: DataFrame) -> DataFrame:
    """Build one snapshot per dataset and second, keeping the latest pull's ``pull_id`` and ``started_at``."""
    snapshots = accepted_pulls.withColumns(
        {
            "file_name": snapshot_name(),
            "captured_at": F.timestamp_seconds(F.unix_seconds("started_at")),
            "column_names": F.col("spelled_columns"),
        }
    )
    return deduplicate_by_max(
        snapshots,
        ["file_name", "dataset", "captured_at"],
        ["started_at", "pull_id", "column_names"],
    )


def merge_snapshot_history(
    warehouse: Warehouse, *new_snapshots: DataFrame
) -> DataFrame:
    """Merge stored and new snapshots by file name. The latest pull takes precedence over an input snapshot."""
    history_table = warehouse.table(HISTORY_TABLE)
    versions = create_small_dataframe(warehouse.spark, [], _HISTORY_SCHEMA)
    for snapshots in (
        [*new_snapshots, history_table.read()]
        if history_table.exists()
        else new_snapshots
    ):
        versions = versions.unionByName(snapshots, allowMissingColumns=True)
    return MergeSpec(
        ["file_name"],
        ["started_at", "pull_id", "captured_at", "dataset", "column_names"],
    ).apply(versions)


def save_snapshots(warehouse: Warehouse, *snapshots: DataFrame) -> DataFrame:
    """Upsert snapshots into the stored history and return it. The result is independent of call order."""
    return warehouse.store(HISTORY_TABLE, merge_snapshot_history(warehouse, *snapshots))


def describe_history(history: DataFrame) -> DataFrame:
    """Return the history with comma-separated column names and each dataset's latest snapshot flagged."""
    latest = history.groupBy("dataset").agg(
        F.max("file_name").alias("file_name"), F.lit(True).alias("is_latest")
    )
    return history.join(latest, ["file_name", "dataset"], "left").selectExpr(
        "file_name",
        "dataset",
        "captured_at",
        "concat_ws(',', column_names) AS column_names",
        "is_latest IS TRUE AS is_latest",
    )


def schema_diff_columns() -> list[Column]:
    """Diff ``columns`` against ``snapshot`` as ``added`` and ``removed``, with a ``note`` if there is no snapshot."""
    baseline_columns = F.coalesce("snapshot.names", "columns")
    return [
        concat_sorted(F.array_except("columns", baseline_columns)).alias("added"),
        concat_sorted(F.array_except(baseline_columns, "columns")).alias("removed"),
        F.when(F.isnull("snapshot"), NO_SNAPSHOT_NOTE).alias("note"),
    ]


def detect_drift(pulls: DataFrame, history: DataFrame) -> DataFrame:
    """Return the columns each pull added or removed relative to the latest snapshot as of its start time.

    This is an as-of join: snapshots and pulls are unioned into one timeline per dataset and the
    latest snapshot is forward-filled, so each pull matches at most one snapshot.
    """
    snapshot_events = history.select(
        "dataset",
        "file_name",
        F.col("captured_at").alias("started_at"),
        F.struct(
            "file_name", normalize_column_names("column_names").alias("names")
        ).alias("saved"),
    )
    timeline = pulls.select("pull_id", "dataset", "started_at", "columns").unionByName(
        snapshot_events, allowMissingColumns=True
    )
    # Snapshots have a null pull_id, so they sort before pulls with the same timestamp.
    order_by = ["started_at", F.asc_nulls_first("pull_id"), "file_name"]
    with_snapshot = with_preceding_max(
        timeline, ["dataset"], order_by, "saved", "snapshot"
    ).where("pull_id IS NOT NULL")
    return with_snapshot.select(
        "pull_id",
        "dataset",
        F.col("snapshot.file_name").alias("snapshot_file"),
        *schema_diff_columns(),
    )


def history_changes(history: DataFrame) -> DataFrame:
    """Return one row per column added or removed between consecutive snapshots of a dataset."""
    snapshots = history.select(
        "file_name",
        "dataset",
        "captured_at",
        normalize_column_names("column_names").alias("names"),
    )
    timeline = snapshots.withColumn("saved", F.struct("file_name", "names"))
    with_previous = with_preceding_max(
        timeline, ["dataset"], ["file_name"], "saved", "previous"
    )
    changed_columns = F.concat(
        F.array_except("names", "previous.names"),
        F.array_except("previous.names", "names"),
    )
    return with_previous.withColumn(
        "column_name", F.explode(changed_columns)
    ).selectExpr(
        "file_name",
        "column_name",
        "dataset",
        "captured_at",
        "previous.file_name AS previous_file",
        "IF(array_contains(names, column_name), 'added', 'removed') AS change_type",
    )
