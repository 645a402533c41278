"""Schema drift monitoring across pulls, using the snapshot history stored in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.text import normalize_column_names
from claimwright.operators.running import with_preceding_max
from claimwright.schemas import snapshots
from claimwright.sources.landing import LandingZone, has_records
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

REPORT_TABLE = "schema_drift_report"

_PULL_COLUMNS = ["pull_id", "dataset", "started_at", "status", "columns"]


def _snapshot_events(history: DataFrame) -> DataFrame:
    """Convert snapshots to timeline events. ``saved`` sorts by file name, then by pull start time and ID."""
    names = normalize_column_names("column_names").alias("names")
    return history.select(
        "dataset",
        F.coalesce("started_at", "captured_at").alias("started_at"),
        "pull_id",
        F.struct("file_name", "started_at", "pull_id", names).alias("saved"),
    ).distinct()


def check_pulls(
    zone: LandingZone, input_snapshots: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Compare each non-empty pull with the latest prior snapshot, and save snapshots for accepted pulls.

    Pulls are ordered by start time, then ID. The stored report also keeps each pull's columns, because a later
    pull in the same second overwrites its snapshot. This makes the check idempotent and independent of how
    pulls are batched across calls. Returns the report rows for these pulls.
    """
    report = warehouse.table(REPORT_TABLE)
    pulls = zone.verdicts.where(has_records()).select(*_PULL_COLUMNS)
    prior_rows = (
        report.read().join(pulls, "pull_id", "left_anti") if report.exists() else None
    )
    all_pulls = (
        pulls
        if prior_rows is None
        else pulls.unionByName(prior_rows.select(*_PULL_COLUMNS))
    )
    history = snapshots.save_snapshots(
        warehouse, input_snapshots, snapshots.build_snapshots(zone.accepted_pulls)
    )
    pull_snapshots = all_pulls.where("status = 'accepted'").withColumns(
        {"file_name": snapshots.snapshot_name(), "column_names": F.col("columns")}
    )
    all_snapshots = history.unionByName(
        input_snapshots, allowMissingColumns=True
    ).unionByName(pull_snapshots, allowMissingColumns=True)

    timeline = checkpoint(
        pulls.unionByName(_snapshot_events(all_snapshots), allowMissingColumns=True)
    )
    # Nulls sort first: an input snapshot precedes pulls with the same timestamp, and a pull precedes its own snapshot.
    with_snapshot = with_preceding_max(
        timeline, ["dataset"], ["started_at", "pull_id", "saved"], "saved", "snapshot"
    )
    new_rows = with_snapshot.where("saved IS NULL").select(
        *_PULL_COLUMNS,
        F.col("snapshot.file_name").alias("snapshot_file"),
        F.col("snapshot.pull_id").alias("saved_by"),
        *snapshots.schema_diff_columns(),
    )
    updated_report = report.replace(
        new_rows if prior_rows is None else new_rows.unionByName(prior_rows)
    ).read()
    return updated_report.join(pulls, "pull_id", "left_semi").drop(
        "started_at", "status", "columns"
    )
