"""Schema checks on a single DataFrame, for claims that bypass the landing zone."""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import get_dataset
from claimwright.operators.frames import require_columns, create_small_dataframe
from claimwright.schemas.snapshots import (
    HISTORY_TABLE,
    NO_SNAPSHOT_NOTE,
    save_snapshots,
    build_snapshots,
)
from claimwright.storage.tables import Warehouse

log = logging.getLogger(__name__)

_DELIVERY_SCHEMA = "pull_id bigint, dataset string, started_at timestamp, spelled_columns array<string>"


class SchemaDrift(NamedTuple):
    """Added and removed column names (sorted, lowercase), with a note if there is no prior snapshot."""

    added: list[str]
    removed: list[str]
    note: str | None = None


def _lowercase_names(names: list[str | None]) -> set[str]:
    return {name.lower() for name in names if name is not None}


def validate(
    claims: DataFrame,
    dataset_name: str,
    warehouse: Warehouse,
    as_of: datetime | None = None,
) -> None:
    """Raise on missing required columns, warn about extra ones, then save a snapshot timestamped ``as_of``."""
    dataset = get_dataset(dataset_name)
    require_columns(claims, dataset.required_columns, f"the {dataset.name} delivery")
    if extra_columns := sorted(
        _lowercase_names(claims.columns).difference(dataset.required_columns)
    ):
        log.warning(
            "%s has columns beyond the required ones: %s",
            dataset.name,
            ", ".join(extra_columns),
        )
    delivery = (None, dataset.name, as_of or datetime.now(UTC), claims.columns)
    save_snapshots(
        warehouse,
        build_snapshots(
            create_small_dataframe(warehouse.spark, [delivery], _DELIVERY_SCHEMA)
        ),
    )


def latest_columns(dataset_name: str, warehouse: Warehouse) -> list[str] | None:
    """Return the original column names from the dataset's latest snapshot, or None if it has no snapshot."""
    history = warehouse.table(HISTORY_TABLE)
    if not history.exists():
        return None
    latest = (
        history.read()
        .where(F.col("dataset") == dataset_name)
        .orderBy(F.desc("file_name"))
        .first()
    )
    return None if latest is None else latest.column_names or []


def detect_drift(
    claims: DataFrame, dataset_name: str, warehouse: Warehouse
) -> SchemaDrift:
    """Compare the columns with the latest snapshot. Call this before ``validate``, which saves a new one."""
    snapshot_columns = latest_columns(dataset_name, warehouse)
    if snapshot_columns is None:
        return SchemaDrift([], [], NO_SNAPSHOT_NOTE)
    changed = sorted(
        _lowercase_names(claims.columns) ^ _lowercase_names(snapshot_columns)
    )
    removed = [name for name in changed if name in _lowercase_names(snapshot_columns)]
    return SchemaDrift([name for name in changed if name not in removed], removed)
