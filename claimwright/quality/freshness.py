"""Source freshness checks for the raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import DATASETS
from claimwright.errors import StaleSourceError
from claimwright.functions.clock import timestamp_literal
from claimwright.operators.frames import union_all
from claimwright.sources.inputs import Tables

FRESHNESS_LIMIT_HOURS = 24.0

_MICROSECONDS_PER_HOUR = 3600 * 1_000_000


def freshness(
    tables: Tables, as_of: datetime, limit_hours: float = FRESHNESS_LIMIT_HOURS
) -> DataFrame:
    """Return each raw table's last load time, its age in hours at ``as_of``, and a 'fresh' or 'stale' status."""
    last_loads = union_all(
        tables.read(dataset.raw_table).agg(
            F.lit(dataset.name).alias("dataset"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        for dataset in DATASETS
    )
    age_hours = (
        F.unix_micros(timestamp_literal(as_of)) - F.unix_micros("last_loaded_at")
    ) / _MICROSECONDS_PER_HOUR
    status = F.when(age_hours <= limit_hours, "fresh").otherwise("stale")
    return last_loads.withColumns({"age_hours": age_hours, "status": status})


def require_fresh(report: DataFrame) -> None:
    """Raise if a ``freshness`` report has a stale source."""
    if stale_datasets := [
        row.dataset for row in report.where("status = 'stale'").collect()
    ]:
        raise StaleSourceError(f"stale sources: {', '.join(sorted(stale_datasets))}")
