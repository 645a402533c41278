"""Extract landed API pages and CSV files into the lake, and quarantine rejected data."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import DATASET_NAMES, DATASETS
from claimwright.functions.numbers import read_count
from claimwright.operators.frames import union_all
from claimwright.schemas.snapshots import save_snapshots, build_snapshots
from claimwright.schemas.validation import unexpected_columns
from claimwright.session import run_concurrently
from claimwright.sources.csv_files import CsvDeliveries
from claimwright.sources.landing import LandingZone
from claimwright.storage.lake import Lake
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

log = logging.getLogger(__name__)

PULL_QUARANTINE = "quarantined_pulls"
CSV_QUARANTINE = "quarantined_csv"
UNEXPECTED_COLUMNS = "unexpected_columns"


def _dataset_partition() -> Column:
    """The row's dataset as a safe folder name; all unknown datasets share one."""
    return (
        F.when(F.col("dataset").isin(DATASET_NAMES), F.col("dataset"))
        .otherwise("unknown")
        .alias("feed")
    )


def _build_landing_writes(
    warehouse: Warehouse,
    lake: Lake,
    deliveries_df: DataFrame,
    records_df: DataFrame,
    quarantine_table: str,
    rejected_df: DataFrame,
) -> list[Callable[[], None]]:
    """Return callables that overwrite the lake and quarantine partitions for the deliveries' runs."""
    # Safe to collect: at most three rows per calendar day.
    runs = deliveries_df.select(_dataset_partition(), "run_date").distinct().collect()

    def write_quarantine() -> None:
        warehouse.table(quarantine_table, ["feed", "run_date"]).replace_partitions(
            rejected_df.select("*", _dataset_partition()), runs
        )

    return [partial(lake.write, records_df, runs), write_quarantine]


def report_unexpected_columns(accepted_pulls: DataFrame, warehouse: Warehouse) -> None:
    """Persist each run's columns outside the required schema, and log a warning with the count per dataset."""
    unexpected_df = checkpoint(unexpected_columns(accepted_pulls))
    warehouse.table(UNEXPECTED_COLUMNS, ["dataset", "run_date"]).replace_partitions(
        unexpected_df
    )
    for dataset, count in sorted(
        unexpected_df.groupBy("dataset").agg(F.count_distinct("column_name")).collect()
    ):
        log.warning(
            "%s has %d columns beyond the required ones; see the table %s",
            dataset,
            count,
            UNEXPECTED_COLUMNS,
        )


def warn_of_capped_pulls(verdicts: DataFrame) -> None:
    """Log a warning if any pulls hit their page limit. They are usable but may be incomplete."""
    if capped_count := verdicts.where("outcome = 'capped'").count():
        log.warning(
            "%d pulls stopped at their page cap and may lack records; see page_completeness",
            capped_count,
        )


def extract_pages(landing_zone: LandingZone, warehouse: Warehouse) -> Lake:
    """Write accepted pulls to the lake, snapshot their schemas and quarantine rejected pulls.

    A rejected pull does not block the others. Re-extracting a run overwrites its previous output.
    """
    lake = Lake(warehouse)
    rejected_df = landing_zone.verdicts.where("status <> 'accepted'").hint(
        "rebalance", "run_date"
    )
    quarantine_df = rejected_df.selectExpr(
        "pull_id",
        "dataset",
        "run_date",
        "status AS reason",
        "missing_columns",
        "pages_read",
        "record_count",
    )
    run_concurrently(
        landing_zone.spark,
        [
            *_build_landing_writes(
                warehouse,
                lake,
                landing_zone.pulls,
                landing_zone.all_records(),
                PULL_QUARANTINE,
                quarantine_df,
            ),
            partial(
                save_snapshots, warehouse, build_snapshots(landing_zone.accepted_pulls)
            ),
            partial(report_unexpected_columns, landing_zone.accepted_pulls, warehouse),
            partial(warn_of_capped_pulls, landing_zone.accepted_pulls),
        ],
    )
    return lake


def extraction_report(landing_zone: LandingZone, lake: Lake) -> DataFrame:
    """Return pull counts per dataset and run, along with record and provider counts from the lake."""
    pull_counts_df = landing_zone.verdicts.groupBy(
        "dataset", "run_date", F.year("run_date").alias("lake_year")
    ).agg(
        F.expr("count(*) AS pull_count"),
        F.expr("count_if(status = 'accepted') AS accepted_pulls"),
        F.expr("count_if(status = 'accepted' AND outcome = 'capped') AS capped_pulls"),
    )
    records_df = union_all(
        lake.read(dataset).selectExpr(
            f"'{dataset.name}' AS dataset",
            "run_date",
            f"{dataset.provider} AS provider",
        )
        for dataset in DATASETS
    )
    lake_counts_df = records_df.groupBy("dataset", "run_date").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("provider").alias("provider_count"),
    )
    return pull_counts_df.join(lake_counts_df, ["dataset", "run_date"], "left").fillna(
        0, ["record_count", "provider_count"]
    )


def _repartition_by_run(df: DataFrame) -> DataFrame:
    """Range-partition by run so that each run is written to one file, or several if it is large.

    Otherwise every task writes a file for each run it contains, producing roughly one file per delivery.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(
        num_partitions, "run_date", "dataset", "file_id", "record_number"
    )


def ingest_csv(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write CSV deliveries to the lake, quarantine invalid files and records, and return one report row per file.

    ``files_df`` must contain every delivery for its runs, because each run's existing data is overwritten.
    """
    deliveries = CsvDeliveries(files_df)
    lake = Lake(warehouse, "csv")
    accepted_df = _repartition_by_run(deliveries.all_records())
    rejected_df = _repartition_by_run(deliveries.refusals())
    run_concurrently(
        warehouse.spark,
        _build_landing_writes(
            warehouse, lake, files_df, accepted_df, CSV_QUARANTINE, rejected_df
        ),
    )
    records_df = union_all(
        lake.read(dataset).select("file_id", read_count(dataset.volume).alias("volume"))
        for dataset in DATASETS
    )
    file_totals_df = records_df.groupBy("file_id").agg(
        F.count("*").alias("record_count"), F.sum("volume").alias("total_volume")
    )
    report_df = (
        deliveries.verdicts()
        .join(file_totals_df, "file_id", "left")
        .fillna(0, ["record_count", "total_volume"])
    )
    return report_df.select(
        "file_id", "status", "record_count", "rejected_count", "total_volume"
    )
