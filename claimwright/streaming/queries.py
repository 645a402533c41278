"""Entry points that replay a folder of input tables through each streaming job into the ``output`` warehouse.

If ``output`` is omitted, the job writes to a new folder in shared scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from claimwright.datasets import PART_B
from claimwright.models.staging import read_staged
from claimwright.sources.inputs import InputFolder
from claimwright.storage.tables import Warehouse
from claimwright.streaming.claims import (
    InpatientUpsert,
    LoadMonitor,
    OutlierAlerts,
    PhysicianStaging,
    ProviderTotals,
)
from claimwright.streaming.pages import PageIngest, PullTracker
from claimwright.streaming.replay import replay


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest records as pages arrive, deduplicating retried and redelivered pages."""
    inputs = InputFolder(spark, data_dir)
    return replay(
        PageIngest(Warehouse(spark, output), inputs.read("api_pulls")), inputs
    )


def stream_pull_tracking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track pulls as their pages arrive, so that each can be processed downstream once complete."""
    inputs = InputFolder(spark, data_dir)
    return replay(
        PullTracker(Warehouse(spark, output), inputs.read("api_pulls")), inputs
    )


def stream_staging_partb(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage physician claims as raw rows arrive, sending rejected rows to quarantine."""
    return replay(
        PhysicianStaging(Warehouse(spark, output)), InputFolder(spark, data_dir)
    )


def stream_upsert_parta(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each inpatient claim from a stream of reloads."""
    return replay(
        InpatientUpsert(Warehouse(spark, output)), InputFolder(spark, data_dir)
    )


def stream_provider_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain yearly service and payment totals per provider, deduplicating reloaded claims."""
    return replay(
        ProviderTotals(Warehouse(spark, output)), InputFolder(spark, data_dir)
    )


def stream_load_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor daily volume, rejected rows and late loads for both raw feeds."""
    return replay(LoadMonitor(Warehouse(spark, output)), InputFolder(spark, data_dir))


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on incoming claim payments over two standard deviations from the prior-year procedure benchmark."""
    job = OutlierAlerts(Warehouse(spark, output)).store_benchmarks(
        read_staged(spark, data_dir, PART_B)
    )
    return replay(job, InputFolder(spark, data_dir))
