"""Landing zone queries that run directly against a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.datasets import PART_A, PART_B
from claimwright.sources import attempts, paging
from claimwright.sources.inputs import InputFolder
from claimwright.sources.landing import LandingZone
from claimwright.storage.tables import Warehouse


def fetch_source_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay every pull against the source's recorded responses, logging each attempt and retry delay."""
    return attempts.store_fetch_log(
        InputFolder(spark, data_dir), Warehouse(spark, output)
    )


def pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pull as complete, capped, empty or failed according to the pagination rules."""
    zone = LandingZone.of(InputFolder(spark, data_dir))
    pages = paging.reachable_pages(
        zone.pulls, paging.first_successful_responses(zone.requests)
    )
    outcomes = paging.pull_outcomes(zone.pulls, pages)
    return outcomes.select(
        "pull_id", "dataset", "run_date", "outcome", "pages_read", "record_count"
    )


def landed_records_parta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inpatient records of all accepted pulls as raw strings in a fixed schema."""
    return (
        LandingZone.of(InputFolder(spark, data_dir)).records(PART_A).drop("received_at")
    )


def landed_records_partb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physician records of all accepted pulls as raw strings in a fixed schema."""
    return (
        LandingZone.of(InputFolder(spark, data_dir)).records(PART_B).drop("received_at")
    )


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each pull for missing, duplicate and short non-final pages, and silent truncation at the page limit."""
    zone = LandingZone.of(InputFolder(spark, data_dir))
    return paging.page_completeness(zone.pulls, zone.requests)


def fetch_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeouts, rate limits, errors, recovered pages and pages with exhausted retries per dataset and run."""
    inputs = InputFolder(spark, data_dir)
    return paging.retry_audit(inputs.read("api_pulls"), inputs.read("api_pages"))
