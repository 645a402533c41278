"""Fetch runs from the web service into a landing folder."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import get_dataset
from claimwright.operators.frames import create_small_dataframe
from claimwright.plans.extract import warn_of_capped_pulls
from claimwright.sources.inputs import SCHEMAS, InputFolder
from claimwright.sources.landing import LandingZone
from claimwright.sources.paging import DEFAULT_MAX_PAGES, DEFAULT_PAGE_SIZE
from claimwright.sources.web import DEFAULT_CONNECTIONS, WebService, fetch_pages


def _get_max_value(landing_folder: InputFolder, table: str, column: str) -> int:
    return (
        (landing_folder.read(table).agg(F.max(column)).first()[0] or 0)
        if landing_folder.has(table)
        else 0
    )


def fetch_runs(
    landing_folder: InputFolder,
    service: WebService,
    run_dates: Iterable[date],
    page_size: int = DEFAULT_PAGE_SIZE,
    max_pages: int = DEFAULT_MAX_PAGES,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Fetch the service's datasets for each run date's year, and return one validation result per new pull.

    Pull records are appended last. If the job is interrupted before then, its orphaned pages are
    ignored and their IDs are not reused.
    """
    dataset_names = [get_dataset(name).name for name in service.urls]
    first_pull_id = (
        max(
            _get_max_value(landing_folder, table, "pull_id")
            for table in ("api_pulls", "api_pages")
        )
        + 1
    )
    pull_rows = [
        (pull_id, name, run_date, datetime.now(UTC), page_size, max_pages)
        for pull_id, (run_date, name) in enumerate(
            product(run_dates, dataset_names), first_pull_id
        )
    ]
    pulls_df = create_small_dataframe(
        landing_folder.spark, pull_rows, SCHEMAS["api_pulls"]
    )
    pages_df = fetch_pages(
        pulls_df,
        service,
        connections,
        _get_max_value(landing_folder, "api_pages", "request_id") + 1,
    )
    landing_folder.append("api_pages", pages_df)
    landing_folder.append("api_pulls", pulls_df)
    validation_df = LandingZone(pulls_df, pages_df).verdicts
    warn_of_capped_pulls(validation_df)
    return validation_df.select(
        "pull_id",
        "dataset",
        "run_date",
        "outcome",
        "status",
        "pages_read",
        "record_count",
    )
