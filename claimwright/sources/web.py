"""Fetch pages from the web service in parallel across executors.

A task requests a chunk of consecutive pages and stops at the first one that is not full. Pulls run
concurrently in rounds. Each round assigns more chunks to every unfinished pull, so a large pull is
split across tasks and 500 pages take four rounds. A chunk past the end of a pull costs one request,
which is ignored on read. Every round is checkpointed, so executor loss never reruns a completed round.
"""

import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from itertools import chain
from typing import NamedTuple
from urllib.parse import urlencode

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimwright.operators.frames import union_all
from claimwright.operators.sizing import measure
from claimwright.sources.json_pages import count_records
from claimwright.sources.paging import (
    BACKOFF_SECONDS,
    DEFAULT_RATE_LIMIT_WAIT,
    HTTP_OK,
    HTTP_RATE_LIMITED,
    MAX_ATTEMPTS,
    RETRY_AFTER_PATTERN,
)
from claimwright.storage.scratch import checkpoint_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 30
DEFAULT_CONNECTIONS = 8
PAGES_PER_CHUNK = 8

_ROUND_GROWTH_FACTOR = 4
_ATTEMPT_SCHEMA = pa.schema(
    {
        "pull_id": pa.int64(),
        "page_offset": pa.int64(),
        "attempt": pa.int32(),
        "http_status": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
        "is_full": pa.bool_(),
    }
)


class PageResponse(NamedTuple):
    """The response to a single request. ``status`` is None after a timeout or connection error."""

    status: int | None
    body: str | None = None
    retry_after: str | None = None


@dataclass(frozen=True)
class WebService:
    """HTTP client for the source API, with one URL per dataset."""

    urls: Mapping[str, str]
    timeout: float = TIMEOUT_SECONDS

    def request(self, page: dict, attempt: int) -> PageResponse:
        query = urlencode(
            {
                "filter[year]": page["year"],
                "size": page["page_size"],
                "offset": page["page_offset"],
            }
        )
        req = urllib.request.Request(
            f"{self.urls[page['dataset']]}?{query}",
            headers={"Accept": "application/json"},
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as response:
                return PageResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except urllib.error.HTTPError as error:
            return PageResponse(
                error.code, retry_after=error.headers.get("Retry-After")
            )
        except (OSError, HTTPException):
            return PageResponse(None)

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)


def request_with_retries(
    service: WebService, page: dict
) -> Iterator[tuple[int, PageResponse]]:
    """Yield each attempt at a page. Retry only timeouts, connection errors and 429s with a valid or no Retry-After."""
    for attempt, delay in zip(
        range(1, MAX_ATTEMPTS + 1), (*BACKOFF_SECONDS, 0), strict=True
    ):
        response = service.request(page, attempt)
        yield attempt, response
        if response.status == HTTP_RATE_LIMITED:
            if response.retry_after is not None and not re.fullmatch(
                RETRY_AFTER_PATTERN, response.retry_after
            ):
                return
            delay += int(response.retry_after or DEFAULT_RATE_LIMIT_WAIT)
        elif response.status is not None:
            return
        if delay:
            service.wait(delay)


def _request_page(service: WebService, page: dict) -> list[dict]:
    """Request a page and return one log row per attempt."""
    return [
        {
            **page,
            "attempt": attempt,
            "http_status": response.status,
            "fetched_at": datetime.now(UTC),
            "body": response.body,
            "is_full": response.status == HTTP_OK
            and (count_records(response.body) or 0) >= page["page_size"],
        }
        for attempt, response in request_with_retries(service, page)
    ]


def _request_page_chunks(
    service: WebService, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chain.from_iterable(batch.to_pylist() for batch in batches):
        first_page = chunk["stretch"] * PAGES_PER_CHUNK
        log_rows = []
        for page_index in range(
            first_page, min(first_page + PAGES_PER_CHUNK, chunk["max_pages"])
        ):
            log_rows += _request_page(
                service, chunk | {"page_offset": page_index * chunk["page_size"]}
            )
            if not log_rows[-1]["is_full"]:
                break
        yield pa.RecordBatch.from_pylist(log_rows, _ATTEMPT_SCHEMA)


def fetch_pages(
    pulls: DataFrame,
    service: WebService,
    max_connections: int = DEFAULT_CONNECTIONS,
    first_request_id: int = 1,
) -> DataFrame:
    """Fetch the pages of each pull and return the request log in the ``api_pages`` schema.

    ``max_connections`` limits the number of concurrent requests. Request IDs start at
    ``first_request_id`` and increase across rounds and attempts, but are not consecutive.
    """
    pending_pulls = pulls.where("page_size > 0 AND max_pages > 0").selectExpr(
        "pull_id", "dataset", "year(run_date) AS year", "page_size", "max_pages"
    )
    round_logs, start_chunk, end_chunk = [], 0, 1
    while True:
        last_chunk_sql = (
            f"least({end_chunk - 1}L, (max_pages - 1) div {PAGES_PER_CHUNK})"
        )
        requests = (
            pending_pulls.selectExpr(
                "*", f"explode(sequence({start_chunk}L, {last_chunk_sql})) AS stretch"
            )
            .repartition(max_connections, "pull_id", "stretch")
            .mapInArrow(
                partial(_request_page_chunks, service),
                from_arrow_schema(_ATTEMPT_SCHEMA),
            )
            .select(
                (F.monotonically_increasing_id() + first_request_id).alias(
                    "request_id"
                ),
                "*",
            )
        )
        round_log, metrics = checkpoint_with_metrics(requests, last=F.max("request_id"))
        round_logs.append(round_log.drop("is_full"))

        full_page_counts = round_log.where("is_full").groupBy("pull_id").count()
        all_pages_full = full_page_counts.where(
            F.col("count") == (end_chunk - start_chunk) * PAGES_PER_CHUNK
        )
        pulls_below_limit = pending_pulls.where(
            F.col("max_pages") > end_chunk * PAGES_PER_CHUNK
        )
        remaining = measure(
            pulls_below_limit.join(all_pages_full, "pull_id", "left_semi")
        )
        if remaining.row_count == 0:
            return union_all(round_logs)
        pending_pulls = remaining.rows
        first_request_id = metrics["last"] + 1
        start_chunk = end_chunk
        end_chunk = end_chunk * _ROUND_GROWTH_FACTOR
