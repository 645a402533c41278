"""Reconstruction of fetch attempts and retry delays from recorded API responses.

Expresses the retry logic of ``web.request_with_retries`` as a query: the n-th attempt for a page maps to its
n-th recorded response, and an attempt with no response counts as a timeout.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.datasets import DATASET_NAMES
from claimwright.operators.frames import repartition_small_scan
from claimwright.operators.sizing import broadcast_if_small
from claimwright.sources import paging
from claimwright.sources.inputs import Tables
from claimwright.sources.json_pages import limit_arrow_batch_size, page_summary
from claimwright.sources.paging import HTTP_RATE_LIMITED, MAX_ATTEMPTS, PAGE_KEY
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

log = logging.getLogger(__name__)

# Null when a rate-limited response has an unparseable Retry-After header.
_RATE_LIMIT_WAIT = rf"""CASE
    WHEN http_status IS DISTINCT FROM {HTTP_RATE_LIMITED} THEN 0
    WHEN retry_after IS NULL THEN {paging.DEFAULT_RATE_LIMIT_WAIT}
    WHEN retry_after RLIKE r'\A{paging.RETRY_AFTER_PATTERN}\z' THEN bigint(trim(retry_after))
END"""


def _responses_per_page(requests: DataFrame, headers: DataFrame) -> DataFrame:
    """Collect each page's first ``MAX_ATTEMPTS`` responses into ``answers``.

    ``settled_at`` is the 1-based index of the first terminal response (0 if none), which supplies ``record_count``.
    """
    record_count = F.when(
        paging.is_http_ok(), page_summary("body")["record_count"]
    ).alias("record_count")
    attempt_number = F.row_number().over(
        Window.partitionBy(*PAGE_KEY).orderBy("request_id")
    )
    responses = (
        limit_arrow_batch_size(requests)
        .select(*PAGE_KEY, "request_id", "http_status", record_count)
        .join(headers, "request_id", "left")
        .withColumns(
            {"turn": attempt_number, "rate_limit_wait": F.expr(_RATE_LIMIT_WAIT)}
        )
        .where(F.col("turn") <= MAX_ATTEMPTS)
        .withColumn(
            "settles",
            F.expr(f"http_status <> {HTTP_RATE_LIMITED} OR rate_limit_wait IS NULL"),
        )
    )
    response = F.struct(
        "request_id", "http_status", "record_count", "rate_limit_wait", "settles"
    )
    return (
        responses.groupBy(*PAGE_KEY)
        .agg(F.sort_array(F.collect_list(response)).alias("answers"))
        .selectExpr("*", "int(array_position(answers.settles, true)) AS settled_at")
        .selectExpr("*", "get(answers, settled_at - 1).record_count AS record_count")
    )


def _explode_attempts(pages: DataFrame) -> DataFrame:
    attempt_expr = f"explode(sequence(1, IF(settled_at > 0, settled_at, {MAX_ATTEMPTS}))) AS attempt"
    result_expr = f"""CASE
        WHEN record_count IS NOT NULL THEN 'fetched'
        WHEN settles THEN 'error'
        WHEN attempt = {MAX_ATTEMPTS} THEN 'exhausted'
        ELSE 'retry'
    END AS result"""
    backoff = F.when(
        F.col("result") == "retry",
        F.get(F.lit(list(paging.BACKOFF_SECONDS)), F.col("attempt") - 1),
    )
    return (
        pages.selectExpr(*PAGE_KEY, "answers", attempt_expr)
        .selectExpr(*PAGE_KEY, "attempt", "get(answers, attempt - 1) AS answer")
        .select(*PAGE_KEY, "attempt", "answer.*")
        .selectExpr(
            *PAGE_KEY,
            "attempt",
            "request_id",
            "http_status",
            result_expr,
            "record_count",
            "rate_limit_wait",
        )
        .withColumn(
            "wait_seconds", F.zeroifnull(backoff) + F.zeroifnull("rate_limit_wait")
        )
        .drop("rate_limit_wait")
    )


def store_fetch_log(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Write ``fetch_attempts``, ``fetched_pages`` and ``fetch_outcomes``, and return ``fetch_attempts``.

    Skips pulls of unknown datasets. Logs a warning for failed, empty or capped pulls.
    """
    pulls = tables.read("api_pulls").where(F.col("dataset").isin(DATASET_NAMES))
    requests = tables.read("api_pages")
    pages = _responses_per_page(
        repartition_small_scan(requests, "request_id"), tables.read("retry_headers")
    )
    reachable = checkpoint(paging.reachable_pages(pulls, pages))
    outcomes = checkpoint(paging.pull_outcomes(pulls, reachable, on_gap="unanswered"))
    timed_out_pages = outcomes.where("outcome = 'unanswered'").selectExpr(
        "pull_id", "pages_read * page_size AS page_offset"
    )
    attempts = warehouse.store(
        "fetch_attempts",
        _explode_attempts(
            reachable.unionByName(timed_out_pages, allowMissingColumns=True)
        ),
    )

    fetched_ids = broadcast_if_small(
        attempts.where("result = 'fetched'").select("request_id")
    )
    warehouse.table("fetched_pages").replace(
        requests.join(fetched_ids, "request_id", "left_semi")
    )
    stored_outcomes = warehouse.store(
        "fetch_outcomes", outcomes.replace("unanswered", "failed", "outcome")
    )
    for outcome, count in sorted(
        stored_outcomes.where("outcome <> 'complete'")
        .groupBy("outcome")
        .count()
        .collect()
    ):
        log.warning("%d pulls ended %s; see the table fetch_outcomes", count, outcome)
    return attempts
