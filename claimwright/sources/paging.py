"""Pagination rules for the source API, and audits of each pull's requests.

Response bodies are reduced to a summary before the first shuffle, and retries and duplicates are
collapsed to one row per page before grouping by pull. The rules therefore operate on one small row
per page, regardless of how many requests and records a pull has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.operators.lookup import join_lookup
from claimwright.operators.running import preceding_rows_window, with_preceding_totals
from claimwright.operators.sizing import dispatch_by_group_size, group_row_limit
from claimwright.sources.json_pages import limit_arrow_batch_size, page_summary
from claimwright.storage.scratch import checkpoint

# The source API's pagination and retry limits.
DEFAULT_PAGE_SIZE = 5000
DEFAULT_MAX_PAGES = 500
MAX_ATTEMPTS = 5

# Delays the source expects, in seconds: the backoff after each failed attempt except the last, and the
# wait after a rate limit with no Retry-After header. If present, the header must match the pattern.
BACKOFF_SECONDS = (4, 4, 4, 8)
DEFAULT_RATE_LIMIT_WAIT = 30
RETRY_AFTER_PATTERN = " *[0-9]{1,9} *"

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

PAGE_KEY = ["pull_id", "page_offset"]


def is_http_ok() -> Column:
    """Return whether the response status is 200. The body may still be malformed."""
    return F.col("http_status") == HTTP_OK


def first_successful_responses(requests: DataFrame) -> DataFrame:
    """Return one row per page, with the summary of its first successful response and its ``answer_count``.

    ``record_count`` is null if that response is malformed.
    """
    return (
        limit_arrow_batch_size(requests)
        .where(is_http_ok())
        .select(
            *PAGE_KEY,
            F.struct("request_id", page_summary("body").alias("outline")).alias(
                "answer"
            ),
        )
        .groupBy(*PAGE_KEY)
        .agg(F.min("answer").alias("answer"), F.count("*").alias("answer_count"))
        .select(*PAGE_KEY, "answer.request_id", "answer.outline.*", "answer_count")
    )


def _with_page_limits(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    limits = pulls.where("page_size > 0").select("pull_id", "page_size", "max_pages")
    return join_lookup(pages, limits, ["pull_id"])


def reachable_pages(pulls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the pages reached by paginating each pull in offset order, i.e. those preceded only by full pages.

    Pagination stops at a gap, after a short or malformed page, or at the page limit. ``first_record``
    is the number of records before the page.
    """
    pages_within_limit = (
        _with_page_limits(pages, pulls)
        .where(
            "page_offset % page_size = 0 AND page_offset div page_size BETWEEN 0 AND max_pages - 1L"
        )
        .withColumn("is_full", F.expr("int(record_count >= page_size)"))
    )
    totals = {"full_pages_before": "is_full", "first_record": "record_count"}

    def add_window_totals(df: DataFrame) -> DataFrame:
        window = preceding_rows_window(["pull_id"], ["page_offset"])
        return df.withColumns(
            {
                name: F.zeroifnull(F.sum(column).over(window))
                for name, column in totals.items()
            }
        )

    def add_distributed_totals(df: DataFrame) -> DataFrame:
        return with_preceding_totals(df, ["pull_id"], ["page_offset"], totals)

    # max_pages alone usually proves that every pull fits in one window partition, which avoids counting pages.
    if pulls.where(F.col("max_pages") > group_row_limit(pulls.sparkSession)).isEmpty():
        with_totals = add_window_totals(pages_within_limit)
    else:
        with_totals = dispatch_by_group_size(
            checkpoint(pages_within_limit),
            ["pull_id"],
            add_window_totals,
            add_distributed_totals,
        )
    return with_totals.where("page_offset div page_size = full_pages_before")


def pull_outcomes(
    pulls: DataFrame, pages: DataFrame, on_gap: str = "failed"
) -> DataFrame:
    """Add ``outcome``, ``pages_read`` and ``record_count`` to each pull, given its ``reachable_pages``."""
    pull_stats = pages.groupBy("pull_id").agg(
        F.expr("count(record_count) AS pages_read"),
        F.expr("sum(record_count) AS record_count"),
        F.expr("any(record_count IS NULL) AS ends_unreadable"),
        F.expr("any(record_count < page_size) AS ends_short"),
    )
    outcome = F.expr("""CASE
            WHEN page_size < 1 OR max_pages < 1 OR ends_unreadable THEN 'failed'
            WHEN ends_short THEN IF(record_count = 0, 'empty', 'complete')
            WHEN pages_read = max_pages THEN 'capped'
        END""")
    return (
        pulls.join(pull_stats, "pull_id", "left")
        .withColumn("outcome", outcome)
        .fillna({"outcome": on_gap, "pages_read": 0, "record_count": 0})
        .drop("ends_unreadable", "ends_short")
    )


def page_completeness(pulls: DataFrame, requests: DataFrame) -> DataFrame:
    """Audit each pull for missing, duplicate, malformed and short non-final pages, and page-limit truncation.

    Includes all pages, even those that pagination would never reach.
    """
    error_columns = [
        "missing_pages",
        "repeated_pages",
        "unreadable_pages",
        "short_pages",
    ]
    pull_stats = (
        _with_page_limits(first_successful_responses(requests), pulls)
        .groupBy("pull_id")
        .agg(
            F.expr("count(*) AS page_count"),
            F.expr(
                "count_if(page_offset >= 0 AND page_offset % page_size = 0) AS aligned_pages"
            ),
            F.expr("count_if(answer_count > 1) AS repeated_pages"),
            F.expr("count_if(record_count IS NULL) AS unreadable_pages"),
            F.expr("count_if(record_count < page_size) AS short_pages"),
            F.expr("max(page_offset) AS last_offset"),
            F.expr("max_by(record_count, page_offset) AS last_records"),
        )
    )
    return (
        pulls.where("page_size > 0")
        .join(pull_stats, "pull_id", "left")
        .selectExpr(
            "pull_id",
            "page_count",
            "IF(last_offset >= 0, last_offset div page_size - aligned_pages + 1, 0) AS missing_pages",
            "repeated_pages",
            "unreadable_pages",
            "short_pages - IF(last_records < page_size, 1, 0) AS short_pages",
            "(page_count >= max_pages AND last_records >= page_size) IS TRUE AS hit_cap",
            "(last_records < page_size) IS TRUE AS ends_short",
        )
        .fillna(0)
        .withColumn("passed", F.col("ends_short") & (F.greatest(*error_columns) == 0))
        .drop("ends_short")
    )


def retry_audit(
    pulls: DataFrame, requests: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Summarize source health per dataset and run: timeouts, rate limits, errors and exhausted retries."""
    per_page = requests.groupBy(*PAGE_KEY).agg(
        F.expr("count(*) AS request_count"),
        F.expr("count_if(http_status IS NULL) AS timeouts"),
        F.expr(f"count_if(http_status = {HTTP_RATE_LIMITED}) AS rate_limited"),
        F.count_if(is_http_ok()).alias("answers"),
        F.max("attempt").alias("attempts"),
    )
    # Pre-aggregate so that each side of the join has one row per pull, regardless of the pull's size.
    per_pull = per_page.groupBy("pull_id").agg(
        F.expr("sum(request_count) AS request_count"),
        F.expr("sum(timeouts) AS timeouts"),
        F.expr("sum(rate_limited) AS rate_limited"),
        F.expr("sum(request_count - timeouts - rate_limited - answers) AS http_errors"),
        F.expr("count(*) AS wanted_pages"),
        F.expr(
            "count_if(answers > 0 AND timeouts + rate_limited > 0) AS recovered_pages"
        ),
        F.expr(
            f"count_if(answers = 0 AND attempts >= {max_attempts:d}) AS exhausted_pages"
        ),
    )
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in per_pull.columns[1:]]
    return (
        pulls.join(per_pull, "pull_id", "left")
        .groupBy("dataset", "run_date")
        .agg(*totals)
    )
