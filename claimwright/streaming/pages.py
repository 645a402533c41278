"""Streaming jobs over the JSON page feed, using the pulls as a static lookup table."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import DATASET_NAMES, DATASETS
from claimwright.operators.frames import checkpoint_with_range, checkpoint_with_values
from claimwright.operators.lookup import join_lookup
from claimwright.operators.sizing import broadcast_if_small
from claimwright.operators.versions import MergeSpec
from claimwright.session import run_concurrently
from claimwright.sources import paging
from claimwright.sources.json_pages import (
    limit_arrow_batch_size,
    page_summary,
    page_values,
)
from claimwright.sources.paging import PAGE_KEY
from claimwright.storage.scratch import checkpoint, checkpoint_with_metrics
from claimwright.storage.tables import Table, Warehouse
from claimwright.streaming.job import StreamJob, append_batch

_STATUS_COLUMNS = [
    "run_date",
    "outcome",
    "pages_read",
    "record_count",
    "request_count",
    "last_fetched_at",
]
_ROLES = ["provider_id", "service_code", "volume", "payment"]
_ROLE_COLUMNS = {
    dataset.name: [dataset.provider, dataset.code, dataset.volume, "avg_mdcr_pymt_amt"]
    for dataset in DATASETS
}
_DECODED_COLUMNS = sorted(
    {column for columns in _ROLE_COLUMNS.values() for column in columns}
)


def _get_role_column(role: str) -> Column:
    """Select the decoded record field that maps to ``role`` in the row's dataset."""
    cases = [
        F.when(
            F.col("dataset") == name,
            F.col("record")[_DECODED_COLUMNS.index(columns[_ROLES.index(role)])],
        )
        for name, columns in _ROLE_COLUMNS.items()
    ]
    return F.coalesce(*cases).alias(role)


class PageIngest(StreamJob):
    """Ingests records from each page's earliest successful response, regardless of arrival order.

    Each batch appends the pages for which it has the earliest response so far. Existing files are rewritten
    only when an earlier response arrives late, and only for the batch that wrote the superseded response.
    """

    name = "page_ingest"
    feeds = ("api_pages",)

    def __init__(self, warehouse: Warehouse, pulls: DataFrame):
        super().__init__(warehouse)
        self.pulls = pulls.where(F.col("dataset").isin(DATASET_NAMES)).select(
            "pull_id", "dataset"
        )
        self.ledger = warehouse.table("streamed_pages", ["batch_id"])
        self.records = warehouse.table("streamed_records", ["dataset", "batch_id"])
        self.quarantine = warehouse.table(
            "streamed_pages_quarantine", ["dataset", "batch_id"]
        )

    def _earliest_so_far(self, responses: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's responses that are the earliest so far for their page, with any request each supersedes."""
        earliest_in_batch = responses.groupBy(*PAGE_KEY).agg(
            F.min("request_id").alias("request_id")
        )
        candidates, pull_range_filter = checkpoint_with_range(
            earliest_in_batch, "pull_id"
        )
        seen_requests = candidates.withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        if self.ledger.exists():
            seen_requests = seen_requests.unionByName(
                self.ledger.read().where(
                    pull_range_filter & (F.col("batch_id") < batch_id)
                )
            )
        is_current_batch = F.col("batch_id") == batch_id
        requests_by_page = seen_requests.groupBy(*PAGE_KEY).agg(
            F.min(F.when(is_current_batch, F.col("request_id"))).alias("request_id"),
            F.min(F.when(~is_current_batch, F.col("request_id"))).alias(
                "displaced_request"
            ),
            F.max(F.when(~is_current_batch, F.col("batch_id"))).alias(
                "displaced_batch"
            ),
        )
        accepted = requests_by_page.where(
            "request_id IS NOT NULL AND (request_id < displaced_request) IS NOT FALSE"
        )
        return join_lookup(accepted, self.pulls.where(pull_range_filter), ["pull_id"])

    def _withdraw(
        self, table: Table, accepted: DataFrame, partitions: list, batch_id: int
    ) -> None:
        def drop_superseded_rows() -> DataFrame:
            affected_rows = table.read().where(
                F.col("batch_id").isin([old_batch_id for _, old_batch_id in partitions])
            )
            superseded_requests = accepted.select(
                F.col("displaced_request").alias("request_id")
            )
            return affected_rows.join(
                superseded_requests, "request_id", "left_anti"
            ).select(*affected_rows.columns)

        table.revise(f"batch {batch_id}", drop_superseded_rows, partitions)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        responses = limit_arrow_batch_size(batch).where(paging.is_http_ok())
        # The collected set holds at most two partitions per earlier batch.
        stale_partitions = F.expr(
            "collect_set(IF(displaced_batch IS NULL, NULL, struct(dataset, displaced_batch)))"
        )
        accepted, metrics = checkpoint_with_metrics(
            self._earliest_so_far(responses, batch_id), partitions=stale_partitions
        )
        page_columns = [*PAGE_KEY, "request_id", "dataset"]
        decoded = checkpoint(
            responses.select("request_id", "body")
            .join(broadcast_if_small(accepted.select(*page_columns)), "request_id")
            .withColumn("records", page_values("body", _DECODED_COLUMNS))
            .withColumn("body", F.when(F.isnull("records"), F.col("body")))
        )
        records = decoded.select(
            *page_columns, F.posexplode("records").alias("record_index", "record")
        )
        outputs = {
            self.records: records.select(
                *PAGE_KEY,
                "record_index",
                "request_id",
                "dataset",
                *map(_get_role_column, _ROLES),
            ),
            self.quarantine: decoded.where("records IS NULL").select(
                *page_columns, "body"
            ),
            self.ledger: accepted.select(*PAGE_KEY, "request_id"),
        }
        run_concurrently(
            self.spark,
            [
                partial(append_batch, table, df, batch_id)
                for table, df in outputs.items()
            ],
        )

        if partitions := metrics["partitions"]:
            for table in (self.records, self.quarantine):
                self._withdraw(table, accepted, partitions, batch_id)

    def result(self) -> DataFrame:
        return self.records.read().drop("batch_id")


class PullTracker(StreamJob):
    """Tracks whether each pull is complete as its pages arrive in any order.

    Each batch appends per-page request summaries to a log. The status of each affected pull is then
    recomputed from the log using the batch pipeline's stop conditions, with a page gap reported as 'waiting'.
    """

    name = "pull_tracker"
    feeds = ("api_pages",)

    def __init__(self, warehouse: Warehouse, pulls: DataFrame):
        super().__init__(warehouse)
        self.pulls = pulls.select("pull_id", "run_date", "page_size", "max_pages")
        self.log = warehouse.table("pull_status_pages", ["run_date", "batch_id"])
        self.status = warehouse.table(
            "pull_status",
            ["batch_id"],
            MergeSpec(["pull_id"], ["batch_id", *_STATUS_COLUMNS]),
        )

    @staticmethod
    def _activity() -> list[Column]:
        return [
            F.sum("request_count").alias("request_count"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        ]

    def _per_page(self, requests: DataFrame) -> DataFrame:
        return requests.groupBy(*PAGE_KEY).agg(
            F.min("answer").alias("answer"), *self._activity()
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        response = F.struct(
            "request_id", page_summary("body")["record_count"].alias("record_count")
        )
        requests = limit_arrow_batch_size(batch).select(
            *PAGE_KEY,
            F.when(paging.is_http_ok(), response).alias("answer"),
            F.lit(1).alias("request_count"),
            F.col("fetched_at").alias("last_fetched_at"),
        )
        page_summaries, pull_range_filter = checkpoint_with_range(
            self._per_page(requests), "pull_id"
        )
        run_dates = self.pulls.where(pull_range_filter).select("pull_id", "run_date")
        new_entries, run_date_filter = checkpoint_with_values(
            join_lookup(page_summaries, run_dates, ["pull_id"]), "run_date"
        )
        append_batch(self.log, new_entries, batch_id)

        affected_keys = new_entries.select("pull_id").distinct()
        pulls = checkpoint(
            self.pulls.where(pull_range_filter).join(
                affected_keys, "pull_id", "left_semi"
            )
        )
        log_entries = join_lookup(
            self.log.read().where(run_date_filter & pull_range_filter),
            affected_keys,
            ["pull_id"],
            "left_semi",
        )
        pages = checkpoint(self._per_page(log_entries))
        successful_pages = pages.where("answer IS NOT NULL").select(
            *PAGE_KEY, "answer.record_count"
        )
        outcomes = paging.pull_outcomes(
            pulls, paging.reachable_pages(pulls, successful_pages), on_gap="waiting"
        )
        status = outcomes.join(
            pages.groupBy("pull_id").agg(*self._activity()), "pull_id"
        )
        self.status.add_changes(status.select("pull_id", *_STATUS_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self.status.read().drop("run_date")
