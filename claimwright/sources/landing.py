"""Validate the pulls in the landing zone and parse their JSON pages into records."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import ALL_RAW_COLUMNS, DATASETS, Dataset, get_dataset
from claimwright.errors import MissingColumnsError, UnusablePullError
from claimwright.functions.text import normalize_column_names
from claimwright.operators.frames import checkpoint_with_range, repartition_small_scan
from claimwright.operators.lookup import join_lookup
from claimwright.operators.sizing import measure
from claimwright.schemas.validation import with_schema_validation
from claimwright.sources import paging
from claimwright.sources.inputs import Tables
from claimwright.sources.json_pages import page_values
from claimwright.storage.scratch import checkpoint


def year_or_run_year(year: Column) -> Column:
    """Return a record's source year, falling back to the year of its ``run_date``."""
    return F.coalesce(year, F.expr("lpad(year(run_date), 4, '0')"))


def has_records() -> Column:
    """Return whether a pull was read successfully and produced records, regardless of their schema."""
    return F.col("outcome").isin("complete", "capped")


def _original_column_names(pages: DataFrame) -> DataFrame:
    """Return each pull's keys in order of first appearance, deduplicating across pages before collecting them."""
    keys = pages.where("record_count > 0").select(
        "pull_id", "page_offset", F.posexplode("keys").alias("place", "key")
    )
    first_seen = keys.groupBy("pull_id", "key").agg(
        F.min(F.struct("page_offset", "place")).alias("since")
    )
    return first_seen.groupBy("pull_id").agg(
        F.expr("sort_array(collect_list(struct(since, key))).key AS spelled_columns")
    )


def _decode_records(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    column_exprs = {
        name: F.expr(f"record[{index}]") for index, name in enumerate(columns)
    }
    if "year" in column_exprs:
        column_exprs["year"] = year_or_run_year(column_exprs["year"])
    return pages.select(
        "*", F.posexplode(page_values("body", columns)).alias("position", "record")
    ).select(
        "dataset",
        "pull_id",
        F.expr("first_record + position AS record_number"),
        "run_date",
        *[expr.alias(name) for name, expr in column_exprs.items()],
        F.col("started_at").alias("received_at"),
    )


class LandingZone:
    """A set of pulls and their request log.

    Response bodies are read twice. The first pass summarizes every page to validate each pull; its
    result is checkpointed and reused. The second pass decodes only the reachable pages of accepted pulls.
    """

    def __init__(self, pulls: DataFrame, requests: DataFrame):
        self.spark = pulls.sparkSession
        self.pulls = pulls
        self.requests = requests

    @classmethod
    def of(cls, tables: Tables) -> "LandingZone":
        return cls(
            tables.read("api_pulls"),
            repartition_small_scan(tables.read("api_pages"), "request_id"),
        )

    def where(self, condition: Column) -> "LandingZone":
        """Filter the landing zone to pulls matching ``condition``. Other pulls' bodies are never decoded."""
        pulls, in_pull_id_range = checkpoint_with_range(
            self.pulls.where(condition), "pull_id"
        )
        candidate_requests = self.requests.where(in_pull_id_range)
        return LandingZone(
            pulls,
            join_lookup(
                candidate_requests, pulls.select("pull_id"), ["pull_id"], "left_semi"
            ),
        )

    @cached_property
    def _pages_reached(self) -> DataFrame:
        return checkpoint(
            paging.reachable_pages(
                self.pulls, paging.first_successful_responses(self.requests)
            )
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """Validation results, one row per pull, with its pagination outcome, columns and ``status``.

        The status is 'accepted' or the rejection reason: 'failed', 'empty', 'unknown_dataset',
        'missing_columns' or, for pulls that report ``delivered_pages``, 'unread_pages'.
        """
        pages = self._pages_reached
        outcomes = paging.pull_outcomes(self.pulls, pages).join(
            _original_column_names(pages), "pull_id", "left"
        )
        if "delivered_pages" in outcomes.columns:
            is_truncated = F.expr(
                "outcome <> 'failed' AND pages_read < delivered_pages"
            )
            outcomes = outcomes.withColumn(
                "outcome",
                F.when(is_truncated, "unread_pages").otherwise(F.col("outcome")),
            )
        validated = with_schema_validation(
            outcomes.withColumn("columns", normalize_column_names("spelled_columns"))
        )
        status = F.when(has_records(), F.col("status")).otherwise(F.col("outcome"))
        return checkpoint(validated.withColumn("status", status))

    @property
    def accepted_pulls(self) -> DataFrame:
        return self.verdicts.where("status = 'accepted'")

    def accepted_pages(self, dataset: Dataset | None = None) -> DataFrame:
        """Return the non-empty reachable page bodies of accepted pulls, with pull metadata and ``first_record``."""
        pulls = (
            self.accepted_pulls.where(F.col("dataset") == dataset.name)
            if dataset
            else self.accepted_pulls
        )
        pages = self._pages_reached.where("record_count > 0").select(
            "pull_id", "request_id", "first_record"
        )
        page_metadata = join_lookup(
            pages,
            pulls.select("pull_id", "dataset", "run_date", "started_at"),
            ["pull_id"],
        )
        measured = measure(page_metadata)
        # Both strategies build on the metadata and stream the bodies. A sort-merge join would buffer every body.
        strategy = "broadcast" if measured.fits_broadcast else "shuffle_hash"
        return self.requests.select("request_id", "body").join(
            measured.rows.hint(strategy), "request_id"
        )

    def records(self, dataset: Dataset, columns: Sequence[str] = ()) -> DataFrame:
        """Return the records of the dataset's accepted pulls as raw strings, numbered within each pull.

        ``received_at`` is the pull's start time. Spark cannot push column pruning into the decoding UDF,
        so callers that need only a subset of the raw columns should pass ``columns``.
        """
        return _decode_records(
            self.accepted_pages(dataset), columns or dataset.raw_columns
        ).drop("dataset")

    def all_records(self) -> DataFrame:
        """Return both datasets' ``records`` in one pass, tagged by ``dataset``, with the other's columns null."""
        datasets_by_column = {
            name: [ds.name for ds in DATASETS if name in ds.raw_columns]
            for name in ALL_RAW_COLUMNS
        }
        masked = {
            name: F.when(F.col("dataset").isin(names), F.col(name))
            for name, names in datasets_by_column.items()
        }
        return _decode_records(self.accepted_pages(), ALL_RAW_COLUMNS).withColumns(
            masked
        )

    def read_year(self, dataset_name: str, year: int) -> DataFrame:
        """Return the records pulled in ``year``, raising an error instead of returning an empty result."""
        dataset = get_dataset(dataset_name)
        zone = self.where(
            (F.col("dataset") == dataset.name) & (F.year("run_date") == year)
        )
        if not zone.accepted_pulls.isEmpty():
            return zone.records(dataset)
        if (
            rejected_pull := zone.verdicts.where("status = 'missing_columns'")
            .orderBy("pull_id")
            .first()
        ):
            raise MissingColumnsError(
                f"{dataset.name} came without the columns {rejected_pull.missing_columns}"
            )
        raise UnusablePullError(
            f"the source gave no usable {dataset.name} records for {year}"
        )
