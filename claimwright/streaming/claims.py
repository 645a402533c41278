"""Streaming jobs over the raw claims feeds."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import DATASETS, PART_A, PART_B
from claimwright.functions.clock import utc_date
from claimwright.functions.statistics import is_outlier, z_score
from claimwright.models.features import PROVIDER_YEAR
from claimwright.models.intermediate import (
    CLAIM_VERSION_ORDER,
    INPATIENT_CLAIM_KEY,
    PHYSICIAN_CLAIM_KEY,
    PROCEDURE_YEAR,
    total_physician_payment,
)
from claimwright.models.staging import (
    is_rejected,
    rejected_claims,
    stage_claims,
    with_typed_columns,
)
from claimwright.operators.frames import (
    checkpoint_with_values,
    data_skipping_filter,
    union_all,
)
from claimwright.operators.lookup import LookupJoin, join_lookup
from claimwright.operators.peers import peer_stats
from claimwright.operators.sizing import SizedDataFrame, measure
from claimwright.operators.versions import MergeSpec
from claimwright.session import run_concurrently
from claimwright.storage.tables import Warehouse
from claimwright.streaming.job import StreamJob, append_batch

MIN_BENCHMARK_ROWS = 10

_YEAR_BATCH_COLUMNS = ["claim_year", "batch_id"]
_ARRIVAL_COLUMNS = ["run_date", "loaded_at"]
_INPATIENT_METRICS = ["total_discharges", "avg_medicare_payment"]
_OPTIONAL_COLUMNS = tuple(
    field.raw
    for dataset in DATASETS
    for field in dataset.fields
    if field.need != "required" and field.raw != "year"
)


class PhysicianStaging(StreamJob):
    """Stages physician claims as they arrive, and quarantines the rejected rows with their reasons."""

    name = "physician_staging"
    feeds = (PART_B.raw_table,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.staged = warehouse.table(
            "streamed_claims_part_b", ["claim_year", "batch_id"]
        )
        self.quarantine = warehouse.table(
            "streamed_claims_part_b_quarantine", ["batch_id"]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        outputs = {
            self.staged: stage_claims(batch, PART_B, keep=_ARRIVAL_COLUMNS),
            self.quarantine: rejected_claims(batch, PART_B),
        }
        run_concurrently(
            self.spark,
            [
                partial(append_batch, table, df, batch_id)
                for table, df in outputs.items()
            ],
        )

    def result(self) -> DataFrame:
        return self.staged.read().drop("batch_id")


class InpatientUpsert(StreamJob):
    """Upserts the latest version of each inpatient claim; late-arriving older runs never overwrite newer data."""

    name = "inpatient_upsert"
    feeds = (PART_A.raw_table,)
    unused_columns = _OPTIONAL_COLUMNS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        merge_spec = MergeSpec(
            INPATIENT_CLAIM_KEY,
            [*_ARRIVAL_COLUMNS, *_INPATIENT_METRICS],
            sums=["version_count"],
        )
        self.current = warehouse.table(
            "current_claims_part_a", _YEAR_BATCH_COLUMNS, merge_spec
        )

    def transform(self, raw: DataFrame) -> DataFrame:
        claims = stage_claims(raw, PART_A, keep=_ARRIVAL_COLUMNS).where(
            "claim_year IS NOT NULL"
        )
        return claims.selectExpr(
            *INPATIENT_CLAIM_KEY,
            *_INPATIENT_METRICS,
            *_ARRIVAL_COLUMNS,
            "1L AS version_count"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.current.add_changes(self.current.merge.apply(batch), batch_id)

    def result(self) -> DataFrame:
        return self.current.read()


class ProviderTotals(StreamJob):
    """Maintains yearly totals per provider, counting only the latest version of each claim."""

    name = "provider_totals"
    feeds = (PART_B.raw_table,)
    unused_columns = _OPTIONAL_COLUMNS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        claims_merge_spec = MergeSpec(PHYSICIAN_CLAIM_KEY, CLAIM_VERSION_ORDER)
        self.claims = warehouse.table(
            "provider_totals_claims", _YEAR_BATCH_COLUMNS, claims_merge_spec
        )
        metric_columns = [
            "procedure_count",
            "total_services",
            "total_payment",
            "last_run_date",
        ]
        totals_merge_spec = MergeSpec(PROVIDER_YEAR, ["batch_id", *metric_columns])
        self.totals = warehouse.table(
            "provider_totals", _YEAR_BATCH_COLUMNS, totals_merge_spec
        )

    def transform(self, raw: DataFrame) -> DataFrame:
        return stage_claims(raw, PART_B, keep=["run_date"]).select(
            *PHYSICIAN_CLAIM_KEY, *CLAIM_VERSION_ORDER
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        updates, year_filter = checkpoint_with_values(
            self.claims.merge.apply(batch), "claim_year"
        )
        self.claims.add_changes(updates, batch_id)
        affected_keys = updates.select(*PROVIDER_YEAR).distinct()
        candidate_claims = self.claims.read().where(
            year_filter & data_skipping_filter(updates, "provider_npi")
        )
        affected_claims = join_lookup(
            candidate_claims, affected_keys, PROVIDER_YEAR, "left_semi"
        )
        totals = affected_claims.groupBy(*PROVIDER_YEAR).agg(
            F.count("*").alias("procedure_count"),
            F.sum("total_services").alias("total_services"),
            total_physician_payment().alias("total_payment"),
            F.max("run_date").alias("last_run_date"),
        )
        self.totals.add_changes(totals, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class LoadMonitor(StreamJob):
    """Counts total, rejected and late-arriving rows per feed and UTC day.

    The streaming state and the table have one row per feed and calendar day, regardless of input volume.
    """

    name = "load_monitor"
    feeds = tuple(dataset.raw_table for dataset in DATASETS)
    output_mode = "complete"
    unused_columns = _OPTIONAL_COLUMNS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.days = warehouse.table("daily_loads", ["dataset"])

    def transform(self, *streams: DataFrame) -> DataFrame:
        load_events = union_all(
            with_typed_columns(raw, dataset).select(
                F.lit(dataset.name).alias("dataset"),
                "run_date",
                "loaded_at",
                is_rejected(dataset).alias("rejected"),
            )
            for dataset, raw in zip(DATASETS, streams, strict=True)
        )
        delay_days = F.datediff("load_date", "run_date")
        return (
            load_events.withColumn("load_date", utc_date("loaded_at"))
            .groupBy("dataset", "load_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("rejected").alias("rejected_rows"),
                (F.count_if("rejected") / F.count("*")).alias("rejected_share"),
                F.count_if(delay_days > 0).alias("late_rows"),
                F.max(delay_days).alias("max_delay_days"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.days.replace_partitions(batch)

    def result(self) -> DataFrame:
        return self.days.read()


class OutlierAlerts(StreamJob):
    """Alerts on claim payments that are outliers against the procedure's stored prior-year benchmark."""

    name = "outlier_alerts"
    feeds = (PART_B.raw_table,)
    unused_columns = _OPTIONAL_COLUMNS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.benchmarks = warehouse.table("alert_benchmarks")
        self.alerts = warehouse.table("outlier_alerts", ["batch_id"])

    def store_benchmarks(
        self, physician_claims: DataFrame, min_rows: int = MIN_BENCHMARK_ROWS
    ) -> "OutlierAlerts":
        """Store a benchmark for each procedure and year with at least ``min_rows`` rows and nonzero variance."""
        payment_stats = peer_stats(
            physician_claims, PROCEDURE_YEAR, "avg_medicare_payment"
        )
        eligible_stats = payment_stats.where(
            (F.col("peer_count") >= min_rows) & (F.col("peer_stddev") > 0)
        )
        self.benchmarks.replace(
            eligible_stats.selectExpr(
                *PROCEDURE_YEAR,
                "peer_avg AS benchmark_avg",
                "peer_stddev AS benchmark_stddev"
            )
        )
        return self

    def transform(self, raw: DataFrame) -> DataFrame:
        claims = stage_claims(raw, PART_B, keep=["loaded_at"])
        return claims.select(*PHYSICIAN_CLAIM_KEY, "avg_medicare_payment", "loaded_at")

    @cached_property
    def _for_next_year(self) -> SizedDataFrame:
        """Benchmarks as of the job's first batch, with ``claim_year`` shifted to join to the next year's claims."""
        return measure(
            self.benchmarks.read().withColumn("claim_year", F.col("claim_year") + 1)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        benchmark_join = LookupJoin.choose(batch, self._for_next_year, PROCEDURE_YEAR)
        z = z_score("avg_medicare_payment", "benchmark_avg", "benchmark_stddev")
        scored_claims = benchmark_join.join(batch, self._for_next_year.rows).select(
            *batch.columns, "benchmark_avg", "benchmark_stddev", z.alias("z_score")
        )
        append_batch(self.alerts, scored_claims.where(is_outlier("z_score")), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")
