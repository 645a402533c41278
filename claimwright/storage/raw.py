"""Raw tables, and the ledger that tracks which lake runs have been loaded into them."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import Dataset
from claimwright.operators.frames import create_small_dataframe
from claimwright.storage.lake import Lake
from claimwright.storage.tables import Warehouse

INITIAL_LOAD = "start"

_LEDGER_SCHEMA = "channel string, run_date date, extraction bigint"

# Maps each run date to its extraction timestamp in the lake, in epoch microseconds.
type Runs = dict[date, int]


class RawTable:
    """A dataset's raw table, partitioned by run year and load ID.

    Loads are idempotent: each has its own partition, so retrying an interrupted load overwrites its
    output instead of duplicating it. The ledger is only used to skip completed loads.
    """

    def __init__(self, warehouse: Warehouse, dataset: Dataset):
        self.spark = warehouse.spark
        self.dataset = dataset
        self.table = warehouse.table(dataset.raw_table, ["lake_year", "load_id"])
        self.ledger = warehouse.table(f"{dataset.raw_table}_loads")

    def create(self, initial_rows: DataFrame | None = None) -> "RawTable":
        """Create the table with its declared schema if it does not exist, seeded with any ``initial_rows``."""
        if not self.table.exists():
            empty_df = create_small_dataframe(self.spark, [], self.dataset.raw_schema)
            df = empty_df if initial_rows is None else initial_rows.to(empty_df.schema)
            self.table.replace(
                df.withColumns(
                    {"lake_year": F.year("run_date"), "load_id": F.lit(INITIAL_LOAD)}
                )
            )
        return self

    def read(self) -> DataFrame:
        return self.table.read()

    def pending_runs(
        self, lake: Lake, run_dates: Collection[date] | None = None
    ) -> Runs:
        """Return the lake runs that have not been loaded yet or were re-extracted since their last load."""
        runs = self._lake_runs(lake, run_dates)
        if self.ledger.exists():
            runs = runs.join(
                self.ledger.read().where(F.col("channel") == lake.channel),
                runs.columns,
                "left_anti",
            )
        return dict(runs.collect())

    def copy_runs(self, lake: Lake, runs: Runs) -> None:
        """Idempotently copy the runs' records into the raw table, leaving their values unchanged."""
        if runs:
            self.table.replace_partitions(self._rows_of(lake, runs))

    def record_runs(self, lake: Lake, runs: Runs) -> None:
        if runs:
            entries = [
                (lake.channel, run_date, extraction)
                for run_date, extraction in runs.items()
            ]
            self.ledger.append(
                create_small_dataframe(self.spark, entries, _LEDGER_SCHEMA).coalesce(1)
            )

    def load(self, lake: Lake, run_dates: Collection[date] | None = None) -> list[date]:
        """Append each lake record exactly once, and return the run dates loaded by this call."""
        runs = self.pending_runs(lake, run_dates)
        self.copy_runs(lake, runs)
        self.record_runs(lake, runs)
        return sorted(runs)

    def replace_years(self, lake: Lake) -> None:
        """Overwrite each year's raw rows with that year's latest lake run.

        Every run is a full snapshot of its year, so this keeps duplicates from accumulating. Older runs
        are also recorded in the ledger so that a later ``load`` does not reload them.
        """
        runs = dict(self._lake_runs(lake).collect())
        latest_runs = {run_date.year: run_date for run_date in sorted(runs)}
        if latest_runs:
            self.table.replace_partitions(
                self._rows_of(lake, latest_runs.values()),
                [(year,) for year in latest_runs],
            )
            self.record_runs(lake, runs)

    def _lake_runs(
        self, lake: Lake, run_dates: Collection[date] | None = None
    ) -> DataFrame:
        """Return the latest extraction timestamp per run date. Safe to collect: at most one row per day."""
        records = lake.read(self.dataset)
        if run_dates is not None:
            records = records.where(F.col("run_date").isin(list(run_dates)))
        return records.groupBy("run_date").agg(
            F.unix_micros(F.max("extracted_at")).alias("extraction")
        )

    def _rows_of(self, lake: Lake, run_dates: Collection[date]) -> DataFrame:
        return (
            lake.read(self.dataset)
            .where(F.col("run_date").isin(list(run_dates)))
            .selectExpr(
                *self.dataset.raw_columns,
                "run_date",
                "received_at AS loaded_at",
                "year(run_date) AS lake_year",
                f"concat('{lake.channel}_', run_date) AS load_id",
            )
        )
