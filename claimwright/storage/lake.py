"""The data lake: validated source records stored as Parquet under ``year=YYYY/<dataset>/run_date=...``.

Both datasets are written together, so each file also contains the other dataset's columns, all null.
"""

from collections import defaultdict
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import Dataset
from claimwright.operators.frames import create_small_dataframe
from claimwright.session import run_concurrently
from claimwright.storage import files
from claimwright.storage.scratch import scratch_folder
from claimwright.storage.tables import Table, Warehouse

# Maps each ingestion channel to the column that identifies a record's source pull or file.
CHANNELS = {"pages": "pull_id", "csv": "file_id"}


class Lake:
    """Lake storage for one ingestion channel. Channels are stored separately, so each can be reprocessed alone."""

    def __init__(self, warehouse: Warehouse, channel: str = "pages"):
        self.spark = warehouse.spark
        self.channel = channel
        self.root = f"{warehouse.root}/lake/{channel}"

    def write(self, records: DataFrame, runs: Collection[tuple[str, date]]) -> None:
        """Overwrite the given (``dataset``, ``run_date``) partitions with ``records``, leaving others unchanged.

        All runs are staged in a single job, and each new run is then moved into place. Only runs that
        already exist in the lake are written a second time, using a partition overwrite.
        """
        with scratch_folder(self.spark, self.root) as scratch_path:
            timestamped = records.withColumn("extracted_at", F.current_timestamp())
            staging_table = Table(
                self.spark, scratch_path, ["dataset", "run_date"]
            ).replace(timestamped)
            existing_runs = defaultdict(list)
            staging_folder = staging_table.folder()
            for dataset_name, run_date in runs:
                folder = f"{self.root}/year={run_date.year}/{dataset_name}"
                staged_path = (
                    f"{staging_folder}/dataset={dataset_name}/run_date={run_date}"
                )
                if files.exists(self.spark, f"{folder}/run_date={run_date}"):
                    existing_runs[dataset_name, folder].append(run_date)
                elif files.exists(self.spark, staged_path):
                    files.move(self.spark, staged_path, f"{folder}/run_date={run_date}")

            def overwrite(
                dataset_name: str, folder: str, run_dates: list[date]
            ) -> None:
                df = staging_table.read().where(
                    (F.col("dataset") == dataset_name)
                    & F.col("run_date").isin(run_dates)
                )
                Table(self.spark, folder, ["run_date"]).replace_partitions(
                    df.drop("dataset"), zip(run_dates)
                )

            run_concurrently(
                self.spark,
                [
                    partial(overwrite, *target, dates)
                    for target, dates in existing_runs.items()
                ],
            )

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's records for all years. Filtering on ``run_date`` enables partition pruning."""
        raw_ddl = ", ".join(f"{column} string" for column in dataset.raw_columns)
        lineage_ddl = f"{CHANNELS[self.channel]} bigint, record_number bigint"
        schema = f"{lineage_ddl}, {raw_ddl}, received_at timestamp, extracted_at timestamp, run_date date"
        year_paths = files.glob_paths(self.spark, f"{self.root}/year=*/{dataset.name}")
        if not year_paths:
            return create_small_dataframe(self.spark, [], schema)
        # ignoreInvalidPartitionPaths lets a single scan span multiple partitioned root paths.
        return (
            self.spark.read.schema(schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*year_paths)
        )
