"""Shared streaming infrastructure: file sources, checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimwright.sources.inputs import SCHEMAS
from claimwright.storage.tables import Table, Warehouse

_CENTURY_DAYS = 36_500
_POLL_SECONDS = 0.05


def read_feed_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the input table's declared schema."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFileAge", f"{_CENTURY_DAYS}d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append to a table partitioned by ``batch_id``; a replayed batch overwrites its own rows."""
    table.replace_partitions(
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    )


class StreamJob(ABC):
    """Base class for jobs that update warehouse tables from streams of the input tables in ``feeds``.

    Claims can arrive years late and must still be processed, so no job uses a watermark. Per-claim
    and per-page state is stored in partitioned tables rather than in the state store. On restart,
    Spark replays the uncommitted batch, so ``write_batch`` must be idempotent.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"
    # Feed columns that do not affect the result and may be missing from input files.
    unused_columns: ClassVar[tuple[str, ...]] = ()

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the output stream. By default, return the single input stream unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and process all available data, or run indefinitely if ``every`` is set."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option(
                "checkpointLocation",
                f"{self.warehouse.root}/stream_progress/{self.name}",
            )
            .trigger(**trigger)
            .start()
        )

    def run_one_batch(self, *streams: DataFrame) -> None:
        """Resume from the checkpoint for one micro-batch, and stop cleanly once it is committed."""
        # The first batch starts immediately; the long trigger interval prevents a second before the query stops.
        query = self.start(*streams, every=f"{_CENTURY_DAYS} days")
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if query.lastProgress:
                    return
        finally:
            query.stop()
