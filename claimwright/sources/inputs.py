"""Readers that load input tables by name using their declared schemas."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimwright.datasets import DATASETS
from claimwright.operators.frames import require_columns, create_small_dataframe
from claimwright.storage import files
from claimwright.storage.tables import Warehouse

SCHEMAS = {
    **{dataset.raw_table: dataset.raw_schema for dataset in DATASETS},
    "api_pulls": (
        "pull_id bigint, dataset string, run_date date, started_at timestamp, page_size int, max_pages int"
    ),
    "api_pages": (
        "request_id bigint, pull_id bigint, page_offset bigint, attempt int, http_status int, "
        "fetched_at timestamp, body string"
    ),
    "csv_files": "file_id bigint, dataset string, run_date date, landed_at timestamp, body string",
    "schema_snapshots": "file_name string, dataset string, captured_at timestamp, column_names array<string>",
    "column_specs": "spec_id bigint, dataset string, valid_from date, column_name string, value_type string",
    "state_codes": "state_code string, state_name string, region_name string",
    "retry_headers": "request_id bigint, retry_after string",
    "patient_stays": (
        "stay_id bigint, patient_id bigint, provider_ccn string, attending_npi string, drg_code string, "
        "admitted_on date, discharged_on date, age int"
    ),
}


class Tables(Protocol):
    """Interface for sources that read tables by name, such as an input folder or a warehouse."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


class InputFolder:
    """A folder that stores each input table as a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        """Return the path, so the instance can be passed wherever a path is expected."""
        return self.path

    @staticmethod
    def of(spark: SparkSession, data: "Data") -> "InputFolder":
        return data if isinstance(data, InputFolder) else InputFolder(spark, data)

    def built_model(self, name: str) -> DataFrame | None:
        """Return the materialized model, if any. Always None for a plain input folder."""
        return None

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path_of(name))

    def read(self, name: str) -> DataFrame:
        """Read a table and conform it to its declared schema.

        The stored columns are validated first, because applying the schema on read would silently
        fill missing columns with nulls.
        """
        schema = StructType.fromDDL(SCHEMAS[name])
        df = self.spark.read.parquet(self.path_of(name))
        require_columns(df, schema.names, name)
        return df.to(schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table stored as a directory, creating it if needed."""
        df.to(StructType.fromDDL(SCHEMAS[name])).write.mode("append").parquet(
            self.path_of(name)
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"


# Query input: the path of an input folder, or ``LoadedInputs``.
type Data = str | InputFolder


class LoadedInputs(InputFolder):
    """Input tables whose raw claims and models are read from a warehouse when available."""

    def __init__(self, data: Data, warehouse: Warehouse):
        self._given = InputFolder.of(warehouse.spark, data)
        self._warehouse = warehouse
        super().__init__(warehouse.spark, self._given.path)

    def built_model(self, name: str) -> DataFrame | None:
        table = self._warehouse.table(name)
        return table.read() if table.exists() else self._given.built_model(name)

    def read(self, name: str) -> DataFrame:
        table = self._warehouse.table(name)
        is_raw = any(name == dataset.raw_table for dataset in DATASETS)
        return table.read() if is_raw and table.exists() else self._given.read(name)


class EmptyInputs:
    """A source of empty input tables, used to resolve the schemas of derived tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def read(self, name: str) -> DataFrame:
        return create_small_dataframe(self.spark, [], SCHEMAS[name])
