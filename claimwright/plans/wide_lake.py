"""Lake tables with schema evolution that retain every source column, including added and dropped ones."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import Dataset
from claimwright.sources.json_pages import page_values
from claimwright.sources.landing import LandingZone, year_or_run_year
from claimwright.storage.tables import Warehouse

_PARTITION_COLUMNS = ["lake_year", "dataset", "run_date"]
_RESERVED_COLUMNS = ["pull_id", "record_number", *_PARTITION_COLUMNS]
_ESCAPE_PREFIX = "_key_"


def encode_column_name(key: str) -> str:
    """Return the column name for a source key, hex-encoding keys that are reserved or not plain identifiers."""
    is_safe = re.fullmatch("[a-z][a-z0-9_]*", key) and key not in _RESERVED_COLUMNS
    return key if is_safe else _ESCAPE_PREFIX + key.encode().hex()


def decode_column_name(column: str) -> str:
    """Return the source key for a column name. Inverse of ``encode_column_name``."""
    return (
        bytes.fromhex(column.removeprefix(_ESCAPE_PREFIX)).decode()
        if column.startswith(_ESCAPE_PREFIX)
        else column
    )


class WideLake:
    """Lake table for one dataset, with a string column for each lowercased source key seen in any run.

    Adding a column only extends the table schema. Existing files are not rewritten and return null for it.
    """

    def __init__(self, warehouse: Warehouse, dataset: Dataset):
        self.dataset = dataset
        self.table = warehouse.table(f"wide_lake_{dataset.name}", _PARTITION_COLUMNS)

    def keys(self) -> list[str]:
        """Return the source keys of the table's data columns."""
        columns = self.table.read().columns if self.table.exists() else []
        return [
            decode_column_name(column)
            for column in columns
            if column not in _RESERVED_COLUMNS
        ]

    def land(self, zone: LandingZone) -> None:
        """Overwrite the partitions for the landing zone's run dates with the records from its accepted pulls."""
        dataset_filter = F.col("dataset") == self.dataset.name
        # Both collects are small: one row per table column and one per calendar day, respectively.
        source_keys = (
            zone.accepted_pulls.where(dataset_filter)
            .select(F.explode("columns"))
            .distinct()
            .collect()
        )
        partitions = (
            zone.pulls.where(dataset_filter)
            .select(F.year("run_date"), "dataset", "run_date")
            .distinct()
            .collect()
        )
        keys = sorted({"year", *self.keys(), *(key for (key,) in source_keys)})
        values = {key: F.col("record")[index] for index, key in enumerate(keys)}
        values["year"] = year_or_run_year(values["year"])
        pages = zone.accepted_pages(self.dataset)
        records = pages.select(
            "*", F.posexplode(page_values("body", keys)).alias("position", "record")
        ).select(
            "pull_id",
            F.expr("first_record + position AS record_number"),
            *[value.alias(encode_column_name(key)) for key, value in values.items()],
            F.year("run_date").alias("lake_year"),
            "dataset",
            "run_date",
        )
        self.table.replace_partitions(records, partitions)

    def column_profile(self) -> DataFrame:
        """Return the record count, non-null count, distinct count, min and max per run and column."""
        keys = self.keys()
        values = F.array(*[F.col(encode_column_name(key)) for key in keys])
        unpivoted = self.table.read().select(
            "dataset", "run_date", F.posexplode(values).alias("place", "value")
        )
        return (
            unpivoted.groupBy(*unpivoted.columns)
            .count()
            .groupBy(
                "dataset", "run_date", F.lit(keys)[F.col("place")].alias("column_name")
            )
            .agg(
                F.expr("sum(count) AS record_count"),
                F.expr("sum(IF(value IS NULL, 0, count)) AS value_count"),
                F.count("value").alias("distinct_count"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
        )
