"""A file-based source that exposes JSON pages and CSV deliveries as landing zone tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.sources.csv_parts import split_on_record_boundaries
from claimwright.sources.inputs import Tables
from claimwright.sources.paging import HTTP_OK

_NO_LIMIT = 2**31 - 1


def _place(path_column: str) -> list[Column]:
    """Parse dataset, run date and file name from a path. A non-date folder fails the job instead of being skipped."""
    dataset, run_date, file_name = (
        F.split_part(path_column, F.lit("/"), F.lit(level)) for level in (-3, -2, -1)
    )
    return [
        dataset.alias("dataset"),
        run_date.cast("date").alias("run_date"),
        file_name.alias("file_name"),
    ]


class FileDrop:
    """A folder of ``<dataset>/<run date>/<page offset>.json`` and ``<dataset>/<run date>/<name>.csv`` files.

    Pages with the same dataset and run date form a pull. IDs are hashes of a file's relative path
    components, so they remain stable as more files arrive. All other tables are read from ``fallback``.

    A drop has no page limit, and its page size is inferred from its second offset. It ends at its last file,
    even if that is a full page. ``delivered_pages`` lets the landing zone reject a drop it cannot read in full.
    CSV files can be any size and are split into parts of about ``csv_part_lines`` lines.
    """

    def __init__(self, folder: str, fallback: Tables, csv_part_lines: int = 10_000):
        self.spark = fallback.spark
        self.folder = str(folder)
        self.others = fallback
        self.csv_part_lines = csv_part_lines

    def read(self, name: str) -> DataFrame:
        readers = {
            "api_pulls": self._pulls,
            "api_pages": self._pages,
            "csv_files": self._csv_files,
        }
        return readers[name]() if name in readers else self.others.read(name)

    def _load(self, file_format: str, extension: str, **options: str) -> DataFrame:
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*.{extension}", **options
        )
        return reader.format(file_format).load(self.folder)

    def _page_files(self) -> DataFrame:
        pages = self._load("binaryFile", "json").select(
            *_place("path"),
            F.col("modificationTime").alias("written_at"),
            F.expr("make_valid_utf8(string(content)) AS body"),
        )
        return pages.selectExpr(
            "*", "bigint(split_part(file_name, '.', 1)) AS page_offset"
        )

    def _pulls(self) -> DataFrame:
        runs = (
            self._page_files()
            .groupBy("dataset", "run_date")
            .agg(
                F.min("written_at").alias("started_at"),
                F.expr(
                    "min(page_offset) FILTER (WHERE page_offset > 0) AS second_offset"
                ),
                F.count("*").alias("delivered_pages"),
            )
        )
        return runs.selectExpr(
            "xxhash64(dataset, run_date) AS pull_id",
            "dataset",
            "run_date",
            "started_at",
            f"int(least(second_offset, {_NO_LIMIT})) AS page_size",
            f"{_NO_LIMIT} AS max_pages",
            "delivered_pages",
        )

    def _pages(self) -> DataFrame:
        sentinel_pages = self._pulls().selectExpr(
            "dataset",
            "run_date",
            "'' AS file_name",
            "started_at AS written_at",
            "'[]' AS body",
            "delivered_pages * page_size AS page_offset",
        )
        return (
            self._page_files()
            .unionByName(sentinel_pages)
            .selectExpr(
                "xxhash64(dataset, run_date, file_name) AS request_id",
                "xxhash64(dataset, run_date) AS pull_id",
                "page_offset",
                "1 AS attempt",
                f"{HTTP_OK} AS http_status",
                "written_at AS fetched_at",
                "body",
            )
        )

    def _csv_files(self) -> DataFrame:
        dataset, run_date, file_name = _place("_metadata.file_path")
        landed_at = F.col("_metadata.file_modification_time").alias("landed_at")
        file_metadata = F.struct(
            F.xxhash64(dataset, run_date, file_name).alias("file_id"),
            dataset,
            run_date,
            landed_at,
        )
        return split_on_record_boundaries(
            self._load("text", "csv", lineSep="\n"), file_metadata, self.csv_part_lines
        )
