"""Parsing of CSV files stored in a table column, whole or in parts, using each file's own header.

Spark's CSV reader applies one header to all files and does not expose a record's field count,
so file bodies are split with built-in regex functions instead.
"""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.datasets import ALL_RAW_COLUMNS, DATASETS, Dataset
from claimwright.functions.text import lower_name
from claimwright.operators.frames import repartition_small_scan
from claimwright.operators.running import preceding_rows_window
from claimwright.operators.sizing import broadcast_if_small
from claimwright.schemas.validation import with_schema_validation
from claimwright.sources.landing import year_or_run_year
from claimwright.storage.scratch import checkpoint

# RFC 4180: records end at an unquoted line break and fields end at an unquoted comma. A quote
# that does not open a field is treated as a literal, so it can only corrupt its own record.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:(?<![^,\n]){QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
_FIELD_PATTERN = rf"\G({QUOTED_FIELD_PATTERN}|[^,]*+),"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_RECORDS_PER_BLOCK = 10_000


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _split_whole_files(files: DataFrame) -> DataFrame:
    body = F.col("body")
    text = F.when(
        body.startswith(_BYTE_ORDER_MARK), F.expr("substring(body, 2)")
    ).otherwise(body)
    with_lines = repartition_small_scan(files, "file_id").withColumn(
        "lines", F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    )
    return with_lines.selectExpr(
        "*",
        "get(lines, 0) AS header",
        "size(lines) AS line_count",
        "0L AS lines_before",
        "true AS is_first",
    )


def _split_file_parts(parts: DataFrame) -> DataFrame:
    with_lines = checkpoint(
        parts.withColumn(
            "lines", F.regexp_extract_all("body", F.lit(_RECORD_PATTERN), 0)
        ).drop("body")
    )
    # The windows process only one small metadata row per part.
    preceding_window = preceding_rows_window(["file_id"], ["part"])
    file_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    part_metadata = with_lines.selectExpr(
        "file_id", "part", "get(lines, 0) AS first_line", "size(lines) AS size"
    ).select(
        "file_id",
        "part",
        F.first("first_line", ignorenulls=True).over(file_window).alias("header"),
        F.sum("size").over(file_window).alias("line_count"),
        F.zeroifnull(F.sum("size").over(preceding_window)).alias("lines_before"),
        (F.count("*").over(preceding_window) == 0).alias("is_first"),
    )
    return with_lines.join(broadcast_if_small(part_metadata), ["file_id", "part"])


class CsvDeliveries:
    """CSV files with validation results for each file and for each record of an accepted file.

    If there is a ``part`` column, a file spans multiple rows ordered by it, each holding complete records.
    """

    def __init__(self, files: DataFrame):
        self.files = files

    @cached_property
    def _lines(self) -> DataFrame:
        """One row per record of an accepted file, plus one placeholder row per rejected file.

        Records matching the header's field count are parsed into ``fields``; the rest keep their raw ``line``.
        """
        with_lines = (
            _split_file_parts(self.files)
            if "part" in self.files.columns
            else _split_whole_files(self.files)
        )
        columns = F.transform(
            _split_fields(F.col("header")),
            lambda name: lower_name(_unquote_field(name)),
        )
        metadata_columns = [
            "file_id",
            "dataset",
            "run_date",
            "landed_at",
            "status",
            "missing_columns",
            "places",
        ]
        column_indexes = F.transform(
            F.lit(ALL_RAW_COLUMNS),
            lambda name: F.array_position("columns", name).cast("int") - 1,
        )
        records = F.posexplode_outer(
            F.expr("IF(status = 'accepted', lines, NULL)")
        ).alias("position", "line")
        matches_field_count = F.expr("array_size(fields) = field_count")
        num_partitions = int(
            self.files.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return checkpoint(
            with_schema_validation(with_lines.withColumn("columns", columns))
            .withColumn(
                "status",
                F.expr(
                    "IF(status = 'unknown_dataset' OR line_count > 1, status, 'empty')"
                ),
            )
            .where("is_first OR status = 'accepted'")
            .withColumns(
                {"places": column_indexes, "field_count": F.array_size("columns")}
            )
            .select(*metadata_columns, "field_count", "lines_before", records)
            .withColumn("record_number", F.expr("lines_before + position - 1"))
            .where("status <> 'accepted' OR record_number >= 0")
            # Repartition by record block to spread a large file across tasks.
            .repartition(
                num_partitions,
                "file_id",
                F.expr(f"record_number div {_RECORDS_PER_BLOCK}"),
            )
            .withColumn("fields", _split_fields(F.col("line")))
            .select(
                *metadata_columns,
                "record_number",
                F.when(
                    matches_field_count, F.transform("fields", _unquote_field)
                ).alias("fields"),
                F.when(~matches_field_count, F.col("line")).alias("line"),
            )
        )

    def verdicts(self) -> DataFrame:
        """Return one row per file with its validation ``status`` and rejected record count."""
        return self._lines.groupBy("file_id", "status").agg(
            F.count("line").alias("rejected_count")
        )

    def refusals(self) -> DataFrame:
        """Return rejected files and records whose field count differs from the header's, each with a reason."""
        return self._lines.where("fields IS NULL").selectExpr(
            "file_id",
            "dataset",
            "run_date",
            "IF(status = 'accepted', 'field_count', status) AS reason",
            "missing_columns",
            "record_number",
            "line",
        )

    def records(self, dataset: Dataset) -> DataFrame:
        """Return the dataset's well-formed records in its raw columns. Empty and missing fields are null."""
        values = {
            name: F.expr(
                f"nullif(get(fields, places[{ALL_RAW_COLUMNS.index(name)}]), '')"
            )
            for name in dataset.raw_columns
        }
        values["year"] = year_or_run_year(values["year"])
        return self._lines.where(
            (F.col("dataset") == dataset.name) & F.isnotnull("fields")
        ).select(
            "file_id",
            "record_number",
            "run_date",
            *[value.alias(name) for name, value in values.items()],
            F.col("landed_at").alias("received_at"),
        )

    def all_records(self) -> DataFrame:
        """Union the ``records`` of both datasets, adding a ``dataset`` column and null-filling missing columns."""
        dataset_dfs = (
            self.records(dataset).withColumn("dataset", F.lit(dataset.name))
            for dataset in DATASETS
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dataset_dfs
        )
