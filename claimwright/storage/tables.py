"""Parquet-backed tables, written so that an interrupted job can safely be rerun.

Full overwrites alternate between two version folders. Data is written to the inactive folder, and the
metadata that makes it current is committed last, so an interruption leaves either all old or all new rows.
Individual partitions use Spark's dynamic partition overwrite, which swaps them in on job commit.
"""

import json
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwright.errors import ClaimsError
from claimwright.operators.versions import MergeSpec
from claimwright.session import set_default_conf
from claimwright.storage import files
from claimwright.storage.scratch import new_scratch_path

# Values of the leading partition columns, one tuple per partition or group of partitions.
type Scope = Iterable[Sequence]

BATCHES_PER_COMPACTION = 32

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 48

_SCHEMA_FILE = "_schema.json"
_EMPTIED_MARKER = "_emptied"
_VERSION_FOLDERS = ("version_a", "version_b")
_REDO_SUFFIX = "_redo"
_NON_TABLE_FOLDERS = ("lake", "stream_inbox", "stream_progress")


class _TableVersion(NamedTuple):
    """A committed table version. The version with the highest generation is current."""

    generation: int
    folder: str
    note: dict


class Table:
    """A Parquet table that exists once a write has committed its schema file alongside the data.

    With ``merge``, it is maintained through ``add_changes``, and its last partition column must be ``batch_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        merge: MergeSpec | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.merge = merge

    def _current(self) -> _TableVersion:
        current = _TableVersion(0, self.path, {})
        for folder in (
            self.path,
            *(f"{self.path}/{name}" for name in _VERSION_FOLDERS),
        ):
            # Missing or truncated metadata means the folder has no committed write.
            with suppress(json.JSONDecodeError):
                metadata = json.loads(
                    files.read_metadata_file(self.spark, f"{folder}/{_SCHEMA_FILE}")
                    or ""
                )
                if metadata.get("generation", 0) >= current.generation:
                    current = _TableVersion(
                        metadata.get("generation", 0), folder, metadata
                    )
        return current

    def exists(self) -> bool:
        return bool(self._current().note)

    def folder(self) -> str:
        """Return the folder containing the current version's Parquet files."""
        return self._current().folder

    def _scan(self, version: _TableVersion) -> DataFrame:
        if not version.note:
            raise ClaimsError(f"the table {self.path} has not been built")
        schema = StructType.fromJson(version.note)
        return (
            self.spark.read.schema(schema)
            .parquet(version.folder)
            .selectExpr(*map("`{}`".format, schema.names))
        )

    def read(self) -> DataFrame:
        """Read the table with its original column order and types, merging any change batches."""
        version = self._current()
        df = self._scan(version)
        merge_args = version.note.get("merge")
        return MergeSpec(*merge_args).apply(df).drop("batch_id") if merge_args else df

    def _writer(self, rows: DataFrame, mode: str) -> DataFrameWriter:
        """Build a writer with one open file per partition, so tasks sort only when they hit the open file limit."""
        set_default_conf(rows.sparkSession, OPEN_FILES_SETTING, _MAX_OPEN_FILES)
        return rows.write.partitionBy(*self.partition_by).mode(mode)

    def append(self, rows: DataFrame) -> None:
        version = self._current()
        self._writer(rows, "append").parquet(version.folder)
        self._finish(version, rows)

    def replace(self, rows: DataFrame) -> "Table":
        """Atomically overwrite the table with ``rows``, which may be derived from the table itself."""
        current = self._current()
        inactive_folder = next(
            folder
            for name in _VERSION_FOLDERS
            if (folder := f"{self.path}/{name}") != current.folder
        )
        self._writer(rows, "overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(inactive_folder)
        self._finish(_TableVersion(current.generation + 1, inactive_folder, {}), rows)
        return self

    def replace_partitions(self, rows: DataFrame, scope: Scope = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the other partitions in ``scope``."""
        version = self._current()
        old_files = list(self._one_file_per_filled_partition(version.folder, scope))
        self._writer(rows, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(version.folder)
        for old_file in old_files:
            if files.exists(self.spark, old_file):
                partition = posixpath.dirname(old_file)
                rows.drop(*self.partition_by).limit(0).write.mode("overwrite").parquet(
                    partition
                )
                files.write_note(self.spark, f"{partition}/{_EMPTIED_MARKER}", "")
        self._finish(version, rows)

    def add_changes(self, rows: DataFrame, batch_id: int) -> None:
        """Append a change batch without rewriting earlier ones; a replayed batch overwrites its own output.

        Batches are merged on read, and earlier ones are periodically compacted to limit their number.
        Every file is sorted by the merge keys, so selective key lookups skip most Parquet pages.
        """

        def with_batch_id(df: DataFrame, target_batch_id: int) -> DataFrame:
            return df.withColumn("batch_id", F.lit(target_batch_id).cast("bigint"))

        version = self._current()
        changes = with_batch_id(rows, batch_id)
        sort_columns = [*self.partition_by, *self.merge.keys]
        if not version.note:
            self.replace(changes.sortWithinPartitions(sort_columns))
        elif batch_id % BATCHES_PER_COMPACTION:
            self.replace_partitions(changes.sortWithinPartitions(sort_columns))
        else:
            compacted = self.merge.apply(
                self._scan(version).where(F.col("batch_id") < batch_id)
            )
            self.replace(
                with_batch_id(compacted, batch_id - 1)
                .unionByName(changes)
                .sortWithinPartitions(sort_columns)
            )

    def next_batch_id(self) -> int:
        """Return an ID greater than all stored batch IDs, for changes that do not come from a stream."""
        partition_globs = [f"{column}=*" for column in self.partition_by]
        batch_folders = files.glob_paths(
            self.spark, posixpath.join(self.folder(), *partition_globs)
        )
        return (
            max((int(folder.rpartition("=")[2]) for folder in batch_folders), default=0)
            + 1
        )

    def revise(
        self, change_id: str, build_rows: Callable[[], DataFrame], scope: Scope = ()
    ) -> None:
        """Idempotently overwrite partitions with rows derived from those same partitions.

        The rows cannot be recomputed once the overwrite has begun, so they are first staged in a
        redo table. The next call completes an interrupted overwrite from that copy, and
        repeating the latest ``change_id`` has no further effect.
        """
        redo = Table(self.spark, self.path + _REDO_SUFFIX)
        change_json = files.read_metadata_file(
            self.spark, f"{redo.folder()}/_change.json"
        )
        if change_json:
            last_change = json.loads(change_json)
            if not files.exists(self.spark, f"{redo.folder()}/_applied"):
                self._apply(redo, last_change["scope"])
            if last_change["id"] == change_id:
                return
        scope = [[str(value) for value in values] for values in scope]
        redo.replace(build_rows())
        files.write_note(
            self.spark,
            f"{redo.folder()}/_change.json",
            json.dumps({"id": change_id, "scope": scope}),
        )
        self._apply(redo, scope)

    def _apply(self, redo: "Table", scope: Scope) -> None:
        self.replace_partitions(redo.read(), scope)
        files.write_note(self.spark, f"{redo.folder()}/_applied", "")

    def _finish(self, version: _TableVersion, rows: DataFrame) -> None:
        metadata = rows.schema.toNullable().jsonValue() | {
            "generation": version.generation,
            "merge": self.merge,
        }
        if json.dumps(metadata) != json.dumps(version.note):
            files.write_note(
                self.spark, f"{version.folder}/{_SCHEMA_FILE}", json.dumps(metadata)
            )

    def _one_file_per_filled_partition(
        self, folder: str, scope: Scope
    ) -> Iterator[str]:
        """Yield one data file per non-empty partition in ``scope``.

        If the file still exists after a dynamic overwrite, its partition received no new rows.
        """
        for values in scope if files.exists(self.spark, folder) else ():
            partition_spec = dict(zip(self.partition_by, values))
            partition_globs = [
                f"{column}={partition_spec.get(column, '*')}"
                for column in self.partition_by
            ]
            for partition in files.glob_paths(
                self.spark, posixpath.join(folder, *partition_globs)
            ):
                data_file = files.first_glob_match(self.spark, f"{partition}/*.parquet")
                if data_file and not files.exists(
                    self.spark, f"{partition}/{_EMPTIED_MARKER}"
                ):
                    yield data_file


class Warehouse:
    """A folder of named tables, defaulting to a new folder in shared scratch storage.

    Jobs overwrite tables in it, so the root must be new, empty or an existing warehouse. Any other
    folder is rejected to avoid overwriting unrelated data.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        marker = f"{self.root}/_warehouse"
        if not files.exists(spark, marker):
            if files.first_glob_match(spark, f"{self.root}/*"):
                raise ClaimsError(f"{self.root} is neither empty nor a warehouse")
            files.write_note(spark, marker, "")

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        merge: MergeSpec | None = None,
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", partition_by, merge)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        return self.table(name, partition_by).replace(rows).read()

    def table_names(self, prefix: str = "") -> Iterator[str]:
        """The name of every stored table, such as ``stg_providers`` or ``report/eda_correlations``."""
        for folder in files.list_subfolders(self.spark, f"{self.root}/{prefix}"):
            name = prefix + folder
            if (
                name not in _NON_TABLE_FOLDERS
                and folder not in _VERSION_FOLDERS
                and _REDO_SUFFIX not in name
            ):
                yield from (
                    [name]
                    if self.table(name).exists()
                    else self.table_names(f"{name}/")
                )
