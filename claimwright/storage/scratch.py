"""Shared scratch storage for checkpoints and for jobs run without an output path."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimwright.errors import ClaimsError
from claimwright.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.RLock()


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted on exit."""
    return tempfile.TemporaryDirectory(
        prefix="claimwright-", ignore_cleanup_errors=True
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_path:
        return configured_path.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ClaimsError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    with _setup_lock:
        return f"file:{Path(_local_temp_folder().name).as_posix()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` or the shared folder, and delete it when the context exits."""
    path = f"{parent or shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and return it along with small aggregate metrics computed in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, *[column.alias(name) for name, column in aggregates.items()]
        )
    )
    return checkpointed, observation.get
