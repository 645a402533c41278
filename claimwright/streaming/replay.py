"""Backfill a streaming job's output tables by replaying historical input tables."""

import math
from functools import partial

from pyspark.sql import DataFrame

from claimwright.errors import ClaimsError
from claimwright.session import run_concurrently
from claimwright.sources.inputs import InputFolder
from claimwright.storage import files
from claimwright.streaming.job import StreamJob, read_feed_stream

DEFAULT_BATCHES = 3
BATCH_BYTES = 16 << 30


def _resolve_source_folder(
    job: StreamJob, history: InputFolder, table: str, batches: int
) -> str:
    """Return the source folder, which must stay the same for the lifetime of the job's checkpoint.

    A table stored as a folder is read in place, so files can be added at any time. A single-file table
    cannot grow and is split into batches once. Replacing that file later raises ``ClaimsError``.
    """
    spark = job.spark
    path = history.path_of(table)
    df = history.read(table).drop(*job.unused_columns)
    staging_folder = f"{job.warehouse.root}/stream_inbox/{job.name}/{table}"
    fingerprint = files.file_fingerprint(spark, path)
    source_id = fingerprint or "a folder"
    stored_source_id = files.read_metadata_file(spark, f"{staging_folder}/_source")
    if stored_source_id is None:
        if fingerprint:
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            ).parquet(staging_folder, "overwrite")
        files.write_note(spark, f"{staging_folder}/_source", source_id)
    elif stored_source_id != source_id:
        raise ClaimsError(
            f"{path} was exchanged after it was streamed; make a table that grows a folder of files"
        )
    return staging_folder if fingerprint else path


def _read_table_stream(
    job: StreamJob, history: InputFolder, table: str, batches: int
) -> DataFrame:
    batches = max(
        batches,
        math.ceil(files.total_bytes(job.spark, history.path_of(table)) / BATCH_BYTES),
    )
    folder = _resolve_source_folder(job, history, table, batches)
    files_per_batch = math.ceil(
        files.count_glob_matches(job.spark, f"{folder}/*.parquet") / batches
    )
    return read_feed_stream(job.spark, folder, table, files_per_batch)


def replay(
    job: StreamJob, history: InputFolder, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream all unprocessed feed rows through the job and return its output table.

    Large feeds use more than ``batches`` micro-batches. The job is stopped and restarted after its first
    batch, so checkpoint recovery failures surface immediately rather than hours later.
    """
    streams = run_concurrently(
        job.spark,
        [
            partial(_read_table_stream, job, history, table, batches)
            for table in job.feeds
        ],
    )
    job.run_one_batch(*streams)
    job.start(*streams).awaitTermination()
    return job.result()
