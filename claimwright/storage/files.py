"""Helpers for listing folders and managing small metadata files on any file system Spark can write to."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def first_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path that matches a glob pattern, without fetching the others from the JVM."""
    fs, hadoop_path = resolve_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[0].getPath().toString() if statuses else None


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders."""
    fs, hadoop_path = resolve_path(spark, path)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def file_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a change-detection fingerprint of a file's size and modification time, or None for a folder."""
    fs, hadoop_path = resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        None
        if status.isDirectory()
        else f"{status.getLen()} bytes at {status.getModificationTime()}"
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within one file system. ``target`` must not already exist."""
    fs, target_path = resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"{source} could not be moved to {target}")


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file. Return None if it is missing or was left empty by an interrupted write."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode() or None
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
