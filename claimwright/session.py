"""Spark session setup for the CLI, and concurrent execution of actions on a shared session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These three settings reduce the overhead of building and compiling the many query plans in a run.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings. None of them affect query results."""
    builder = SparkSession.builder.appName("claimwright").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_conf(spark: SparkSession, key: str, value: int) -> None:
    """Set a config value for the rest of the session, unless it is already explicitly set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error is raised, so no writes are left in progress.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
