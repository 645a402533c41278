"""Inspect the scans, sorts and shuffles of all jobs in a block of code using the Spark event log."""

import json
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)


class ScanLog:
    """Context manager that writes a Spark event log to ``log_dir`` while active."""

    def __init__(self, spark: SparkSession, log_dir: Path):
        log_dir.mkdir(exist_ok=True)
        spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
        self._file = log_dir / "events"
        self._context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        conf = self._context.getConf()
        conf.set("spark.eventLog.compress", "false").set(
            "spark.eventLog.rolling.enabled", "false"
        )
        self._listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            self._file.name,
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
        )

    def __enter__(self) -> "ScanLog":
        self._context.listenerBus().waitUntilEmpty()
        self._listener.start()
        self._context.addSparkListener(self._listener)
        return self

    def __exit__(self, *_) -> None:
        self._context.listenerBus().waitUntilEmpty()
        self._context.removeSparkListener(self._listener)
        self._listener.stop()

    def _events(self) -> list[dict]:
        return [json.loads(line) for line in self._file.read_text().splitlines()]

    def steps(self, node_name: str) -> list[str]:
        """Return the description of each physical plan node named ``node_name``, such as ``Sort``."""
        plans = (
            event["sparkPlanInfo"]
            for event in self._events()
            if "sparkPlanInfo" in event
        )
        return [
            node["simpleString"]
            for plan in plans
            for node in _iter_plan_nodes(plan)
            if node["nodeName"] == node_name
        ]

    def rows_shuffled(self) -> int:
        task_metrics = (
            event["Task Metrics"] for event in self._events() if "Task Metrics" in event
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    def most_rows_dealt_to_a_task(self) -> int:
        task_metrics = (
            event["Task Metrics"] for event in self._events() if "Task Metrics" in event
        )
        return max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )

    def rows_read(self, table_name: str) -> int:
        """Return the total output row count of scans whose path contains ``table_name``."""
        events = self._events()
        accumulator_ids = {
            metric["accumulatorId"]
            for event in events
            if "sparkPlanInfo" in event
            for node in _iter_plan_nodes(event["sparkPlanInfo"])
            if f"/{table_name}" in node["metadata"].get("Location", "")
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        tasks = (
            event["Task Info"]
            for event in events
            if event["Event"] == "SparkListenerTaskEnd"
        )
        updates = (update for task in tasks for update in task["Accumulables"])
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )
