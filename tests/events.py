"""Helpers for capturing and inspecting the Spark event log for a block of code."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with the block's Spark events on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    events = []
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / log_name).read_text().splitlines()))


def get_peak_task_memory(events: list[dict]) -> int:
    """Return the highest peak execution memory (sorts, joins and aggregations) of any task."""
    return max(
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )


def count_shuffled_rows(events: list[dict]) -> int:
    """Return the total number of shuffle records written across all tasks."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def check_writes_sorted_by(events: list[dict], column: str) -> list[bool]:
    """Return, for each plan that writes files, whether the last operator before the write sorts by ``column``."""

    def flatten_plan(plan: dict) -> list[str]:
        root = (
            []
            if plan["nodeName"].startswith("WholeStageCodegen")
            else [plan["simpleString"]]
        )
        return root + [
            node for child in plan["children"] for node in flatten_plan(child)
        ]

    plans = [
        flatten_plan(event["sparkPlanInfo"])
        for event in events
        if "sparkPlanInfo" in event
    ]
    write_inputs = [
        plan[plan.index("WriteFiles") + 1] for plan in plans if "WriteFiles" in plan
    ]
    return [node.startswith("Sort ") and f"{column}#" in node for node in write_inputs]
