"""Collect shuffle, I/O and memory metrics for a workload from the Spark event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class WorkloadMetrics(NamedTuple):
    """Shuffle and I/O totals, the number of queries that parse JSON pages, and peak task memory."""

    shuffled_bytes: int
    written_bytes: int
    read_rows: int
    parsing_queries: int
    peak_task_bytes: int


def measure_workload(
    spark: SparkSession, base_dir: Path, action: Callable[[], object]
) -> WorkloadMetrics:
    """Run ``action`` with a dedicated event log under ``base_dir`` and aggregate task metrics."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(dir=base_dir))
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", attempt_id, log_uri, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))
    # Count only executions that start a job: wrapper commands repeat a query's plan but start none.
    execution_ids = {
        event.get("Properties", {}).get("spark.sql.execution.id") for event in events
    }
    queries = (
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    )
    plans = (
        q["physicalPlanDescription"]
        for q in queries
        if str(q["executionId"]) in execution_ids
    )
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return WorkloadMetrics(
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ),
        sum(task["Output Metrics"]["Bytes Written"] for task in task_metrics),
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        sum("from_json(StructField(page" in plan for plan in plans),
        max((task["Peak Execution Memory"] for task in task_metrics), default=0),
    )
