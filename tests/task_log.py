"""Collect task shuffle and memory metrics from Spark's event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import mkdtemp


@dataclass
class TaskMetrics:
    """Shuffle write totals across all tasks, and the highest peak execution memory of any task."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_memory: int = 0


@contextmanager
def task_usage(spark, parent):
    """Yield metrics for the tasks run inside the `with` block; values are populated on exit."""
    log_dir = Path(mkdtemp(dir=parent))
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "usage",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    metrics = TaskMetrics()
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "usage").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    shuffle_writes = [task["Shuffle Write Metrics"] for task in task_metrics]
    metrics.shuffled_rows = sum(
        write["Shuffle Records Written"] for write in shuffle_writes
    )
    metrics.shuffled_bytes = sum(
        write["Shuffle Bytes Written"] for write in shuffle_writes
    )
    metrics.task_memory = max(task["Peak Execution Memory"] for task in task_metrics)
