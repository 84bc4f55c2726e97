"""Collect shuffle metrics and physical plan operators for a code block from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Shuffle write totals and plan operators across all Spark jobs in a code block."""

    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    operators: set[str] = field(default_factory=set)

    def add(self, event: dict) -> None:
        """Update the metrics from one event log entry."""
        if metrics := event.get("Task Metrics"):
            self.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            self.shuffled_rows += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        while nodes:
            node = nodes.pop()
            self.operators.add(node["nodeName"])
            nodes += node["children"]


@contextmanager
def record_traffic(spark: SparkSession, folder: Path) -> Iterator[JobMetrics]:
    """Log Spark events to a new directory. The yielded metrics are populated on context exit."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = JobMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events", encoding="utf-8") as event_log:
        for line in event_log:
            metrics.add(json.loads(line))
