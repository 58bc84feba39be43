"""Helpers for collecting Spark execution metrics, such as rows scanned and job counts."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows its file scans read after data skipping."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        return sum(sum_scan_rows(children.apply(i)) for i in range(children.size()))

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def run_and_count_jobs(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, int]:
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def count_rows_read_by_source(
    spark: SparkSession, action: Callable[[], object], log_dir: Path, *sources: str
) -> list[int]:
    """Run ``action`` and return the total number of rows scanned from each source.

    Each source is a path substring, or ``InMemoryTableScan`` for cached data.
    """
    scan_sources, row_counts = {}, Counter()

    def find_scans(node: dict) -> None:
        for metric in node["metrics"]:
            if "Scan" in node["nodeName"] and metric["name"] == "number of output rows":
                scan_sources[metric["accumulatorId"]] = node["metadata"].get(
                    "Location", node["nodeName"]
                )
        for child in node["children"]:
            find_scans(child)

    with _capture_event_log(spark, log_dir):
        action()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if "sparkPlanInfo" in event:
            find_scans(event["sparkPlanInfo"])
        elif event["Event"] == "SparkListenerTaskEnd":
            updates = event["Task Info"]["Accumulables"]
            row_counts.update(
                {
                    update["ID"]: int(update["Update"])
                    for update in updates
                    if update["ID"] in scan_sources
                }
            )
    return [
        sum(
            count
            for metric_id, count in row_counts.items()
            if source in scan_sources[metric_id]
        )
        for source in sources
    ]
