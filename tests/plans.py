"""Helpers for inspecting Spark query plans and task metrics."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_write_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet or CSV in the block."""
    plans = []

    def patch_writer(method_name: str):
        original = getattr(DataFrameWriter, method_name)

        def write(writer: DataFrameWriter, *args, **kwargs):
            plans.append(physical_plan(writer._df))
            return original(writer, *args, **kwargs)

        return patch.object(DataFrameWriter, method_name, write)

    with patch_writer("parquet"), patch_writer("csv"):
        yield plans


def count_rows_read(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run ``action`` and return the number of rows its tasks read from files.

    The count comes from a Spark event log written to ``log_dir``, which must not exist yet.
    """
    log_dir.mkdir()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if event.get("Task Metrics")
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
