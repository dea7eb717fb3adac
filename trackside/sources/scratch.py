"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
Spark an accurate size for planning the next join. Each scratch folder has a unique random name and
is deleted when the application exits, or earlier with ``scratch_scope``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trackside.errors import SettingsError
from trackside.session import is_local
from trackside.sources.filesystem import resolve_hadoop_path

_scoped_folders: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise SettingsError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackside-"))
    return sc.getCheckpointDir()


def create_persistent_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that outlives the application, and return its full URI."""
    name = f"trackside-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, f"{_get_checkpoint_dir(spark)}/{name}")
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted on exit, and return its full URI."""
    folder = create_persistent_folder(spark, purpose)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append((fs, hadoop_path))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Required for streaming jobs."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        _delete_folders(created_folders)


class RollingScratchStore:
    """Scratch space for iterative jobs where each step needs only the previous step's tables."""

    def __init__(self):
        self._previous = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Delete the previous step's scratch folders once this block succeeds."""
        created_folders = []
        parent_scope = _scoped_folders.get()
        token = _scoped_folders.set(created_folders)
        try:
            yield
        finally:
            _scoped_folders.reset(token)
            if parent_scope is not None:
                parent_scope.extend(created_folders)
        _delete_folders(self._previous)
        self._previous = created_folders


def _delete_folders(folders: list) -> None:
    for fs, hadoop_path in folders:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "table")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` with ``store`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return store(df.observe(observation, *metric_exprs)), observation.get
