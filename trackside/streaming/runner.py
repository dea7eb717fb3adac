"""Utilities for running streaming jobs and replaying existing tables as streams."""

import math
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from trackside.session import is_local, override_settings
from trackside.sources import filesystem
from trackside.sources.scratch import create_scratch_folder, scratch_scope
from trackside.sources.tables import load

_MIN_FILES_PER_BATCH = 4
_MAX_FILES_PER_BATCH = 5_000

# The jobs never evict state, so use RocksDB to keep it on disk instead of the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(Protocol):
    """Common interface for streaming jobs."""

    spark: SparkSession
    writers: list[DataStreamWriter]

    def read(self) -> DataFrame:
        """Return the current result from the job's output tables."""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read a folder of Parquet files as a stream, regardless of file age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(path)


def replay_table(
    spark: SparkSession, folder: str, table: str, *columns: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table, or selected columns, in micro-batches to backfill a job.

    The table is read in place if it has at least ``n_batches`` files. Otherwise it is first split
    into smaller files in a scratch folder.
    """
    path = f"{folder}/{table}.parquet"
    source_df = load(spark, folder, table).select(list(columns) or "*")
    if filesystem.count_files(spark, path, "*.parquet") < n_batches:
        path = create_scratch_folder(spark, "replay")
        rows_per_file = math.ceil(
            source_df.count() / (n_batches * _MIN_FILES_PER_BATCH)
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, mode="append"
        )
    n_files = filesystem.count_files(spark, path, "*.parquet")
    files_per_batch = min(math.ceil(n_files / n_batches), _MAX_FILES_PER_BATCH)
    return read_parquet_stream(spark, path, source_df.schema, files_per_batch)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``batch_handler(batch_df, batch_id)``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def build_append_writer(
    stream_df: DataFrame, checkpoint: str, path: str
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table with exactly-once semantics."""
    return stream_df.writeStream.format("parquet").options(
        checkpointLocation=checkpoint, path=path
    )


def start(job: StreamingJob, **trigger: str | bool) -> list[StreamingQuery]:
    """Start or resume a job with a trigger such as ``processingTime="1 minute"``."""
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local(job.spark):
        # State partitions are never coalesced, and the default of 200 is too slow in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            job.spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if not job.spark.conf.get(name, None)
    }
    with override_settings(job.spark, missing_settings):
        return [writer.trigger(**trigger).start() for writer in job.writers]


def run_until_caught_up(job: StreamingJob) -> DataFrame:
    """Process all available data, stop the queries, and return the job's result."""
    queries = start(job, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return job.read()
