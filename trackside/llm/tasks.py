"""Helpers for processing Arrow batches with NumPy in Spark tasks, with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackside.llm.arrays import slice_by_budget

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays derived from a batch to fit in a core's CPU cache.
MAX_TEXT_BATCH_BYTES = 2**18
_BATCH_BYTES = 2**22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 512


class WorkerLocal(Generic[T]):
    """A value that is lazily initialized once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "value" not in state:
            state["value"] = cloudpickle.loads(state["build"])()
        return state["value"]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already configured.

    Each task holds several off-heap copies of a batch, in the JVM and in Python. At Spark's 64 MB
    default, text batches use hundreds of megabytes that no memory setting accounts for.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def split_batches(
    batches: Batches, column: str, max_bytes: int = MAX_TEXT_BATCH_BYTES
) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, or a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slice_by_budget(sizes + 1, max_bytes):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by an integer ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary column and the row offsets into them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows are the bytes of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, using Arrow for transfer."""
    configure_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(batches: Batches) -> Batches:
        for chunk in _chunk_rows(transform(_batches_to_tuples(batches))):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    return df.mapInArrow(transform_batches, spark_schema)


def _batches_to_tuples(batches: Batches) -> Iterator[tuple]:
    for batch in filter(len, batches):
        step = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            columns = batch.slice(start, step).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def _chunk_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += _BYTES_PER_ROW + sum(
            len(v) for v in row if isinstance(v, (str, bytes, np.ndarray))
        )
        if size >= _BATCH_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
