"""Parquet tables written incrementally in numbered batches, for restartable jobs.

Each batch is a folder that is committed only once Spark writes its ``_SUCCESS`` marker. Writes
are idempotent: replaying a committed batch changes nothing, so no rows are lost or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trackside.errors import BadDataError
from trackside.operators.columns import create_empty_df
from trackside.operators.dedup import last_per_key
from trackside.sinks.slots import (
    ROWS_PER_PAGE,
    BUCKET_COLUMN,
    LookupKeys,
    sort_by_bucket,
)
from trackside.sources import filesystem

SNAPSHOT_INTERVAL = 32


class BatchTable:
    """An append-only table of batches, optionally ``indexed_by`` a key for ``LookupKeys`` reads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        indexed_by: Sequence[str] = (),
        rows_per_page: int = ROWS_PER_PAGE,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._indexed_by = indexed_by
        self._rows_per_page = rows_per_page

    def batch_ids(self, after: int = -1) -> list[int]:
        """Return committed batch ids above ``after``, oldest first, without checking the rest."""
        started_ids = (
            filesystem.extract_path_numbers(self.spark, self.path, "batch-*")
            if after >= 0
            else []
        )
        id_alternatives = ",".join(
            f"{batch_id:06d}" for batch_id in started_ids if batch_id > after
        )
        pattern = (
            f"batch-{{{id_alternatives}}}/_SUCCESS"
            if after >= 0
            else "batch-*/_SUCCESS"
        )
        return filesystem.extract_path_numbers(self.spark, self.path, pattern)

    def next_batch_id(self) -> int:
        """Return the id following the last committed batch."""
        started_ids = filesystem.extract_path_numbers(self.spark, self.path, "batch-*")
        return next(filter(self.has, reversed(started_ids)), -1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return filesystem.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if self.has(batch_id):
            # Streaming state is only saved when the batch is evaluated, so evaluate replays too.
            df.write.format("noop").mode("append").save()
            return self.read([batch_id])
        df = df.select(self.schema.names)
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self._indexed_by:
            df = sort_by_bucket(df, self._indexed_by)
            options["parquet.page.row.count.limit"] = self._rows_per_page
        df.write.options(**options).parquet(self._folder(batch_id), mode="overwrite")
        return self.read([batch_id])

    def read(
        self, batch_ids: Sequence[int] | None = None, only: LookupKeys | None = None
    ) -> DataFrame:
        """Read the given batches, or all committed ones by default. Corrupt files fail the read."""
        folders = [
            self._folder(i)
            for i in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(BUCKET_COLUMN, LongType())])
        )
        stored_df = reader.option("ignoreCorruptFiles", "false").parquet(*folders)
        return (only.select_from(stored_df) if only else stored_df).select(
            self.schema.names
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:06d}"


class UpsertTable:
    """A merge-on-read table with one row per key, updated by batches of upserts.

    A batch writes only its own rows, so its cost does not grow with the table. Periodically a
    batch is written as a full snapshot instead, and readers skip anything before the latest one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        indexed_by: Sequence[str] = (),
    ):
        versioned_schema = StructType([*schema, StructField("_batch", LongType())])
        self._changes = BatchTable(
            spark, f"{path}/changes", versioned_schema, indexed_by
        )
        self._snapshots = BatchTable(
            spark, f"{path}/snapshots", versioned_schema, indexed_by
        )
        self._keys = keys
        self._snapshot_every = snapshot_every

    def last_batch_id(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return self._live_batches()[-1]

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key and return the batch's stored rows.

        A committed batch is not rewritten. A new batch with an id below the latest is rejected,
        since previously written rows would take precedence over its own.
        """
        df = df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        live_ids = self._live_batches()
        if batch_id <= live_ids[-1]:
            tables_with_batch = [
                table
                for table in (self._changes, self._snapshots)
                if table.has(batch_id)
            ]
            if not tables_with_batch:
                raise BadDataError(
                    f"Batch {batch_id} cannot follow batch {live_ids[-1]}."
                )
            stored_df = tables_with_batch[0].append(batch_id, df)
        elif len(live_ids) < self._snapshot_every:
            stored_df = self._changes.append(batch_id, df)
        else:
            snapshot_df = self._latest(self._versions(live_ids).unionByName(df))
            stored_df = self._snapshots.append(batch_id, snapshot_df)
        return stored_df.filter(F.col("_batch") == batch_id).drop("_batch")

    def read(self, only: LookupKeys | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered on the index key by ``only``."""
        return self._latest(self._versions(self._live_batches(), only)).drop("_batch")

    def _live_batches(self) -> list[int]:
        """Return the latest snapshot id (or -1), followed by the ids of later change batches."""
        snapshot_id = self._snapshots.next_batch_id() - 1
        return [snapshot_id, *self._changes.batch_ids(after=snapshot_id)]

    def _versions(
        self, live_ids: Sequence[int], only: LookupKeys | None = None
    ) -> DataFrame:
        changes = self._changes.read(live_ids[1:], only)
        return (
            changes.union(self._snapshots.read(live_ids[:1], only))
            if live_ids[0] >= 0
            else changes
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self._keys, ["_batch"])
