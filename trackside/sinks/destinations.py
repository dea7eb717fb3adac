"""Export destinations for output tables. Rows are always written from the executors."""

import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar, Protocol, runtime_checkable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
)

from trackside.errors import SettingsError
from trackside.functions.expressions import column
from trackside.operators.columns import create_empty_df
from trackside.operators.joins import lookup_join
from trackside.sources import filesystem
from trackside.sources.scratch import materialize_with_metrics

ROWS_PER_REQUEST = 500
MAX_CONNECTIONS = 32
ROW_ADDRESS_COLUMN = "_address"
_SPARK_TYPES = {"INTEGER": "bigint", "REAL": "double", "TEXT": "string"}


class Destination(Protocol):
    """The destination interface required by the export stage."""

    ignores_repeats: ClassVar[bool]
    """Whether appends with the same ``export_id`` are idempotent."""

    def append(self, table: str, df: DataFrame, export_id: str) -> int:
        """Append ``df`` to the table and return the number of rows sent."""


class ReadableDestination(Destination, Protocol):
    """A destination whose rows can be read back."""

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read all rows of the table, selecting the columns in ``schema``."""


@runtime_checkable
class EditableDestination(Destination, Protocol):
    """A destination that supports row-level deletes."""

    def held(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read the ``schema`` columns plus ``ROW_ADDRESS_COLUMN``. A missing table reads as empty."""

    def delete(self, table: str, addresses: DataFrame, export_id: str) -> None:
        """Delete the rows at the given addresses."""


class Database(ReadableDestination, Protocol):
    """A destination that can profile its tables."""

    def census(self, spark: SparkSession, table: str) -> list[tuple[str, int, int]]:
        """Return ``(name, row count, null count)`` for each column, computed in the database."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A relational database such as PostgreSQL.

    Each task commits once. If an executor is lost after committing but before reporting success,
    Spark resends that task's rows; a unique key on the target table turns this into an error.
    """

    url: str | None = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = MAX_CONNECTIONS
    ignores_repeats: ClassVar[bool] = False

    def __post_init__(self):
        if not self.url:
            raise SettingsError("The database's JDBC URL is missing.")

    def append(self, table: str, df: DataFrame, export_id: str) -> int:
        # Materialize first to compute the rows once at full parallelism, even with few write tasks.
        df, metrics = materialize_with_metrics(df, size=F.count("*"))
        writer = df.write.options(
            batchsize=ROWS_PER_REQUEST, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))
        return metrics["size"]

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read over one connection, unless the properties set ``partitionColumn`` and its bounds."""
        df = spark.read.jdbc(self.url, table, properties=dict(self.properties))
        return df.select(_cast_columns(schema))

    def census(self, spark: SparkSession, table: str) -> list[tuple[str, int, int]]:
        read_jdbc = partial(spark.read.jdbc, self.url, properties=dict(self.properties))
        names = read_jdbc(table).columns
        row_count, *null_counts = read_jdbc(
            f"({_build_profile_query(table, names)}) census"
        ).first()
        return [
            (name, row_count, n) for name, n in zip(names, null_counts, strict=True)
        ]


@dataclass(frozen=True)
class SqliteDatabase:
    """A SQLite database whose file is mounted at ``path`` on every executor.

    Tasks stage rows in parallel but commit serially, so this is meant for trial runs and extracts.
    Each task records its partition in the same transaction as its rows, so retries are idempotent.
    """

    path: str | None
    ignores_repeats: ClassVar[bool] = False

    def __post_init__(self):
        if not self.path:
            raise SettingsError("The database file's path is missing.")

    def connect(self) -> closing[sqlite3.Connection]:
        """Open a connection with a one-hour lock timeout."""
        return closing(sqlite3.connect(self.path, timeout=3600, isolation_level=None))

    def create(self, table: str, schema: StructType) -> None:
        """Create the table if it does not exist."""
        table_definition = (
            f"{_quote_identifier(table)} ({_sqlite_column_definitions(schema)})"
        )
        with self.connect() as conn:
            conn.execute(f"CREATE TABLE IF NOT EXISTS {table_definition}")
            conn.execute(
                "CREATE TABLE IF NOT EXISTS _delivered (part TEXT PRIMARY KEY)"
            )

    def append(self, table: str, df: DataFrame, export_id: str) -> int:
        self.create(table, df.schema)
        sqlite_types = {f.name: _sqlite_type(f.dataType) for f in df.schema}
        column_defs = _sqlite_column_definitions(df.schema)
        column_list = ", ".join(map(_quote_identifier, sqlite_types))
        stage_sql = (
            f"INSERT INTO temp.staged VALUES ({', '.join('?' * len(sqlite_types))})"
        )
        publish_sql = f"INSERT INTO main.{_quote_identifier(table)} ({column_list}) SELECT * FROM temp.staged"

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            idempotency_key = f"{export_id}/{table}/{TaskContext.get().partitionId()}"
            sent_count = 0
            with self.connect() as conn:
                conn.executescript(f"CREATE TEMP TABLE staged ({column_defs}); BEGIN")
                for batch in split_record_batches(batches):
                    values = [array.to_pylist() for array in batch.columns]
                    sent_count += conn.executemany(
                        stage_sql, zip(*values, strict=True)
                    ).rowcount
                conn.commit()
                conn.execute("BEGIN IMMEDIATE")
                if conn.execute(
                    "INSERT OR IGNORE INTO _delivered VALUES (?)", [idempotency_key]
                ).rowcount:
                    conn.execute(publish_sql)
                conn.commit()
            yield pa.record_batch({"sent": [sent_count]})

        sqlite_columns = [
            column(name).cast("string") if sqlite_type == "TEXT" else column(name)
            for name, sqlite_type in sqlite_types.items()
        ]
        return collect_sent_count(
            df.select(sqlite_columns).mapInArrow(write_partition, "sent bigint")
        )

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        return self.held(spark, table, schema).drop(ROW_ADDRESS_COLUMN)

    def held(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read rows and their addresses in parallel, partitioned by ``rowid`` range."""
        quoted_table = _quote_identifier(table)
        max_rowid = 0
        with self.connect() as conn:
            if conn.execute("SELECT 1 FROM pragma_table_info(?)", [table]).fetchone():
                (max_rowid,) = conn.execute(
                    f"SELECT ifnull(max(rowid), 0) FROM {quoted_table}"
                ).fetchone()
        column_list = ", ".join(
            f"{quoted_table}.{_quote_identifier(name)}" for name in schema.names
        )
        select_sql = f"SELECT {column_list}, rowid FROM {quoted_table} WHERE rowid > ? AND rowid <= ?"
        spark_types = [
            *(_SPARK_TYPES[_sqlite_type(f.dataType)] for f in schema),
            "bigint",
        ]
        storage_schema = StructType.fromDDL(
            ", ".join(f"c{i} {type_name}" for i, type_name in enumerate(spark_types))
        )
        arrow_schema = to_arrow_schema(storage_schema)
        stride = max_rowid // MAX_CONNECTIONS + ROWS_PER_REQUEST

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with self.connect() as conn:
                for start in (
                    start for batch in batches for start in batch["id"].to_pylist()
                ):
                    cursor = conn.execute(select_sql, [start, start + stride])
                    while rows := cursor.fetchmany(ROWS_PER_REQUEST):
                        yield pa.record_batch(
                            list(zip(*rows, strict=True)), schema=arrow_schema
                        )

        df = (
            spark.range(0, max_rowid, stride)
            .mapInArrow(read_partition, storage_schema)
            .toDF(*schema.names, ROW_ADDRESS_COLUMN)
        )
        return df.select(*_cast_columns(schema), ROW_ADDRESS_COLUMN)

    def delete(self, table: str, addresses: DataFrame, export_id: str) -> None:
        delete_sql = f"DELETE FROM {_quote_identifier(table)} WHERE rowid = ?"

        def delete_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with self.connect() as conn:
                for batch in split_record_batches(batches):
                    conn.execute("BEGIN IMMEDIATE")
                    conn.executemany(
                        delete_sql, zip(batch[ROW_ADDRESS_COLUMN].to_pylist())
                    )
                    conn.commit()
                    yield pa.record_batch({"sent": [len(batch)]})

        collect_sent_count(addresses.mapInArrow(delete_rows, "sent bigint"))

    def census(self, spark: SparkSession, table: str) -> list[tuple[str, int, int]]:
        with self.connect() as conn:
            cursor = conn.execute("SELECT name FROM pragma_table_info(?)", [table])
            names = [name for (name,) in cursor]
            row_count, *null_counts = conn.execute(
                _build_profile_query(_quote_identifier(table), names)
            ).fetchone()
        return [
            (name, row_count, n) for name, n in zip(names, null_counts, strict=True)
        ]


@dataclass(frozen=True)
class ParquetFolder:
    """A folder of Parquet tables, each partitioned by ``export_id``.

    Files are immutable. Deletes are recorded as tombstones under ``deleted_rows``, so a table that
    has been synchronised must be loaded with ``read``, which filters out the deleted rows.
    """

    path: str
    ignores_repeats: ClassVar[bool] = True

    def append(self, table: str, df: DataFrame, export_id: str) -> int:
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        writer.parquet(f"{self.path}/{table}/export_id={export_id}", mode="overwrite")
        return observation.get["rows"]

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read the ``schema`` columns from all exports of a table. Missing columns read as null."""
        return self.held(spark, table, schema).drop(ROW_ADDRESS_COLUMN)

    def held(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read the non-deleted rows, each addressed by its file name and row index."""
        table_path = f"{self.path}/{table}"
        tombstones_path = f"{self.path}/deleted_rows/{table}"
        if not filesystem.exists(spark, table_path):
            return create_empty_df(spark, schema).withColumn(
                ROW_ADDRESS_COLUMN, F.lit("")
            )
        df = spark.read.schema(schema).parquet(table_path, recursiveFileLookup=True)
        row_address = F.concat_ws("#", "_metadata.file_name", "_metadata.row_index")
        df = df.withColumn(ROW_ADDRESS_COLUMN, row_address)
        if not filesystem.exists(spark, tombstones_path):
            return df
        tombstones_df = spark.read.schema(f"{ROW_ADDRESS_COLUMN} string").parquet(
            tombstones_path, recursiveFileLookup=True
        )
        return lookup_join(df, tombstones_df, [ROW_ADDRESS_COLUMN], "anti")

    def delete(self, table: str, addresses: DataFrame, export_id: str) -> None:
        addresses.write.parquet(
            f"{self.path}/deleted_rows/{table}/{export_id}", mode="append"
        )


def split_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty slices of at most ``ROWS_PER_REQUEST`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_REQUEST):
            yield batch.slice(start, ROWS_PER_REQUEST)


def collect_sent_count(counts_df: DataFrame) -> int:
    """Run the write tasks and return the sum of their ``sent`` counts."""
    observation = Observation()
    # Observing the sum avoids a downstream shuffle, so completed tasks are never re-executed.
    writer = counts_df.observe(observation, F.sum("sent").alias("rows")).write
    writer.format("noop").mode("append").save()
    return observation.get["rows"] or 0


def _build_profile_query(table: str, names: list[str]) -> str:
    null_count_exprs = (
        f"count(CASE WHEN {_quote_identifier(name)} IS NULL THEN 1 END) AS n_{index}"
        for index, name in enumerate(names)
    )
    return f"SELECT count(*) AS n_rows, {', '.join(null_count_exprs)} FROM {table}"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _cast_columns(schema: StructType) -> list[Column]:
    return [column(f.name).cast(f.dataType).alias(f.name) for f in schema]


def _sqlite_column_definitions(schema: StructType) -> str:
    return ", ".join(
        f"{_quote_identifier(f.name)} {_sqlite_type(f.dataType)}" for f in schema
    )


def _sqlite_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType | BooleanType):
        return "INTEGER"
    return "REAL" if isinstance(data_type, DoubleType | FloatType) else "TEXT"
