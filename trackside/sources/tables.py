"""Readers for named tables in a folder: ``<name>.parquet``, or ``<name>.csv`` between stages."""

from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField

from trackside.errors import MissingInputError
from trackside.schemas import COLUMN_TYPES, SCHEMAS
from trackside.session import run_concurrently
from trackside.sources import filesystem
from trackside.sources.csv_tables import try_parse, read_csv_text, parse_columns
from trackside.sources.deliveries import DATASETS, LOOKUPS
from trackside.sources.headers import PROCESSED_TABLES, with_internal_names

_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 64 * 2**10


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a Parquet table with its declared schema. No file is opened until the table is used."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def load_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``landed_files`` table, repartitioning it if it is small.

    File contents compress so well that even a few megabytes are expensive to process.
    """
    return repartition_if_small(load(spark, folder, "landed_files"), "file_id")


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition input whose files are too small to split, to parallelize costly per-row work."""
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) >= parallelism:
        return df
    size_bytes = sum(filesystem.total_bytes(spark, unquote(file)) for file in files)
    n_tasks = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    n_splits = max(len(files), size_bytes // _MIN_SPLIT_BYTES)
    return df.repartition(n_tasks, partition_key) if n_tasks > 2 * n_splits else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet or CSV table with all its columns, including undeclared ones."""
    return read_tables(spark, {name: folder})[name]


def read_tables(
    spark: SparkSession,
    folders: Mapping[str, str],
    types: Mapping[str, DataType] = COLUMN_TYPES,
) -> dict[str, DataFrame]:
    """Read each named table from its folder, or raise one error listing all missing tables.

    CSV columns are strings unless listed in ``types``; unparseable values become null.
    Published headers are renamed to internal column names.
    """
    paths = {name: find_table(spark, folder, name) for name, folder in folders.items()}
    if missing_tables := [
        f"{name} (in {folders[name]})" for name, path in paths.items() if not path
    ]:
        raise MissingInputError(f"Missing input tables: {', '.join(missing_tables)}")
    readers = [partial(_read, spark, name, path, types) for name, path in paths.items()]
    return dict(zip(paths, run_concurrently(spark, readers), strict=True))


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the table's Parquet or CSV path, or None if neither exists."""
    candidates = [f"{folder}/{name}.parquet", f"{folder}/{name}.csv"]
    return next((path for path in candidates if filesystem.exists(spark, path)), None)


def _read(
    spark: SparkSession, name: str, path: str, types: Mapping[str, DataType]
) -> DataFrame:
    def normalize_column_names(df: DataFrame) -> DataFrame:
        return with_internal_names(df, name) if name in PROCESSED_TABLES else df

    if path.endswith(".parquet"):
        return normalize_column_names(spark.read.parquet(path))
    header_to_name = DATASETS[name].columns if name in DATASETS else None
    raw_df = normalize_column_names(read_csv_text(spark, path, known=header_to_name))
    fields = [StructField(c, types.get(c, StringType())) for c in raw_df.columns]
    if name in LOOKUPS and "src_pos" not in raw_df.columns:
        # Each block is read sequentially by one task, so this position sorts in on-disk row order.
        block_columns = ["_metadata.file_path", "_metadata.file_block_start"]
        source_position = F.struct(
            *block_columns, F.monotonically_increasing_id().alias("row")
        )
        raw_df = raw_df.withColumn("src_pos", source_position)
    return parse_columns(raw_df, fields, try_parse)
