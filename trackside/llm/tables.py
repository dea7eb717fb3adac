"""Schemas, loaders and row keys for the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.sources.tables import repartition_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}
ROW_KEY_TYPE = "struct<is_anonymous: boolean, doc_id: bigint, text_hash: bigint>"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the documents table, repartitioning small inputs to use all cores."""
    return repartition_if_small(load(spark, folder, "documents"), "doc_id")


def load_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the web pages table, repartitioning small inputs to use all cores."""
    return repartition_if_small(load(spark, folder, "pages"), "page_id")


def coalesce_to_empty(name: str) -> Column:
    """Return the named string column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid conflicts with other columns."""
    return documents.select(F.col("doc_id").cast("bigint"), coalesce_to_empty("text"))


def row_key() -> Column:
    """Build a join key that handles null or duplicate document ids. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("is_anonymous"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(coalesce_to_empty("text")).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
