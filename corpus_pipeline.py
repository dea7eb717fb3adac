"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet to the shared checkpoint directory and read back, so losing an
executor only requires recomputing tasks from the current stage.

The first stage drops null, empty and very short texts, and the second drops duplicate rows. Null
ids and extra columns, regardless of name, pass through the three filters unchanged. Every stage
returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from trackside.llm.decontamination import drop_contaminated
from trackside.llm.near_duplicates import drop_near_duplicates
from trackside.llm.packing import split_documents, pack_pieces
from trackside.llm.quality import drop_repetitive
from trackside.llm.tables import load, load_documents
from trackside.llm.tokens import Vocabulary
from trackside.sources.scratch import store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and assign each a position in a 1,024-token sequence."""
    return pack_pieces(split_documents(docs, Vocabulary()))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
