"""Count tokens per document in flat token files that have no index.

Each file contains only token ids, with a separator id after each document. Files are split into
blocks that are scanned in parallel. A document may span many blocks, so a prefix scan over one
summary row per block computes the start offset and ordinal of each block's first document.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.errors import BadDataError
from trackside.llm import files
from trackside.llm.tasks import map_rows
from trackside.sources.scratch import store, materialize_with_metrics

BLOCK_BYTES = 8 * 2**20
_BLOCKS_PER_TASK = 32
_BLOCK_SCHEMA = "path string, block bigint, ends array<bigint>, open_end bigint"


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    id_type: str = "<u2",
    pattern: str = "*.bin",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count the tokens of each document in the files under ``folder``, reading each byte once.

    Returns one row per document with ``path``, ``ordinal`` (zero-based within the file), ``start``
    (token offset in the file), ``n_tokens`` (including the separator) and ``is_closed``. Ids after
    a file's last separator form an unterminated document, with ``is_closed`` false; a separator
    alone is an empty document of one token. Empty files and folders produce no rows. A file
    truncated in the middle of an id fails the scan.
    """
    id_type = np.dtype(id_type)
    if not 0 <= separator <= np.iinfo(id_type).max:
        raise ValueError(f"The separator {separator} is not an id of type {id_type}.")
    ids_per_block = max(1, block_bytes // id_type.itemsize)

    def scan_blocks(blocks: Iterator[tuple]) -> Iterator[tuple]:
        for path, n_bytes, block in blocks:
            yield path, block, *_find_document_ends(
                path, n_bytes, block, ids_per_block, id_type, separator
            )

    blocks = _blocks(
        files.list_files(spark, folder, pattern), ids_per_block * id_type.itemsize
    )
    doc_ends = store(
        map_rows(blocks, scan_blocks, _BLOCK_SCHEMA).filter(F.size("ends") > 0)
    )

    # This window holds two numbers per block, so a 1 TB file needs only a few megabytes.
    window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = doc_ends.selectExpr(
        "path", "block", "size(ends) AS n", "element_at(ends, -1) AS last"
    )
    block_offsets = summaries.select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(window), F.lit(0)).alias("first_ordinal"),
        F.coalesce(F.max("last").over(window), F.lit(0)).alias("first_start"),
    )
    spans = "transform(ends, (end, i) -> struct(i, coalesce(get(ends, i - 1), first_start), end))"
    documents = doc_ends.join(block_offsets, ["path", "block"]).selectExpr(
        "path", "first_ordinal", "open_end", f"inline({spans}) AS (place, start, end)"
    )
    return documents.selectExpr(
        "path",
        "first_ordinal + place AS ordinal",
        "start",
        "end - start AS n_tokens",
        "NOT end <=> open_end AS is_closed",
    )


def length_histogram(counts: DataFrame) -> DataFrame:
    """Count documents and tokens in ``count_tokens`` output by power-of-two length bucket."""
    lower_bound = F.expr("shiftleft(1L, length(bin(n_tokens)) - 1)").alias("at_least")
    return counts.groupBy(lower_bound).agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.count_if(~F.col("is_closed")).alias("n_unclosed"),
    )


def _blocks(file_listing: DataFrame, block_bytes: int) -> DataFrame:
    last_block = F.expr(f"(n_bytes - 1) div {block_bytes}")
    blocks = file_listing.filter("n_bytes > 0").withColumn(
        "block", F.explode(F.sequence(F.lit(0), last_block))
    )
    blocks, metrics = materialize_with_metrics(blocks, count=F.count("*"))
    parallelism = file_listing.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(metrics["count"] / _BLOCKS_PER_TASK))
    return blocks.repartition(n_partitions, "path", "block")


def _find_document_ends(
    path: str,
    n_bytes: int,
    block: int,
    ids_per_block: int,
    id_type: np.dtype,
    separator: int,
) -> tuple[np.ndarray, int | None]:
    """Return a block's document end offsets, and the EOF offset if the last is unterminated."""
    n_ids, trailing_bytes = divmod(n_bytes, id_type.itemsize)
    if trailing_bytes:
        raise BadDataError(f"{path} does not hold a whole number of {id_type} ids.")
    block_start = block * ids_per_block
    with files.open_file(path) as file:
        size = min(ids_per_block, n_ids - block_start)
        ids = np.frombuffer(
            file.read_at(size * id_type.itemsize, block_start * id_type.itemsize),
            id_type,
        )
    ends = block_start + 1 + np.flatnonzero(ids == separator)
    if block_start + size == n_ids and ids[-1] != separator:
        return np.append(ends, n_ids), n_ids
    return ends, None
