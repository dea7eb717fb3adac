"""Pack tokenized documents into as few training sequences as possible.

Only lengths are shuffled, never tokens. Pieces are assigned round-robin to bounded-size groups with
the same length distribution, and each group is bin-packed in one task using best-fit decreasing and
local search. The least-filled sequences of several groups are then merged and optimized again.
"""

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.arrays import parent_indices, concat_ranges
from trackside.llm.bins import Bins, best_fit_decreasing, improve_by_exchanges
from trackside.llm.tables import select_id_and_text, load_documents
from trackside.llm.tasks import Batches, binary_column, split_batches
from trackside.llm.tokens import ENCODE_BATCH_BYTES, Vocabulary
from trackside.operators.ordering import with_exclusive_prefix_sum
from trackside.sources.scratch import store, materialize_with_metrics

SEQUENCE_LENGTH = 1024
PIECES_PER_GROUP = 4096
_GROUP_MERGE_FACTOR = 8
_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PLACEMENT_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint, group bigint, is_settled boolean"


def split_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each row's ``text``, splitting it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids_crc32``, plus ``ids`` as little-endian 32-bit integers if ``with_ids`` is
    set. Only a document's first piece can be shorter than ``capacity``. A null or empty text
    yields just the end-of-text token. Rows with a null or duplicate ``doc_id`` are processed
    normally; other columns are ignored.
    """
    encoder = vocabulary.on_workers(documents.sparkSession)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
            token_ids, offsets = encoder.get().encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            rows = parent_indices(piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            stops = (
                offsets[rows + 1] - (piece_counts[rows] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(stops - capacity, offsets[rows])
            spans = zip(starts.tolist(), stops.tolist(), strict=True)
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": starts - offsets[rows],
                "length": stops - starts,
                "ids_crc32": [
                    zlib.crc32(token_ids[start:stop]) for start, stop in spans
                ],
            }
            if with_ids:
                columns["ids"] = binary_column(
                    token_ids, np.append(starts, len(token_ids))
                )
            yield pa.record_batch(columns)

    return select_id_and_text(documents).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA + (", ids binary" if with_ids else "")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_size: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each row of ``split_documents`` a ``sequence_id`` and an ``offset``, leaving no gaps.

    Duplicate rows are packed separately. The result is independent of the input partitioning.
    """
    pieces, metrics = materialize_with_metrics(
        pieces.select(_PIECE_COLUMNS), n_rows=F.count("*"), longest=F.max("length")
    )
    if (metrics["longest"] or 0) > capacity:
        raise ValueError(f"A piece of {metrics['longest']} tokens exceeds {capacity}.")
    n_groups = initial_n_groups = max(1, math.ceil(metrics["n_rows"] / group_size))
    pending = _assign_groups_round_robin(pieces, n_groups)
    finalized_levels = []

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(
            group, capacity, initial_n_groups, group_size // _GROUP_MERGE_FACTOR
        )

    while n_groups > 1:
        placements = store(
            _repartition_by_group(pending, n_groups).applyInArrow(
                pack, _PLACEMENT_SCHEMA
            )
        )
        finalized_levels.append(placements.filter("is_settled"))
        n_groups = math.ceil(n_groups / _GROUP_MERGE_FACTOR)
        pending = placements.filter("NOT is_settled").withColumn(
            "group", F.col("group") % n_groups
        )
    packed = _repartition_by_group(pending, 1).applyInArrow(pack, _PLACEMENT_SCHEMA)
    for finalized in finalized_levels:
        packed = packed.unionByName(finalized)
    return packed.drop("group", "is_settled")


def build_sequences(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build training rows with ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``.

    ``ids`` holds little-endian 32-bit integers without padding. The lengths mark where attention
    should be reset.
    """
    pieces = store(split_documents(documents, vocabulary, capacity, with_ids=True))
    join_key = F.struct(*_PIECE_COLUMNS).alias("key")
    placements = pack_pieces(pieces, capacity).select(join_key, "sequence_id", "offset")
    piece_tokens = pieces.select(join_key, "doc_id", "length", "ids").dropDuplicates(
        ["key"]
    )
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = (
        placements.join(piece_tokens, "key")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of every document piece in training sequences of 1,024 tokens."""
    return pack_pieces(split_documents(load_documents(spark, sf_dir), Vocabulary()))


def _assign_groups_round_robin(pieces: DataFrame, n_groups: int) -> DataFrame:
    """Rank the pieces by length across range partitions and assign ``group`` round-robin."""
    if n_groups == 1:
        return pieces.withColumn("group", F.lit(0).cast("bigint"))
    # Count duplicates per input partition, so no single task has to explode all copies of a row.
    grouped = pieces.withColumn("split", F.spark_partition_id()).groupBy(
        *_PIECE_COLUMNS, "split"
    )
    sort_columns = ["length", *_PIECE_COLUMNS, "split"]
    prefix_sums = with_exclusive_prefix_sum(
        grouped.count(), sort_columns, "count", "before"
    )
    ranked = prefix_sums.selectExpr(
        "*", "explode(sequence(before, before + count - 1)) AS rank"
    )
    return ranked.select(*_PIECE_COLUMNS, (F.col("rank") % n_groups).alias("group"))


def _repartition_by_group(pieces: DataFrame, n_groups: int):
    """Repartition and group by ``group``, using an explicit partition count.

    Groups are small but compute-heavy, so they must not be coalesced into a few tasks.
    """
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(min(n_partitions, 4 * n_groups), "group").groupBy("group")


def _pack_group(
    group: pa.Table, capacity: int, id_stride: int, max_carryover: int
) -> pa.Table:
    """Pack one group, leaving its least-filled sequences (up to ``max_carryover`` pieces) pending."""
    group = group.sort_by([(name, "ascending") for name in group.column_names])
    sizes = group["length"].to_pylist()
    if "sequence_id" in group.column_names:
        sequence_ids, bins = _get_current_bins(group["sequence_id"].to_pylist())
    else:
        bins = best_fit_decreasing(sizes, capacity)
        sequence_ids = group["group"][0].as_py() + id_stride * np.arange(len(bins))
    bins = improve_by_exchanges(bins, sizes, capacity)
    bins.sort(key=lambda items: sum(sizes[item] for item in items))

    counts = np.array([len(items) for items in bins])
    packed = group.select(_PIECE_COLUMNS).take(np.concatenate(bins))
    lengths = packed["length"].to_numpy()
    bin_indices = parent_indices(counts)
    bin_ends = np.cumsum(counts)
    token_offsets = np.cumsum(lengths) - lengths
    is_full = np.add.reduceat(lengths, bin_ends - counts) == capacity
    placement_columns = {
        "sequence_id": sequence_ids[bin_indices],
        "offset": token_offsets - token_offsets[bin_ends - counts][bin_indices],
        "group": group["group"],
        "is_settled": (is_full | (bin_ends > max_carryover))[bin_indices],
    }
    return pa.table({name: packed[name] for name in _PIECE_COLUMNS} | placement_columns)


def _get_current_bins(sequence_ids: list[int]) -> tuple[np.ndarray, Bins]:
    items_by_sequence = defaultdict(list)
    for item, sequence_id in enumerate(sequence_ids):
        items_by_sequence[sequence_id].append(item)
    return np.array(list(items_by_sequence)), list(items_by_sequence.values())
