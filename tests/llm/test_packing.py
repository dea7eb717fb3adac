import math
import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trackside.llm.bins import best_fit_decreasing, improve_by_exchanges
from trackside.llm.packing import (
    build_sequences,
    split_documents,
    pack_pieces,
    packed_sequences,
)
from trackside.llm.tables import load

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def reference_pieces(doc_id, ids: list[int], capacity: int = 1024) -> list[tuple]:
    stops = list(range(len(ids), 0, -capacity))[::-1]
    return [
        (
            doc_id,
            piece,
            start,
            stop - start,
            zlib.crc32(np.array(ids[start:stop], "<u4")),
        )
        for piece, (start, stop) in enumerate(zip([0, *stops], stops, strict=False))
    ]


def validated_sequence_lengths(packed, capacity: int = 1024) -> list[int]:
    """Return each sequence's token count, asserting it is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_tuples(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_exchanges_use_fewer_bins_than_best_fit():
    sizes = [5, 4, 4, 3, 2, 2]
    bins = best_fit_decreasing(sizes, 10)
    assert (len(bins), len(improve_by_exchanges(bins, sizes, 10))) == (3, 2)


def test_two_items_are_exchanged_for_one():
    bins = improve_by_exchanges([[0, 1], [2, 3]], [10, 9, 5, 5], 20)
    assert sorted(map(sorted, bins)) == [[0, 2, 3], [1]]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=20))
def test_exchange_search_reaches_local_optimum(sizes):
    bins = improve_by_exchanges([[item] for item in range(len(sizes))], sizes, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    sizes_by_bin = [[sizes[item] for item in items] for items in bins]
    assert all(0 < sum(s) <= 30 for s in sizes_by_bin)
    for source, target in permutations([s for s in sizes_by_bin if sum(s) < 30], 2):
        for n_moved, n_returned in [(1, 0), (1, 1), (2, 1), (1, 2)]:
            returned = list(combinations(target, n_returned))
            for delta in (
                sum(a) - sum(b) for a in combinations(source, n_moved) for b in returned
            ):
                assert not (delta > 0 and sum(source) < sum(target) + delta <= 30)


def test_sample_packing_is_lossless_and_no_worse_than_best_fit(
    spark, sample, library_ids
):
    packed = packed_sequences(spark, sample)
    documents = load(spark, sample, "documents").collect()
    pieces = [
        piece
        for row in documents
        for piece in reference_pieces(row.doc_id, library_ids(row.text))
    ]
    assert collect_sorted_tuples(packed, *PIECE_COLUMNS) == sort_rows(pieces)
    assert len(validated_sequence_lengths(packed)) <= len(
        best_fit_decreasing([piece[3] for piece in pieces], 1024)
    )


def test_grouped_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (n, 0, 0, min(1024, int(rng.expovariate(1 / 400)) + 1), n) for n in range(9000)
    ]
    rows += [(7, 0, 0, 100, 0)] * 4500
    pieces = spark.createDataFrame(rows, PIECES_SCHEMA)
    packed = pack_pieces(pieces, group_size=200)
    assert collect_sorted_tuples(packed, *PIECE_COLUMNS) == sort_rows(rows)
    assert len(validated_sequence_lengths(packed)) <= 1.003 * math.ceil(
        sum(row[3] for row in rows) / 1024
    )
    assert collect_sorted_tuples(
        pack_pieces(pieces.repartition(3), group_size=200)
    ) == collect_sorted_tuples(packed)


def test_sequences_preserve_all_tokens_of_edge_case_rows(
    spark, vocabulary, library_ids
):
    exact_fit = " a" * 63
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, exact_fit),
        (20, exact_fit),
        (21, random_text(1, 9000)),
    ]
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    expected = [
        piece
        for doc_id, text in rows
        for piece in reference_pieces(doc_id, library_ids(text), 64)
    ]
    assert collect_sorted_tuples(
        split_documents(documents, vocabulary, 64)
    ) == sort_rows(expected)
    actual = []
    for row in build_sequences(documents, vocabulary, 64).collect():
        assert len(row.ids) == 4 * sum(row.lengths) <= 4 * 64
        pieces = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual += zip(row.doc_ids, map(zlib.crc32, pieces), strict=True)
    assert sort_rows(actual) == sort_rows((piece[0], piece[4]) for piece in expected)


def test_empty_and_oversized_input(spark, vocabulary):
    assert pack_pieces(
        split_documents(spark.createDataFrame([], DOCUMENTS_SCHEMA), vocabulary)
    ).isEmpty()
    with pytest.raises(ValueError, match="exceeds"):
        pack_pieces(spark.createDataFrame([(1, 0, 0, 1025, 0)], PIECES_SCHEMA))
