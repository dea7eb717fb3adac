import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trackside.llm.decontamination import (
    MatchRules,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from trackside.llm.simhash import HammingIndex, SlidingSimHash
from trackside.llm.tables import load

BENCHMARK_SCHEMA = "item_id bigint, text string"


def get_shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def reference_similarities(documents, items) -> dict:
    """Return each pair's max cosine similarity over item-sized windows, if it is at least 0.8."""
    items = [(item_id, get_shingles(text)) for item_id, text in items]
    item_frequency = Counter(
        shingle for _, shingles in items for shingle in set(shingles)
    )
    max_similarities = {}
    for doc_id, doc_shingles in (
        (doc_id, get_shingles(text)) for doc_id, text in documents
    ):
        distinct = set(doc_shingles)
        for item_id, shingles in (
            item for item in items if not distinct.isdisjoint(item[1])
        ):
            weights = {
                shingle: 1 / (1 + math.log(item_frequency[shingle]))
                for shingle in shingles
            }
            item = {
                shingle: n * weights[shingle]
                for shingle, n in Counter(shingles).items()
            }
            for start in range(max(1, len(doc_shingles) - len(shingles) + 1)):
                counts = Counter(doc_shingles[start : start + len(shingles)])
                window = {
                    shingle: n * weights.get(shingle, 1)
                    for shingle, n in counts.items()
                }
                dot_product = sum(
                    value * item.get(shingle, 0) for shingle, value in window.items()
                )
                cosine = round(
                    dot_product
                    / math.hypot(*item.values())
                    / math.hypot(*window.values()),
                    12,
                )
                if cosine >= max_similarities.get((doc_id, item_id), 0.8):
                    max_similarities[doc_id, item_id] = cosine
    return max_similarities


def collect_similarities(matches) -> dict:
    return {(row.doc_id, row.item_id): row.similarity for row in matches.collect()}


@pytest.mark.parametrize("size", [1, 8, 255, 301])
def test_sliding_simhash_matches_per_window_majority_vote(size):
    features = np.random.default_rng(1).integers(0, 2**64, 700, np.uint64)
    features[300:600] = 2**64 - 1
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    bit_counts = [
        bits[start : start + size].sum(axis=0)
        for start in range(len(features) - size + 1)
    ]
    expected = [
        sum(1 << bit for bit in range(64) if 2 * counts[bit] > size)
        for counts in bit_counts
    ]
    assert SlidingSimHash(features, size).windows(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 1, 3, 8, 10, 11])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.repeat(rng.integers(0, 2**64, 40, np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % (radius + 3)])
        for n in range(6000)
    ]
    queries = rng.choice(fingerprints, len(flip_masks)) ^ np.array(
        flip_masks, np.uint64
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


def test_sample_contamination_matches_brute_force(spark, sample):
    documents = load(spark, sample, "documents").select("doc_id", "text").collect()
    expected = reference_similarities(
        documents, load(spark, sample, "benchmark").collect()
    )
    assert expected
    assert collect_similarities(
        benchmark_contamination(spark, sample)
    ) == pytest.approx(expected)


def test_recall_on_edited_and_truncated_quotes(spark):
    items = [(n, random_text(n, 25 + n)) for n in range(100)]
    quotes = [replace_random_words(text, n, 1 + n // 40) for n, text in items]
    quotes += [text[: int(0.87 * len(text))] for _, text in items]
    rows = [
        (n, f"{random_text(500 + n, 30)} {quote} {random_text(900 + n, 30)}")
        for n, quote in enumerate(quotes)
    ]
    matches = find_contamination(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        index_bytes=2**24,
    )
    expected = reference_similarities(rows, items)
    matches = collect_similarities(matches)
    assert len(expected) > 150
    assert matches.keys() <= expected.keys()
    assert len(matches) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "rules", [MatchRules(), MatchRules(size_step=1)], ids=["ladder", "exact"]
)
def test_detects_quotes_regardless_of_position_case_and_punctuation(spark, rules):
    item = f"Straße {random_text(1, 19)}"
    long_item = random_text(2, 400)
    head = " ".join(item.split()[:10])
    tail = " ".join(item.split()[10:])
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, item),
        (1, item),
        (None, item.upper().replace(" ", "!!\n")),
        (2, f"{random_text(3, 8180)} {item} {random_text(4, 70_000)} {item}"),
        (3, f"{random_text(5, 40)} {head}"),
        (4, f"{tail} {random_text(6, 40)}"),
        (5, f"{random_text(7, 3)} {long_item}"),
    ]
    items = [(1, item), (1, item), (None, long_item), (3, None), (4, ""), (5, "one")]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1)
    )
    benchmark = with_conflicting_columns(spark.createDataFrame(items, BENCHMARK_SCHEMA))
    assert collect_sorted_tuples(find_contamination(documents, benchmark, rules)) == [
        (1, 1, 1.0, 0, 20),
        (1, 1, 1.0, 0, 20),
        (2, 1, 1.0, 8180, 20),
        (5, None, 1.0, 3, 400),
        (None, 1, 1.0, 0, 20),
    ]
    clean_documents = documents.filter("doc_id IN (3, 4) OR doc_id >= 100")
    assert collect_sorted_tuples(
        drop_contaminated(documents, benchmark, rules)
    ) == collect_sorted_tuples(clean_documents)


def test_instruction_shared_by_all_items_is_not_contamination(spark):
    instruction = random_text(1, 60)
    items = [(n, f"{instruction} {random_text(10 + n, 8)}") for n in range(60)]
    rows = [(1, f"{instruction} {random_text(2, 30)}"), (2, items[7][1])]
    matches = find_contamination(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    )
    assert collect_similarities(matches) == {(2, 7): 1.0}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, random_text(1, 30))], DOCUMENTS_SCHEMA)
    benchmark = documents.toDF("item_id", "text")
    assert find_contamination(documents.limit(0), benchmark).isEmpty()
    assert collect_sorted_tuples(
        drop_contaminated(documents, benchmark.limit(0))
    ) == collect_sorted_tuples(documents)
