"""Detect documents that are contaminated with items from an evaluation benchmark.

For each item size, a sliding window moves over every document with a stride of one word. Windows
whose SimHash is within a Hamming radius of an item's become candidates, which are verified by the
exact cosine similarity of their weighted word shingles. The benchmark is sent to the workers in
blocks of bounded size, and the documents are scanned once per block without a shuffle. A block
holds about 40,000 words at the default radius and 800,000 at radius 5, which still finds every
exact match.
"""

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.arrays import sizes_to_offsets, concat_ranges
from trackside.llm.simhash import HammingIndex, SlidingSimHash
from trackside.llm.tables import (
    ROW_KEY_TYPE,
    load,
    load_documents,
    coalesce_to_empty,
    row_key,
    unique_column_name,
)
from trackside.llm.tasks import (
    Batches,
    WorkerLocal,
    configure_arrow_batch_size,
    split_batches,
)
from trackside.llm.words import Words, alphanumeric_alphabet
from trackside.operators.joins import Lookup
from trackside.operators.skew import allow_skew_split
from trackside.sources.scratch import store, materialize_with_metrics

INDEX_BYTES = 2**27
_BYTES_PER_ITEM_WORD = 100
# SimHash features are word bigrams: an edit changes fewer bigrams than longer shingles, and unlike
# unigrams they keep unrelated texts in the same language far apart.
_FEATURE_WORDS = 2
_WINDOW_BATCH_SIZE = 2**13
_MATCH_SCHEMA = "item_id bigint, similarity double, first_word bigint, n_words bigint"


@dataclass(frozen=True)
class MatchRules:
    """Match criteria and candidate search parameters.

    Item sizes are rounded down to buckets that grow by a factor of ``size_step``, and each item is
    indexed under all its windows of that size. Scan time is then logarithmic in the length of the
    longest item, and an exact match is still always at distance 0. A step of 1 disables rounding.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 10
    size_step: float = 1.2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document row and benchmark item.

    The result has ``doc_id``, ``item_id``, and the ``similarity``, ``first_word`` and ``n_words``
    of the best window, with ties going to the earliest. Case, punctuation and whitespace are
    ignored. Shingles that occur in many items are downweighted, so a shared instruction contributes
    little. A document shorter than an item is compared in full, provided it is at least as long as
    the item's window size.

    Null and empty texts never match. Neither do items shorter than one shingle, which could occur
    in any text by chance. Null ids are preserved, duplicate document rows are each reported, and
    benchmark rows are deduplicated. Extra columns are ignored.
    """
    matches = _find_matches(documents, benchmark, rules, index_bytes)
    return matches.select(
        "key.doc_id", "item_id", "similarity", "first_word", "n_words"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    key_col = unique_column_name(documents, "key")
    matches = _find_matches(documents, benchmark, rules, index_bytes)
    contaminated = Lookup(matches.select(F.col("key").alias(key_col)).distinct())
    return contaminated.join_to(
        documents.withColumn(key_col, row_key()), [key_col], "left_anti"
    ).drop(key_col)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which documents contain which benchmark items, and at what position."""
    return find_contamination(
        load_documents(spark, sf_dir), load(spark, sf_dir, "benchmark")
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules, index_bytes: int
) -> DataFrame:
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(row_key().alias("key"), coalesce_to_empty("text"))
    scans = []
    for items in _blocks(
        _with_shingle_frequencies(benchmark, rules), rules, index_bytes
    ):
        matcher = WorkerLocal(documents.sparkSession, partial(_Matcher, items, rules))
        scans.append(
            texts.mapInArrow(
                partial(_scan_batches, matcher), f"key {ROW_KEY_TYPE}, {_MATCH_SCHEMA}"
            )
        )
    return reduce(DataFrame.unionByName, scans)


def _tokenize_words(texts: Sequence[str], alphabet: np.ndarray) -> Words:
    return Words(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts], alphabet
    )


def _with_shingle_frequencies(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Return each item with its shingle count and the document frequency of its shared shingles."""

    @F.arrow_udf("array<bigint>")
    def hash_shingles(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet = alphanumeric_alphabet()
        for column in columns:
            words = _tokenize_words(column.to_pylist(), alphabet)
            sizes = np.maximum(words.counts - rules.shingle_words + 1, 0)
            hashes = words.grams(
                concat_ranges(words.offsets[:-1], sizes), rules.shingle_words
            )
            yield pa.ListArray.from_arrays(
                sizes_to_offsets(sizes), hashes.view(np.int64)
            )

    items = benchmark.select(
        F.col("item_id").cast("bigint"), coalesce_to_empty("text")
    ).distinct()
    items = store(
        items.withColumns({"digest": F.md5("text"), "shingles": hash_shingles("text")})
    )
    postings = items.select("digest", F.explode("shingles").alias("shingle")).distinct()
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    shared = postings.join(allow_skew_split(frequencies), "shingle").groupBy("digest")
    shared = shared.agg(F.collect_list(F.struct("shingle", "count")).alias("shared"))
    sized_items = items.select(
        "digest", "item_id", "text", F.size("shingles").alias("size")
    )
    return sized_items.filter("size > 0").join(shared, "digest", "left").drop("digest")


def _blocks(
    items: DataFrame, rules: MatchRules, index_bytes: int
) -> Iterator[list[tuple]]:
    """Yield blocks of items whose indexes fit in ``index_bytes``, or one empty block if no items.

    Items are sorted by size so that each block needs only a few window sizes.
    """

    def estimate_bytes(n_windows: Counter, n_words: int) -> int:
        index_sizes = (
            HammingIndex.most_bytes(n, rules.radius) for n in n_windows.values()
        )
        return sum(index_sizes) + _BYTES_PER_ITEM_WORD * n_words

    items, metrics = materialize_with_metrics(items, n_words=F.sum("size"))
    n_partitions = math.ceil(
        estimate_bytes(Counter(), metrics["n_words"] or 1) / index_bytes
    )
    block, n_windows, n_words = [], Counter(), 0
    for item in items.orderBy("size", "text").coalesce(n_partitions).toLocalIterator():
        n_features = item["size"] + max(rules.shingle_words - _FEATURE_WORDS, 0)
        size = _window_size(n_features, rules.size_step)
        item_windows = Counter({size: n_features - size + 1})
        if (
            block
            and estimate_bytes(n_windows + item_windows, n_words + n_features)
            > index_bytes
        ):
            yield block
            block, n_windows, n_words = [], Counter(), 0
        doc_freqs = {entry["shingle"]: entry["count"] for entry in item["shared"] or []}
        block.append((item["item_id"], item["text"], doc_freqs))
        n_windows, n_words = n_windows + item_windows, n_words + n_features
    yield block


def _scan_batches(matcher: WorkerLocal["_Matcher"], batches: Batches) -> Batches:
    types = [pa.int64(), pa.float64(), pa.int64(), pa.int64()]
    for batch in split_batches(batches, "text"):
        if matches := matcher.get().matches(batch["text"].to_pylist()):
            row_indices, *match_columns = zip(*matches, strict=True)
            columns = [
                batch["key"].take(list(row_indices)),
                *map(pa.array, match_columns, types),
            ]
            yield pa.record_batch(
                columns, ["key", "item_id", "similarity", "first_word", "n_words"]
            )


def _window_size(n_features: int, step: float) -> int:
    """Round ``n_features`` down to a bucket size. Bucket sizes are odd to avoid SimHash ties."""
    if step == 1:
        return n_features
    size = 1
    while (next_size := max(size + 2, int(size * step) | 1)) <= n_features:
        size = next_size
    return size


class _Matcher:
    """Matches texts against one block of items, using one Hamming index per window size."""

    def __init__(self, items: Sequence[tuple], rules: MatchRules):
        self._rules = rules
        self._alphabet = alphanumeric_alphabet()
        self._feature_words = min(_FEATURE_WORDS, rules.shingle_words)
        self._item_ids = [item_id for item_id, _, _ in items]
        words = _tokenize_words([text for _, text, _ in items], self._alphabet)
        self._n_words = words.counts
        shingles, offsets = words.shingles(rules.shingle_words)
        self._vectors = [
            _ShingleVector(
                shingles[offsets[item_idx] : offsets[item_idx + 1]], doc_freqs
            )
            for item_idx, (_, _, doc_freqs) in enumerate(items)
        ]
        by_size = defaultdict(list)
        for item_idx, n_features in enumerate(
            (words.counts - self._feature_words + 1).tolist()
        ):
            size = _window_size(n_features, rules.size_step)
            features = words.grams(
                words.offsets[item_idx] + np.arange(n_features), self._feature_words
            )
            hashes = SlidingSimHash(features, size).windows(size)
            by_size[size].append(
                (hashes, np.full(len(hashes), item_idx), np.arange(len(hashes)))
            )
        self._indexes = {}
        for size, entries in by_size.items():
            hashes, item_indices, window_offsets = map(
                np.concatenate, zip(*entries, strict=True)
            )
            self._indexes[size] = (
                HammingIndex(hashes, rules.radius),
                item_indices,
                window_offsets,
            )

    def matches(self, texts: Sequence[str]) -> list[tuple]:
        """Return each match's text index, item id, and the best window's similarity and span."""
        words = _tokenize_words(texts, self._alphabet)
        n = self._rules.shingle_words
        best = {}
        for text_idx, item_idx, first_word, n_words in sorted(
            set(self._candidates(words))
        ):
            positions = (
                words.offsets[text_idx] + first_word + np.arange(n_words - n + 1)
            )
            similarity = self._vectors[item_idx].cosine(words.grams(positions, n))
            if similarity >= self._rules.min_similarity:
                if similarity > best.get((text_idx, item_idx), [0])[0]:
                    best[text_idx, item_idx] = similarity, first_word, n_words
        return [
            (text_idx, self._item_ids[item_idx], *window)
            for (text_idx, item_idx), window in best.items()
        ]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, first word, size) of an item-sized window for each hit."""
        n_features = max(len(words) - self._feature_words + 1, 0)
        features = words.grams(np.arange(n_features), self._feature_words)
        max_size = max(self._indexes, default=1)
        for start in range(0, n_features, _WINDOW_BATCH_SIZE):
            simhash = SlidingSimHash(
                features[start : start + _WINDOW_BATCH_SIZE + max_size], max_size
            )
            for size, (index, item_indices, window_offsets) in self._indexes.items():
                positions, entries = index.search(
                    simhash.windows(size)[:_WINDOW_BATCH_SIZE]
                )
                if not len(positions):
                    continue
                in_bounds = words.fits(
                    start + positions, size + self._feature_words - 1
                )
                positions = start + positions[in_bounds]
                entries = entries[in_bounds]
                hit_texts = words.owners[positions]
                hit_items = item_indices[entries]
                sizes = np.minimum(self._n_words[hit_items], words.counts[hit_texts])
                aligned_starts = (
                    positions - window_offsets[entries] - words.offsets[hit_texts]
                )
                first_words = np.clip(
                    aligned_starts, 0, words.counts[hit_texts] - sizes
                )
                yield from map(
                    tuple,
                    np.column_stack(
                        [hit_texts, hit_items, first_words, sizes]
                    ).tolist(),
                )


class _ShingleVector:
    """An item's weighted shingle counts. A shingle in ``n`` items has weight ``1 / (1 + ln n)``."""

    def __init__(self, shingles: np.ndarray, doc_freqs: dict[int, int]):
        self._shingles, counts = np.unique(shingles, return_counts=True)
        freqs = [
            doc_freqs.get(shingle, 1)
            for shingle in self._shingles.view(np.int64).tolist()
        ]
        self._weights = 1 / (1 + np.log(freqs))
        self._values = counts * self._weights

    def cosine(self, window: np.ndarray) -> float:
        shingles, counts = np.unique(window, return_counts=True)
        positions = np.searchsorted(self._shingles, shingles) % len(self._shingles)
        is_shared = self._shingles[positions] == shingles
        values = counts * np.where(is_shared, self._weights[positions], 1)
        dot_product = values[is_shared] @ self._values[positions[is_shared]]
        norm_product = math.sqrt((values @ values) * (self._values @ self._values))
        return round(float(dot_product / norm_product), 12) if dot_product else 0.0
