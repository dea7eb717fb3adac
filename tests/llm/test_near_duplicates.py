import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trackside.llm import near_duplicates
from trackside.llm.classes import merge_labels
from trackside.llm.cores import majority_shingles, is_in_core
from trackside.llm.minhash import (
    BayesianPruner,
    JoinRules,
    probability_above_threshold,
    exact_jaccard,
    minhash_signatures,
)
from trackside.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    cluster_near_duplicates,
)
from trackside.llm.tables import load


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    doc_words = [(text or "").casefold().encode().split() for _, text in rows]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in doc_words
    ]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 5 * n_shared >= 4 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (
                (merged := clusters[a] | clusters[b]) if b not in clusters[a] else []
            ):
                clusters[member] = merged
    min_ids = [
        min({rows[m][0] for m in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_rows(zip((doc_id for doc_id, _ in rows), min_ids, degrees, strict=True))


def test_posterior_matches_numerical_integration():
    grid = np.linspace(0, 1, 200_001)
    density = grid**22 * (1 - grid) ** 10
    assert probability_above_threshold(0.8, 22, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-3
    )


@pytest.mark.parametrize(
    ("n_shared", "survive"), [(80, range(3000, 3001)), (45, range(3))]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(n_shared, survive):
    unions = np.random.default_rng(1).integers(0, 2**64, (3000, 100), np.uint64)
    set_size = (100 + n_shared) // 2
    sets = np.concatenate([unions[:, :set_size], unions[:, -set_size:]])
    signatures = minhash_signatures(
        sets.ravel(), np.arange(6000) * set_size, JoinRules().n_values
    )
    left, _ = BayesianPruner(JoinRules()).survivors(
        signatures, np.arange(3000), np.arange(3000, 6000)
    )
    assert len(left) in survive


def test_exact_jaccard_matches_set_operations():
    rng = random.Random(1)
    sets = [{0, *rng.sample(range(20_000), rng.randrange(1, 9000))} for _ in range(9)]
    left, right = np.triu_indices(len(sets), 1)
    actual = exact_jaccard([np.array(sorted(s), np.uint64) for s in sets], left, right)
    assert actual.tolist() == [
        len(a & b) / len(a | b) for a, b in combinations(sets, 2)
    ]


def test_jaccard_join_matches_brute_force_on_sample(spark, sample):
    rows = collect_sorted_tuples(load(spark, sample, "documents"), "doc_id", "text")
    assert collect_sorted_tuples(jaccard_join(spark, sample)) == brute_force_clusters(
        rows
    )


@pytest.mark.parametrize(
    "settings", [{}, {"spark.trackside.broadcastBytes": "0"}], ids=["small", "large"]
)
def test_groups_exceeding_block_size_keep_all_links(spark, configure, settings):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7", **settings})
    base = random_text(1, 200)
    chain_words = random_text(2, 700).split()
    shared_prefix = random_text(3, 90)
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 590, 10)]
    texts += [f"{shared_prefix} {random_text(seed, 20)}" for seed in range(10, 70)]
    texts += [
        random_text(4, 104),
        random_text(4, 84),
        random_text(5, 104),
        random_text(5, 83),
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    clusters = cluster_near_duplicates(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), block_size=8
    )
    assert collect_sorted_tuples(clusters) == brute_force_clusters(rows)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_all_pairs_in_core_meet_threshold(threshold):
    rng = random.Random(1)
    sets = [
        {
            *rng.sample(range(100), rng.randint(80, 100)),
            *range(n, n + rng.randrange(20)),
        }
        for n in range(100, 40_000, 100)
    ]
    arrays = [np.array(sorted(s), np.uint64) for s in sets]
    centroid = majority_shingles(arrays)
    core = [
        s for s, array in zip(sets, arrays) if is_in_core(array, centroid, threshold)
    ]
    assert 5 < len(core) < len(sets)
    assert min(len(a & b) / len(a | b) for a, b in combinations(core, 2)) >= threshold


def test_dense_cluster_skips_pairwise_verification(spark):
    texts = [replace_random_words(random_text(1, 200), seed, 1) for seed in range(3000)]
    documents = spark.createDataFrame(
        list(enumerate(texts + texts[:50])), DOCUMENTS_SCHEMA
    )
    verified_links = near_duplicates._verified_links
    with patch.object(
        near_duplicates, "_verified_links", wraps=verified_links
    ) as verify_spy:
        assert set(collect_sorted_tuples(cluster_near_duplicates(documents))) == {
            (n, 0, 3049) for n in range(3050)
        }
    _, _, candidates, *_ = verify_spy.call_args.args
    assert candidates.isEmpty()


def test_links_between_cores_and_non_core_documents_are_counted_once(spark):
    original = random_text(1, 300)
    bases = [
        original,
        replace_random_words(original, 999, 5),
        replace_random_words(original, 998, 14),
    ]
    texts = [
        replace_random_words(bases[n % 3], n, 4 if n % 7 == 0 else 1)
        for n in range(300)
    ]
    rows = list(enumerate(texts + texts[::9]))
    clusters = cluster_near_duplicates(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), block_size=6
    )
    assert collect_sorted_tuples(clusters) == brute_force_clusters(rows)


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    text = random_text(1, 100)
    long_text = random_text(2, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, ""),
        (22, "ONE"),
        (30, long_text),
        (31, f"{long_text} end"),
    ]
    rows += [(40, text), (40, text), (None, f"{text} more"), (40, random_text(3, 9))]
    rows += [
        (None, random_text(4, 9)),
        (None, random_text(4, 9)),
        (None, random_text(5, 9)),
    ]
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents)
    ) == brute_force_clusters(rows)
    deduplicated = drop_near_duplicates(documents)
    dropped = {(22, "ONE"), (31, f"{long_text} end"), (None, f"{text} more")}
    assert deduplicated.columns == documents.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text", "key") == sort_rows(
        (*r, "mine") for r in set(rows) - dropped
    )


def test_empty_table_yields_no_clusters(spark):
    assert cluster_near_duplicates(
        spark.createDataFrame([], DOCUMENTS_SCHEMA)
    ).isEmpty()


def test_long_chains_of_labels_are_merged(spark):
    rows = [(n, n + step) for n in range(300) if n != 100 for step in (0, 1)]
    labels = dict(
        merge_labels(spark.createDataFrame(rows, "node bigint, label bigint")).collect()
    )
    assert {labels[n] for n in range(100)} == {labels[0]} != {labels[101]}
    assert {labels[n] for n in range(101, 300)} == {labels[101]}
