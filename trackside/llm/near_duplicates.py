"""A self-join of documents on the Jaccard similarity of their word n-grams.

1. Compute MinHash signatures in one scan. Texts with the same shingle set collapse into one *node*.
2. Bucket the nodes by signature band (LSH). Within each bucket, Bayesian pruning drops the
   candidate pairs that cannot reach the threshold.
3. Verify the remaining pairs against their full shingle sets.
4. Cluster the linked nodes into connected components.

Pairs are generated inside tasks, in bounded batches, and are never shuffled. A large bucket is
split into blocks, and each pair of blocks forms a *tile*. For verification, nodes are grouped by
the lowest node id in any of their buckets, and each is assigned to one block of that group, its
*home group*. A pair belongs to the tile of its two home groups, so it is verified once, and a text
is shuffled only to the few tiles where it has candidates.

A group that spans several home groups is first searched for a core of near-identical nodes (see
``cores``). Links within a core are counted in bulk, and its nodes are paired only with nodes
outside it.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slice_by_budget,
)
from trackside.llm.classes import label_connected_components, merge_labels
from trackside.llm.cores import CORES_SCHEMA, find_cores, decode_shingle_sets
from trackside.llm.minhash import (
    SIGNATURE_TYPE,
    BayesianPruner,
    JoinRules,
    band_keys,
    exact_jaccard,
    shingle_sets,
    minhash_signatures,
)
from trackside.llm.tables import (
    ROW_KEY_TYPE,
    load_documents,
    coalesce_to_empty,
    row_key,
    unique_column_name,
)
from trackside.llm.tasks import (
    Batches,
    binary_column,
    flat_bytes,
    configure_arrow_batch_size,
    split_batches,
    rebatch_by_key,
)
from trackside.llm.words import non_whitespace_alphabet
from trackside.operators.columns import create_empty_df
from trackside.operators.joins import Lookup, lookup_join
from trackside.operators.skew import allow_skew_split
from trackside.sources.scratch import store

NODES_PER_BLOCK = 256
# A node with more shingles than this counts as several nodes, which also bounds memory per block.
_SHINGLES_PER_NODE = 2048
# Signatures are much smaller than shingle sets, so a bucket block can hold several home groups.
_HOME_GROUPS_PER_BLOCK = 4
_PAIR_BATCH_SIZE = 2**15
# A node's join side in a tile: a single block is self-joined; two blocks are joined left to right.
_WITHIN, _LEFT, _RIGHT = range(3)


def cluster_near_duplicates(
    documents: DataFrame,
    rules: JoinRules = JoinRules(),
    block_size: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return the ``class_id`` and ``n_links`` for each row of ``doc_id`` and ``text``.

    Two rows are linked if the Jaccard similarity of their shingle sets reaches the threshold.
    Words are split on whitespace and compared case-insensitively; a text shorter than a shingle
    counts as one shingle. A cluster is a connected component, identified by its lowest ``doc_id``.

    Null or empty texts have no links. Duplicate rows count as copies of each other. Rows with a
    null or non-unique id are processed normally, and a cluster with only null ids has a null
    ``class_id``. Long texts are not truncated. Other columns are ignored.
    """
    rows, link_lookup = _link_duplicates(documents, rules, block_size)
    return link_lookup.join_to(rows, ["content"]).selectExpr(
        "key.doc_id",
        "coalesce(keeper, key).doc_id AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    rules: JoinRules = JoinRules(),
    block_size: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Keep the lowest-id row of each ``cluster_near_duplicates`` cluster, with all its columns."""
    key_col = unique_column_name(documents, "key")
    is_keeper_col = unique_column_name(documents, "is_keeper")
    rows, link_lookup = _link_duplicates(documents, rules, block_size)
    key_counts = (
        link_lookup.join_to(rows, ["content"], "inner").groupBy("key", "keeper").count()
    )
    duplicates = key_counts.filter("key != keeper OR count > 1")
    keeper_lookup = Lookup(
        duplicates.selectExpr(f"key AS {key_col}", f"key = keeper AS {is_keeper_col}")
    )
    flagged = keeper_lookup.join_to(documents.withColumn(key_col, row_key()), [key_col])
    deduplicated = flagged.filter(F.isnull(is_keeper_col))
    if not keeper_lookup.rows.filter(is_keeper_col).isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter(is_keeper_col).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, is_keeper_col)


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return cluster_near_duplicates(load_documents(spark, sf_dir))


def _link_duplicates(
    documents: DataFrame, rules: JoinRules, block_size: int
) -> tuple[DataFrame, Lookup]:
    """Run the similarity join and cluster the matches.

    Returns each row's ``key`` and ``content`` hash, and a lookup of ``n_links`` and ``keeper``
    (the cluster's lowest key) for every content hash that has links.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(row_key().alias("key"), coalesce_to_empty("text"))
    sketch_schema = f"key {ROW_KEY_TYPE}, content binary, size bigint, signature binary"
    sketches = store(texts.mapInArrow(partial(_sketch_batches, rules), sketch_schema))
    nodes = sketches.filter("size > 0").groupBy("content", "size", "signature")
    nodes = nodes.agg(F.min("key").alias("key"), F.count("*").alias("n_copies"))
    nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()))

    pruner = BayesianPruner(rules)
    bucketed_nodes, cores = _assign_home_groups(
        _assign_buckets(nodes, rules), texts, rules, block_size
    )
    candidate_groups = _find_candidate_groups(bucketed_nodes, rules, pruner, block_size)
    links = _verified_links(texts, nodes, candidate_groups, rules, pruner).union(cores)

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_partners"))
    members = merge_labels(links).join(link_counts, "node")
    members = nodes.select("node", "content", "key", "n_copies").join(
        members, "node", "left"
    )
    members = members.selectExpr(
        "content",
        "key",
        "coalesce(label, node) AS label",
        "n_copies - 1 + coalesce(n_partners, 0) AS n_links",
    )
    members = store(members.filter("n_links > 0"))
    representatives = members.groupBy("label").agg(F.min("key").alias("keeper"))
    members = members.drop("key").join(allow_skew_split(representatives), "label")
    return sketches.select("key", "content"), Lookup(members.drop("label"))


def _assign_buckets(nodes: DataFrame, rules: JoinRules) -> DataFrame:
    """Return the nodes with shared LSH ``buckets``; ``leader`` is the lowest node id in them."""
    band_bytes = rules.values_per_band * SIGNATURE_TYPE.itemsize
    banded = nodes.selectExpr(
        "*", f"explode(sequence(0, {rules.n_bands - 1})) AS band"
    ).selectExpr(
        "node",
        "band",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    aggregations = F.count("*").alias("n_nodes"), F.min("node").alias("lowest")
    buckets = banded.groupBy("bucket").agg(*aggregations)
    bucketed_nodes = Lookup(buckets.filter("n_nodes > 1")).join_to(
        banded, ["bucket"], "inner"
    )
    bucketed_nodes = bucketed_nodes.groupBy("node").agg(
        F.min("lowest").alias("leader"),
        F.collect_list(F.struct("bucket", "band", "n_nodes")).alias("buckets"),
    )
    return store(bucketed_nodes.join(nodes.drop("content"), "node"))


def _assign_home_groups(
    nodes: DataFrame, texts: DataFrame, rules: JoinRules, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with ``home`` and ``core`` added, and the links within the cores.

    An oversized ``leader`` group is salted into several home groups. Each home group is either
    entirely inside a core or entirely outside.
    """
    group_weight = F.sum(F.ceil(F.col("size") / _SHINGLES_PER_NODE))
    groups = nodes.groupBy("leader").agg(
        F.ceil(group_weight / block_size).alias("n_homes")
    )
    oversized_groups = Lookup(groups.filter("n_homes > 1"))
    salt = F.pmod(F.xxhash64("node"), F.coalesce("n_homes", F.lit(1)))
    nodes = oversized_groups.join_to(nodes, ["leader"]).withColumn("lot", salt)
    cores = create_empty_df(nodes.sparkSession, CORES_SCHEMA)
    if not oversized_groups.is_empty:
        salted_nodes = nodes.filter("n_homes > 1").select(
            "node", "key", "n_copies", "leader", "lot"
        )
        cores = store(
            find_cores(
                store(_with_shingles(salted_nodes, texts, rules)), rules.threshold
            )
        )
    nodes = nodes.join(cores.select("node", "core"), "node", "left")
    return (
        nodes.withColumn("home", F.xxhash64("leader", "lot", F.isnull("core"))),
        cores,
    )


def _find_candidate_groups(
    bucketed_nodes: DataFrame, rules: JoinRules, pruner: BayesianPruner, block_size: int
) -> DataFrame:
    """Return ``node``, its ``home``, and each ``other_home`` with a candidate left after pruning."""
    bucketed_nodes = bucketed_nodes.select(
        "node", "signature", "home", "core", F.inline("buckets")
    )
    tile_columns = _tile_assignment(
        F.col("block"), F.col("other_block"), F.col("bucket")
    )
    columns = [
        "band",
        "node",
        "home",
        "signature",
        F.coalesce("core", "node").alias("core"),
    ]
    tiles = _repartition_by_tile(
        _with_blocks(bucketed_nodes, block_size).select(*tile_columns, *columns)
    )
    prune = partial(_prune_candidates, pruner, rules.n_bands)
    return store(
        tiles.mapInArrow(
            prune, "node bigint, home bigint, other_home bigint"
        ).distinct()
    )


def _with_blocks(bucketed_nodes: DataFrame, block_size: int) -> DataFrame:
    """Add each node's ``block`` in its bucket, with one row per ``other_block`` to compare against.

    A bucket's largest core gets dedicated blocks, which are never compared with each other.
    """
    core_sizes = (
        bucketed_nodes.filter("core IS NOT NULL").groupBy("bucket", "core").count()
    )
    large_cores = core_sizes.filter(F.col("count") > block_size).groupBy("bucket")
    largest_cores = large_cores.agg(F.max(F.struct("count", "core")).alias("largest"))
    n_core_nodes = F.coalesce("largest.count", F.lit(0))
    capacity = block_size * _HOME_GROUPS_PER_BLOCK
    n_core_blocks = F.ceil(n_core_nodes / capacity)
    n_outer_blocks = F.ceil((F.col("n_nodes") - n_core_nodes) / capacity)
    in_core = F.col("core") == F.col("largest.core")
    block = F.when(in_core, n_outer_blocks + F.pmod("home", n_core_blocks)).otherwise(
        F.pmod("home", n_outer_blocks)
    )
    n_other_blocks = F.when(in_core, n_outer_blocks).otherwise(
        n_outer_blocks + n_core_blocks
    )
    other_blocks = F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
    nodes_to_compare = lookup_join(bucketed_nodes, largest_cores, ["bucket"]).filter(
        n_other_blocks > 0
    )
    return nodes_to_compare.select(
        "*", block.alias("block"), other_blocks.alias("other_block")
    )


def _verified_links(
    texts: DataFrame,
    nodes: DataFrame,
    candidate_groups: DataFrame,
    rules: JoinRules,
    pruner: BayesianPruner,
) -> DataFrame:
    """Return ``n_links`` and a connected-component ``label`` for each linked ``node`` per tile."""
    candidate_nodes = store(
        nodes.join(candidate_groups.select("node").distinct(), "node")
    )
    shingled = _with_shingles(candidate_nodes, texts, rules).join(
        candidate_groups, "node"
    )
    tile_columns = _tile_assignment(F.col("home"), F.col("other_home"))
    tiles = _repartition_by_tile(
        shingled.select(*tile_columns, "node", "n_copies", "signature", "shingles")
    )
    verify = partial(_verify_candidates, pruner, rules.threshold)
    return store(tiles.mapInArrow(verify, "node bigint, label bigint, n_links bigint"))


def _with_shingles(nodes: DataFrame, texts: DataFrame, rules: JoinRules) -> DataFrame:
    texts = lookup_join(texts, nodes.select("key", "node"), ["key"], "inner").drop(
        "key"
    )
    shingled = texts.mapInArrow(
        partial(_shingle_batches, rules), "node bigint, shingles binary"
    )
    return shingled.dropDuplicates(["node"]).join(nodes, "node")


def _tile_assignment(
    block: Column, other_block: Column, *scope: Column
) -> list[Column]:
    """Return the ``tile`` id for a pair of blocks and the join ``side`` of the first block."""
    tile = F.xxhash64(
        *scope, F.least(block, other_block), F.greatest(block, other_block)
    )
    side = F.when(block < other_block, _LEFT).when(block > other_block, _RIGHT)
    return [tile.alias("tile"), side.otherwise(_WITHIN).alias("side")]


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition and sort by tile, using an explicit partition count.

    Tiles are compute-heavy for their size, so adaptive execution must not coalesce the partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, "tile").sortWithinPartitions("tile", "side")


def _sketch_batches(rules: JoinRules, batches: Batches) -> Batches:
    alphabet = non_whitespace_alphabet()
    for batch in split_batches(batches, "text"):
        shingles, offsets = shingle_sets(
            batch["text"].to_pylist(), alphabet, rules.shingle_words
        )
        sets = np.split(shingles, offsets[1:-1])
        sizes = np.diff(offsets)
        signatures = minhash_signatures(
            shingles, offsets[:-1][sizes > 0], rules.n_values
        )
        columns = {
            "key": batch["key"],
            "content": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "size": sizes,
            "signature": binary_column(
                signatures, sizes_to_offsets((sizes > 0) * rules.n_values)
            ),
        }
        yield pa.record_batch(columns)


def _shingle_batches(rules: JoinRules, batches: Batches) -> Batches:
    alphabet = non_whitespace_alphabet()
    for batch in split_batches(batches, "text"):
        sets = shingle_sets(batch["text"].to_pylist(), alphabet, rules.shingle_words)
        yield pa.record_batch({"node": batch["node"], "shingles": binary_column(*sets)})


def _prune_candidates(
    pruner: BayesianPruner, n_bands: int, batches: Batches
) -> Batches:
    """Prune candidate pairs and yield the home groups that each node must be verified against.

    Similar nodes collide in most bands, so a candidate is emitted only for its first matching band.
    """
    for batch in rebatch_by_key(batches, "tile"):
        home_ids, home_indices = np.unique(
            batch["home"].to_numpy(), return_inverse=True
        )
        keys = band_keys(_decode_signatures(batch), n_bands)
        bands = batch["band"].to_numpy()
        first_matches, earlier_matches = [], []
        for left, right in _generate_candidate_pairs(
            batch, batch["core"].to_numpy(), pruner
        ):
            matched_earlier = (keys[left] == keys[right]).argmax(axis=1) < bands[left]
            for rows, other_rows in ((left, right), (right, left)):
                row_home_keys = rows * len(home_ids) + home_indices[other_rows]
                first_matches.append(np.unique(row_home_keys[~matched_earlier]))
                earlier_matches.append(np.unique(row_home_keys[matched_earlier]))
        new_matches = np.setdiff1d(
            np.concatenate(first_matches), np.concatenate(earlier_matches)
        )
        candidates = batch.select(["node", "home"]).take(new_matches // len(home_ids))
        yield candidates.append_column(
            "other_home", pa.array(home_ids[new_matches % len(home_ids)])
        )


def _verify_candidates(
    pruner: BayesianPruner, threshold: float, batches: Batches
) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        sets = decode_shingle_sets(batch["shingles"])
        nodes = batch["node"].to_numpy()
        n_copies = batch["n_copies"].to_numpy()
        labels = nodes.copy()
        n_links = np.zeros(len(batch), np.int64)
        for start, stop in itertools.pairwise(
            run_offsets(batch["tile"].to_numpy()).tolist()
        ):
            tile = slice(start, stop)
            left, right = np.hstack(
                list(_generate_candidate_pairs(batch[tile], nodes[tile], pruner))
            )
            is_link = exact_jaccard(sets[tile], left, right) >= threshold
            left, right = left[is_link], right[is_link]
            np.add.at(n_links[tile], left, n_copies[tile][right])
            np.add.at(n_links[tile], right, n_copies[tile][left])
            labels[tile] = label_connected_components(nodes[tile], left, right)
        verified = pa.record_batch({"node": nodes, "label": labels, "n_links": n_links})
        yield verified.filter(n_links > 0)


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, cores: np.ndarray, pruner: BayesianPruner
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs in each tile that come from different cores and pass the pruner.

    The batch must contain complete tiles, sorted by tile and side.
    """
    sides = tiles["side"].to_numpy()
    offsets = run_offsets(tiles["tile"].to_numpy())
    signatures = _decode_signatures(tiles)
    rows = np.arange(len(tiles))
    tile_indices = parent_indices(np.diff(offsets))
    stops = offsets[tile_indices + 1]
    n_right = np.add.reduceat(sides == _RIGHT, offsets[:-1], dtype=np.int64)[
        tile_indices
    ]
    n_candidates = np.select(
        [sides == _WITHIN, sides == _LEFT], [stops - rows - 1, n_right]
    )
    for chunk in slice_by_budget(n_candidates, _PAIR_BATCH_SIZE):
        left = np.repeat(rows[chunk], n_candidates[chunk])
        right = concat_ranges(stops[chunk] - n_candidates[chunk], n_candidates[chunk])
        is_cross_core = cores[left] != cores[right]
        yield pruner.survivors(signatures, left[is_cross_core], right[is_cross_core])


def _decode_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return (
        flat_bytes(batch["signature"])[0].view(SIGNATURE_TYPE).reshape(len(batch), -1)
    )
