"""Connected components, computed within each task and then merged across tasks."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.operators.joins import Lookup
from trackside.sources.scratch import store


def label_connected_components(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component. Edges are indices into ``nodes``."""
    unique_nodes, ranks = np.unique(nodes, return_inverse=True)
    parents = np.arange(len(unique_nodes))
    src = ranks[src]
    dst = ranks[dst]
    while len(unmerged_edges := np.flatnonzero(src != dst)):
        src = src[unmerged_edges]
        dst = dst[unmerged_edges]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return unique_nodes[parents[ranks]]


def merge_labels(labels_df: DataFrame) -> DataFrame:
    """Merge materialized (``node``, ``label``) rows into one label per connected component.

    Each node picks one of its labels. If a node has several, each becomes a node in a contracted
    graph, labelled with the chosen one. The choice uses a hash that is salted per iteration, so
    even a long chain shrinks by a constant factor.
    """
    components_df = None
    for iteration in count():
        chosen_label = F.min_by("label", F.xxhash64("label", F.lit(iteration))).alias(
            "chosen"
        )
        has_conflict = (F.min("label") != F.max("label")).alias("is_torn")
        label_lookup = Lookup(labels_df.groupBy("node").agg(chosen_label, has_conflict))
        if components_df is None:
            components_df = label_lookup.rows.selectExpr("node", "chosen AS label")
        else:
            components_df = label_lookup.join_to(components_df, ["label"], node="label")
            components_df = components_df.selectExpr(
                "node", "coalesce(chosen, label) AS label"
            )
        if label_lookup.rows.filter("is_torn").isEmpty():
            return components_df
        conflicts_df = label_lookup.join_to(labels_df, ["node"]).filter("is_torn")
        labels_df = store(conflicts_df.selectExpr("label AS node", "chosen AS label"))
