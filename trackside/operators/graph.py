"""Graph algorithms on edge DataFrames with the columns ``src`` and ``dst``.

Each algorithm runs to convergence, with no iteration limit. One or more iterations form a Spark
job whose result is materialized, which truncates lineage and limits the cost of a lost executor
to one job.
"""

from itertools import combinations_with_replacement, count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.operators.joins import Lookup, lookup_join
from trackside.operators.skew import MIN_HOT_ROWS, find_hot_keys, salted_join
from trackside.sources.scratch import (
    RollingScratchStore,
    store,
    materialize_with_metrics,
)

_HOPS_PER_JOB = 4
_RANK_STEPS_PER_JOB = 8


class _PropagationGraph:
    """Materialized edges for message passing between nodes.

    Every node also gets a self-loop, flagged by ``stays``. Each step then references the state
    once instead of twice, so the query plan grows linearly as steps are chained.
    """

    def __init__(self, edges: DataFrame, min_hot_rows: int):
        nodes = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
        self_loops = nodes.withColumns({"dst": F.col("src"), "stays": F.lit(True)})
        all_edges = edges.withColumn("stays", F.lit(False)).unionByName(
            self_loops, allowMissingColumns=True
        )
        self.edges, metrics = materialize_with_metrics(all_edges, size=F.count("*"))
        self.nodes = self.edges.filter("stays").select(F.col("src").alias("node"))
        self.is_empty = metrics["size"] == 0
        may_have_hubs = metrics["size"] > min_hot_rows
        self._is_hub = (
            find_hot_keys(self.edges, ["src"], min_hot_rows) if may_have_hubs else None
        )

    def step(self, state: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Send each node's state along its edges and aggregate the messages by destination."""
        src_state = state.withColumnRenamed("node", "src")
        if self._is_hub is None:
            messages = self.edges.join(src_state, "src")
        else:
            messages = salted_join(
                self.edges, src_state, ["src"], "inner", self._is_hub
            )
        return messages.groupBy(F.col("dst").alias("node")).agg(*agg_exprs)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, dropping duplicates and self-loops."""
    both_directions = "array(struct(src, dst), struct(dst AS src, src AS dst))"
    return (
        edges.filter("src != dst").selectExpr(f"inline({both_directions})").distinct()
    )


def connected_components(
    edges: DataFrame, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node.

    Each node is assigned to the lowest-hashed node within a few hops, and the resulting clusters
    are contracted into a smaller graph. Even a long chain shrinks by a constant factor per level.
    """
    levels = []
    for level in count():
        graph = _PropagationGraph(symmetrize_edges(edges), min_hot_rows)
        if graph.is_empty:
            break
        state = graph.nodes.selectExpr(
            "node", f"struct(xxhash64(node, {level}), node) AS leader"
        )
        for _ in range(_HOPS_PER_JOB):
            state = graph.step(state, F.min("leader").alias("leader"))
        clusters = Lookup(state.selectExpr("node", "leader.node AS component"))
        levels.append(clusters)
        edges = clusters.join_to(
            graph.edges, ["src"], node="src", component="src_group"
        )
        edges = clusters.join_to(edges, ["dst"], node="dst", component="dst_group")
        edges = edges.selectExpr("src_group AS src", "dst_group AS dst")

    if not levels:
        return graph.nodes.withColumn("component", F.col("node"))
    components = levels[0].rows
    for clusters in levels[1:]:
        components = clusters.join_to(
            components, ["component"], component="merged", node="component"
        )
        components = components.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``distance`` and ``hops`` from the nearest origin.

    ``origins`` has a ``node`` column. Edges are directed and have a positive integer ``length``.
    Ties on distance are broken by fewest hops. Both values are null for unreachable nodes.

    Each iteration expands only the frontier, the nodes that improved in the previous one. While
    the frontier is small enough to broadcast, the edges are not shuffled.
    """
    edges = store(edges.select("src", "dst", "length"))
    initial_cost = "struct(0L AS distance, 0 AS hops) AS best"
    state = store(origins.selectExpr("node", initial_cost, "true AS improved"))
    next_cost = (
        "struct(best.distance + length AS distance, best.hops + 1 AS hops) AS best"
    )
    improved = F.expr("NOT min(best) <=> min(best) FILTER (WHERE is_held) AS improved")
    scratch, n_improved = RollingScratchStore(), None
    while n_improved != 0:
        with scratch.step():
            frontier = Lookup(
                state.filter("improved").selectExpr("node AS src", "best")
            )
            candidates = frontier.join_to(edges, ["src"], "inner").selectExpr(
                "dst", next_cost, "false"
            )
            candidates = state.selectExpr("node", "best", "true AS is_held").union(
                candidates
            )
            state = candidates.groupBy("node").agg(
                F.min("best").alias("best"), improved
            )
            state, metrics = materialize_with_metrics(
                state, improved=F.count_if("improved")
            )
            n_improved = metrics["improved"]
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return nodes.join(state, "node", "left").select("node", "best.*")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from edges with a positive ``weight``. Ranks sum to 1.

    Dangling nodes distribute their rank uniformly over all nodes. This is equivalent to solving
    ``score = 1 + damping * received`` and normalizing the scores, which avoids a global sum between
    iterations. Once no residual exceeds ``tolerance``, neither does any score's relative error.
    """
    edges = store(edges)
    out_weights = edges.groupBy("src").agg(
        F.sum(F.col("weight").cast("double")).alias("outgoing")
    )
    share = F.col("weight") / F.col("outgoing") * damping
    transitions = lookup_join(edges, out_weights, ["src"]).select(
        "src", "dst", share.alias("share")
    )
    graph = _PropagationGraph(transitions, min_hot_rows)

    # Residual history for one job. Each step propagates the latest residual and shifts the
    # history down by one, so every step runs the same computation.
    residuals = [f"residual_{step}" for step in range(_RANK_STEPS_PER_JOB + 1)]
    shifts = [("score", "score"), *pairwise(residuals)]
    agg_exprs = [
        F.expr(f"max({old}) FILTER (WHERE stays) AS {new}") for new, old in shifts
    ]
    agg_exprs.append(
        F.expr(f"coalesce(sum({residuals[-1]} * share), 0D) AS {residuals[-1]}")
    )
    score = F.expr(f"score + {' + '.join(residuals)}")
    products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(residuals, 2)
    )
    metric_exprs = {
        "worst": F.max(F.abs(residuals[-1])),
        "left": F.sum(F.abs(residuals[-1])),
        "total": F.sum(score),
        "products": F.expr(f"array({products})"),
    }

    state = graph.nodes.withColumns(
        {"score": F.lit(0.0)} | dict.fromkeys(residuals, F.lit(1.0))
    )
    last_step_weights = np.eye(len(residuals))[-1]
    bound = None
    scratch = RollingScratchStore()
    while True:
        for _ in range(_RANK_STEPS_PER_JOB):
            state = graph.step(state, *agg_exprs)
        with scratch.step():
            state, metrics = materialize_with_metrics(state, **metric_exprs)
        if graph.is_empty or metrics["worst"] <= tolerance:
            return state.select("node", (score / F.lit(metrics["total"])).alias("rank"))
        # Plain iteration is guaranteed to meet this bound, so skip extrapolation when it is exceeded.
        bound = (
            metrics["left"] if bound is None else bound * damping**_RANK_STEPS_PER_JOB
        )
        is_within_bound = metrics["left"] <= bound
        weights = (
            _extrapolation_weights(metrics["products"])
            if is_within_bound
            else last_step_weights
        )
        state = state.withColumns(
            {
                "score": F.col("score")
                + _weighted_sum(residuals, 1 - np.cumsum(weights)),
                residuals[-1]: _weighted_sum(residuals, weights),
            }
        )


def _weighted_sum(columns: list[str], weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{name} * {w:.17e}" for name, w in zip(columns, weights, strict=True)
        )
    )


def _extrapolation_weights(products: list[float]) -> np.ndarray:
    """Return weights, summing to 1, that combine a job's iterates to minimize the residual.

    This reduced-rank extrapolation (Sidi, 2008) cuts the iteration count by more than half.
    """
    size = _RANK_STEPS_PER_JOB + 1
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = products
    gram += np.triu(gram, 1).T
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(size), scale
    )
    return weights / weights.sum()


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Find the root of each node, given rows with a unique ``node`` and its ``parent``.

    A root is a node whose parent is null or unknown. Returns ``node``, ``end`` (the root) and
    ``hops``; the last two are null if the parent chain leads to a cycle. Pointer jumping doubles
    the distance covered in each iteration, so a chain of length n takes log n iterations.
    """
    state = store(
        parent_links.selectExpr("node", "parent AS ahead", "node AS end", "0L AS hops")
    )
    n_unresolved = None
    while n_unresolved != 0:
        ancestors = state.toDF("ahead", "next_ahead", "next_end", "next_hops")
        advanced = state.filter("ahead IS NOT NULL").join(ancestors, "ahead", "left")
        advanced = advanced.selectExpr(
            "node",
            "next_ahead AS ahead",
            "coalesce(next_end, end) AS end",
            "hops + coalesce(next_hops + 1, 0) AS hops",
        )
        state = state.filter("ahead IS NULL").unionByName(advanced)
        state, metrics = materialize_with_metrics(state, walking=F.count("ahead"))
        # Each iteration resolves at least one node if any can be, so no progress means the
        # remaining nodes all lead to cycles.
        if metrics["walking"] == n_unresolved:
            break
        n_unresolved = metrics["walking"]
    is_resolved = F.col("ahead").isNull()
    return state.select(
        "node", *(F.when(is_resolved, F.col(c)).alias(c) for c in ["end", "hops"])
    )
