"""Find large cliques of near-duplicates without pairwise comparisons.

Take any shingle set as a *centre*. The intersection of two sets is at least the centre minus the
shingles either lacks, and their union is at most the centre plus the shingles either adds. So all
sets close enough to one centre meet the Jaccard threshold pairwise. They form a *core*.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.tasks import Batches, flat_bytes
from trackside.operators.joins import lookup_join
from trackside.sources.scratch import store

CORES_SCHEMA = "node bigint, core bigint, n_links bigint"
# Prevents floating-point error from accepting a set that lies just outside the bound.
_EPSILON = 1e-6


def majority_shingles(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def is_in_core(shingles: np.ndarray, centre: np.ndarray, threshold: float) -> bool:
    """Return whether a set's distance from the centre is under half the allowed pair distance."""
    n_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    distance = len(centre) - n_shared + threshold * (len(shingles) - n_shared)
    return 2 * distance + _EPSILON < (1 - threshold) * len(centre)


def find_cores(shingles_df: DataFrame, threshold: float) -> DataFrame:
    """Return each member ``node``, its ``core`` (smallest member ID) and its in-core ``n_links``.

    ``shingles_df`` holds materialized ``node``, ``n_copies`` and ``shingles`` rows, grouped by
    ``leader`` and split into bounded batches numbered by ``lot``. Each set is tested against the
    majority shingles of its group's first batch. A poor centre costs time but never loses an edge.
    """
    first_batches = (
        shingles_df.filter("lot = 0").select("leader", "shingles").groupBy("leader")
    )
    centres_df = first_batches.applyInArrow(
        _compute_centre, "leader bigint, centre binary"
    )
    candidates_df = lookup_join(shingles_df, centres_df, ["leader"], "inner")
    filter_members = partial(_filter_core_members, threshold)
    members_df = store(
        candidates_df.mapInArrow(
            filter_members, "leader bigint, node bigint, n_copies bigint"
        )
    )
    agg_exprs = F.min("node").alias("core"), F.sum("n_copies").alias("n_rows")
    members_df = lookup_join(
        members_df, members_df.groupBy("leader").agg(*agg_exprs), ["leader"]
    )
    return members_df.selectExpr("node", "core", "n_rows - n_copies AS n_links").filter(
        "n_links > 0"
    )


def decode_shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Decode the shingle sets in a binary column, which must have at least one row."""
    data, offsets = flat_bytes(column)
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)


def _compute_centre(lot: pa.Table) -> pa.Table:
    centre = majority_shingles(decode_shingle_sets(lot["shingles"].combine_chunks()))
    return pa.table({"leader": lot["leader"][:1], "centre": [centre.tobytes()]})


def _filter_core_members(threshold: float, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        pairs = zip(
            decode_shingle_sets(batch["shingles"]),
            decode_shingle_sets(batch["centre"]),
            strict=True,
        )
        is_member = [
            is_in_core(shingles, centre, threshold) for shingles, centre in pairs
        ]
        yield batch.select(["leader", "node", "n_copies"]).filter(pa.array(is_member))
