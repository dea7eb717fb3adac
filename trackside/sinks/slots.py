"""Key lookups on large Parquet tables without a full scan.

Rows are sorted by the hash bucket of their key and written in small pages. Parquet keeps min/max
statistics per page, so a bucket filter reads little more than the matching pages. If
``month_start`` is part of the key, it leads the sort order and other months are skipped entirely.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.operators.joins import Lookup
from trackside.sinks.monthly import build_month_filter

BUCKET_COLUMN = "_slot"
ROWS_PER_PAGE = 1024
_N_BUCKETS = 2**14
_MAX_RANGES = 64
_MONTH_COLUMN = "month_start"


def sort_by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the bucket column and sort globally, using the first column to split skewed buckets."""
    sort_columns = (
        [_MONTH_COLUMN, BUCKET_COLUMN] if _MONTH_COLUMN in keys else [BUCKET_COLUMN]
    )
    return df.withColumn(BUCKET_COLUMN, _hash_bucket(keys)).orderBy(
        *sort_columns, df.columns[0]
    )


class LookupKeys:
    """The distinct keys of a DataFrame, for lookups in tables indexed by those keys."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        index_columns = {BUCKET_COLUMN: _hash_bucket(keys)} | (
            {_MONTH_COLUMN: F.col(_MONTH_COLUMN)} if _MONTH_COLUMN in keys else {}
        )
        distinct_values = {
            name: F.collect_set(expr).cast("array<string>")
            for name, expr in index_columns.items()
        }
        metrics = {
            name: F.array_join(values, " ") for name, values in distinct_values.items()
        }
        self._keys = keys
        self._lookup = Lookup(df.select(*keys).distinct(), **metrics)

    def select_from(self, table_df: DataFrame) -> DataFrame:
        """Return the rows of ``table_df`` that match one of the keys."""
        metrics = self._lookup.measured
        if _MONTH_COLUMN in metrics:
            table_df = table_df.filter(
                build_month_filter(
                    list(map(date.fromisoformat, metrics[_MONTH_COLUMN].split()))
                )
            )
        pruned_df = table_df.filter(
            _build_bucket_filter(sorted(map(int, metrics[BUCKET_COLUMN].split())))
        )
        return self._lookup.join_to(pruned_df, self._keys, "semi")


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(
        F.xxhash64(*(key for key in keys if key != _MONTH_COLUMN)), F.lit(_N_BUCKETS)
    )


def _build_bucket_filter(buckets: list[int]) -> Column:
    """Build a range predicate covering the sorted buckets, or a no-op if it would prune little."""
    if not buckets:
        return F.lit(False)
    largest_gaps = sorted(
        sorted(pairwise(buckets), key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [
        buckets[0],
        *(bound for gap in largest_gaps for bound in gap),
        buckets[-1],
    ]
    ranges = list(zip(bounds[0::2], bounds[1::2], strict=True))
    if sum(upper - lower for lower, upper in ranges) > _N_BUCKETS / 2:
        return F.lit(True)
    return F.expr(
        " OR ".join(
            f"{BUCKET_COLUMN} >= {lower} AND {BUCKET_COLUMN} <= {upper}"
            for lower, upper in ranges
        )
    )
