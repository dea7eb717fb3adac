"""Lookup joins for large tables whose join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from trackside.errors import BadDataError
from trackside.functions.expressions import quote_identifier
from trackside.operators.skew import find_hot_keys, salted_join
from trackside.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 64 * 2**20
_EXAMPLES_IN_ERROR = 5
_MIN_ROWS_TO_SALT = 1_000


class Lookup:
    """A materialized lookup table whose estimated size determines the join strategy.

    Up to ``spark.trackside.broadcastBytes`` it is broadcast, which avoids shuffling the large
    side. Above that, both sides are shuffled and adaptive query execution (AQE) splits skewed
    partitions; this works because the lookup is a plain scan rather than an aggregation's output.
    Where AQE skew handling is unavailable, as in streaming, only the detected hot keys are salted.
    """

    def __init__(self, df: DataFrame, **metric_exprs: Column):
        size_bytes = F.sum(_estimate_row_bytes(df))
        self.rows, self.measured = materialize_with_metrics(
            df, size=size_bytes, **metric_exprs
        )
        threshold = df.sparkSession.conf.get(
            "spark.trackside.broadcastBytes", str(BROADCAST_BYTES)
        )
        self.is_empty = self.measured["size"] is None
        self.is_small = self.is_empty or self.measured["size"] <= int(threshold)

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        history: DataFrame | None = None,
        **renames: str,
    ) -> DataFrame:
        """Join ``df`` (left) with the lookup (right), first applying ``renames`` to the lookup.

        A stream cannot be scanned for hot keys, so they are detected from ``history``, if given.
        """
        lookup_df = self.rows.withColumnsRenamed(renames)
        if self.is_small:
            return df.join(F.broadcast(lookup_df), list(on), how)
        static_df = history if df.isStreaming else df
        if not _is_skew_join_enabled(df) and static_df is not None:
            if (is_hot := find_hot_keys(static_df, on, _MIN_ROWS_TO_SALT)) is not None:
                return salted_join(df, lookup_df, on, how, is_hot)
        return df.join(lookup_df, list(on), how)

    def narrowed_to(self, df: DataFrame, on: Sequence[str]) -> "Lookup":
        """Filter a large lookup to the join keys of a materialized batch, to avoid shuffling it."""
        if self.is_small:
            return self
        return Lookup(lookup_join(self.rows, df.select(*on).distinct(), on, "semi"))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` with a single-use ``Lookup``."""
    return Lookup(lookup_df).join_to(df, on, how)


def join_many_to_one(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join with a lookup, raising if it has duplicate join keys, even unmatched ones."""
    lookup = Lookup(lookup_df)
    require_unique(lookup.rows, on, "the lookup")
    return lookup.join_to(df, on)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the duplicated non-null keys, with ``n_rows`` and any extra aggregates."""
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(F.count("*").alias("n_rows"), *extra_aggs).filter("n_rows > 1")


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``BadDataError`` with examples if any non-null key is duplicated."""
    if examples := find_duplicate_keys(df, keys).select(*keys).take(_EXAMPLES_IN_ERROR):
        examples_text = "; ".join(", ".join(map(str, example)) for example in examples)
        raise BadDataError(
            f"{', '.join(keys)} repeats in {table_name}, for example: {examples_text}"
        )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in bytes in a hash table, erring on the high side."""
    size_exprs = [f"{32 + 16 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(
                f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
            )
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"4L * coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
            )
    return F.expr(" + ".join(size_exprs))


def _is_skew_join_enabled(df: DataFrame) -> bool:
    conf_keys = ["spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"]
    is_enabled = all(
        df.sparkSession.conf.get(key).lower() == "true" for key in conf_keys
    )
    return is_enabled and not df.isStreaming
