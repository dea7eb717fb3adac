"""Data skew handling: hot key detection and salted joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.expressions import quote_identifier

MIN_HOT_ROWS = 25_000
SALTS = 64
_SKETCH_SIZE = 10_000


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_hot_rows: int = MIN_HOT_ROWS
) -> Column | None:
    """Return a predicate for keys exceeding both ``min_hot_rows`` and the mean shuffle partition size.

    Returns None if there are no hot keys. Uses a single pass with a fixed-size sketch. The result
    is approximate, so use it only to choose how rows are processed, never to exclude them.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = F.greatest(F.count("*") / n_partitions, F.lit(min_hot_rows))
    top_counts = F.expr(f"approx_top_k(key, {_SKETCH_SIZE}, {_SKETCH_SIZE})")
    hot_keys_expr = F.filter(top_counts, lambda entry: entry["count"] > threshold)[
        "item"
    ]
    hot_hashes = (
        rows.select(F.xxhash64(*keys).alias("key")).agg(hot_keys_expr).first()[0]
    )
    return F.xxhash64(*keys).isin(hot_hashes) if hot_hashes else None


def allow_skew_split(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that AQE can handle skew in a join on its grouping key.

    Otherwise Spark reuses the aggregate's partitioning and cannot split the other side's partitions.
    """
    return aggregated_df.hint("rebalance")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    """Join after salting the hot keys in ``rows`` and replicating their lookup rows for each salt.

    Only valid for join types that drop unmatched lookup rows: inner, left, semi and anti.
    """
    # Derive the salt from the row's contents so that task retries send it to the same partition.
    salt = F.pmod(F.hash(*map(quote_identifier, rows.columns)), F.lit(SALTS))
    max_salt = F.when(is_hot, SALTS - 1).otherwise(0)
    salted = rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")
