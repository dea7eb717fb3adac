"""Row numbering and ranking without sorting a whole table or hot key in a single task.

Rows are range-partitioned and each partition is numbered independently. A summary with one
row per partition supplies the offset from the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.sources.scratch import store


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last. Strings are compared by code point."""
    return df.orderBy(*map(F.asc_nulls_last, order_by))


def with_dense_rank(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global dense rank over ``order_by``, starting at 1."""
    partitioned = _range_partition(df, order_by)
    local_rank = F.dense_rank().over(_range_window(order_by))
    offset = _range_offset(partitioned, F.count_distinct(F.struct(*order_by)))
    return partitioned.withColumn(output_col, offset + local_rank).drop("_range")


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows. ``order_by`` must be a unique key."""
    partitioned = _range_partition(df, order_by)
    local_sum = F.sum(value_col).over(_range_window(order_by)) - F.col(value_col)
    offset = _range_offset(partitioned, F.sum(value_col))
    return partitioned.withColumn(output_col, offset + local_sum).drop("_range")


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    is_hot: Column | None = None,
) -> DataFrame:
    """Add the row number (``place``), lag (``previous``) and lead (``next``) within each key.

    The neighbours are structs of ``value_cols``, null at either end. ``order_by`` must be
    unique within each key. Keys matching ``is_hot`` are range-partitioned across tasks.
    """
    payload = F.struct(*value_cols)

    def add_window_columns(
        subset_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(
            F.xxhash64(*partition_cols), *partition_cols
        ).orderBy(*order_by)
        return subset_df.withColumns(
            {
                "place": F.row_number().over(window).cast("bigint"),
                "previous": F.lag(payload).over(window),
                "next": F.lead(payload).over(window),
            }
        )

    if is_hot is None:
        return add_window_columns(df, keys)

    partitioned = _range_partition(df.filter(is_hot), [*keys, *order_by])
    range_keys = [*keys, "_range"]
    across_ranges = Window.partitionBy(*keys).orderBy("_range")
    n_rows = F.count("*")
    sort_key = F.struct(*order_by)
    boundaries = partitioned.groupBy(*range_keys).agg(
        (F.sum(n_rows).over(across_ranges) - n_rows).alias("_earlier"),
        F.lag(F.max_by(payload, sort_key)).over(across_ranges).alias("_before"),
        F.lead(F.min_by(payload, sort_key)).over(across_ranges).alias("_after"),
    )
    hot_df = (
        add_window_columns(partitioned, range_keys)
        .join(boundaries, range_keys)
        .select(
            *df.columns,
            (F.col("_earlier") + F.col("place")).alias("place"),
            F.coalesce("previous", "_before").alias("previous"),
            F.coalesce("next", "_after").alias("next"),
        )
    )
    return add_window_columns(df.filter(~is_hot), keys).unionByName(hot_df)


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``_range``, non-decreasing in sort order.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = df.repartitionByRange(*map(F.asc_nulls_last, order_by))
    return store(partitioned.withColumn("_range", F.spark_partition_id()))


def _range_window(order_by: Sequence[str]):
    return Window.partitionBy("_range").orderBy(*map(F.asc_nulls_last, order_by))


def _range_offset(partitioned: DataFrame, agg_expr: Column) -> Column:
    """Return the sum of ``agg_expr`` over all preceding ranges.

    Collects one value per range to the driver, bounded by the number of shuffle partitions.
    """
    totals = dict(partitioned.groupBy("_range").agg(agg_expr).collect())
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_totals, initial=0)
    )
    return F.expr(f"array({offsets})[_range]")
