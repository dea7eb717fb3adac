"""Data profiling: table dimensions and missing-value counts per column."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from trackside.functions.missing import is_missing
from trackside.operators.columns import union_by_name


def column_stats(
    df: DataFrame, **extra_aggs: Callable[[StructField], Column]
) -> Column:
    """Build a table-wide aggregate that returns an array with one statistics struct per column.

    Each struct holds ``column_name``, ``n_rows``, ``n_missing`` and any ``extra_aggs``.
    The aggregate can be observed during a write, which avoids a second pass over the data.
    """
    n_rows = F.count("*").alias("n_rows")
    return F.array(
        *(
            F.struct(
                F.lit(field.name).alias("column_name"),
                n_rows,
                F.count_if(is_missing(field)).alias("n_missing"),
                *(agg_fn(field).alias(name) for name, agg_fn in extra_aggs.items()),
            )
            for field in df.schema
        )
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, ranked within each table by descending missing count."""
    stats_df = union_by_name(
        df.agg(column_stats(df).alias("census")).select(
            F.lit(name).alias("table_name"),
            F.size("census").alias("n_columns"),
            F.inline("census"),
        )
        for name, df in tables.items()
    )
    rank_window = Window.partitionBy("table_name").orderBy(
        F.desc("n_missing"), "column_name"
    )
    return stats_df.select(
        "table_name",
        "column_name",
        "n_rows",
        "n_columns",
        "n_missing",
        F.row_number().over(rank_window).alias("missing_rank"),
    )
