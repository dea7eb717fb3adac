"""Publish a pipeline stage's output tables for downstream stages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from trackside.operators.ordering import sort_rows
from trackside.session import run_concurrently
from trackside.sinks.csv_tables import write_csv
from trackside.sinks.parquet_tables import write_parquet
from trackside.sources.headers import with_published_headers


def publish_table(
    df: DataFrame,
    base_path: str,
    sort_keys: Sequence[str] = (),
    published_headers: bool = False,
) -> None:
    """Overwrite ``<base_path>.parquet`` and ``<base_path>.csv`` with ``df``.

    ``df`` is evaluated for both writes, so it should be cheap to recompute. The next stage reads
    the Parquet table, which preserves types and distinguishes empty strings from nulls. The CSV
    is for people and other tools, and is sorted by ``sort_keys``.
    """
    sorted_df = sort_rows(df, sort_keys) if sort_keys else df
    if published_headers:
        df = with_published_headers(df)
        sorted_df = with_published_headers(sorted_df)
    writes = [
        partial(write_parquet, df, f"{base_path}.parquet"),
        partial(write_csv, sorted_df, f"{base_path}.csv"),
    ]
    run_concurrently(df.sparkSession, writes)
