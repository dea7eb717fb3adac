"""Stage 1: ingest the source CSV files into four raw tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.errors import MissingInputError
from trackside.functions.expressions import quote_identifier
from trackside.functions.numbers import sum_or_zero
from trackside.operators.columns import create_small_df
from trackside.operators.profile import column_stats
from trackside.plans.landing.records import (
    validate_files,
    collect_headers,
    split_accepted_and_rejected,
)
from trackside.schemas import LINEAGE_COLUMNS
from trackside.session import run_concurrently
from trackside.sinks.csv_tables import write_csv
from trackside.sinks.parquet_tables import write_parquet
from trackside.sources.csv_tables import read_csv_text
from trackside.sources.deliveries import DATASETS, LOOKUPS, read_inbox
from trackside.sources.scratch import create_scratch_folder
from trackside.sources.tables import find_table, load_landed_files

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "dataset string, column_name string, n_rows bigint, n_missing bigint, n_chars bigint"


def extract(
    spark: SparkSession,
    source_dir: str,
    raw: str,
    strict: bool = False,
    datasets: Sequence[str] = (),
    numbered: bool = False,
) -> DataFrame:
    """Overwrite the four tables in the ``raw`` folder, then read them back and profile each column.

    ``source_dir`` contains either a ``landed_files`` table or one folder of CSV files per dataset.
    Files are unioned by column name and values are left unchanged. Invalid input is written to
    ``rejected.parquet`` with the reason; with ``strict``, it fails the stage before any write.

    If ``datasets`` is given, only those datasets are ingested, with all their known headers and
    even if they have no files. If ``numbered`` is set, the ``file_id`` and ``record_no`` lineage
    columns are prepended to each record.
    """
    if find_table(spark, source_dir, "landed_files"):
        files_df = load_landed_files(spark, source_dir)
    else:
        files_df = read_inbox(spark, source_dir)
    if datasets:
        files_df = files_df.filter(F.col("dataset").isin(*datasets))
    if strict:
        validate_files(files_df, strict=True)
    headers = collect_headers(files_df)
    for name in datasets:
        headers[name] = list(
            dict.fromkeys([*headers.get(name, []), *DATASETS[name].columns])
        )
    selected = datasets or DATASETS
    lineage_cols = LINEAGE_COLUMNS if numbered else []
    if missing := [dataset for dataset in selected if dataset not in headers]:
        raise MissingInputError(
            f"No usable file was delivered for: {', '.join(missing)}"
        )

    accepted_df, rejected_df = split_accepted_and_rejected(files_df, headers)
    write_rejected = partial(write_parquet, rejected_df, f"{raw}/rejected.parquet")
    write_tasks = [
        partial(_write_raw_table, accepted_df, name, lineage_cols, headers[name], raw)
        for name in selected
    ]
    *reports, _ = run_concurrently(spark, [*write_tasks, write_rejected])
    return create_small_df(
        spark, [row for report in reports for row in report], _REPORT_SCHEMA
    )


def _write_raw_table(
    records_df: DataFrame, dataset: str, origin: list[str], headers: list[str], raw: str
) -> list[tuple]:
    path = f"{raw}/{dataset}.csv"
    records_df = records_df.filter(F.col("dataset") == dataset)
    if dataset in LOOKUPS:
        # Preserve source order in lookup tables: it breaks ties between duplicate keys downstream.
        records_df = records_df.orderBy("file_id", "record_no")
    value_cols = (
        F.get("texts", index).alias(header) for index, header in enumerate(headers)
    )
    write_csv(records_df.select(*origin, *value_cols), path)

    written_df = read_csv_text(records_df.sparkSession, path)
    stats_expr = column_stats(
        written_df,
        n_chars=lambda field: sum_or_zero(F.length(quote_identifier(field.name))),
    )
    profiles = written_df.agg(stats_expr).first()[0]
    log.info(
        "Landed %s: %d rows, %d columns", dataset, profiles[0].n_rows, len(profiles)
    )
    named_profiles = zip([*origin, *headers], profiles)
    return [
        (dataset, name, p.n_rows, p.n_missing, p.n_chars) for name, p in named_profiles
    ]


def extract_raw_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the extract stage on the source files in ``folder`` and return the column profiles."""
    return extract(spark, folder, output or create_scratch_folder(spark, "raw"))
