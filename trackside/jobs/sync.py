"""Incrementally sync exported tables by applying only the row-level diff."""

import logging
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.errors import ExportError, SettingsError
from trackside.functions.expressions import column
from trackside.functions.numbers import sum_or_zero
from trackside.jobs.export import ExportStyle, prepare_for_export, load_final_tables
from trackside.operators.columns import union_by_name
from trackside.operators.difference import DIFF_COUNT_COLUMNS, TableDiff
from trackside.schemas import MEASURES
from trackside.session import run_concurrently
from trackside.sinks.destinations import ROW_ADDRESS_COLUMN, EditableDestination
from trackside.sources.headers import PUBLISHED_HEADERS
from trackside.sources.scratch import store

log = logging.getLogger(__name__)


def sync(
    spark: SparkSession,
    processed_dir: str,
    destination: EditableDestination,
    style: ExportStyle = ExportStyle(),
) -> DataFrame:
    """Update the destination tables to match a single export of ``processed_dir``.

    The diff is computed against the destination's current contents, so the sync is idempotent and
    also repairs a duplicated export or an interrupted run. Weather measures that differ only by
    rounding are treated as equal.

    Returns the kept, deleted and inserted row counts per ``table_name`` and ``gare_depart``, plus
    ``n_after``, the destination row count after the sync. Unlabelled rows are grouped under null.
    """
    if not isinstance(destination, EditableDestination):
        raise SettingsError(
            "Rows can be deleted only from an SQLite or a Parquet destination."
        )
    tables = load_final_tables(spark, processed_dir, style, keep_empty=True)
    tasks = [partial(_sync_table, destination, name, df) for name, df in tables.items()]
    return union_by_name(run_concurrently(spark, tasks))


def _sync_table(
    destination: EditableDestination, name: str, rows: DataFrame
) -> DataFrame:
    export_df = prepare_for_export(rows)
    export_id = uuid.uuid4().hex
    read_destination = partial(
        destination.held, rows.sparkSession, name, export_df.schema
    )
    label_col = _label_column(export_df)
    try:
        diff = TableDiff(
            read_destination(),
            export_df,
            ROW_ADDRESS_COLUMN,
            label_col,
            rounded=MEASURES,
        )
        if diff.totals["n_deleted"]:
            destination.delete(name, store(diff.surplus()), export_id)
        if diff.totals["n_inserted"]:
            destination.append(name, diff.shortfall(), export_id)
    except Exception as error:
        raise ExportError(f"Could not synchronise {name}: {error}") from error
    log.info(
        "%s: %d kept, %d deleted, %d inserted",
        name,
        *map(diff.totals.get, DIFF_COUNT_COLUMNS),
    )
    synced_df = read_destination().select(
        label_col.alias("label"), F.lit(1).alias("n_after")
    )
    counts_df = union_by_name(
        [diff.counts.select("label", *DIFF_COUNT_COLUMNS), synced_df]
    )
    by_label = counts_df.groupBy(
        F.lit(name).alias("table_name"), counts_df.label.alias("gare_depart")
    )
    return store(
        by_label.agg(
            *(sum_or_zero(c).alias(c) for c in [*DIFF_COUNT_COLUMNS, "n_after"])
        )
    )


def _label_column(rows: DataFrame) -> Column:
    label_names = {"gare_depart", PUBLISHED_HEADERS["gare_depart"]}.intersection(
        rows.columns
    )
    return column(max(label_names)) if label_names else F.lit(None).cast("string")
