"""Stage 2: match labels to stations, geocode them, and write the four processed tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.types import LongType

from trackside.operators.columns import require_columns, create_small_df, without_nan
from trackside.operators.joins import require_unique
from trackside.operators.profile import column_stats
from trackside.plans.stations.geography import (
    commune_areas,
    geocode_labels,
    geocoded_entries,
)
from trackside.plans.stations.matching import (
    catalogue_entries,
    label_rules,
    locate_labels,
    match_labels,
    matchable_labels,
)
from trackside.schemas import SCHEMAS
from trackside.session import run_concurrently
from trackside.sinks.handover import publish_table
from trackside.sources.deliveries import DATASETS
from trackside.sources.scratch import create_scratch_folder, store
from trackside.sources.tables import read_tables

log = logging.getLogger(__name__)

LOOKUP_TABLES = ["station_aliases", "foreign_labels"]
REPORT_SCHEMA = "table_name string, column_name string, n_rows bigint, n_missing bigint"


def transform(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    lookup_dir: str | None = None,
    published_headers: bool = False,
) -> DataFrame:
    """Overwrite the four tables in ``processed_dir`` and return per-column statistics.

    ``lookup_dir`` holds the alias and foreign-label tables and defaults to ``raw_dir``. All
    inputs are validated before anything is written. With ``published_headers`` the tables use
    column names such as ``Gare de départ``, which downstream stages also accept.
    """
    inputs = load_raw_tables(spark, raw_dir, lookup_dir or raw_dir)

    def write_table(name: str, df: DataFrame) -> list[tuple]:
        stats = _write_with_metrics(df, f"{processed_dir}/{name}", published_headers)
        return [(name, *row) for row in stats]

    def write_station_tables() -> list[tuple]:
        tasks = [
            partial(write_table, *table)
            for table in build_station_tables(inputs).items()
        ]
        return [row for report in run_concurrently(spark, tasks) for row in report]

    copy_records = partial(
        write_table, "regularite_liaisons_clean", inputs["regularite_liaisons"]
    )
    record_stats, station_stats = run_concurrently(
        spark, [copy_records, write_station_tables]
    )
    _log_summary(station_stats)
    return create_small_df(spark, record_stats + station_stats, REPORT_SCHEMA)


def copy_raw_records(spark: SparkSession, raw_dir: str, processed_dir: str) -> None:
    """Copy the raw punctuality records as is, skipping the steps that need lookup tables."""
    (records_df,) = read_tables(
        spark, {"regularite_liaisons": raw_dir}, types={}
    ).values()
    _write_with_metrics(
        records_df,
        f"{processed_dir}/regularite_liaisons_clean",
        published_headers=False,
    )


def load_raw_tables(
    spark: SparkSession, raw_dir: str, lookup_dir: str
) -> dict[str, DataFrame]:
    """The stage's six inputs. One error names all absent tables, or else all absent columns."""
    table_dirs = dict.fromkeys(DATASETS, raw_dir) | dict.fromkeys(
        LOOKUP_TABLES, lookup_dir
    )
    # Keep numeric values as strings so the records reach downstream stages exactly as delivered.
    inputs = read_tables(spark, table_dirs, types={"src_pos": LongType()})
    required_cols = {name: layout.required_columns for name, layout in DATASETS.items()}
    required_cols |= {name: SCHEMAS[name].names for name in LOOKUP_TABLES}
    required_cols |= {
        name: [*required_cols[name], "src_pos"] for name in ["communes", "departements"]
    }
    require_columns({name: (df, required_cols[name]) for name, df in inputs.items()})
    require_unique(inputs["station_aliases"], ["raw_label"], "station_aliases")
    return inputs


def build_station_tables(inputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the three derived tables from one scan of the records, so their matches agree."""
    rules = label_rules(inputs["station_aliases"], inputs["foreign_labels"])
    labels = store(matchable_labels(inputs["regularite_liaisons"], rules))
    entries = catalogue_entries(inputs["gares"])
    areas = commune_areas(inputs["communes"], inputs["departements"])
    return {
        "station_reference": match_labels(labels, entries),
        "stations_clean": locate_labels(labels, entries),
        "info_geo": geocode_labels(labels, geocoded_entries(entries, areas)),
    }


def _write_with_metrics(
    df: DataFrame, base_path: str, published_headers: bool
) -> list[Row]:
    observation = Observation()
    observed_df = df.observe(observation, column_stats(df).alias("census"))
    publish_table(
        without_nan(observed_df), base_path, published_headers=published_headers
    )
    return observation.get["census"]


def _log_summary(report: list[tuple]) -> None:
    row_counts = {table: n_rows for table, _, n_rows, _ in report}
    missing_counts = {
        column: n for table, column, _, n in report if table == "info_geo"
    }
    sorted_missing = sorted(missing_counts.items(), key=lambda item: -item[1])
    log.info("Located stations: %d", row_counts["stations_clean"])
    log.info(
        "info_geo has %d rows; missing values: %s",
        row_counts["info_geo"],
        sorted_missing,
    )


def transform_processed_tables(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the transform stage on ``raw_dir`` and return row and missing-value counts."""
    return transform(
        spark, raw_dir, output_dir or create_scratch_folder(spark, "processed")
    )
