"""Stage 4: append the four final tables to a database or another destination."""

import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from trackside.errors import ExportError, SettingsError
from trackside.jobs.transform import load_raw_tables, build_station_tables
from trackside.operators.columns import create_small_df, union_by_name, without_nan
from trackside.plans.weather.monthly import build_station_weather
from trackside.schemas import COLUMN_TYPES
from trackside.session import run_concurrently
from trackside.sinks.destinations import Database, Destination, SqliteDatabase
from trackside.sinks.json_batches import FolderReceiver, JsonBatchDestination
from trackside.sinks.parquet_tables import write_parquet
from trackside.sources.csv_tables import (
    try_parse,
    find_unparseable_values,
    parse_columns,
)
from trackside.sources.deliveries import PUNCTUALITY_TABLE
from trackside.sources.headers import with_published_headers
from trackside.sources.scratch import create_scratch_folder, materialize_with_metrics
from trackside.sources.tables import read_table, read_tables, repartition_if_small

log = logging.getLogger(__name__)

# Maps each exported table to its processed source table, in export order.
EXPORTED_TABLES = {
    "regularite_liaisons": "regularite_liaisons_clean",
    "weather_monthly": "weather_monthly",
    "info_geo": "info_geo",
    "stations_clean": "stations_clean",
}

# Database names for columns whose published headers exceed the identifier length limit.
SHORT_NAMES = {
    "pct_passengers": "prct_retard_cause_voyageurs",
    "pct_station": "prct_retard_cause_gare_materiel",
    "mean_delay_15_air": "retard_moyen_trains_retard_15_vol",
}

UNPARSEABLE_METRICS = "unreadable_figures"


@dataclass(frozen=True)
class ExportStyle:
    """Export options. ``as_delivered`` leaves string metrics unparsed. ``published_headers``
    restores source headers such as ``Gare de départ``, for tables that already use them.
    """

    as_delivered: bool = False
    published_headers: bool = False


def export(
    spark: SparkSession,
    processed_dir: str,
    destination: Destination,
    style: ExportStyle = ExportStyle(),
    only: Collection[str] = tuple(EXPORTED_TABLES),
) -> dict[str, int]:
    """Append the tables in ``processed_dir`` to the destination in order and return row counts.

    Nothing is written unless all tables exist, and the export stops at the first failure. It is
    not idempotent: a second export duplicates the rows. Metrics are exported as numbers.
    Unparseable values, such as ``12,5``, become null and are quarantined with their full record
    in the ``UNPARSEABLE_METRICS`` table.
    """
    tables = load_final_tables(spark, processed_dir, style, only)
    return export_tables(tables, destination, uuid.uuid4().hex)


def load_final_tables(
    spark: SparkSession,
    processed_dir: str,
    style: ExportStyle = ExportStyle(),
    only: Collection[str] = tuple(EXPORTED_TABLES),
    keep_empty: bool = False,
) -> dict[str, DataFrame]:
    """Load the final tables, keyed by exported name. Missing tables are reported in one error.

    The number of unparseable metric values is logged per column. If there are none, the
    quarantine table is omitted unless ``keep_empty`` is set.
    """
    sources = {name: source for name, source in EXPORTED_TABLES.items() if name in only}
    source_dfs = read_tables(
        spark, dict.fromkeys(sources.values(), processed_dir), types={}
    )
    tables, unparseable_dfs, count_exprs = {}, [], {}
    for name, source in sources.items():
        df = source_dfs[source]
        if (metric_fields := _get_string_metric_fields(df)) and not style.as_delivered:
            unparseable_dfs.append(
                find_unparseable_values(df, metric_fields).withColumn(
                    "table_name", F.lit(name)
                )
            )
            count_exprs |= {
                f.name: F.count_if(F.col("column_name") == f.name)
                for f in metric_fields
            }
            df = parse_columns(df, metric_fields, try_parse)
        if style.published_headers:
            df = with_published_headers(df, but=SHORT_NAMES)
        tables[name] = df
    if unparseable_dfs:
        quarantine_df, error_counts = materialize_with_metrics(
            union_by_name(unparseable_dfs), **count_exprs
        )
        for name in filter(error_counts.get, count_exprs):
            log.warning(
                "%s: %d unreadable; see %s",
                name,
                error_counts[name],
                UNPARSEABLE_METRICS,
            )
        if keep_empty or any(error_counts.values()):
            tables[UNPARSEABLE_METRICS] = quarantine_df
    return tables


def _get_string_metric_fields(df: DataFrame) -> list[StructField]:
    declared = (
        (name, COLUMN_TYPES.get(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    return [
        StructField(name, dtype)
        for name, dtype in declared
        if dtype not in (None, StringType())
    ]


def write_final_tables(
    inputs: dict[str, DataFrame], responses_df: DataFrame, processed_dir: str
) -> None:
    """Write only the four tables needed for export, skipping the reports and CSV copies."""
    spark = responses_df.sparkSession
    records_df = inputs[PUNCTUALITY_TABLE]

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, f"{processed_dir}/{EXPORTED_TABLES[name]}.parquet")

    def write_stations_and_weather(stations_df: DataFrame) -> None:
        stations_df = write_table("stations_clean", stations_df)
        write_table(
            "weather_monthly",
            build_station_weather(stations_df, records_df, responses_df),
        )

    station_tables = build_station_tables(inputs)
    write_tasks = [
        partial(write_stations_and_weather, station_tables["stations_clean"]),
        partial(write_table, "info_geo", station_tables["info_geo"]),
        partial(
            write_table, PUNCTUALITY_TABLE, repartition_if_small(records_df, "periode")
        ),
    ]
    run_concurrently(spark, write_tasks)


def prepare_for_export(df: DataFrame) -> DataFrame:
    """Replace NaN with null and apply ``SHORT_NAMES``. Nothing else changes; codes stay strings."""
    return without_nan(df).withColumnsRenamed(SHORT_NAMES)


def export_tables(
    tables: Mapping[str, DataFrame], destination: Destination, export_id: str
) -> dict[str, int]:
    """Append the tables sequentially and return the exported row count per table."""
    row_counts = {}
    for name, df in tables.items():
        try:
            row_counts[name] = destination.append(
                name, prepare_for_export(df), export_id
            )
        except Exception as error:
            raise ExportError(f"Could not export {name}: {error}") from error
        log.info("Exported %s: %d rows", name, row_counts[name])
    return row_counts


def create_embedded_database(
    spark: SparkSession, folder: str | None = None
) -> SqliteDatabase:
    """Create a SQLite test database in ``folder`` or scratch space. Requires a shared mount."""
    location = urlparse(
        folder or create_scratch_folder(spark, "database"), scheme="file"
    )
    if location.scheme != "file":
        raise SettingsError(
            "Give a database, or a shared mount as output for an embedded one."
        )
    return SqliteDatabase(f"{location.path}/trackside.sqlite")


def export_database(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Build and export the final tables from a raw folder; return the database row and null counts.

    On a cluster, pass a ``JdbcDatabase``. The default is an embedded database in ``output``.
    """
    database = database or create_embedded_database(spark, output)
    processed_dir = create_scratch_folder(spark, "processed")
    inputs = load_raw_tables(spark, folder, folder)
    write_final_tables(
        inputs, read_table(spark, folder, "weather_packed"), processed_dir
    )
    row_counts = export(spark, processed_dir, database)
    report_rows = [
        (name, *stats) for name in row_counts for stats in database.census(spark, name)
    ]
    report_schema = (
        "table_name string, column_name string, n_rows bigint, n_null bigint"
    )
    return create_small_df(spark, report_rows, report_schema)


def export_json_batches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Dry-run the JSON export by writing the punctuality table to a folder and reading it back."""
    table = "regularite_liaisons"
    receiver = FolderReceiver(output or create_scratch_folder(spark, "payloads"))
    records_df = repartition_if_small(read_table(spark, folder, table), "record_id")
    export_tables({table: records_df}, JsonBatchDestination(receiver), uuid.uuid4().hex)

    export_schema = prepare_for_export(records_df).schema
    audited_cols = ["record_id", "periode", "gare_depart", "trains_planned", "remarks"]
    batches_df = receiver.payloads(spark, table).select(
        "batch_id",
        F.from_json("payload", "array<map<string, string>>").alias("objects"),
    )
    exploded_df = batches_df.select(
        "batch_id",
        F.size("objects").alias("batch_rows"),
        F.explode_outer("objects").alias("object"),
    )
    return exploded_df.select(
        *(
            F.col("object")[name].cast(export_schema[name].dataType).alias(name)
            for name in [*audited_cols, *SHORT_NAMES.values()]
        ),
        F.size("object").alias("n_fields"),
        "batch_id",
        "batch_rows",
    )
