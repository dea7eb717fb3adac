"""Read back pipeline outputs to verify that no data was lost."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trackside.functions.expressions import column
from trackside.functions.missing import token_to_null
from trackside.functions.numbers import sum_or_zero
from trackside.jobs.export import (
    SHORT_NAMES,
    UNPARSEABLE_METRICS,
    ExportStyle,
    export,
    prepare_for_export,
    load_final_tables,
)
from trackside.jobs.extract import extract
from trackside.jobs.transform import copy_raw_records
from trackside.operators.columns import create_small_df, union_by_name
from trackside.operators.profile import column_stats
from trackside.schemas import COLUMN_TYPES, LINEAGE_COLUMNS, build_schema
from trackside.session import run_concurrently
from trackside.sinks.destinations import ParquetFolder, ReadableDestination
from trackside.sources.csv_tables import read_csv_text
from trackside.sources.deliveries import DATASETS, PUNCTUALITY_TABLE
from trackside.sources.headers import PROCESSED_TABLES
from trackside.sources.scratch import create_scratch_folder

_COLUMN_PROFILE_SCHEMA = (
    "destination string, table_name string, column_name string, "
    "n_rows bigint, n_missing bigint, n_chars bigint"
)
# Maps each metric column of the punctuality dataset to its exported name.
_METRIC_COLUMNS = {
    name: SHORT_NAMES.get(name, name)
    for name in DATASETS[PUNCTUALITY_TABLE].columns.values()
    if COLUMN_TYPES[name] != StringType()
}


def profile_output_columns(
    spark: SparkSession,
    processed_dir: str,
    database: ReadableDestination,
    style: ExportStyle = ExportStyle(),
) -> DataFrame:
    """Profile each column of the processed CSV ``files`` and the ``database`` by its stored name.

    ``n_missing`` counts nulls, NaN, empty strings and missing-value tokens, which CSV cannot
    distinguish. ``n_chars`` is the total length of the remaining values in code points, for
    columns written as strings.
    """

    def profile_csv(name: str) -> list[tuple]:
        schema = spark.read.parquet(f"{processed_dir}/{name}.parquet").schema
        return _profile_table(
            "files", name, read_csv_text(spark, f"{processed_dir}/{name}.csv"), schema
        )

    def profile_db_table(name: str, df: DataFrame) -> list[tuple]:
        schema = prepare_for_export(df).schema
        return _profile_table(
            "database", name, database.read(spark, name, schema), schema
        )

    tasks = [partial(profile_csv, name) for name in PROCESSED_TABLES]
    tasks += [
        partial(profile_db_table, *t)
        for t in load_final_tables(spark, processed_dir, style).items()
    ]
    report_rows = [row for rows in run_concurrently(spark, tasks) for row in rows]
    return create_small_df(spark, report_rows, _COLUMN_PROFILE_SCHEMA)


def _profile_table(
    destination: str, table: str, df: DataFrame, schema: StructType
) -> list[tuple]:
    string_cols = [field.name for field in schema if field.dataType == StringType()]

    def count_chars(field: StructField) -> Column:
        total = sum_or_zero(F.length(column(field.name)))
        return total if field.name in string_cols else F.lit(None).cast("bigint")

    cleaned_df = df.withColumns(
        {name: token_to_null(column(name)) for name in string_cols}
    )
    profiles = cleaned_df.agg(column_stats(cleaned_df, n_chars=count_chars)).first()[0]
    return [(destination, table, *stats) for stats in profiles]


def read_exported_metrics(
    spark: SparkSession, destination: ReadableDestination, has_unparseable: bool
) -> DataFrame:
    """Return one row per exported record and metric, with lineage columns, skipping missing values.

    Each row has a numeric ``figure_value``, or the raw ``delivered_text`` if parsing failed.
    """
    dtypes = {
        exported: COLUMN_TYPES[name].simpleString()
        for name, exported in _METRIC_COLUMNS.items()
    }
    records_df = destination.read(
        spark, PUNCTUALITY_TABLE, build_schema(*LINEAGE_COLUMNS, **dtypes)
    )
    parsed_df = records_df.unpivot(
        LINEAGE_COLUMNS, list(dtypes), "column_name", "figure_value"
    )
    parsed_df = parsed_df.filter("figure_value IS NOT NULL")
    parsed_df = parsed_df.withColumn("delivered_text", F.lit(None).cast("string"))
    if not has_unparseable:
        return parsed_df
    quarantine_schema = build_schema(
        column_name="string", delivered="string", record="string"
    )
    quarantine_df = destination.read(spark, UNPARSEABLE_METRICS, quarantine_schema)
    exported_names = F.create_map(
        [F.lit(name) for pair in _METRIC_COLUMNS.items() for name in pair]
    )
    unparseable_df = quarantine_df.select(
        *(
            F.get_json_object("record", f"$.{n}").cast("bigint").alias(n)
            for n in LINEAGE_COLUMNS
        ),
        F.try_element_at(exported_names, "column_name").alias("column_name"),
        quarantine_df.delivered.alias("delivered_text"),
    )
    return union_by_name([parsed_df, unparseable_df.filter("column_name IS NOT NULL")])


def export_delivered_figures(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    destination: ReadableDestination | None = None,
) -> DataFrame:
    """Run the punctuality source files through the pipeline and return the exported metrics.

    Unparseable values, such as ``12,5`` or ``n.c.``, are exported verbatim rather than repaired
    or dropped. ``destination`` should be empty; it defaults to a Parquet folder in ``output``.
    """
    output = output or create_scratch_folder(spark, "figures")
    raw_dir = f"{output}/raw"
    processed_dir = f"{output}/processed"
    destination = destination or ParquetFolder(f"{output}/exported")
    extract(spark, folder, raw_dir, datasets=[PUNCTUALITY_TABLE], numbered=True)
    copy_raw_records(spark, raw_dir, processed_dir)
    row_counts = export(spark, processed_dir, destination, only=[PUNCTUALITY_TABLE])
    return read_exported_metrics(spark, destination, UNPARSEABLE_METRICS in row_counts)
