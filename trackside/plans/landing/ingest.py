"""Ingest landed files into Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trackside.operators.columns import column_names, union_by_name
from trackside.operators.ordering import with_exclusive_prefix_sum
from trackside.plans.landing.records import (
    accepted_records,
    collect_headers,
    get_field,
    known_columns,
    rejected_records,
)
from trackside.schemas import SCHEMAS
from trackside.session import run_concurrently
from trackside.sinks.parquet_tables import write_parquet
from trackside.sources.csv_tables import try_parse, parse_columns
from trackside.sources.deliveries import DATASETS, LOOKUPS, PUNCTUALITY_TABLE
from trackside.sources.scratch import create_scratch_folder
from trackside.sources.tables import load_landed_files

# The raw lookup key column and parent code column of each lookup table.
_LOOKUP_FIELDS = {
    "gares": ("nom_gare", "code_commune"),
    "communes": ("com", "dep"),
    "departements": ("code_departement", "code_region"),
}


def parse_punctuality(files: DataFrame, *file_columns: str) -> DataFrame:
    """Cast the accepted punctuality records to their schema types.

    Unparseable numeric values become null and are counted in ``n_unreadable``.
    """
    id_columns = ["file_id", "record_no", *file_columns]
    raw = accepted_records(files, PUNCTUALITY_TABLE).select(
        *id_columns, *known_columns(PUNCTUALITY_TABLE)
    )
    source_columns = DATASETS[PUNCTUALITY_TABLE].columns.values()
    schema_fields = [
        field for field in SCHEMAS[PUNCTUALITY_TABLE] if field.name in source_columns
    ]
    numeric_fields = [
        field for field in schema_fields if field.dataType != StringType()
    ]
    n_null = F.expr(
        " + ".join(f"int({field.name} IS NULL)" for field in numeric_fields)
    )
    typed = parse_columns(
        raw.withColumn("n_missing", n_null), numeric_fields, try_parse
    )
    n_unreadable = (n_null - F.col("n_missing")).alias("n_unreadable")
    return typed.select(
        *id_columns, *(field.name for field in schema_fields), n_unreadable
    )


def parse_lookup(files: DataFrame, dataset: str, headers: list[str]) -> DataFrame:
    """Return a dataset's accepted records as strings, numbered across files in ``src_pos``.

    The result includes every known column, plus one for each unknown header in ``headers``.
    """
    column_mapping = DATASETS[dataset].columns
    headers = list(dict.fromkeys([*column_mapping, *headers]))
    names = column_names(headers, column_mapping, reserved=["src_pos", "file_id"])
    fields = F.struct(
        [get_field(h).alias(name) for h, name in zip(headers, names, strict=True)]
    )
    records = accepted_records(files, dataset)
    offsets = with_exclusive_prefix_sum(
        records.groupBy("file_id").count(), ["file_id"], "count", "start"
    )
    parsed = records.select("file_id", "record_no", fields.alias("text"))
    row_number = F.row_number().over(Window.partitionBy("file_id").orderBy("record_no"))
    return parsed.join(offsets, "file_id").select(
        (F.col("start") + row_number).alias("src_pos"), "file_id", "text.*"
    )


def ingest_punctuality(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the typed punctuality table and rejected records to ``output_dir``; return the table."""
    table, _ = run_concurrently(
        files.sparkSession,
        [
            partial(
                write_parquet,
                parse_punctuality(files),
                f"{output_dir}/{PUNCTUALITY_TABLE}.parquet",
            ),
            partial(
                _write_rejects,
                files,
                [PUNCTUALITY_TABLE],
                f"{output_dir}/rejected_punctuality.parquet",
            ),
        ],
    )
    return table


def ingest_lookups(files: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the lookup tables and rejected records to ``output_dir``; return the tables by dataset."""
    headers = collect_headers(files.filter(F.col("dataset").isin(LOOKUPS)))

    def ingest_dataset(dataset: str) -> DataFrame:
        df = parse_lookup(files, dataset, headers.get(dataset, []))
        return write_parquet(df, f"{output_dir}/{dataset}.parquet")

    rejects_task = partial(
        _write_rejects, files, LOOKUPS, f"{output_dir}/rejected_lookups.parquet"
    )
    ingest_tasks = [partial(ingest_dataset, dataset) for dataset in LOOKUPS]
    _, *tables = run_concurrently(files.sparkSession, [rejects_task, *ingest_tasks])
    return dict(zip(LOOKUPS, tables, strict=True))


def _write_rejects(files: DataFrame, datasets: list[str], path: str) -> None:
    write_parquet(rejected_records(files.filter(F.col("dataset").isin(datasets))), path)


def ingest_punctuality_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the landed punctuality exports into one typed table, tolerating schema drift."""
    files = load_landed_files(spark, folder)
    return ingest_punctuality(
        files, output_dir or create_scratch_folder(spark, "ingest")
    )


def ingest_lookup_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the landed lookup files and return their keys, with ``src_pos`` for deduplication."""
    files = load_landed_files(spark, folder)
    tables = ingest_lookups(files, output_dir or create_scratch_folder(spark, "ingest"))
    return union_by_name(
        df.select(F.lit(name), "src_pos", "file_id", *_LOOKUP_FIELDS[name]).toDF(
            "dataset", "src_pos", "file_id", "lookup_key", "parent_code"
        )
        for name, df in tables.items()
    )
