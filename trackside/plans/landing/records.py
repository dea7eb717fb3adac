"""Validate landed CSV files and split them into records.

The input has one row per file, with its text in ``body``. Files are parsed within their input
partitions using built-in expressions, without a shuffle.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.errors import BadDataError
from trackside.functions.csv_text import (
    get_field_by_name,
    header_fields,
    split_fields,
    split_records,
)
from trackside.functions.missing import all_not_null, token_to_null
from trackside.sinks.parquet_tables import write_parquet
from trackside.sources.deliveries import DATASETS, DatasetLayout
from trackside.sources.scratch import create_persistent_folder, store
from trackside.sources.tables import load_landed_files

# A table cannot have more columns than Spark's CSV reader accepts.
MAX_COLUMNS = 20_480
_EXAMPLES_IN_ERROR = 100
_RECORD_KEY_COLUMNS = ["file_id", "dataset", "record_no"]
_IS_UNUSABLE = "verdict != 'ok' OR is_overlong"


def _dataset_setting(getter: Callable[[DatasetLayout], object]) -> Column:
    map_args = (
        F.lit(item)
        for name, layout in DATASETS.items()
        for item in (name, getter(layout))
    )
    return F.try_element_at(F.create_map(*map_args), "dataset")


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's ``separator``, ``header``, ``absent_headers`` and ``verdict``."""
    missing_headers = F.array_except(
        _dataset_setting(lambda layout: list(layout.required)), "header"
    )
    verdict = (
        F.when(F.isnull("separator"), "unknown_dataset")
        .when(F.isnull("header"), "empty")
        .when(F.isnotnull("absent_headers"), "missing_columns")
        .otherwise("ok")
    )
    return (
        files.withColumn("separator", _dataset_setting(lambda layout: layout.separator))
        .withColumn("header", header_fields(F.col("body"), F.col("separator")))
        .withColumn(
            "absent_headers", F.nullif(F.array_join(missing_headers, "|"), F.lit(""))
        )
        .withColumn("verdict", verdict)
    )


def _split_records(files: DataFrame, **file_columns: Column) -> DataFrame:
    """Explode files into one row per ``record``, with the header at ``record_no`` 0.

    An invalid file yields a single record with its whole body and null ``record_no`` and ``fields``.
    """
    body = F.col("body")
    separator = F.col("separator")
    is_valid = F.col("verdict") == "ok"
    records = F.when(is_valid, split_records(body, separator)).otherwise(F.array(body))
    fields = F.when(is_valid, split_fields(F.col("record"), separator))
    return (
        inspect_files(files)
        .withColumns(file_columns)
        .select("*", F.posexplode(records).alias("record_no", "record"))
        .drop("body")
        .withColumn("record_no", F.when(is_valid, F.col("record_no").cast("bigint")))
        # The explode stops Spark from re-evaluating the split in every filter on the fields.
        .withColumn("fields", F.explode(F.array(fields)))
        .withColumn("is_overlong", F.array_size("fields") > F.array_size("header"))
    )


def validate_files(files: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per file with its validation result and record counts.

    With ``strict``, invalid files or overlong records raise ``BadDataError``. All affected files
    are listed in a table whose path is included in the error message.
    """
    is_valid = F.col("verdict") == "ok"
    report = (
        _split_records(files)
        .groupBy("file_id", "dataset", "verdict", "absent_headers")
        .agg(
            F.max("record_no").alias("n_records"),
            F.when(is_valid, F.count_if("is_overlong")).alias("n_overlong"),
        )
    )
    if strict:
        file_names = files.select("file_id", "file_name")
        _raise_on_invalid_files(
            report.filter(~is_valid | (F.col("n_overlong") > 0)).join(
                file_names, "file_id"
            )
        )
    return report


def _raise_on_invalid_files(invalid_files: DataFrame) -> None:
    reason = F.when(
        F.col("verdict") == "ok", F.format_string("%d overlong records", "n_overlong")
    )
    reason = reason.otherwise(F.concat_ws(" ", "verdict", "absent_headers"))
    invalid_files = store(
        invalid_files.select("file_id", "file_name", reason.alias("fault"))
    )
    if n_invalid := invalid_files.count():
        path = f"{create_persistent_folder(invalid_files.sparkSession, 'report')}/faulty_files.parquet"
        examples = (
            write_parquet(invalid_files, path)
            .orderBy("file_id")
            .take(_EXAMPLES_IN_ERROR)
        )
        lines = [
            f"{name} (file {file_id}): {reason}" for file_id, name, reason in examples
        ]
        raise BadDataError(
            "\n".join(
                [f"{n_invalid} faulty files:", *lines, f"All are listed in {path}"]
            )
        )


def accepted_records(files: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's valid records, each with its ``fields`` and its file's ``header``."""
    records = _split_records(files.filter(F.col("dataset") == dataset))
    accepted = records.filter("record_no > 0 AND NOT is_overlong")
    return accepted.withColumn("fields", F.transform("fields", token_to_null))


def rejected_records(files: DataFrame) -> DataFrame:
    """Return invalid files and records with their raw content and rejection ``reason``."""
    return (
        _split_records(files)
        .filter(_IS_UNUSABLE)
        .select(*_RECORD_KEY_COLUMNS, *_rejection_columns())
    )


def split_accepted_and_rejected(
    files: DataFrame, headers: Mapping[str, list[str]]
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and rejected records of all datasets, parsing each file once.

    The values in a record's ``texts`` are ordered to match its dataset's ``headers``.
    """
    headers_by_dataset = F.create_map(
        *(F.lit(item) for pair in headers.items() for item in pair)
    )
    target_headers = F.try_element_at(headers_by_dataset, "dataset")
    indices = F.transform(
        target_headers,
        lambda header: F.array_position("header", header).cast("int") - 1,
    )
    values = F.transform("places", lambda index: token_to_null(F.get("fields", index)))
    records = _split_records(files, places=indices).filter(
        "record_no IS DISTINCT FROM 0"
    )
    is_rejected = F.expr(_IS_UNUSABLE)
    parsed = store(
        records.select(
            *_RECORD_KEY_COLUMNS,
            F.when(~is_rejected, values).alias("texts"),
            F.when(is_rejected, F.struct(_rejection_columns())).alias("why"),
        )
    )
    accepted, rejected = (
        parsed.filter(all_not_null(name)) for name in ("texts", "why")
    )
    return accepted.drop("why"), rejected.select(*_RECORD_KEY_COLUMNS, "why.*")


def _rejection_columns() -> list[Column]:
    reason = "IF(verdict = 'ok', 'overlong_record', verdict) AS reason"
    return list(
        map(F.expr, ["file_name", reason, "absent_headers", "record AS content"])
    )


def get_field(header: str) -> Column:
    """Return an accepted record's value for ``header``, or null if it is absent or a null token."""
    return get_field_by_name(header, "header", "fields")


def known_columns(dataset: str) -> list[Column]:
    """Return the dataset's known fields as strings, aliased to their column names."""
    return [
        get_field(header).alias(name)
        for header, name in DATASETS[dataset].columns.items()
    ]


def collect_headers(files: DataFrame) -> dict[str, list[str]]:
    """Collect the distinct headers of each dataset's valid files, in order of first appearance."""
    valid_files = inspect_files(files).filter("verdict = 'ok'")
    headers = valid_files.select(
        "dataset", "file_id", F.posexplode("header").alias("place", "name")
    )
    first_seen = headers.groupBy("dataset", "name").agg(
        F.min(F.struct("file_id", "place"))
    )
    row_number = F.row_number().over(Window.partitionBy("dataset").orderBy("seen"))
    ranked = first_seen.toDF("dataset", "name", "seen").withColumn("seen", row_number)
    headers_by_dataset = {}
    for dataset, name, rank in ranked.filter(
        F.col("seen") <= MAX_COLUMNS + 1
    ).collect():
        if rank > MAX_COLUMNS:
            raise BadDataError(
                f"The files of {dataset} have over {MAX_COLUMNS} different headers."
            )
        headers_by_dataset.setdefault(dataset, []).append(name)
    return headers_by_dataset


def check_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check every landed file for missing required columns and malformed records."""
    return validate_files(load_landed_files(spark, folder))
