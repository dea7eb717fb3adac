"""CSV readers that resolve columns by header name and apply explicit schemas."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from trackside.errors import BadDataError, MissingInputError
from trackside.functions.csv_text import (
    get_field_by_name,
    header_fields,
    split_fields,
    split_records,
)
from trackside.functions.expressions import column, quote_identifier
from trackside.functions.missing import token_to_null
from trackside.functions.numbers import to_count, to_number
from trackside.operators.columns import column_names, create_empty_df, require_columns
from trackside.sources import filesystem

QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
MULTI_LINE_SETTING = "spark.trackside.csv.multiLine"


def read_csv_text(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    known: Mapping[str, str] | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, with all columns as strings.

    ``known`` maps headers to column names. Types are not inferred, so codes keep their leading
    zeros. Quoted fields may span lines, which means that each file is read by a single task.
    If there are no multiline fields, disable ``multi_line`` or the session's
    ``MULTI_LINE_SETTING`` to make large files splittable.
    """
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"Missing table: {path}")
    if multi_line is None:
        multi_line = spark.conf.get(MULTI_LINE_SETTING, "true").lower() != "false"
    csv_options = {**QUOTE_ESCAPE_OPTIONS, "multiLine": multi_line}
    header = [
        name or ""
        for name in spark.read.csv(path, sep=separator, **csv_options).first() or []
    ]
    unique_names = column_names(header)
    raw_df = spark.read.csv(
        path,
        StructType([StructField(name, StringType()) for name in unique_names]),
        sep=separator,
        header=True,
        # Spark validates each file's header against the schema, unless a column had to be renamed.
        enforceSchema=unique_names != header,
        mode="FAILFAST",
        **csv_options,
    )
    return raw_df.toDF(*column_names(header, known))


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read the schema's columns from a CSV table. Fail on missing columns or unparseable values."""
    raw_df = read_csv_text(spark, path, separator)
    require_columns({path: (raw_df, schema.names)})
    return parse_columns(
        raw_df.select(*map(quote_identifier, schema.names)),
        schema,
        _make_strict_parser(F.lit(path)),
    )


def parse_columns(
    text: DataFrame,
    fields: Iterable[StructField],
    parser: Callable[[Column, DataType], Column],
) -> DataFrame:
    """Replace each string column listed in ``fields`` with ``parser(value, data_type)``.

    Columns of the same type are parsed in one array transform. With an expression per column, the
    generated code for a wide table would be too large for the JVM to compile, and ten times slower.
    """
    names_by_type = {}
    for field in fields:
        names_by_type.setdefault(field.dataType, []).append(field.name)

    def parse_columns_of_type(kind: DataType) -> Column:
        return F.transform(
            F.array(*map(quote_identifier, names_by_type[kind])),
            lambda x: parser(x, kind),
        )

    array_names = {kind: f"_{kind.simpleString()}_values" for kind in names_by_type}
    parsed_columns = {
        name: F.expr(f"{array_names[kind]}[{index}]")
        for kind, names in names_by_type.items()
        for index, name in enumerate(names)
    }
    parsed_df = text.withColumns(
        {
            array_name: parse_columns_of_type(kind)
            for kind, array_name in array_names.items()
        }
    )
    return parsed_df.withColumns(parsed_columns).drop(*array_names.values())


def try_parse(text: Column, kind: DataType) -> Column:
    """Parse a string column as the given type, returning null for missing or invalid values."""
    if kind == LongType():
        return to_count(text)
    if kind == DoubleType():
        return to_number(text)
    return token_to_null(text).try_cast(kind)


def find_unparseable_values(
    text: DataFrame, fields: Iterable[StructField]
) -> DataFrame:
    """Return each value ``try_parse`` rejects as ``delivered``, with its column name and record."""
    values_by_type = {}
    for field in fields:
        value = F.struct(
            F.lit(field.name).alias("column_name"),
            column(field.name).alias("delivered"),
        )
        values_by_type.setdefault(field.dataType, []).append(value)

    def filter_unparseable(kind: DataType) -> Column:
        non_null_values = F.filter(
            F.array(values_by_type[kind]),
            lambda x: token_to_null(x.delivered).isNotNull(),
        )
        return F.filter(
            non_null_values, lambda x: try_parse(x.delivered, kind).isNull()
        )

    unparseable_df = text.select(
        F.struct("*").alias("record"),
        F.inline(F.concat(*map(filter_unparseable, values_by_type))),
    )
    return unparseable_df.select(
        "column_name", "delivered", F.to_json("record").alias("record")
    )


def read_csv_files(
    spark: SparkSession, folder: str, pattern: str, schema: StructType
) -> DataFrame:
    """Union the files that match a glob pattern, parsing each against its own header.

    Returns an empty DataFrame if no files match. A missing column, a wrong field count or a
    value of the wrong type fails the read. Strings are kept verbatim. Each file is loaded into
    memory as a single value, so this is best suited to many moderately sized files.
    """
    if not filesystem.count_files(spark, folder, pattern):
        return create_empty_df(spark, schema)
    if empty_files := filesystem.find_empty_files(spark, folder, pattern):
        # Spark would silently skip empty files.
        raise BadDataError(f"Unreadable CSV in {', '.join(empty_files)}: no header")
    separator = F.lit(",")
    content = F.col("value")
    source_path = F.col("file")
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern).select(
        F.col("_metadata.file_path").alias("file"),
        header_fields(content, separator).alias("header"),
        content,
    )
    records_df = files_df.select(
        "file",
        "header",
        F.posexplode_outer(split_records(content, separator)).alias("place", "record"),
    ).withColumn("fields", split_fields(F.col("record"), separator))
    has_required_columns = F.size(F.array_except(F.lit(schema.names), "header")) == 0
    is_valid = (
        F.col("header").isNotNull()
        & has_required_columns
        & (F.size("fields") == F.size("header"))
    )
    # Validate inside a filter so that column pruning cannot remove the check.
    is_data_row = F.when(is_valid, F.col("place") > 0).otherwise(
        _raise_parse_error(source_path, F.col("record"))
    )
    raw_columns = (
        get_field_by_name(name, "header", "fields").alias(name) for name in schema.names
    )
    non_string_fields = [field for field in schema if field.dataType != StringType()]
    parsed_df = parse_columns(
        records_df.filter(is_data_row).select(source_path, *raw_columns),
        non_string_fields,
        _make_strict_parser(source_path),
    )
    return parsed_df.drop("file")


def _make_strict_parser(source_path: Column) -> Callable[[Column, DataType], Column]:
    def parse(text: Column, kind: DataType) -> Column:
        value = F.coalesce(text.try_cast(kind), _raise_parse_error(source_path, text))
        return F.when(token_to_null(text).isNotNull(), value)

    return parse


def _raise_parse_error(source_path: Column, text: Column) -> Column:
    return F.raise_error(F.format_string("Unreadable CSV in %s: %s", source_path, text))
