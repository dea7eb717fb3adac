"""Validate, normalize and union DataFrames by column name."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackside.errors import MissingInputError
from trackside.functions.expressions import column, quote_identifier
from trackside.functions.missing import is_floating_point, nan_to_null
from trackside.functions.text import zero_pad_code


def column_names(
    headers: Sequence[str],
    renames: Mapping[str, str] | None = None,
    reserved: Iterable[str] = (),
) -> list[str]:
    """Return a unique column name for each header, taken from ``renames`` or the header itself.

    Spark column names are case-insensitive, so ``DATE`` after ``Date`` gets an underscore suffix.
    """
    pending = {
        header: name for header, name in (renames or {}).items() if header in headers
    }
    used_names = {name.lower() for name in ["", *pending.values(), *reserved]}
    names = []
    for header in headers:
        name = header
        while name.lower() in used_names:
            name += "_"
        names.append(pending.pop(header, name))
        used_names.add(names[-1].lower())
    return names


def require_columns(
    requirements: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> None:
    """Check required columns, raising one error that lists all missing ones across the tables."""
    errors = [
        f"{name} lacks {', '.join(missing)}"
        for name, (df, required) in requirements.items()
        if (
            missing := [col_name for col_name in required if col_name not in df.columns]
        )
    ]
    if errors:
        raise MissingInputError(f"Missing columns: {'; '.join(errors)}")


def with_padded_codes(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Zero-pad code columns to the given widths, skipping any that are not in the DataFrame."""
    code_cols = [name for name in df.columns if name in widths]
    return df.withColumns(
        {name: zero_pad_code(column(name), widths[name]) for name in code_cols}
    )


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [field.name for field in df.schema if is_floating_point(field)]
    return df.withColumns(
        {name: nan_to_null(quote_identifier(name)) for name in float_cols}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """All rows of one or more tables, matched by column name; absent columns are null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).where("false")
