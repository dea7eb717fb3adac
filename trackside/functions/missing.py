"""Missing value handling. Internally, missing values are always represented as SQL null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from trackside.functions.expressions import quote_identifier, text_array

# Placeholders that spreadsheets and dataframe tools write to CSV for missing values.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]


def token_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null. Other text is unchanged, including whitespace."""
    return F.when(~F.array_contains(text_array(MISSING_TOKENS), text), text)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it in sums."""
    return F.nanvl(number, F.lit(None))


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this filter is pushed down."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
    )


def is_floating_point(field: StructField) -> bool:
    """Check whether the column has a floating-point type."""
    return isinstance(field.dataType, DoubleType | FloatType)


def _is_missing_sql(field: StructField) -> str:
    name = quote_identifier(field.name)
    return (
        f"{name} IS NULL OR isnan({name})"
        if is_floating_point(field)
        else f"{name} IS NULL"
    )


def is_missing(field: StructField) -> Column:
    """Check whether the column is null or NaN."""
    return F.expr(_is_missing_sql(field))


def count_missing_in_row(fields: Iterable[StructField]) -> Column:
    """Count the null or NaN values per row across the given columns."""
    return F.expr(
        " + ".join(["0", *(f"int({_is_missing_sql(field)})" for field in fields)])
    )
