"""Numeric parsing and arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"\A\s*+-?\d++(\.0)?\s*+\z"


def to_number(text: Column) -> Column:
    """Parse decimal notation as a finite double; return null for ``12,5``, ``nan``, ``1d``, etc."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def to_count(text: Column) -> Column:
    """Parse digits as a bigint, allowing a minus sign and a ``.0`` suffix; null if invalid."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def snap_to_zero(number: Column) -> Column:
    """Set values within ``ZERO_TOLERANCE`` of zero to 0.0 to remove floating-point error."""
    return F.when(F.abs(number) <= ZERO_TOLERANCE, 0.0).otherwise(number)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
