"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote_identifier(name))


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array from one literal, avoiding a JVM call per element.

    Values must not contain tabs.
    """
    return F.split(F.lit("\t".join(values)), "\t")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)`` without inlining ``expr`` at every reference.

    Duplicating expensive expressions can quickly push generated code past the JVM's method
    size limit.
    """
    return F.transform(F.array(expr), func)[0]
