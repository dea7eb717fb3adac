"""Time series aggregation to one row per period, with a configurable reducer per column.

Equal series give bitwise-identical results, so the output can be deduplicated. A plain
floating-point sum would not, because its rounding depends on row order. Instead, each value is
split into coarse and fine parts on fixed grids, where addition is exact (Demmel and Nguyen, 2013).
This holds for up to 16,000 values with a total below 8e9; beyond that, it is no worse than a
plain sum.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.numbers import ZERO_TOLERANCE

# Adding and then subtracting these rounds a double to a multiple of 2^-20 or 2^-60, respectively.
_COARSE_GRID = 1.5 * 2.0**32
_FINE_GRID = 1.5 * 2.0**-8
_COARSE_EXPR = f"({{value}} + {_COARSE_GRID}D - {_COARSE_GRID}D)"


class _PartialAggregate(NamedTuple):
    """A per-value input expression and the aggregate function that merges its results."""

    contribution: str
    merge: str


class _Reducer(NamedTuple):
    """The partial aggregates a reducer needs and the expression for its final result."""

    parts: list[str]
    result: str


_PARTIAL_AGGREGATES = {
    "coarse": _PartialAggregate(_COARSE_EXPR, "sum"),
    "fine": _PartialAggregate(
        f"({{value}} - {_COARSE_EXPR} + {_FINE_GRID}D - {_FINE_GRID}D)", "sum"
    ),
    "count": _PartialAggregate("int({value} IS NOT NULL)", "sum"),
    "max": _PartialAggregate("{value}", "max"),
    "min": _PartialAggregate("{value}", "min"),
    "days": _PartialAggregate("shiftleft(1L, day({value}))", "bit_or"),
}
_TOTAL_EXPR = "{coarse} + nanvl({fine}, 0D)"

# All reducers ignore nulls. If every value is null, sum and count return 0 and the others null.
_REDUCERS = {
    "sum": _Reducer(["coarse", "fine"], f"coalesce({_TOTAL_EXPR}, 0D)"),
    "mean": _Reducer(
        ["coarse", "fine", "count"], f"try_divide({_TOTAL_EXPR}, {{count}})"
    ),
    "max": _Reducer(["max"], "{max}"),
    "min": _Reducer(["min"], "{min}"),
    "count": _Reducer(["count"], "{count}"),
    "distinct_days_of_month": _Reducer(["days"], "bigint(bit_count({days}))"),
}


def roll_up(
    df: DataFrame, keys: Sequence[str], reducers: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and compute any ``extra_aggs``, followed by each column's named reducer."""
    return df.groupBy(*keys).agg(
        *extra_aggs, *_final_aggregates(reducers, _partial_input_expr)
    )


def roll_up_latest(
    df: DataFrame,
    keys: Sequence[str],
    reducers: Mapping[str, str],
    *extra_aggs: Column,
    contested: str,
    version: str,
) -> DataFrame:
    """Like ``roll_up``, but deduplicate each group on ``contested``, keeping the latest version.

    Rows where ``contested`` is null are not deduplicated. They are aggregated map-side, so only
    the other rows are shuffled individually. ``extra_aggs`` see the retained versions.
    """

    def build_partial_agg(name: str, part: str) -> Column:
        all_rows_expr = (
            f"{_PARTIAL_AGGREGATES[part].merge}({_partial_input_expr(name, part)})"
        )
        latest_expr = _partial_input_expr(f"max_by({name}, {version})", part)
        return F.expr(
            f"IF({contested} IS NULL, {all_rows_expr}, {latest_expr}) AS {_stored(name, part)}"
        )

    partial_aggs = [
        build_partial_agg(name, part)
        for name, reducer in reducers.items()
        for part in _REDUCERS[reducer].parts
    ]
    partials_df = df.groupBy(*keys, contested).agg(
        F.max(version).alias(version), *partial_aggs
    )
    return partials_df.groupBy(*keys).agg(
        *extra_aggs, *_final_aggregates(reducers, _stored)
    )


def _partial_input_expr(value: str, part: str) -> str:
    return _PARTIAL_AGGREGATES[part].contribution.format(value=value)


def _stored(name: str, part: str) -> str:
    return f"{name}__{part}"


def _final_aggregates(
    reducers: Mapping[str, str], input_expr_fn: Callable[[str, str], str]
) -> list[Column]:
    def build_final_agg(name: str, reducer: _Reducer) -> Column:
        merge_exprs = {
            part: f"{_PARTIAL_AGGREGATES[part].merge}({input_expr_fn(name, part)})"
            for part in reducer.parts
        }
        result_expr = reducer.result.format(**merge_exprs)
        return F.expr(
            f"IF(abs({result_expr}) <= {ZERO_TOLERANCE}, 0, {result_expr}) AS {name}"
        )

    return [
        build_final_agg(name, _REDUCERS[reducer]) for name, reducer in reducers.items()
    ]
