"""Tests that sketch estimates stay within their error bounds of the exact result."""

from collections import Counter

import numpy as np
import pytest
from tests.comparing import run_sql_definition
from trackside import queries
from trackside.schemas import MEASURES


def assert_quantiles(
    values: np.ndarray, n_values: int, estimates: dict, slack: float
) -> None:
    assert n_values == len(values)
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert (values < estimate).sum() <= (quantile + slack) * n_values + 1
        assert (values <= estimate).sum() >= (quantile - slack) * n_values - 1


def test_weather_percentiles(spark, tables):
    steps_pdf = run_sql_definition("unpack_weather_responses", tables).to_pandas()
    steps_pdf["month"] = steps_pdf["local_time"].dt.month
    unpivoted_pdf = steps_pdf.melt("month", MEASURES).dropna()
    groups = dict(list(unpivoted_pdf.groupby(["month", "variable"])["value"]))
    result = queries.approx_weather_percentiles(spark, tables).collect()
    assert len(result) == len(groups)
    for month, measure, n_values, *estimates in result:
        estimates_by_quantile = dict(zip([0.01, 0.5, 0.99], estimates, strict=True))
        assert_quantiles(
            groups[month, measure].to_numpy(),
            n_values,
            estimates_by_quantile,
            slack=0.002,
        )


def assert_heavy_hitters(result, counts: Counter) -> None:
    total = counts.total()
    reported = {
        label: (estimate, n_total) for label, estimate, n_total in result.collect()
    }
    assert {label for label, n in counts.items() if n >= 0.01 * total} <= set(reported)
    for label, (estimate, n_total) in reported.items():
        assert n_total == total and counts[label] >= 0.005 * total
        assert abs(estimate - counts[label]) <= 0.005 * total
