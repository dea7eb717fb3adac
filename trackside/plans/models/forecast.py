"""Forecast each route's late rate one month ahead."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.operators.columns import create_small_df
from trackside.operators.regression import least_squares, product_sums
from trackside.plans.punctuality.records import load_records
from trackside.plans.punctuality.routes import route_months
from trackside.schemas import ROUTE_KEYS
from trackside.sources.scratch import store

# Each feature is the route's pooled late rate over this many preceding rows (None is unbounded).
_LOOKBACK_MONTHS = {
    "last_rate": 1,
    "recent_rate": 3,
    "year_rate": 12,
    "lifetime_rate": None,
}


def forecast_late_rates(
    monthly: DataFrame, start: date = date(2024, 1, 1), min_history: int = 12
) -> DataFrame:
    """Return a walk-forward forecast for each route-month from ``start`` onwards.

    Each month has its own linear model, fitted on the earlier months of all routes. A single
    aggregation covers every model, because the sufficient statistics are additive across months.
    """
    route_window = Window.partitionBy(ROUTE_KEYS).orderBy("month_start")

    def pooled_rate(n_rows: int | None) -> Column:
        lookback = route_window.rowsBetween(
            -n_rows if n_rows else Window.unboundedPreceding, -1
        )
        return F.sum("late_arrivals").over(lookback) / F.sum("trains_ran").over(
            lookback
        )

    features = (
        pooled_rate(n_rows).alias(name) for name, n_rows in _LOOKBACK_MONTHS.items()
    )
    n_earlier = (F.row_number().over(route_window) - 1).alias("n_earlier")
    history = monthly.select(
        *ROUTE_KEYS, "month_start", "late_rate", n_earlier, *features
    )
    history = store(history.filter("n_earlier > 0"))

    terms = (
        F.col(name) * F.col("fit")[i]
        for i, name in enumerate(_LOOKBACK_MONTHS, start=1)
    )
    forecast = F.least(F.greatest(sum(terms, F.col("fit")[0]), F.lit(0.0)), F.lit(1.0))
    return (
        history.filter(
            (F.col("month_start") >= F.lit(start)) & (F.col("n_earlier") >= min_history)
        )
        .join(_fit_expanding_window(history), "month_start")
        .select(
            *ROUTE_KEYS,
            "month_start",
            "late_rate",
            "last_rate",
            forecast.alias("forecast_rate")
        )
    )


def _fit_expanding_window(history: DataFrame) -> DataFrame:
    """Fit each month's coefficients on earlier months, collecting 21 sums per month to the driver.

    The first month has no training data, so its model predicts ``last_rate``.
    """
    sums = history.groupBy("month_start").agg(
        product_sums(list(_LOOKBACK_MONTHS), "late_rate")
    )
    monthly_coefs, cumulative_sums = [], 0.0
    coefs = [0.0, *(float(name == "last_rate") for name in _LOOKBACK_MONTHS)]
    for month, month_sums in sorted(sums.collect()):
        monthly_coefs.append((month, coefs))
        cumulative_sums = cumulative_sums + np.array(month_sums)
        coefs = least_squares(cumulative_sums).tolist()
    return create_small_df(
        history.sparkSession, monthly_coefs, "month_start date, fit array<double>"
    )


def route_late_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's forecast late rate from 2024 on, with the actual rate and naive baseline."""
    return forecast_late_rates(route_months(load_records(spark, folder)))
