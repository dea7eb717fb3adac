"""Linear models.

Least squares needs only the sums of pairwise column products. These are partially aggregated
within each task, so any number of groups, of any size, can be fitted in one aggregation.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.session import run_concurrently

# Variance below this fraction of a column's magnitude is treated as rounding error.
_NOISE_FLOOR = 1e-12


def product_sums(
    features: Sequence[str], target: str, condition: str = "true", weight: str = "1D"
) -> Column:
    """Aggregate the weighted cross products of the rows matching ``condition`` into one array.

    Features and target must be non-null. The array starts with the total weight, followed by
    the weighted sum of each column.
    """
    pairs = combinations_with_replacement(["1D", *features, target], 2)
    sums = (
        f"coalesce(sum({weight} * {a} * {b}) FILTER (WHERE {condition}), 0D)"
        for a, b in pairs
    )
    return F.expr(f"array({', '.join(sums)})")


def least_squares(sums: Sequence[float]) -> np.ndarray:
    """Return the intercept followed by the coefficients, using the minimum-norm solution."""
    gram = _to_gram_matrix(sums)
    gram /= gram[0, 0]
    means = gram[0, 1:]
    covariance = gram[1:, 1:] - np.outer(means, means)
    variance = np.diag(covariance)[:-1]
    has_variance = variance > _NOISE_FLOOR * (np.diag(gram)[1:-1] + _NOISE_FLOOR)
    scale = has_variance / np.sqrt(np.where(has_variance, variance, 1.0))
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    if not np.isfinite(correlation).all():
        return np.full(len(means), np.nan)
    slopes = (
        scale
        * np.linalg.lstsq(correlation, scale * covariance[:-1, -1], _NOISE_FLOOR)[0]
    )
    return np.concatenate([[means[-1] - slopes @ means[:-1]], slopes])


def root_mean_squared_error(
    sums: Sequence[float], coefficients: Sequence[float]
) -> float | None:
    """Return the RMSE of a fit on the rows aggregated in ``sums``, or None if there are none."""
    gram = _to_gram_matrix(sums)
    if not gram[0, 0]:
        return None
    residual_coefs = np.append(coefficients, -1.0)
    return math.sqrt(max(residual_coefs @ gram @ residual_coefs, 0.0) / gram[0, 0])


def panel_slopes(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    unit_cols: Sequence[str],
    period: str,
    weight: str,
) -> dict[str, float]:
    """Fit weighted least squares with unit and period fixed effects, and return the slopes.

    ``df`` must be materialized, with at most one row per unit and ``period`` (a date column).
    Columns are demeaned by unit on the cluster. The remaining normal equations have one unknown
    per feature and per period, so their size is bounded by the date range, and are solved exactly.
    """
    columns = [*features, target]
    unit_window = f"OVER (PARTITION BY {', '.join(unit_cols)})"
    unit_mean = f"sum({{}} * {weight}) {unit_window} / sum({weight}) {unit_window}"
    demeaned = df.selectExpr(
        period, weight, *(f"{c} - {unit_mean.format(c)} AS {c}" for c in columns)
    )
    period_sums = demeaned.groupBy(period).agg(
        product_sums(features, target, weight=weight)
    )
    couplings = _period_coupling(df, unit_cols, period, weight)
    period_sums, couplings = run_concurrently(
        df.sparkSession, [period_sums.collect, couplings.collect]
    )
    if not period_sums:
        return dict.fromkeys(features, 0.0)

    period_index = {day: index for index, (day, _) in enumerate(period_sums)}
    period_grams = np.array([_to_gram_matrix(sums) for _, sums in period_sums])
    weights = period_grams[:, 0, 0]
    totals = period_grams[:, 0, 1:]
    gram = period_grams.sum(axis=0)
    effects_gram = np.diag(weights)
    for first, second, coupling in couplings:
        effects_gram[period_index[first], period_index[second]] -= coupling
    # Relative effects of periods that no unit connects are unidentified, so drop the null space.
    scale = 1 / np.sqrt(weights)
    eigenvalues, eigenvectors = np.linalg.eigh(effects_gram * np.outer(scale, scale))
    is_identified = eigenvalues > _NOISE_FLOOR
    whitening = eigenvectors[:, is_identified] / np.sqrt(eigenvalues[is_identified])
    explained = whitening.T @ (totals * scale[:, None])
    residual_gram = gram[1:, 1:] - explained.T @ explained
    has_variance = np.diag(residual_gram) > 1e3 * _NOISE_FLOOR * np.diag(gram)[1:]
    gram[1:, 1:] = residual_gram * np.outer(has_variance, has_variance)
    slopes = least_squares(gram[np.triu_indices(len(gram))])[1:]
    return dict(zip(features, slopes.tolist(), strict=True))


def _period_coupling(
    df: DataFrame, unit_cols: Sequence[str], period: str, weight: str
) -> DataFrame:
    """Compute the cross term that demeaning by unit introduces for each pair of periods."""
    series = df.groupBy(*unit_cols).agg(
        F.expr(f"collect_list(struct({period}, double({weight}))) AS series"),
        F.sum(weight).alias("total"),
    )
    pairs = series.selectExpr("*", "inline(series) AS (first, first_weight)")
    pairs = pairs.selectExpr(
        "first", "first_weight / total AS share", "inline(series) AS (second, w)"
    )
    return pairs.groupBy("first", "second").agg(F.expr("sum(share * w)"))


def fit_log_odds(
    train_df: DataFrame,
    reg_param: float = 1e-3,
    features: str = "features",
    falling: bool = False,
) -> Column:
    """Fit a logistic regression of ``label`` on a feature array; return the log-odds expression.

    If ``falling`` is set and any fitted coefficient is positive, return 0 (even odds) instead.
    """
    estimator = LogisticRegression(family="binomial", regParam=reg_param, tol=1e-4)
    model = estimator.fit(
        train_df.select("label", array_to_vector(F.col(features)).alias("features"))
    )
    if falling and max(model.coefficients) > 0:
        return F.lit(0.0)
    terms = (
        F.col(features)[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _to_gram_matrix(sums: Sequence[float]) -> np.ndarray:
    size = math.isqrt(2 * len(sums))
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = sums
    return upper + np.triu(upper, 1).T
