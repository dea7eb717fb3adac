"""Cluster weather positions into climate zones."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.numbers import ZERO_TOLERANCE
from trackside.plans.weather.responses import (
    load_responses,
    explode_with_overlap_flags,
    aggregate_steps,
)
from trackside.schemas import POSITION_KEYS
from trackside.session import run_concurrently
from trackside.sources.scratch import materialize_with_metrics

# Each climate feature is the long-term mean of a daily measure.
CLIMATE_FEATURES = {
    "temperature": "temperature_2m_mean",
    "precipitation": "precipitation_sum",
    "snowfall": "snowfall_sum",
    "gust": "wind_gusts_10m_max",
}

_RESTARTS = 3


def compute_climate_features(responses: DataFrame) -> DataFrame:
    """Compute climate features per position, dropping positions with any null feature."""
    measures = list(CLIMATE_FEATURES.values())
    steps = explode_with_overlap_flags(responses, measures)
    means = aggregate_steps(steps, POSITION_KEYS, dict.fromkeys(measures, "mean"))
    return means.toDF(*POSITION_KEYS, *CLIMATE_FEATURES).dropna(
        subset=list(CLIMATE_FEATURES)
    )


def assign_zones(positions: DataFrame, n_zones: int = 5) -> DataFrame:
    """Add ``zone_id`` from the lowest-cost of several k-means runs on the standardised features."""
    stat_exprs = {
        feature: F.struct(F.avg(feature), F.stddev_pop(feature))
        for feature in CLIMATE_FEATURES
    }
    positions, metrics = materialize_with_metrics(positions, **stat_exprs)
    scaled_features = [
        (F.col(feature) - mean) / stddev
        for feature, (mean, stddev) in sorted(metrics.items())
        if (stddev or 0.0) > ZERO_TOLERANCE
    ]
    if not scaled_features:
        return positions.withColumn("zone_id", F.lit(0))
    points = positions.withColumn("features", array_to_vector(F.array(scaled_features)))
    fit_tasks = [
        partial(_fit_until_converged, points, n_zones, seed)
        for seed in range(_RESTARTS)
    ]
    models = run_concurrently(points.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def _fit_until_converged(
    points: DataFrame, n_zones: int, seed: int, max_iter: int = 100
) -> KMeansModel:
    """Fit k-means, retrying with a higher limit if it hits ``max_iter``, where Spark stops silently."""
    kmeans = KMeans(
        k=n_zones, seed=seed, maxIter=max_iter, tol=0.01, predictionCol="zone_id"
    )
    model = kmeans.fit(points)
    has_converged = model.summary.numIter < max_iter
    return (
        model
        if has_converged
        else _fit_until_converged(points, n_zones, seed, 4 * max_iter)
    )


def climate_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each position's climate features and zone, for comparing stations in similar climates."""
    return assign_zones(compute_climate_features(load_responses(spark, folder)))
