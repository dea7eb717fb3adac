"""Extreme weather days in the archive, which monthly averages do not capture."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.plans.weather.feed import GALE_THRESHOLD_KMH
from trackside.plans.weather.responses import (
    explode_all_steps,
    get_latest_daily_values,
    load_responses,
)
from trackside.schemas import MEASURES, POSITION_KEYS, POSITION_MONTH_KEYS

HOT_THRESHOLD_CELSIUS = 30

# Maps each type of extreme day to its (measure, SQL condition).
EXTREME_DAY_CONDITIONS = {
    "frost_days": ("temperature_2m_min", "< 0"),
    "hot_days": ("temperature_2m_max", f">= {HOT_THRESHOLD_CELSIUS}"),
    "wet_days": ("precipitation_sum", ">= 10"),
    "snow_days": ("snowfall_sum", "> 0"),
    "gale_days": ("wind_gusts_10m_max", f">= {GALE_THRESHOLD_KMH}"),
}

# Bounds the relative rank error of approximate percentiles at 1/2000.
_QUANTILE_ACCURACY = 2_000


def count_extreme_days(responses: DataFrame) -> DataFrame:
    """Count extreme days by type and find the windiest day for each position and month."""
    daily = get_latest_daily_values(
        responses, [measure for measure, _ in EXTREME_DAY_CONDITIONS.values()]
    )
    counts = (
        F.expr(f"count_if({m} {cond}) AS {name}")
        for name, (m, cond) in EXTREME_DAY_CONDITIONS.items()
    )
    gust = F.col("wind_gusts_10m_max")
    windiest_day = F.min_by(
        "obs_day", F.when(gust.isNotNull(), F.struct(-gust, "obs_day"))
    )
    return daily.groupBy(POSITION_MONTH_KEYS).agg(
        F.count("*").alias("n_days"), *counts, windiest_day.alias("windiest_day")
    )


def find_hot_streaks(responses: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive hot days at each position."""
    measure = "temperature_2m_max"
    hot_days = get_latest_daily_values(responses, [measure]).filter(
        F.col(measure) >= HOT_THRESHOLD_CELSIUS
    )
    # Gaps and islands: date minus row number is constant within a streak, so it is the group key.
    row_number = F.row_number().over(
        Window.partitionBy(POSITION_KEYS).orderBy("obs_day")
    )
    streaks = (
        hot_days.withColumn("run", F.date_sub("obs_day", row_number))
        .groupBy(*POSITION_KEYS, "run")
        .agg(
            F.min("obs_day").alias("first_day"),
            F.max("obs_day").alias("last_day"),
            F.count("*").alias("n_days"),
            F.max(measure).alias("peak_temperature"),
        )
    )
    return streaks.filter(F.col("n_days") >= min_days).drop("run")


def compute_seasonal_percentiles(responses: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each measure for each month of the year."""
    summaries = (
        F.struct(
            F.count(name).alias("n_values"),
            F.percentile_approx(name, [0.01, 0.5, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        ).alias(name)
        for name in MEASURES
    )
    percentiles = (
        F.col("summary.at")[i].alias(name)
        for i, name in enumerate(["p01", "p50", "p99"])
    )
    return (
        explode_all_steps(responses)
        .groupBy(F.month("obs_day").alias("month_of_year"))
        .agg(*summaries)
        .unpivot("month_of_year", MEASURES, "measure_name", "summary")
        .select("month_of_year", "measure_name", "summary.n_values", *percentiles)
        .filter("n_values > 0")
    )


def extreme_weather_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count the frost, heat, heavy-rain, snow and gale days for each position and month."""
    return count_extreme_days(load_responses(spark, folder))


def heat_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find heat waves: three or more consecutive days that reach 30 degrees Celsius."""
    return find_hot_streaks(load_responses(spark, folder))


def approx_weather_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate seasonal thresholds for extreme weather over the whole archive."""
    return compute_seasonal_percentiles(load_responses(spark, folder))
