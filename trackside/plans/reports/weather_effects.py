"""Analyze the relationship between delays and weather at the departure station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.numbers import ZERO_TOLERANCE
from trackside.plans.punctuality.records import (
    load_records,
    operated_records,
    aggregate_train_counts,
)
from trackside.plans.weather.monthly import (
    load_station_weather,
    average_by_station_month,
)
from trackside.schemas import MEASURES, STATION_MONTH_KEYS


def join_lateness_and_weather(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join train totals with average weather, returning one row per station and month."""
    totals = aggregate_train_counts(operated_records(records), STATION_MONTH_KEYS)
    return totals.join(average_by_station_month(weather), STATION_MONTH_KEYS)


def rates_by_gust_band(
    station_months: DataFrame, band_width_kmh: int = 20
) -> DataFrame:
    """Compute train-weighted late and cancellation rates by wind gust band and snowfall flag."""
    group_keys = [
        (F.floor(F.col("wind_gusts_10m_max") / band_width_kmh) * band_width_kmh).alias(
            "gust_band"
        ),
        (F.col("snowfall_sum") > 0).alias("had_snow"),
    ]
    return (
        station_months.dropna(subset="wind_gusts_10m_max")
        .groupBy(group_keys)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count_distinct("gare_depart").alias("n_stations"),
            (F.sum("late_arrivals") / F.sum("trains_ran")).alias("late_rate"),
            F.try_divide(F.sum("trains_cancelled"), F.sum("trains_planned")).alias(
                "cancel_rate"
            ),
        )
    )


def weather_correlations(station_months: DataFrame, min_months: int = 6) -> DataFrame:
    """Compute the Pearson correlation of each measure with the monthly late rate, per station."""
    samples = station_months.unpivot(
        ["gare_depart", "late_rate"], MEASURES, "measure_name", "value"
    )
    samples = samples.withColumn(
        "late_rate", F.when(F.isnotnull("value"), F.col("late_rate"))
    )
    columns = ["value", "late_rate"]
    has_variance = (
        F.least(*(F.max(name) - F.min(name) for name in columns)) >= ZERO_TOLERANCE
    )
    pearson = F.try_divide(
        F.covar_pop(*columns), F.stddev_pop("value") * F.stddev_pop("late_rate")
    )
    return samples.groupBy("gare_depart", "measure_name").agg(
        F.count("value").alias("n_months"),
        F.when((F.count("value") >= min_months) & has_variance, pearson).alias(
            "correlation"
        ),
    )


def _load(spark: SparkSession, folder: str) -> DataFrame:
    return join_lateness_and_weather(
        load_records(spark, folder), load_station_weather(spark, folder)
    )


def late_rate_by_weather_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return late and cancellation rates by monthly wind and snow conditions."""
    return rates_by_gust_band(_load(spark, folder))


def weather_delay_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation between each weather measure and the late rate at each station."""
    return weather_correlations(_load(spark, folder))
