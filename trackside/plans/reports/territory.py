"""Reporting tables by station, department and region.

Records are aggregated by station and month before any join. This avoids skew from hub stations
and prevents join fan-out from inflating the counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.rollup import roll_up
from trackside.operators.skew import allow_skew_split
from trackside.plans.punctuality.records import (
    current_records,
    load_records,
    operated_records,
    aggregate_train_counts,
)
from trackside.plans.stations.geography import (
    load_label_areas,
    load_geocoded_entries,
    primary_areas,
    geocode_labels,
)
from trackside.plans.stations.matching import load_entries, load_labels, locate_labels
from trackside.plans.weather.monthly import (
    average_by_station_month,
    aggregate_reporting_months,
    build_station_weather,
)
from trackside.plans.weather.responses import load_responses
from trackside.schemas import POSITION_KEYS, STATION_MONTH_KEYS, TRAIN_COUNT_COLUMNS
from trackside.sinks.monthly import MonthlyTable
from trackside.sources.scratch import create_scratch_folder, store

# Aggregation for each monthly measure across a department's positions. Precipitation is
# averaged, never summed.
DEPARTMENT_REDUCERS = {
    "temperature_2m_mean": "mean",
    "temperature_2m_max": "max",
    "temperature_2m_min": "min",
    "precipitation_sum": "mean",
    "snowfall_sum": "mean",
    "wind_gusts_10m_max": "max",
}

_MART_MEASURES = [
    "temperature_2m_mean",
    "precipitation_sum",
    "snowfall_sum",
    "wind_gusts_10m_max",
]


def station_months(
    records: DataFrame, label_areas: DataFrame, weather: DataFrame
) -> DataFrame:
    """Combine traffic, punctuality, geography and weather by station and month.

    Months in which every train was cancelled are included with a null late rate.
    """
    valid_records = (
        current_records(records)
        .withColumn("trains_ran", F.try_subtract("trains_planned", "trains_cancelled"))
        .filter("trains_cancelled >= 0 AND late_arrivals BETWEEN 0 AND trains_ran")
    )
    return (
        aggregate_train_counts(valid_records, STATION_MONTH_KEYS)
        .join(average_by_station_month(weather), STATION_MONTH_KEYS, "left")
        .join(label_areas, "gare_depart", "left")
        .select(
            *STATION_MONTH_KEYS,
            F.col("n_records").alias("n_routes"),
            *TRAIN_COUNT_COLUMNS,
            F.try_divide("trains_cancelled", "trains_planned").alias("cancel_rate"),
            "late_rate",
            "code_departement",
            "code_region",
            *_MART_MEASURES,
        )
    )


def territory_totals(records: DataFrame, label_areas: DataFrame) -> DataFrame:
    """Roll up monthly totals to the department, region and network levels.

    Stations without geography are grouped under ``unknown``, so totals reconcile across levels.
    """
    area_columns = ["code_region", "code_departement"]
    station_totals = aggregate_train_counts(
        operated_records(records), STATION_MONTH_KEYS
    ).join(label_areas, "gare_depart", "left")
    grouping_sets = [
        ["month_start", *area_columns],
        ["month_start", "code_region"],
        ["month_start"],
    ]
    area_level = (
        F.when(F.isnull("code_region"), "network")
        .when(F.isnull("code_departement"), "region")
        .otherwise("department")
    )
    count_columns = ["n_records", "trains_ran", "late_arrivals"]
    return (
        station_totals.fillna("unknown", area_columns)
        .groupingSets(grouping_sets, "month_start", *area_columns)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .select(
            "month_start", area_level.alias("area_level"), *area_columns, *count_columns
        )
        .fillna("all", area_columns)
        .withColumn("late_rate", F.col("late_arrivals") / F.col("trains_ran"))
    )


def department_weather(geocoded: DataFrame, monthly_weather: DataFrame) -> DataFrame:
    """Aggregate monthly weather over each department's distinct positions in ``geocoded``."""
    positions = geocoded.select("code_departement", *POSITION_KEYS).distinct()
    position_weather = positions.join(monthly_weather, POSITION_KEYS)
    keys = ["code_departement", "month_start"]
    return roll_up(
        position_weather, keys, DEPARTMENT_REDUCERS, F.count("*").alias("n_points")
    )


def station_month_mart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the main reporting table, stored so that individual months can be read and replaced."""
    records = load_records(spark, folder)
    labels = store(load_labels(spark, folder))
    stations = locate_labels(labels, load_entries(spark, folder))
    weather = build_station_weather(stations, records, load_responses(spark, folder))
    areas = geocode_labels(
        labels, allow_skew_split(primary_areas(load_geocoded_entries(spark, folder)))
    )
    mart = station_months(records, areas, weather)
    path = f"{output or create_scratch_folder(spark, 'mart')}/station_months.parquet"
    table = MonthlyTable(spark, path, mart.schema)
    table.replace_all(mart)
    return table.read()


def territory_punctuality_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly punctuality at the department, region and network levels in one table."""
    return territory_totals(
        load_records(spark, folder), load_label_areas(spark, folder)
    )


def department_monthly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly weather for each department, aggregated over its departure stations."""
    keys = load_labels(spark, folder).select("gare_clean").distinct()
    stations = load_geocoded_entries(spark, folder).join(
        allow_skew_split(keys), "gare_clean", "semi"
    )
    weather = aggregate_reporting_months(
        load_records(spark, folder), load_responses(spark, folder)
    )
    return department_weather(stations, weather)
