"""Monthly station weather aggregated from the archive.

Daily values are aggregated by position and month before the join to stations, so a shared position
is computed once and a label's different positions are never summed together.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions.numbers import snap_to_zero
from trackside.operators.ordering import sort_rows, with_dense_rank
from trackside.plans.punctuality.records import DateSpan, load_records, reported_span
from trackside.plans.stations.matching import stations_clean
from trackside.plans.weather.responses import (
    load_responses,
    explode_with_overlap_flags,
    aggregate_steps,
)
from trackside.schemas import (
    MEASURE_AGGREGATIONS,
    MEASURES,
    POSITION_KEYS,
    POSITION_MONTH_KEYS,
    STATION_MONTH_KEYS,
    build_schema,
)
from trackside.session import run_concurrently
from trackside.sinks.csv_tables import write_csv
from trackside.sinks.parquet_tables import write_parquet
from trackside.sources.csv_tables import read_csv_files

WEATHER_MONTHLY_SCHEMA = build_schema(*STATION_MONTH_KEYS, *MEASURES)


def aggregate_position_months(flagged_steps: DataFrame, span: DateSpan) -> DataFrame:
    """Aggregate ``explode_with_overlap_flags`` rows in ``span`` by position and month, with ``n_days``."""
    steps_in_span = flagged_steps.filter(span.contains("obs_day")).withColumn(
        "n_days", F.col("obs_day")
    )
    aggregations = {"n_days": "distinct_days_of_month", **MEASURE_AGGREGATIONS}
    return aggregate_steps(steps_in_span, POSITION_MONTH_KEYS, aggregations)


def drop_positions(station_months: DataFrame) -> DataFrame:
    """Drop positions and deduplicate. A station-month keeps multiple rows only if their measures differ."""
    return station_months.select(WEATHER_MONTHLY_SCHEMA.names).distinct()


def aggregate_reporting_months(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate the archive by position and month over the date range of the punctuality records."""
    steps, span = run_concurrently(
        records.sparkSession,
        [lambda: explode_with_overlap_flags(responses), lambda: reported_span(records)],
    )
    return aggregate_position_months(steps, span)


def build_station_weather(
    stations: DataFrame, records: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build the ``weather_monthly`` table: each station's measures over the date range of ``records``."""
    return drop_positions(
        stations.join(aggregate_reporting_months(records, responses), POSITION_KEYS)
    )


def average_by_station_month(weather: DataFrame) -> DataFrame:
    """Average the ``n_weather`` rows of each station-month into one row to prevent join fan-out."""
    means = (snap_to_zero(F.avg(name)).alias(name) for name in MEASURES)
    return weather.groupBy(STATION_MONTH_KEYS).agg(
        F.count("*").alias("n_weather"), *means
    )


def compute_anomalies(weather: DataFrame) -> DataFrame:
    """Compare each station-month with the station's mean for that month of the year."""
    seasonal_window = Window.partitionBy("gare_depart", "month_of_year")
    monthly = average_by_station_month(weather).select(
        *STATION_MONTH_KEYS,
        F.month("month_start").alias("month_of_year"),
        F.col("temperature_2m_mean").alias("temperature"),
        F.col("precipitation_sum").alias("precipitation"),
    )
    measures = ["temperature", "precipitation"]
    normals = {f"{name}_normal": F.avg(name).over(seasonal_window) for name in measures}
    anomalies = {
        "temperature_anomaly": snap_to_zero(F.expr("temperature - temperature_normal")),
        "precipitation_ratio": F.expr(
            "IF(precipitation_normal > 0.001, precipitation / precipitation_normal, NULL)"
        ),
    }
    return monthly.withColumns(normals).withColumns(anomalies).drop("month_of_year")


def combine_batch_files(
    spark: SparkSession, batch_folder: str, output: str
) -> DataFrame:
    """Rebuild ``weather_monthly`` at ``output`` from the ``batch_*.csv`` files in ``batch_folder``.

    The files may contain duplicate rows and differ in column order. The returned rows also include
    ``sort_rank``, the dense rank of their label and month in the output order. A Parquet copy for
    the next stage is written alongside ``output``.
    """
    deduplicated = read_csv_files(
        spark, batch_folder, "batch_*.csv", WEATHER_MONTHLY_SCHEMA
    ).distinct()
    ranked = with_dense_rank(deduplicated, STATION_MONTH_KEYS, "sort_rank")
    write_csv(sort_rows(ranked, ["sort_rank"]).drop("sort_rank"), output)
    write_parquet(ranked.drop("sort_rank"), f"{output.removesuffix('.csv')}.parquet")
    return ranked


def load_station_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Build monthly weather for the located stations in ``folder`` over the punctuality date range."""
    stations = stations_clean(spark, folder)
    responses = load_responses(spark, folder)
    return build_station_weather(stations, load_records(spark, folder), responses)


def weather_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each station-month's weather deviates from the station's seasonal normal."""
    return compute_anomalies(load_station_weather(spark, folder))
