"""The provisional daily feed, in which a later reading replaces all values for its day.

Readings are deduplicated by position and day before any window function is applied, so each
position's window partition has at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions.dates import month_start
from trackside.functions.missing import nan_to_null
from trackside.functions.numbers import snap_to_zero
from trackside.operators.dedup import last_per_key
from trackside.operators.rollup import roll_up
from trackside.plans.punctuality.records import DateSpan, load_span
from trackside.plans.stations.matching import stations_clean
from trackside.schemas import (
    MEASURE_AGGREGATIONS,
    MEASURES,
    POSITION_KEYS,
    POSITION_DAY_KEYS,
    POSITION_MONTH_KEYS,
)
from trackside.sources.tables import load

GALE_THRESHOLD_KMH = 70
GALE_COLUMNS = ["reading_id", *POSITION_DAY_KEYS, "wind_gusts_10m_max"]


def clean_readings(readings: DataFrame) -> DataFrame:
    """Replace NaN measures with null and add ``month_start``."""
    measures = {name: nan_to_null(name) for name in MEASURES}
    return readings.withColumns({"month_start": month_start("obs_day"), **measures})


def filter_gale_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with gale-force gusts, including those that were later revised."""
    gales = readings.filter(nan_to_null("wind_gusts_10m_max") >= GALE_THRESHOLD_KMH)
    return gales.select(*GALE_COLUMNS, month_start("obs_day").alias("month_start"))


def get_latest_readings(
    readings: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the most recently issued reading per position and day, regardless of arrival order."""
    latest = last_per_key(clean_readings(readings), POSITION_DAY_KEYS, ["reading_id"])
    return latest.select(*POSITION_DAY_KEYS, *columns)


def aggregate_feed_monthly(readings: DataFrame) -> DataFrame:
    """Aggregate readings by position and month, with ``n_days``. Incomplete months are included."""
    daily = get_latest_readings(readings).withColumn(
        "month_start", month_start("obs_day")
    )
    return roll_up(
        daily, POSITION_MONTH_KEYS, MEASURE_AGGREGATIONS, F.count("*").alias("n_days")
    )


def get_station_daily_readings(
    stations: DataFrame,
    readings: DataFrame,
    span: DateSpan,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return each station's daily readings within ``span``, joined on exact position."""
    daily = get_latest_readings(readings.filter(span.contains("obs_day")), measures)
    return stations.join(daily, POSITION_KEYS).select(
        "gare_depart", *POSITION_DAY_KEYS, *measures
    )


def compute_rolling_weekly_stats(readings: DataFrame) -> DataFrame:
    """Compute total precipitation, max gust and min temperature over the trailing seven calendar days."""
    week_window = (
        Window.partitionBy(POSITION_KEYS).orderBy("day_number").rangeBetween(-6, 0)
    )
    precipitation = F.coalesce(F.sum("precipitation_sum").over(week_window), F.lit(0.0))
    daily = get_latest_readings(readings).withColumn(
        "day_number", F.unix_date("obs_day")
    )
    weekly = daily.select(
        *POSITION_DAY_KEYS,
        F.count("*").over(week_window).alias("n_days"),
        precipitation.alias("precipitation_7d"),
        F.max("wind_gusts_10m_max").over(week_window).alias("gust_7d"),
        F.min("temperature_2m_min").over(week_window).alias("coldest_7d"),
    )
    return weekly.withColumn(
        "precipitation_7d", snap_to_zero(F.col("precipitation_7d"))
    )


def interpolate_gaps(
    readings: DataFrame, measure: str = "temperature_2m_mean", max_gap: int = 3
) -> DataFrame:
    """Build a dense daily series per position, linearly interpolating gaps of up to ``max_gap`` days."""
    value, day = F.col(measure), F.col("day")
    asc_window = Window.partitionBy(POSITION_KEYS).orderBy("obs_day")
    desc_window = Window.partitionBy(POSITION_KEYS).orderBy(F.desc("obs_day"))
    last_non_null = F.last(
        F.when(value.isNotNull(), F.struct("obs_day", measure)), ignorenulls=True
    )
    # Missing days are exploded from the preceding reading later, so the windows process readings only.
    intervals = get_latest_readings(readings, [measure]).withColumns(
        {
            "until": F.coalesce(
                F.date_sub(F.lead("obs_day").over(asc_window), 1), "obs_day"
            ),
            "before": last_non_null.over(
                asc_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "after": last_non_null.over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    days_apart = F.datediff("after.obs_day", "before.obs_day")
    prev_value = F.col(f"before.{measure}")
    next_value = F.col(f"after.{measure}")
    interpolated = (
        prev_value
        + (next_value - prev_value) * F.datediff(day, "before.obs_day") / days_apart
    )
    is_observed = day == F.col("before.obs_day")
    can_interpolate = days_apart <= max_gap + 1
    fill_state = (
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    return intervals.withColumn(
        "day", F.explode(F.sequence("obs_day", "until"))
    ).select(
        *POSITION_KEYS,
        day.alias("obs_day"),
        snap_to_zero(
            F.when(is_observed, value).when(can_interpolate, interpolated)
        ).alias(measure),
        fill_state.alias("fill_state"),
    )


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily feed from ``folder``."""
    return load(spark, folder, "weather_daily")


def position_monthly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the daily feed by position and month, using each measure's aggregate function."""
    return aggregate_feed_monthly(load_readings(spark, folder))


def station_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily observations for every located station over the punctuality table's date range."""
    stations = stations_clean(spark, folder)
    readings = load_readings(spark, folder)
    return get_station_daily_readings(stations, readings, load_span(spark, folder))


def rolling_weather_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing seven-day precipitation, gust and temperature for every position and day."""
    return compute_rolling_weekly_stats(load_readings(spark, folder))


def weather_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return a dense daily temperature series for each position, with short gaps interpolated."""
    return interpolate_gaps(load_readings(spark, folder))
