"""Weather data coverage: merged sources, backfill ranges and nearest available positions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions.dates import SECONDS_PER_DAY, local_day, month_start
from trackside.functions.geo import is_valid_position
from trackside.functions.numbers import snap_to_zero
from trackside.operators.columns import union_by_name
from trackside.operators.joins import lookup_join
from trackside.operators.nearest import nearest_points
from trackside.operators.ordering import with_dense_rank
from trackside.operators.skew import allow_skew_split
from trackside.plans.punctuality.records import DateSpan, load_span
from trackside.plans.stations.matching import load_entries, stations_clean
from trackside.plans.weather.feed import get_latest_readings, load_readings
from trackside.plans.weather.responses import (
    get_latest_daily_values,
    load_responses,
    quarantine_malformed_responses,
    step_epoch_seconds,
    filter_valid_responses,
)
from trackside.schemas import (
    MEASURES,
    POSITION_KEYS,
    POSITION_DAY_KEYS,
    POSITION_MONTH_KEYS,
)
from trackside.session import run_concurrently
from trackside.sinks.monthly import MonthlyTable
from trackside.sources.scratch import create_scratch_folder


def merge_sources(responses: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per position and day, preferring the archive and falling back to the feed.

    To avoid shuffling the archive's daily rows, the feed is filtered against a bitmap of covered
    days per position and month, derived from the start and end dates of the responses.
    """
    months = F.sequence(
        month_start("first_day"), "last_day", F.expr("INTERVAL 1 MONTH")
    )
    first = "greatest(first_day, month_start)"
    last = "least(last_day, last_day(month_start))"
    day_bitmap = F.expr(
        f"bit_or(shiftleft(2L, day({last})) - shiftleft(1L, day({first}))) AS covered"
    )
    coverage = get_covered_ranges(responses).withColumn(
        "month_start", F.explode(months)
    )
    feed = (
        get_latest_readings(readings, ["reading_id", *MEASURES])
        .withColumn("month_start", month_start("obs_day"))
        .join(
            coverage.groupBy(POSITION_MONTH_KEYS).agg(day_bitmap),
            POSITION_MONTH_KEYS,
            "left",
        )
        .filter("bit_get(coalesce(covered, 0L), day(obs_day)) = 0")
    )
    sources = [
        (get_latest_daily_values(responses), "archive", "response_id"),
        (feed, "feed", "reading_id"),
    ]
    return union_by_name(
        df.selectExpr(
            *POSITION_DAY_KEYS,
            f"'{origin}' AS origin",
            f"{id_col} AS origin_id",
            *MEASURES,
            "month_start",
        )
        for df, origin, id_col in sources
    )


def get_covered_ranges(responses: DataFrame) -> DataFrame:
    """Return the date ranges in which a position has a time step every day. Ranges may overlap."""
    # Intervals longer than a day skip dates, so each such time step gets its own range.
    is_sparse = F.col("interval_s") > SECONDS_PER_DAY
    start_steps = F.sequence(
        F.lit(0), F.when(is_sparse, F.col("n_steps") - 1).otherwise(0)
    )
    first_day = local_day(step_epoch_seconds("step"))
    last_day = F.when(is_sparse, first_day).otherwise(F.col("last_day"))
    exploded = filter_valid_responses(responses).withColumn(
        "step", F.explode(start_steps)
    )
    return exploded.select(
        *POSITION_KEYS, first_day.alias("first_day"), last_day.alias("last_day")
    )


def find_missing_ranges(
    stations: DataFrame, responses: DataFrame, span: DateSpan
) -> DataFrame:
    """Return the maximal date ranges within ``span`` for which a station has no time steps.

    Uses only the start and end dates of the responses, without exploding them into daily rows.
    """
    start, end = span.bounds()
    ranges = (
        get_covered_ranges(responses)
        .filter((F.col("last_day") >= start) & (F.col("first_day") <= end))
        .groupBy(*POSITION_KEYS, "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    preceding_window = (
        Window.partitionBy(POSITION_KEYS)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = F.coalesce(
        F.date_add(F.max("last_day").over(preceding_window), 1), start
    )
    preceding_gap = _days(F.col("resume_at"), F.date_sub("first_day", 1))
    trailing_gap = _days(F.date_add(F.max("last_day"), 1), end)
    gaps = (
        ranges.withColumn("resume_at", gap_start)
        .groupBy(POSITION_KEYS)
        .agg(F.array_append(F.collect_list(preceding_gap), trailing_gap).alias("gaps"))
    )
    return (
        stations.join(allow_skew_split(gaps), POSITION_KEYS, "left")
        .select(
            "gare_depart",
            *POSITION_KEYS,
            F.inline(F.coalesce("gaps", F.array(_days(start, end)))),
        )
        .withColumn("n_days", (F.datediff("last_day", "first_day") + 1).cast("bigint"))
        .filter("n_days > 0")
    )


def _days(first_day: Column, last_day: Column) -> Column:
    return F.struct(first_day.alias("first_day"), last_day.alias("last_day"))


def batch_requests(
    missing_ranges: DataFrame, positions_per_request: int = 10
) -> DataFrame:
    """Assign request numbers so that each request covers one date range and a batch of positions.

    Positions shared by multiple labels are deduplicated.
    """
    range_keys = ["first_day", "last_day"]
    distinct_ranges = missing_ranges.select(*range_keys, *POSITION_KEYS).distinct()
    ranked = with_dense_rank(distinct_ranges, distinct_ranges.columns, "place")
    start_ranks = ranked.groupBy(range_keys).agg(F.min("place").alias("start"))
    request_no = F.expr(
        f"(place - start) DIV {positions_per_request} + 1 AS request_no"
    )
    return lookup_join(ranked, start_ranks, range_keys).select(
        *range_keys, request_no, *POSITION_KEYS
    )


def compare_sources(responses: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute feed error metrics per month and measure, over days where both sources have a value."""
    feed = get_latest_readings(readings).alias("feed")
    joined = feed.join(
        get_latest_daily_values(responses).alias("archive"), POSITION_DAY_KEYS
    )
    errors = joined.selectExpr(
        "month_start", *(f"feed.{m} - archive.{m} AS {m}" for m in MEASURES)
    )
    return (
        errors.unpivot("month_start", MEASURES, "measure_name", "error")
        .dropna(subset="error")
        .groupBy("month_start", "measure_name")
        .agg(
            F.count("*").alias("n_days"),
            snap_to_zero(F.avg("error")).alias("bias"),
            F.avg(F.abs("error")).alias("mean_error"),
            F.max(F.abs("error")).alias("worst_error"),
        )
    )


def weather_archive_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the archive and the daily feed into one table, written partitioned by month."""
    output = output or create_scratch_folder(spark, "weather")
    responses = load_responses(spark, folder)
    merged = merge_sources(responses, load_readings(spark, folder))
    table = MonthlyTable(spark, f"{output}/weather_days.parquet", merged.schema)
    run_concurrently(
        spark,
        [
            lambda: table.replace_all(merged),
            lambda: quarantine_malformed_responses(responses, output),
        ],
    )
    return table.read().drop("month_start")


def weather_backfill_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges to backfill for each located station."""
    stations = stations_clean(spark, folder)
    responses = load_responses(spark, folder)
    return find_missing_ranges(stations, responses, load_span(spark, folder))


def nearest_weather_point(
    spark: SparkSession, folder: str, max_km: float = 50.0
) -> DataFrame:
    """Find the nearest archive position within ``max_km`` of each catalogue entry, if any."""
    entries = (
        load_entries(spark, folder)
        .filter(is_valid_position())
        .select("src_pos", *POSITION_KEYS)
    )
    nearest = nearest_points(
        entries, load_responses(spark, folder).filter(is_valid_position()), max_km
    )
    return entries.join(nearest, POSITION_KEYS, "left").drop(*POSITION_KEYS)


def weather_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather archive requests needed to backfill all gaps."""
    return batch_requests(weather_backfill_ranges(spark, folder))


def feed_archive_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the provisional feed's drift from the archive to assess it as a fallback."""
    return compare_sources(load_responses(spark, folder), load_readings(spark, folder))
