"""Streaming jobs for weather archive responses and daily readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.operators.rollup import roll_up
from trackside.plans.weather.feed import (
    GALE_COLUMNS,
    clean_readings,
    filter_gale_readings,
)
from trackside.plans.weather.responses import (
    malformed,
    explode_with_overlap_flags,
    explode_response_months,
    aggregate_steps,
    filter_valid_responses,
)
from trackside.schemas import (
    MEASURE_AGGREGATIONS,
    MEASURES,
    POSITION_KEYS,
    POSITION_DAY_KEYS,
    POSITION_MONTH_KEYS,
    build_schema,
)
from trackside.session import run_concurrently
from trackside.sinks.batches import BatchTable, UpsertTable
from trackside.sinks.slots import LookupKeys
from trackside.sources.scratch import create_scratch_folder, store
from trackside.streaming.runner import (
    run_until_caught_up,
    build_foreach_batch_writer,
    replay_table,
)

ALLOWED_LATENESS_DAYS = 10
MAX_STORM_GAP_DAYS = 1
# Each response holds thousands of values, so only a few fit in a page.
_RESPONSES_PER_PAGE = 16


class ArchiveMonthAggregator:
    """Incrementally aggregates monthly weather, using the latest response for overlapping days.

    Responses are stored packed, which takes far less space than per-day state. Each micro-batch
    reads only the affected positions and recomputes only the affected months.
    """

    def __init__(self, folder: str, responses_df: DataFrame):
        self.spark = spark = responses_df.sparkSession
        monthly_schema = build_schema(
            *POSITION_MONTH_KEYS, *MEASURES, n_steps="bigint", n_responses="bigint"
        )
        self.archive = BatchTable(
            spark,
            f"{folder}/responses",
            filter_valid_responses(responses_df).schema,
            POSITION_KEYS,
            _RESPONSES_PER_PAGE,
        )
        self.malformed = BatchTable(
            spark, f"{folder}/malformed", malformed(responses_df).schema
        )
        self.months = UpsertTable(
            spark, f"{folder}/months", monthly_schema, POSITION_MONTH_KEYS
        )
        self.writers = [
            build_foreach_batch_writer(
                responses_df, f"{folder}/checkpoint", self._take_in
            )
        ]

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        appended_df, _ = run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self.archive.append(batch_id, filter_valid_responses(batch_df)),
                lambda: self.malformed.append(batch_id, malformed(batch_df)),
            ],
        )
        archived_df = store(
            self.archive.read(only=LookupKeys(appended_df, POSITION_KEYS))
        )
        steps_df = explode_with_overlap_flags(
            archived_df, wanted=explode_response_months(appended_df)
        )
        monthly_df = aggregate_steps(
            steps_df.withColumn("n_steps", F.col("step")),
            POSITION_MONTH_KEYS,
            {"n_steps": "count", **MEASURE_AGGREGATIONS},
            F.count_distinct("response_id").alias("n_responses"),
        )
        self.months.upsert(batch_id, monthly_df)

    def read(self) -> DataFrame:
        """Return the weather aggregates for each position and month."""
        return self.months.read().select(
            *POSITION_MONTH_KEYS, "n_steps", "n_responses", *MEASURES
        )


class MonthFinalizer:
    """Aggregates each month from the readings received up to ten days after month end.

    Lateness is based on each reading's ``received_at`` instead of a watermark, so replays are
    deterministic. State holds the late readings and one slot per day for each position-month, so
    duplicates have no effect. A single query writes both the monthly and late-readings tables.
    """

    def __init__(self, folder: str, readings_df: DataFrame):
        self.spark = spark = readings_df.sparkSession
        is_late = F.to_date("received_at") > F.date_add(
            F.last_day("obs_day"), ALLOWED_LATENESS_DAYS
        )
        # A late reading gets its own group. It also triggers an update of its month's group
        # (null late_id) so that the month's late count is refreshed.
        null_late_id = F.lit(None).cast("bigint")
        group_ids = F.when(is_late, F.array(null_late_id, "reading_id")).otherwise(
            F.array(null_late_id)
        )
        helper_columns = {
            "day": F.when(~is_late, F.day("obs_day")),
            "whole": F.struct(readings_df.columns),
        }
        reading_sql = f"struct(reading_id, {', '.join(MEASURES)})"
        day_slots_sql = ", ".join(
            f"max(reading) FILTER (WHERE day = {day})" for day in range(1, 32)
        )
        updates_df = (
            clean_readings(readings_df.withColumns(helper_columns))
            .withColumn("reading", F.expr(reading_sql))
            .withColumn("late_id", F.explode(group_ids))
            .groupBy(*POSITION_MONTH_KEYS, "late_id")
            .agg(
                F.expr(f"array({day_slots_sql}) AS days"),
                F.expr("max(whole) FILTER (WHERE late_id IS NOT NULL) AS late"),
            )
        )
        count_types = dict.fromkeys(["n_days", "n_late"], "bigint")
        monthly_schema = build_schema(
            *POSITION_MONTH_KEYS, **count_types, **dict.fromkeys(MEASURES, "double")
        )
        self.months = UpsertTable(
            spark, f"{folder}/months", monthly_schema, POSITION_MONTH_KEYS
        )
        late_schema = updates_df.select("late.*", "month_start").schema
        self._late = UpsertTable(
            spark,
            f"{folder}/late_readings",
            late_schema,
            ["reading_id"],
            indexed_by=POSITION_MONTH_KEYS,
        )
        self.writers = [
            build_foreach_batch_writer(
                updates_df, f"{folder}/checkpoint", self._store, "update"
            )
        ]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = store(batch_df)
        late_df = batch_df.filter("late_id IS NOT NULL")
        month_updates_df = batch_df.filter("late_id IS NULL")
        self._late.upsert(batch_id, late_df.select("late.*", "month_start"))
        late_counts_df = (
            self._late.read(LookupKeys(month_updates_df, POSITION_MONTH_KEYS))
            .groupBy(POSITION_MONTH_KEYS)
            .count()
        )
        daily_df = month_updates_df.select(*POSITION_MONTH_KEYS, F.inline("days"))
        n_days = F.count("reading_id").alias("n_days")
        monthly_df = roll_up(
            daily_df, POSITION_MONTH_KEYS, MEASURE_AGGREGATIONS, n_days
        )
        monthly_df = monthly_df.join(
            late_counts_df.withColumnRenamed("count", "n_late"),
            POSITION_MONTH_KEYS,
            "left",
        )
        self.months.upsert(batch_id, monthly_df.fillna(0, "n_late"))

    def late_readings(self) -> DataFrame:
        """Return the readings received after their month's lateness cutoff."""
        return self._late.read().drop("month_start")

    def read(self) -> DataFrame:
        """Return the weather aggregates and late-reading count for each position and month."""
        return self.months.read()


class StormTracker:
    """Sessionizes each position's gale days into episodes, which late readings may extend or merge.

    Session windows require a watermark, which would drop late readings. Instead, the stream tracks
    the peak gust per gale day, and each micro-batch recomputes episodes for the affected positions.
    """

    def __init__(self, folder: str, readings_df: DataFrame):
        self.spark = spark = readings_df.sparkSession
        grouped_gales = filter_gale_readings(readings_df).groupBy(POSITION_DAY_KEYS)
        peak_gusts_df = grouped_gales.agg(F.max("wind_gusts_10m_max").alias("gust"))
        self._days = UpsertTable(
            spark,
            f"{folder}/gale_days",
            peak_gusts_df.schema,
            POSITION_DAY_KEYS,
            indexed_by=POSITION_KEYS,
        )
        schema = self._episodes(self._days.read()).schema
        self.positions = UpsertTable(spark, f"{folder}/episodes", schema, POSITION_KEYS)
        self.writers = [
            build_foreach_batch_writer(
                peak_gusts_df, f"{folder}/checkpoint", self._store, "update"
            )
        ]

    @staticmethod
    def _episodes(gale_days_df: DataFrame) -> DataFrame:
        """Group gale days into one array of episodes per position.

        An upsert replaces the whole array, so merging two episodes leaves no stale entries.
        """
        position_window = Window.partitionBy(POSITION_KEYS).orderBy("obs_day")
        gap_days = F.datediff("obs_day", F.lag("obs_day").over(position_window)) - 1
        sessionized_df = gale_days_df.withColumn(
            "is_new", gap_days > MAX_STORM_GAP_DAYS
        )
        sessionized_df = sessionized_df.withColumn(
            "number", F.count_if("is_new").over(position_window)
        )
        episode = F.struct(
            F.min("obs_day").alias("first_day"),
            F.max("obs_day").alias("last_day"),
            F.count("*").alias("n_gale_days"),
            F.max("gust").alias("peak_gust"),
        )
        episodes_df = sessionized_df.groupBy(*POSITION_KEYS, "number").agg(
            episode.alias("episode")
        )
        return episodes_df.groupBy(POSITION_KEYS).agg(
            F.collect_list("episode").alias("episodes")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = LookupKeys(self._days.upsert(batch_id, batch_df), POSITION_KEYS)
        self.positions.upsert(batch_id, self._episodes(self._days.read(affected_keys)))

    def read(self) -> DataFrame:
        """Return one row per episode, including ongoing episodes."""
        return self.positions.read().select(*POSITION_KEYS, F.inline("episodes"))


def stream_weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's archive through an ``ArchiveMonthAggregator``."""
    responses_df = replay_table(spark, folder, "weather_packed")
    job = ArchiveMonthAggregator(create_scratch_folder(spark, "stream"), responses_df)
    return run_until_caught_up(job)


def stream_weather_month_close(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's daily feed through a ``MonthFinalizer``."""
    job = MonthFinalizer(
        create_scratch_folder(spark, "stream"),
        replay_table(spark, folder, "weather_daily"),
    )
    return run_until_caught_up(job)


def stream_storm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's daily feed through a ``StormTracker``."""
    readings_df = replay_table(spark, folder, "weather_daily", *GALE_COLUMNS)
    job = StormTracker(create_scratch_folder(spark, "stream"), readings_df)
    return run_until_caught_up(job)
