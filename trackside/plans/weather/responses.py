"""Weather archive responses: time series packed as start, end, interval and one array per measure.

A response is *malformed* if its interval is not positive or an array does not have one element
per time step. Malformed responses are excluded; arrays are never padded or truncated. Where
responses overlap, the one with the highest ``response_id`` supplies all measures, including nulls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.errors import BadDataError
from trackside.functions.dates import local_day, local_time, month_start
from trackside.functions.missing import nan_to_null
from trackside.operators.dedup import last_per_key
from trackside.operators.joins import Lookup, lookup_join, find_duplicate_keys
from trackside.operators.rollup import roll_up_latest
from trackside.schemas import MEASURES, POSITION_KEYS, POSITION_MONTH_KEYS
from trackside.sinks.parquet_tables import write_parquet
from trackside.sources.scratch import create_scratch_folder
from trackside.sources.tables import load

_N_STEPS = """
    CASE WHEN interval_s <= 0 THEN NULL
         WHEN time_end <= time_start THEN 0
         ELSE (try_subtract(time_end, time_start) - 1) DIV interval_s + 1 END
"""


def with_validation_status(
    responses: DataFrame, lists: Sequence[str] = MEASURES
) -> DataFrame:
    """Add ``n_steps`` and a ``verdict``: ``bad_step``, ``ragged``, ``empty`` or ``ok``."""
    sizes_match_sql = " AND ".join(f"array_size({name}) = n_steps" for name in lists)
    status_sql = f"""
        CASE WHEN interval_s <= 0 THEN 'bad_step'
             WHEN ({sizes_match_sql}) IS NOT TRUE THEN 'ragged'
             WHEN n_steps = 0 THEN 'empty'
             ELSE 'ok' END
    """
    return responses.withColumn("n_steps", F.expr(_N_STEPS)).withColumn(
        "verdict", F.expr(status_sql)
    )


def step_epoch_seconds(index: str) -> Column:
    """Return a step's local epoch seconds, using the series' fixed UTC offset regardless of DST."""
    return F.expr(f"time_start + utc_offset_s + ({index}) * interval_s")


def _with_date_range(validated_df: DataFrame) -> DataFrame:
    is_ok = F.expr("verdict = 'ok'")
    boundary_steps = {"first_day": "0", "last_day": "n_steps - 1"}
    return validated_df.withColumns(
        {
            name: F.when(is_ok, local_day(step_epoch_seconds(index)))
            for name, index in boundary_steps.items()
        }
    )


def filter_valid_responses(
    responses: DataFrame, lists: Sequence[str] = MEASURES
) -> DataFrame:
    """Return well-formed, non-empty responses with their ``first_day`` and ``last_day``."""
    return _with_date_range(
        with_validation_status(responses, lists).filter("verdict = 'ok'")
    ).drop("verdict")


def malformed(responses: DataFrame) -> DataFrame:
    """Return full malformed responses with a ``reason``, deduplicated by ``response_id``."""
    malformed_df = (
        with_validation_status(responses)
        .filter("verdict IN ('bad_step', 'ragged')")
        .drop("n_steps")
    )
    return malformed_df.withColumnRenamed("verdict", "reason").dropDuplicates(
        ["response_id"]
    )


def quarantine_malformed_responses(responses: DataFrame, output: str) -> DataFrame:
    """Write malformed responses under ``output`` so that their series can be refetched."""
    return write_parquet(malformed(responses), f"{output}/malformed_responses.parquet")


def validate_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per response with its validation status and coverage.

    With ``strict``, raise ``BadDataError`` if an array's length differs from the step count.
    """
    validated_df = _with_date_range(with_validation_status(responses))
    if strict and (
        ragged_row := validated_df.filter("verdict = 'ragged'")
        .select("response_id")
        .first()
    ):
        raise BadDataError(
            f"Response {ragged_row.response_id} has lists that don't match its steps."
        )
    missing_counts = (
        f"n_steps - size(array_compact(array_remove({m}, double('NaN'))))"
        for m in MEASURES
    )
    summary_columns = ["verdict", "n_steps", "first_day", "last_day", "n_missing"]
    return (
        validated_df.withColumn(
            "n_missing",
            F.expr(f"IF(verdict = 'ok', {' + '.join(missing_counts)}, NULL)"),
        )
        .groupBy("response_id", *summary_columns)
        .agg(F.count("*").alias("n_copies"))
        .select("response_id", "n_copies", *summary_columns)
    )


def unpack(valid_responses: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Explode to one row per step with ``local_seconds``, ``obs_day``, ``month_start`` and measures."""
    passthrough_columns = [
        name for name in valid_responses.columns if name not in MEASURES
    ]
    exploded = F.posexplode(F.arrays_zip(*measures)).alias("step", "values")
    measure_columns = {name: nan_to_null(f"values.{name}") for name in measures}
    return (
        valid_responses.select(*passthrough_columns, exploded)
        .withColumns({"local_seconds": step_epoch_seconds("step"), **measure_columns})
        .withColumn("obs_day", local_day(F.col("local_seconds")))
        .withColumn("month_start", month_start("obs_day"))
        .drop("values")
    )


def explode_response_months(responses: DataFrame) -> DataFrame:
    """Return one position-month row for each month that each response covers.

    Only one measure array is read for validation, so some malformed responses are included.
    """
    months = F.sequence(
        month_start("first_day"), "last_day", F.expr("INTERVAL 1 MONTH")
    )
    candidates_df = filter_valid_responses(responses, lists=["snowfall_sum"])
    return candidates_df.select(*POSITION_KEYS, F.explode(months).alias("month_start"))


def explode_with_overlap_flags(
    responses: DataFrame,
    measures: Sequence[str] = MEASURES,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Explode to steps, setting ``contested`` to the local time where responses may overlap.

    Most of an archive has no overlaps. Position-months with multiple responses are detected
    from the responses' time ranges alone, so only those months need a shuffle downstream.
    ``wanted`` restricts the result to its position-months; other positions are not exploded.
    """
    return explode_flagged_responses(
        flag_overlapping_responses(responses, wanted), measures
    )


def flag_overlapping_responses(
    responses: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Add each position's overlap date range to its valid responses, without exploding them.

    This is the first stage of ``explode_with_overlap_flags``.
    """
    month_counts = (
        explode_response_months(responses).groupBy(POSITION_MONTH_KEYS).count()
    )
    overlap_month = F.when(F.col("count") > 1, F.col("month_start"))
    overlap_bounds = [
        F.min(overlap_month).alias("shared_from"),
        F.last_day(F.max(overlap_month)).alias("shared_to"),
    ]
    if wanted is None:
        positions = (
            month_counts.filter("count > 1").groupBy(POSITION_KEYS).agg(*overlap_bounds)
        )
        return lookup_join(filter_valid_responses(responses), positions, POSITION_KEYS)
    month_counts = month_counts.join(
        wanted.select(POSITION_MONTH_KEYS).distinct(), POSITION_MONTH_KEYS
    )
    positions = month_counts.groupBy(POSITION_KEYS).agg(
        *overlap_bounds, F.collect_list("month_start").alias("wanted")
    )
    return lookup_join(
        filter_valid_responses(responses), positions, POSITION_KEYS, "inner"
    )


def explode_flagged_responses(
    flagged_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Explode the output of ``flag_overlapping_responses`` to steps and add ``contested``."""
    steps = unpack(flagged_df, measures)
    if "wanted" in flagged_df.columns:
        steps = steps.filter("array_contains(wanted, month_start)")
    in_overlap_range = F.expr("obs_day BETWEEN shared_from AND shared_to")
    return steps.withColumn(
        "contested", F.when(in_overlap_range, F.col("local_seconds"))
    )


def aggregate_steps(
    steps: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate the output of ``explode_with_overlap_flags`` in one pass.

    Each local time takes its values from the latest response.
    """
    return roll_up_latest(
        steps,
        keys,
        aggregations,
        *extra_aggs,
        contested="contested",
        version="response_id",
    )


def get_latest_daily_values(
    responses: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return one row per position and day: that day's last step in its latest response."""
    daily_df = explode_with_overlap_flags(responses, measures).filter(
        is_last_step_of_day()
    )
    keys = [*POSITION_MONTH_KEYS, "obs_day"]
    columns = [*keys, "response_id", *measures]
    # The shared_from predicate avoids exploding non-overlapping responses twice.
    overlapping_df = daily_df.filter(
        "shared_from IS NOT NULL AND contested IS NOT NULL"
    ).select(columns)
    deduplicated_df = last_per_key(overlapping_df, keys, ["response_id"])
    return daily_df.filter("contested IS NULL").select(columns).union(deduplicated_df)


def is_last_step_of_day() -> Column:
    """Return whether an exploded step is the last of its day within its response."""
    return F.expr("step = n_steps - 1") | (
        local_day(step_epoch_seconds("step + 1")) > F.col("obs_day")
    )


def explode_all_steps(responses: DataFrame) -> DataFrame:
    """Explode all well-formed responses, deduplicating by ``response_id`` but keeping overlaps."""
    duplicate_ids = Lookup(find_duplicate_keys(responses, ["response_id"]))
    unique_df, duplicates_df = (
        duplicate_ids.join_to(responses, ["response_id"], how)
        for how in ("anti", "semi")
    )
    return unpack(
        filter_valid_responses(
            unique_df.union(duplicates_df.dropDuplicates(["response_id"]))
        )
    )


def load_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the weather archive from ``folder``."""
    return load(spark, folder, "weather_packed")


def check_weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each archive response is well-formed and which days it covers."""
    return validate_responses(load_responses(spark, folder))


def unpack_weather_responses(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one row per archive response and local time, quarantining malformed responses."""
    responses = load_responses(spark, folder)
    quarantine_malformed_responses(
        responses, output or create_scratch_folder(spark, "unpack")
    )
    local_timestamp = local_time(F.col("local_seconds")).alias("local_time")
    return explode_all_steps(responses).select(
        "response_id", local_timestamp, *POSITION_KEYS, *MEASURES
    )
