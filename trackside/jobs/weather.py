"""Stage 3: compute monthly weather per located station over the punctuality table's date range."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.columns import require_columns
from trackside.plans.punctuality.records import date_range, load_records, reported_span
from trackside.plans.stations.matching import stations_clean
from trackside.plans.weather.incremental import ArchiveMonthStore
from trackside.plans.weather.monthly import build_station_weather, drop_positions
from trackside.plans.weather.responses import (
    validate_responses,
    load_responses,
    quarantine_malformed_responses,
)
from trackside.schemas import POSITION_KEYS, SCHEMAS, STATION_MONTH_KEYS
from trackside.session import run_concurrently
from trackside.sinks.handover import publish_table
from trackside.sources.scratch import create_scratch_folder, materialize_with_metrics
from trackside.sources.tables import find_table, read_tables

log = logging.getLogger(__name__)

_STATION = ["gare_depart", *POSITION_KEYS]
_REQUIRED = {
    "regularite_liaisons_clean": ["periode"],
    "stations_clean": _STATION,
    "weather_packed": [
        name for name in SCHEMAS["weather_packed"].names if name != "fetched_at"
    ],
}


class WeatherRun(NamedTuple):
    """The ``weather_monthly`` table and, for checkpointed runs, the ``units`` it was built from.

    ``units`` adds ``run_no`` and retains the coordinates, ``n_days`` and ``stored_by``.
    """

    monthly: DataFrame
    units: DataFrame | None


def weather(
    spark: SparkSession,
    processed_dir: str,
    archive_dir: str,
    checkpoint_dir: str | None = None,
    strict: bool = False,
    published_headers: bool = False,
    write_empty: bool = False,
) -> DataFrame:
    """Call ``run_weather`` and return the monthly table.

    An empty result is not written by default. ``write_empty`` ensures that the table exists, so
    missing weather data doesn't block the export of the other tables.
    """
    monthly_df = run_weather(
        spark, processed_dir, archive_dir, checkpoint_dir, strict, published_headers
    ).monthly
    if write_empty and not find_table(spark, processed_dir, "weather_monthly"):
        publish_table(
            monthly_df,
            f"{processed_dir}/weather_monthly",
            published_headers=published_headers,
        )
    return monthly_df


def run_weather(
    spark: SparkSession,
    processed_dir: str,
    archive_dir: str,
    checkpoint_dir: str | None = None,
    strict: bool = False,
    published_headers: bool = False,
) -> WeatherRun:
    """Build ``weather_monthly`` and write it to ``processed_dir`` unless it is empty.

    ``archive_dir`` holds ``weather_packed``. With ``checkpoint_dir``, completed months are saved
    incrementally, and later runs reuse them regardless of their archive's contents.
    ``strict`` fails on unparseable dates (otherwise skipped) and ragged responses (otherwise
    quarantined). ``published_headers`` writes the headers ``Gare de départ`` and ``Date``.
    """
    inputs = read_tables(
        spark, dict.fromkeys(_REQUIRED, processed_dir) | {"weather_packed": archive_dir}
    )
    require_columns({name: (df, _REQUIRED[name]) for name, df in inputs.items()})
    records_df, stations_df, responses_df = inputs.values()
    if strict:
        date_range(records_df, strict=True)
        validate_responses(responses_df, strict=True)
    stations_df = stations_df.select(_STATION).dropna().distinct()
    return _write_weather(
        records_df,
        stations_df,
        responses_df,
        processed_dir,
        checkpoint_dir,
        published_headers,
    )


def _write_weather(
    records_df: DataFrame,
    stations_df: DataFrame,
    responses_df: DataFrame,
    output_dir: str,
    checkpoint_dir: str | None = None,
    published_headers: bool = False,
) -> WeatherRun:
    spark = records_df.sparkSession

    def build_and_publish() -> WeatherRun:
        if checkpoint_dir:
            month_store = ArchiveMonthStore(spark, checkpoint_dir)
            run_no = month_store.begin_run()
            units_df = month_store.run(
                run_no, stations_df, responses_df, reported_span(records_df)
            )
            monthly_df = drop_positions(units_df)
            units_df = units_df.select(F.lit(run_no).alias("run_no"), "*")
        else:
            monthly_df = build_station_weather(stations_df, records_df, responses_df)
            units_df = None
        monthly_df, metrics = materialize_with_metrics(monthly_df, n_rows=F.count("*"))
        log.info("Weather for %d station-months", metrics["n_rows"])
        if metrics["n_rows"]:
            publish_table(
                monthly_df,
                f"{output_dir}/weather_monthly",
                STATION_MONTH_KEYS,
                published_headers,
            )
        return WeatherRun(monthly_df, units_df)

    return run_concurrently(
        spark,
        [
            build_and_publish,
            lambda: quarantine_malformed_responses(responses_df, output_dir),
        ],
    )[0]


def weather_monthly(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weather stage directly on the tables in ``raw_dir`` and return the monthly table."""
    return _write_weather(
        load_records(spark, raw_dir),
        stations_clean(spark, raw_dir),
        load_responses(spark, raw_dir),
        output_dir or create_scratch_folder(spark, "weather"),
    ).monthly
