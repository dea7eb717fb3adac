"""Enrich punctuality records with station geography or weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.joins import Lookup, lookup_join
from trackside.plans.punctuality.records import load_records, with_month
from trackside.plans.stations.geography import load_label_areas
from trackside.plans.stations.matching import (
    load_entries,
    load_label_rules,
    locate_labels,
    matchable_labels,
)
from trackside.plans.weather.monthly import (
    load_station_weather,
    average_by_station_month,
    build_station_weather,
)
from trackside.plans.weather.responses import load_responses
from trackside.schemas import (
    MEASURES,
    ROUTE_KEYS,
    STATION_MONTH_KEYS,
    TRAIN_COUNT_COLUMNS,
)


def with_geography(records: DataFrame, label_areas: DataFrame) -> DataFrame:
    """Deduplicate records and add departure area codes. ``n_communes`` shows ambiguous labels."""
    columns = ["record_id", *STATION_MONTH_KEYS, *TRAIN_COUNT_COLUMNS]
    deduped = with_month(records).select(columns).distinct()
    enriched = lookup_join(deduped, label_areas, ["gare_depart"]).fillna(
        0, "n_communes"
    )
    return enriched.select(
        *columns, "code_commune", "code_departement", "code_region", "n_communes"
    )


def with_weather(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Deduplicate records and add monthly departure weather, averaged over ``n_weather`` rows."""
    columns = ["record_id", "service", *STATION_MONTH_KEYS, *TRAIN_COUNT_COLUMNS]
    deduped = with_month(records).select(columns).distinct()
    enriched = lookup_join(
        deduped, average_by_station_month(weather), STATION_MONTH_KEYS
    ).fillna(0, "n_weather")
    return enriched.select(*columns, "n_weather", *MEASURES)


def with_weather_at_both_ends(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Add departure (``dep_``) and arrival (``arr_``) weather columns, as in ``with_weather``."""
    columns = ["record_id", "service", *ROUTE_KEYS, "month_start", *TRAIN_COUNT_COLUMNS]
    enriched = with_month(records).select(columns).distinct()
    lookup = Lookup(average_by_station_month(weather))
    for prefix, key in zip(["dep", "arr"], ROUTE_KEYS, strict=True):
        renames = {name: f"{prefix}_{name}" for name in ["n_weather", *MEASURES]}
        enriched = lookup.join_to(
            enriched, [key, "month_start"], gare_depart=key, **renames
        )
        columns += renames.values()
    return enriched.fillna(0, ["dep_n_weather", "arr_n_weather"]).select(columns)


def punctuality_with_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated punctuality records with the departure commune, department and region."""
    return with_geography(load_records(spark, folder), load_label_areas(spark, folder))


def punctuality_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated punctuality records with monthly weather at the departure station."""
    return with_weather(
        load_records(spark, folder), load_station_weather(spark, folder)
    )


def punctuality_with_arrival_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated punctuality records with monthly departure and arrival weather.

    Arrival-only labels are filtered, aliased and matched in the same way as departure labels.
    """
    records = load_records(spark, folder)
    endpoints = records.select(F.explode(F.array(*ROUTE_KEYS)).alias("gare_depart"))
    labels = matchable_labels(endpoints, load_label_rules(spark, folder))
    stations = locate_labels(labels, load_entries(spark, folder))
    weather = build_station_weather(stations, records, load_responses(spark, folder))
    return with_weather_at_both_ends(records, weather)
