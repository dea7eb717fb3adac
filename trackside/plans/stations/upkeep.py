"""Reports for maintaining the station catalogue and the alias list."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions.geo import distance_km, is_valid_position
from trackside.functions.missing import all_not_null
from trackside.functions.numbers import sum_or_zero
from trackside.functions.text import trigrams
from trackside.operators.columns import union_by_name, with_padded_codes
from trackside.operators.joins import Lookup, find_duplicate_keys
from trackside.operators.similarity import similarity_join
from trackside.operators.skew import allow_skew_split
from trackside.plans.landing.records import accepted_records, known_columns
from trackside.plans.stations.geography import CODE_WIDTHS, load_areas, geocoded_entries
from trackside.plans.stations.matching import (
    apply_label_rules,
    catalogue_entries,
    load_entries,
    load_label_rules,
    load_labels,
    locate_labels,
    matchable_labels,
)
from trackside.schemas import POSITION_KEYS, ROUTE_KEYS
from trackside.sources.scratch import store
from trackside.sources.tables import load, load_landed_files

TOP_SPEED_KMH = 320
_COORDINATE_ERRORS = ["off_globe", "zero_position", "unplaced", "ambiguous"]

# Maps each lookup table to its (join key, target column).
_LOOKUP_JOIN_KEYS = {
    "gares": ("gare_clean", "code_commune"),
    "communes": ("com", "dep"),
    "departements": ("code_departement", "code_region"),
}


def diagnose_label_matches(
    records: DataFrame, rules: DataFrame, entries: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return each label's traffic and the first matching step it fails, if any."""
    traffic = (
        records.filter(all_not_null("gare_depart"))
        .groupBy("gare_depart")
        .agg(
            F.count("*").alias("n_rows"),
            sum_or_zero("trains_planned").alias("trains_planned"),
        )
    )
    matches = entries.groupBy("gare_clean").agg(
        F.count("*").alias("n_matches"),
        F.count_distinct(*POSITION_KEYS).alias("n_positions"),
    )
    geocoded = geocoded_entries(entries, areas)
    geocoded = geocoded.groupBy("gare_clean").agg(F.count("*").alias("n_placed"))
    match_status = (
        F.when(F.isnotnull("exclusion"), F.col("exclusion"))
        .when(F.col("n_matches") == 0, "unmatched")
        .when(F.col("n_positions") == 0, "no_position")
        .when(F.isnull("n_placed"), "no_geography")
        .when(F.col("n_positions") > 1, "ambiguous")
        .otherwise("resolved")
    )
    return (
        apply_label_rules(traffic.join(rules, "gare_depart", "left"))
        .withColumn("gare_clean", F.when(F.isnull("exclusion"), F.col("gare_clean")))
        .join(
            allow_skew_split(matches.join(geocoded, "gare_clean", "left")),
            "gare_clean",
            "left",
        )
        .fillna(0, ["n_matches", "n_positions"])
        .withColumn("verdict", match_status)
        .select(*traffic.columns, "is_aliased", "n_matches", "n_positions", "verdict")
    )


def suggest_aliases(
    labels: DataFrame, entries: DataFrame, threshold: float = 0.5, top_k: int = 3
) -> DataFrame:
    """Return up to ``top_k`` catalogue keys per unmatched label, ranked by trigram similarity."""
    keys = entries.filter(all_not_null("gare_clean")).select("gare_clean").distinct()
    unmatched = store(labels.join(allow_skew_split(keys), "gare_clean", "anti"))

    def tokenize_keys(df: DataFrame) -> DataFrame:
        distinct_keys = df.select(F.col("gare_clean").alias("key")).distinct()
        return distinct_keys.withColumn("tokens", trigrams(F.col("key")))

    pairs = similarity_join(tokenize_keys(unmatched), tokenize_keys(keys), threshold)
    rank_window = Window.partitionBy("gare_clean").orderBy(
        F.desc("similarity"), "candidate_key"
    )
    top_candidates = (
        pairs.toDF("gare_clean", "candidate_key", "similarity")
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .filter(F.col("suggestion_rank") <= top_k)
    )
    suggestions = unmatched.join(allow_skew_split(top_candidates), "gare_clean")
    return suggestions.select(
        "gare_depart", "suggestion_rank", "candidate_key", "similarity"
    )


def diff_catalogue_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify the change to each name key between two versions of the catalogue.

    Each entry is exploded into a position row and a code row. A key's value sets differ if and
    only if some value occurs in just one version, which avoids collecting the sets.
    """
    raw_columns = ["nom_gare", "position_geographique", "code_commune"]
    versions = union_by_name(
        df.select(*raw_columns, F.lit(is_new).alias("is_new"))
        for df, is_new in [(old, False), (new, True)]
    )
    entries = with_padded_codes(catalogue_entries(versions), CODE_WIDTHS["gares"])
    is_position = F.col("is_position")
    value_counts = (
        entries.filter(all_not_null("nom_gare"))
        .withColumn("is_position", F.explode(F.lit([True, False])))
        .groupBy(
            "gare_clean",
            is_position,
            *(F.when(is_position, F.col(name)) for name in POSITION_KEYS),
            F.when(~is_position, F.col("code_commune")),
        )
        .agg(
            F.count_if(~F.col("is_new")).alias("in_old"),
            F.count_if("is_new").alias("in_new"),
        )
    )

    def count_entries(count_col: str) -> Column:
        return F.sum(F.when(is_position, F.col(count_col)))

    is_changed = F.least("in_old", "in_new") == 0
    change_type = (
        F.when(count_entries("in_old") == 0, "added")
        .when(count_entries("in_new") == 0, "removed")
        .when(F.bool_or(is_changed & is_position), "moved")
        .when(F.bool_or(is_changed), "recoded")
        .otherwise("same")
    )
    return value_counts.groupBy("gare_clean").agg(
        count_entries("in_old").alias("n_old"),
        count_entries("in_new").alias("n_new"),
        change_type.alias("verdict"),
    )


def validate_route_speeds(
    records: DataFrame, rules: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return one row per route with its straight-line speed and station validation status.

    ``verdict`` is the first status that applies: ``off_globe`` or ``zero_position`` if either label
    has such an entry, ``unplaced`` if one has no position, ``ambiguous`` if one has several, then
    ``untimed``, ``too_fast`` and ``ok``. For the first four, ``suspect`` is the label that failed
    validation and the distance is null.
    """
    min_duration = F.expr(
        "min(journey_min) FILTER (WHERE journey_min > 0) AS journey_min"
    )
    routes = store(
        records.filter(all_not_null(*ROUTE_KEYS)).groupBy(ROUTE_KEYS).agg(min_duration)
    )
    endpoints = routes.select(F.explode(F.array(*ROUTE_KEYS)).alias("gare_depart"))
    error = (
        F.when(F.bool_or(~is_valid_position()), "off_globe")
        .when(F.expr("bool_or(latitude = 0 AND longitude = 0)"), "zero_position")
        .when(F.count("*") > 1, "ambiguous")
        .otherwise("none")
    )
    by_label = locate_labels(matchable_labels(endpoints, rules), entries).groupBy(
        "gare_depart"
    )
    stations = Lookup(
        by_label.agg(error.alias("fault"), *(F.min(c).alias(c) for c in POSITION_KEYS))
    )
    for key in ROUTE_KEYS:
        aliases = {name: f"{key}_{name}" for name in ["fault", *POSITION_KEYS]}
        routes = stations.join_to(routes, [key], gare_depart=key, **aliases)

    errors = F.array(
        [F.coalesce(f"{key}_fault", F.lit("unplaced")) for key in ROUTE_KEYS]
    )
    top_error = F.get(F.array_intersect(F.lit(_COORDINATE_ERRORS), errors), 0)
    invalid_label = F.when(errors[0] == top_error, F.col(ROUTE_KEYS[0])).when(
        errors[1] == top_error, F.col(ROUTE_KEYS[1])
    )
    distance = distance_km(
        *(f"{key}_{name}" for key in ROUTE_KEYS for name in POSITION_KEYS)
    )
    speed_status = F.when(F.isnull("speed_kmh"), "untimed")
    speed_status = speed_status.when(
        F.col("speed_kmh") > TOP_SPEED_KMH, "too_fast"
    ).otherwise("ok")
    columns = [*ROUTE_KEYS, "journey_min", "distance_km", "speed_kmh"]
    return (
        routes.withColumn("distance_km", F.when(top_error.isNull(), distance))
        .withColumn("speed_kmh", F.col("distance_km") * 60 / F.col("journey_min"))
        .select(
            *columns,
            F.coalesce(top_error, speed_status).alias("verdict"),
            invalid_label.alias("suspect"),
        )
    )


def route_speed_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each route's implied speed. An impossible speed suggests wrong station coordinates."""
    records = load(spark, folder, "regularite_liaisons")
    return validate_route_speeds(
        records, load_label_rules(spark, folder), load_entries(spark, folder)
    )


def duplicate_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate lookup keys that would fan out a join. Multiple targets indicate a conflict."""

    def load_key_mappings(table_name: str, key_col: str, target_col: str) -> DataFrame:
        df = (
            load_entries(spark, folder)
            if table_name == "gares"
            else load(spark, folder, table_name)
        )
        mappings = with_padded_codes(df, CODE_WIDTHS[table_name]).select(
            F.lit(table_name), key_col, "src_pos", target_col
        )
        return mappings.toDF("table_name", "lookup_key", "src_pos", "target")

    return find_duplicate_keys(
        union_by_name(
            load_key_mappings(name, *columns)
            for name, columns in _LOOKUP_JOIN_KEYS.items()
        ),
        ["table_name", "lookup_key"],
        F.min("src_pos").alias("first_pos"),
        F.count_distinct("target").alias("n_targets"),
    )


def label_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each departure label's match status and traffic, to show where traffic is dropped."""
    return diagnose_label_matches(
        load(spark, folder, "regularite_liaisons"),
        load_label_rules(spark, folder),
        load_entries(spark, folder),
        load_areas(spark, folder),
    )


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to three catalogue names per unmatched label as candidates for the alias list."""
    return suggest_aliases(load_labels(spark, folder), load_entries(spark, folder))


def catalogue_edition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the incoming and current catalogues to find stations needing new geography or weather."""
    incoming = accepted_records(load_landed_files(spark, folder), "gares")
    return diff_catalogue_versions(
        load(spark, folder, "gares"), incoming.select(known_columns("gares"))
    )
