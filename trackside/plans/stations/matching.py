"""Match the punctuality table's departure labels to the station catalogue.

Labels are deduplicated first, so the cost of matching scales with the number of stations
rather than the number of records per station.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.geo import parse_coordinates
from trackside.functions.missing import all_not_null
from trackside.functions.text import is_numeral, normalize_name
from trackside.operators.columns import union_by_name
from trackside.operators.skew import allow_skew_split
from trackside.schemas import POSITION_KEYS
from trackside.sources.tables import load


def catalogue_entries(stations: DataFrame) -> DataFrame:
    """Add the join key ``gare_clean`` and parsed coordinates to the station catalogue."""
    key = normalize_name(F.col("nom_gare"))
    return stations.withColumns(
        {"gare_clean": key, **parse_coordinates("position_geographique")}
    )


def label_rules(aliases: DataFrame, foreign_labels: DataFrame) -> DataFrame:
    """Merge the manually maintained lists into ``catalogue_name`` and ``is_foreign`` per label."""
    foreign_rules = foreign_labels.select("raw_label", F.lit(True).alias("is_foreign"))
    rules = union_by_name(
        [aliases.select("raw_label", "catalogue_name"), foreign_rules]
    )
    return rules.groupBy(F.col("raw_label").alias("gare_depart")).agg(
        F.min("catalogue_name").alias("catalogue_name"),
        F.max("is_foreign").alias("is_foreign"),
    )


def apply_label_rules(labels_with_rules: DataFrame) -> DataFrame:
    """Add the exclusion reason and join key to rows already joined with ``label_rules``.

    ``exclusion`` is ``numeric``, ``foreign`` or null. ``gare_match`` is the name to look up and
    ``gare_clean`` is its normalized join key. Both the alias list and the foreign-label list
    require an exact match on the raw label.
    """
    label = F.col("gare_depart")
    exclusion = F.when(is_numeral(label), "numeric").when(
        F.col("is_foreign"), "foreign"
    )
    flagged = labels_with_rules.withColumns(
        {
            "exclusion": exclusion,
            "is_aliased": F.isnotnull("catalogue_name"),
            "gare_match": F.coalesce("catalogue_name", label),
        }
    )
    normalized = flagged.withColumn("gare_clean", normalize_name(F.col("gare_match")))
    return normalized.drop("catalogue_name", "is_foreign")


def matchable_labels(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Return distinct departure labels with their join keys, excluding numeric and foreign ones."""
    labels = (
        records.filter(all_not_null("gare_depart")).select("gare_depart").distinct()
    )
    flagged = apply_label_rules(labels.join(rules, "gare_depart", "left"))
    return flagged.filter("exclusion IS NULL").drop("exclusion")


def match_labels(labels: DataFrame, entries: DataFrame) -> DataFrame:
    """Join labels to catalogue entries on ``gare_clean``, keeping one row per unmatched label."""
    # Use inner and anti joins because a left join cannot split skewed catalogue keys across tasks.
    keys = allow_skew_split(entries.select("gare_clean").distinct())
    matched = labels.join(entries, "gare_clean")
    unmatched = labels.join(keys, "gare_clean", "anti")
    return union_by_name([matched, unmatched]).select(
        "gare_depart",
        "gare_match",
        "gare_clean",
        "nom_gare",
        "position_geographique",
        "code_commune",
        *POSITION_KEYS,
    )


def distinct_key_positions(entries: DataFrame) -> DataFrame:
    """Return the distinct non-null positions for each ``gare_clean`` key."""
    return (
        entries.filter(all_not_null(*POSITION_KEYS))
        .select("gare_clean", *POSITION_KEYS)
        .distinct()
    )


def locate_labels(labels: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per label and position, deduplicating entries first to limit join fan-out."""
    return labels.join(distinct_key_positions(entries), "gare_clean").select(
        "gare_depart", *POSITION_KEYS
    )


def load_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the station catalogue from ``folder`` and apply ``catalogue_entries``."""
    return catalogue_entries(load(spark, folder, "gares"))


def load_label_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Load the alias and foreign-label lists from ``folder`` and apply ``label_rules``."""
    return label_rules(
        load(spark, folder, "station_aliases"), load(spark, folder, "foreign_labels")
    )


def load_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the punctuality table from ``folder`` and return its ``matchable_labels``."""
    records = load(spark, folder, "regularite_liaisons")
    return matchable_labels(records, load_label_rules(spark, folder))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalogue name with the normalized join key used to match labels."""
    return load_entries(spark, folder).select("src_pos", "nom_gare", "gare_clean")


def parse_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw catalogue position with its parsed coordinates."""
    return load_entries(spark, folder).select(
        "src_pos", "position_geographique", *POSITION_KEYS
    )


def station_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Return departure labels with catalogue entries and coordinates, keeping unmatched labels."""
    return match_labels(load_labels(spark, folder), load_entries(spark, folder))


def stations_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels that have coordinates, which are the stations to fetch weather for."""
    return locate_labels(load_labels(spark, folder), load_entries(spark, folder))
