"""Map stations to their commune, department and region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.expressions import quote_identifier
from trackside.functions.missing import all_not_null
from trackside.functions.text import zero_pad_code
from trackside.operators.columns import union_by_name, with_padded_codes
from trackside.operators.dedup import first_per_key, most_complete_per_key
from trackside.operators.graph import find_roots
from trackside.operators.skew import allow_skew_split
from trackside.plans.stations.matching import load_entries, load_labels
from trackside.schemas import POSITION_KEYS
from trackside.sources.scratch import store
from trackside.sources.tables import load, read_table, read_tables

COMMUNE_WIDTH = 5
AREA_WIDTH = 2

# The code columns of each lookup table and their zero-padded widths.
CODE_WIDTHS = {
    "gares": {"code_commune": COMMUNE_WIDTH},
    "communes": {"com": COMMUNE_WIDTH, "dep": AREA_WIDTH, "reg": AREA_WIDTH},
    "departements": {"code_departement": AREA_WIDTH, "code_region": AREA_WIDTH},
}


def code_repairs(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the raw and normalized codes of the given lookup tables, skipping missing columns."""

    def extract_codes(table_name: str, df: DataFrame) -> DataFrame:
        codes = [
            F.struct(
                F.lit(f"{table_name}.{name}").alias("source_column"),
                "src_pos",
                F.col(name).alias("raw_code"),
                zero_pad_code(F.col(name), width).alias("clean_code"),
            )
            for name, width in CODE_WIDTHS[table_name].items()
            if name in df.columns
        ]
        return df.select(F.inline(F.array(codes))) if codes else df.select().limit(0)

    return union_by_name(extract_codes(name, df) for name, df in tables.items())


def deduplicate_communes(communes: DataFrame) -> DataFrame:
    """Keep the most complete row per normalized commune code, breaking ties by file order."""
    normalized = with_padded_codes(communes, CODE_WIDTHS["communes"]).filter(
        all_not_null("com")
    )
    return most_complete_per_key(
        normalized, ["com"], among=["dep", "reg"], order=["src_pos"]
    )


def deduplicate_departments(departments: DataFrame) -> DataFrame:
    """Keep the first row in file order per normalized department code, even if incomplete."""
    normalized = with_padded_codes(departments, CODE_WIDTHS["departements"])
    keys = ["code_departement"]
    return first_per_key(normalized.filter(all_not_null(*keys)), keys, ["src_pos"])


def commune_areas(communes: DataFrame, departments: DataFrame) -> DataFrame:
    """Build a lookup keyed by ``code_commune`` with ``verdict`` and all department columns.

    Both tables are deduplicated by key first, so a join on ``code_commune`` cannot fan out.
    The region comes from the department because the commune's own region code is unreliable.
    """
    commune_df = deduplicate_communes(
        communes.select("com", "dep", "reg", "src_pos")
    ).select("com", "dep")
    department_df = deduplicate_departments(departments).drop("src_pos")
    status = (
        F.when(commune_df["dep"].isNull(), "no_department")
        .when(department_df["code_departement"].isNull(), "unknown_department")
        .otherwise("resolved")
    )
    return commune_df.join(
        department_df, commune_df["dep"] == department_df["code_departement"], "left"
    ).select(
        commune_df["com"].alias("code_commune"),
        department_df["*"],
        status.alias("verdict"),
    )


def geocoded_entries(entries: DataFrame, areas: DataFrame) -> DataFrame:
    """Return catalogue entries with complete coordinates and areas, keyed by ``gare_clean``.

    Entries are deduplicated on their raw values. Entries that differ only in the formatting of
    the name or code are all kept and produce identical output rows.
    """
    deduped = entries.select(
        "gare_clean", "nom_gare", *POSITION_KEYS, "code_commune"
    ).distinct()
    normalized = with_padded_codes(deduped.drop("nom_gare"), CODE_WIDTHS["gares"])
    areas = areas.drop("verdict")
    geocoded = normalized.join(areas, "code_commune")
    geocoded = geocoded.select(
        "gare_clean", *POSITION_KEYS, *map(quote_identifier, areas.columns)
    )
    # Removing one ".0" can expose another, so normalize the output codes again.
    geocoded = with_padded_codes(
        geocoded, CODE_WIDTHS["gares"] | CODE_WIDTHS["departements"]
    )
    return geocoded.dropna()


def geocode_labels(labels: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Inner join labels with ``geocoded`` on the normalized name ``gare_clean``."""
    return (
        labels.select("gare_depart", "gare_clean")
        .join(geocoded, "gare_clean")
        .drop("gare_clean")
    )


def primary_areas(geocoded: DataFrame) -> DataFrame:
    """Return the areas of the lowest commune code and the commune count per ``gare_clean``."""
    areas = F.struct("code_commune", "code_departement", "code_region")
    return (
        geocoded.groupBy("gare_clean")
        .agg(
            F.min(areas).alias("areas"),
            F.count_distinct("code_commune").alias("n_communes"),
        )
        .select("gare_clean", "areas.*", "n_communes")
    )


def resolve_parents(communes: DataFrame) -> DataFrame:
    """Follow each commune's chain of mergers to the first commune that has a department."""
    deduped = store(
        deduplicate_communes(
            communes.select("com", "dep", "reg", "comparent", "src_pos")
        )
    )
    parent = F.when(F.isnull("dep"), zero_pad_code(F.col("comparent"), COMMUNE_WIDTH))
    roots = find_roots(
        deduped.select(F.col("com").alias("node"), parent.alias("parent"))
    )
    is_resolved = F.isnotnull("dep")
    status = (
        F.when(is_resolved, "resolved")
        .when(F.isnull("end"), "cycle")
        .otherwise("dead_end")
    )
    return roots.join(
        deduped.select(F.col("com").alias("end"), "dep"), "end", "left"
    ).select(
        F.col("node").alias("com"),
        F.when(is_resolved, F.col("end")).alias("resolved_com"),
        "dep",
        F.when(is_resolved, F.col("hops").cast("int")).alias("n_hops"),
        status.alias("verdict"),
    )


def load_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Load the communes and departments from ``folder`` and apply ``commune_areas``."""
    return commune_areas(
        load(spark, folder, "communes"), load(spark, folder, "departements")
    )


def load_geocoded_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the station catalogue from ``folder`` and apply ``geocoded_entries``."""
    return geocoded_entries(load_entries(spark, folder), load_areas(spark, folder))


def load_label_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Load an area lookup with one row per geocoded label, so joins to records cannot fan out."""
    areas = primary_areas(load_geocoded_entries(spark, folder))
    return geocode_labels(load_labels(spark, folder), allow_skew_split(areas))


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and normalized administrative codes of the three lookup tables."""
    return code_repairs(read_tables(spark, dict.fromkeys(CODE_WIDTHS, folder)))


def best_commune_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical record for each commune code."""
    return deduplicate_communes(
        load(spark, folder, "communes").select("com", "dep", "reg", "src_pos")
    )


def first_department_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical record for each department code."""
    return deduplicate_departments(load(spark, folder, "departements")).select(
        "code_departement", "nom_departement", "code_region", "nom_region", "src_pos"
    )


def catalogue_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalogue entry's department and region, or the reason the lookup failed."""
    stations = load(spark, folder, "gares").select("src_pos", "code_commune")
    areas = load_areas(spark, folder)
    joined = with_padded_codes(stations, CODE_WIDTHS["gares"]).join(
        areas, "code_commune", "left"
    )
    unmatched_reason = F.when(F.isnull("code_commune"), "no_code").otherwise(
        "unknown_commune"
    )
    classified = joined.withColumn("verdict", F.coalesce("verdict", unmatched_reason))
    return classified.select("src_pos", *areas.columns)


def info_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Return matched stations with commune, department and region, dropping incomplete rows."""
    departments = read_table(spark, folder, "departements")
    areas = commune_areas(load(spark, folder, "communes"), departments)
    geocoded = geocoded_entries(load_entries(spark, folder), areas)
    return geocode_labels(load_labels(spark, folder), geocoded)


def commune_parent_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each commune's department, following parent links for merged communes."""
    return resolve_parents(load(spark, folder, "communes"))
