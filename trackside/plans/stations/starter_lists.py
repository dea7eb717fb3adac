"""Seed lists of aliases and foreign labels for the French high-speed network's open data."""

from pyspark.sql import SparkSession

from trackside.schemas import SCHEMAS
from trackside.sinks.csv_tables import write_csv
from trackside.sources.tables import find_table

# Departure labels for stations outside France, which have no catalogue entry.
FOREIGN_STATION_LABELS = [
    "BARCELONA",
    "FRANCFORT",
    "GENEVE",
    "ITALIE",
    "LAUSANNE",
    "MADRID",
    "STUTTGART",
    "ZURICH",
]

# Maps departure labels to catalogue names where the two differ.
STATION_ALIASES = {
    "BELLEGARDE (AIN)": "Bellegarde-sur-Valserine",
    "BORDEAUX ST JEAN": "Bordeaux Saint-Jean",
    "DIJON VILLE": "Dijon",
    "LA ROCHELLE VILLE": "La Rochelle",
    "LE CREUSOT MONTCEAU MONTCHANIN": "LE CREUSOT MONTCEAU LES MINES MONTCHANIN TGV",
    "LILLE": "Lille Europe",
    "MACON LOCHE": "Mâcon Loché TGV",
    "MARNE LA VALLEE": "Marne-la-Vallée Chessy",
    "MARSEILLE ST CHARLES": "Marseille Saint-Charles",
    "MONTPELLIER": "Montpellier Sud de France",
    "MULHOUSE VILLE": "Mulhouse",
    "NICE VILLE": "Nice",
    "PARIS LYON": "Paris Gare de Lyon",
    "PARIS NORD": "PARIS GARE DU NORD",
    "ST MALO": "Saint-Malo",
    "ST PIERRE DES CORPS": "Saint-Pierre-des-Corps",
    "VALENCE ALIXAN TGV": "Valence TGV Rhône-Alpes Sud",
}


def write_seed_lists(spark: SparkSession, folder: str) -> list[str]:
    """Write any seed tables missing from ``folder`` as editable CSV and return their names."""
    seed_rows = {
        "station_aliases": list(STATION_ALIASES.items()),
        "foreign_labels": [(label,) for label in FOREIGN_STATION_LABELS],
    }
    missing_tables = [name for name in seed_rows if not find_table(spark, folder, name)]
    for name in missing_tables:
        df = spark.createDataFrame(seed_rows[name], SCHEMAS[name]).orderBy("raw_label")
        write_csv(df, f"{folder}/{name}.csv")
    return missing_tables
