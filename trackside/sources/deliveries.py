"""File layouts and header-to-column mappings for the four source CSV datasets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.columns import create_empty_df
from trackside.operators.joins import lookup_join
from trackside.operators.ordering import with_dense_rank
from trackside.schemas import SCHEMAS
from trackside.sources import filesystem


@dataclass(frozen=True)
class DatasetLayout:
    """The layout of a dataset's files. ``columns`` maps each known header to its column name."""

    separator: str
    required: tuple[str, ...]
    columns: dict[str, str]

    @property
    def required_columns(self) -> list[str]:
        """The internal column names of the required headers."""
        return [self.columns[header] for header in self.required]


PUNCTUALITY_TABLE = "regularite_liaisons"
LOOKUPS = ["gares", "communes", "departements"]

# Headers are spelled exactly as in the published files.
DATASETS = {
    PUNCTUALITY_TABLE: DatasetLayout(
        separator=";",
        required=("Date", "Gare de départ"),
        columns={
            "Date": "periode",
            "Service": "service",
            "Gare de départ": "gare_depart",
            "Gare d'arrivée": "gare_arrivee",
            "Trains prévus": "trains_planned",
            "Trains annulés": "trains_cancelled",
            "Trains en retard": "late_arrivals",
            "Retard moyen trains en retard > 15 (si liaison concurrencée par vol)": (
                "mean_delay_15_air"
            ),
            "Prct retard pour cause gestion en gare et réutilisation de matériel": "pct_station",
            "Prct retard pour cause prise en compte voyageurs (affluence, gestions PSH, correspondances)": "pct_passengers",
            "Commentaire": "remarks",
        },
    ),
    "gares": DatasetLayout(
        separator=";",
        required=("Nom_Gare", "Position géographique", "Code commune"),
        columns={
            "Nom_Gare": "nom_gare",
            "Trigramme": "trigramme",
            "Position géographique": "position_geographique",
            "Code commune": "code_commune",
        },
    ),
    "communes": DatasetLayout(
        separator=",",
        required=("COM", "DEP", "REG"),
        columns={
            header: header.lower()
            for header in ["TYPECOM", "COM", "DEP", "REG", "LIBELLE", "COMPARENT"]
        },
    ),
    "departements": DatasetLayout(
        separator=",",
        required=("code_departement",),
        columns={
            header: header
            for header in [
                "code_departement",
                "nom_departement",
                "code_region",
                "nom_region",
            ]
        },
    ),
}


def read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<dataset>/*.csv`` into a ``landed_files`` table.

    File IDs are assigned by modification time and then path, without reading file contents.
    """
    dataset_folders = filesystem.glob_paths(
        spark, folder, "{" + ",".join(DATASETS) + "}"
    )
    if not dataset_folders:
        return create_empty_df(spark, SCHEMAS["landed_files"])
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(dataset_folders)
    )
    sort_columns = ["modificationTime", "path"]
    file_ids_df = with_dense_rank(
        files_df.select(sort_columns), sort_columns, "file_id"
    )
    path_parts = F.split("path", "/")
    landed_files_df = lookup_join(files_df, file_ids_df, sort_columns).withColumns(
        {
            "dataset": F.element_at(path_parts, -2),
            "file_name": F.element_at(path_parts, -1),
            "landed_at": F.convert_timezone(None, F.lit("UTC"), "modificationTime"),
            "body": F.col("content").cast("string"),
        }
    )
    return landed_files_df.select(SCHEMAS["landed_files"].names)
