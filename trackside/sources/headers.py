"""Column mappings between internal names and published headers for processed tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from trackside.operators.columns import column_names
from trackside.sources.deliveries import DATASETS

PUBLISHED_HEADERS = {"month_start": "Date", "gare_match": "Gare_match"} | {
    name: header
    for layout in DATASETS.values()
    for header, name in layout.columns.items()
}
PROCESSED_TABLES = [
    "regularite_liaisons_clean",
    "station_reference",
    "stations_clean",
    "info_geo",
    "weather_monthly",
]


def with_published_headers(df: DataFrame, but: Collection[str] = ()) -> DataFrame:
    """Rename columns to their published headers, except those in ``but``.

    Any other column whose name would collide gets an underscore.
    """
    name_to_header = {
        name: header for name, header in PUBLISHED_HEADERS.items() if name not in but
    }
    return df.toDF(*column_names(df.columns, name_to_header))


def with_internal_names(df: DataFrame, table_name: str) -> DataFrame:
    """Normalize a processed table to internal column names, accepting either naming convention."""
    excluded_date_column = (
        "periode" if table_name == "weather_monthly" else "month_start"
    )
    header_to_name = {
        header: name
        for name, header in PUBLISHED_HEADERS.items()
        if name not in [excluded_date_column, *df.columns]
    }
    return df.toDF(*column_names(df.columns, header_to_name))
