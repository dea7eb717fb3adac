"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions.numbers import to_number

EARTH_RADIUS_KM = 6371.0


def parse_coordinates(position: Column | str) -> dict[str, Column]:
    """Parse ``latitude`` and ``longitude`` from the first two fields of text like ``"48.8, 2.3"``.

    Each is parsed independently and is null if missing or unparseable. Ranges are not validated.
    """
    fields = F.split(position, ",")
    return {
        "latitude": to_number(F.get(fields, 0)),
        "longitude": to_number(F.get(fields, 1)),
    }


def is_valid_position(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Check that latitude and longitude are both within their valid ranges."""
    return (F.abs(lat_col) <= 90) & (F.abs(lon_col) <= 180)


def distance_km(lat1_col: str, lon1_col: str, lat2_col: str, lon2_col: str) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(F.col(lat2_col) - F.col(lat1_col)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(lon2_col) - F.col(lon1_col)) / 2)
    cos_lat_product = F.cos(F.radians(lat1_col)) * F.cos(F.radians(lat2_col))
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def cartesian_km(lat_col: str = "latitude", lon_col: str = "longitude") -> list[Column]:
    """Convert to Earth-centred x, y and z, avoiding edge cases at the poles and the date line."""
    lat_rad = F.radians(lat_col)
    lon_rad = F.radians(lon_col)
    return [
        EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad),
        EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    ]
