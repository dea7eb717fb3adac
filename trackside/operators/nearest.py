"""Exact geospatial nearest-neighbour search whose cost does not grow with point density.

Space is partitioned into a 3D grid of cubes. A query location is compared directly with the
points of sparse cubes only. Dense cubes are subdivided, and the search descends only into
subcubes that could contain a point nearer than the best found so far.
"""

import math
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.geo import cartesian_km, distance_km
from trackside.operators.columns import union_by_name
from trackside.operators.dedup import first_per_key
from trackside.operators.joins import Lookup, lookup_join
from trackside.sources.scratch import store

_PLACE_COLUMNS = ["latitude", "longitude"]
_POINT_COLUMNS = ["point_latitude", "point_longitude"]
_AXES = ["x", "y", "z"]
_POINT_AXES = ["point_x", "point_y", "point_z"]
_SPLITS_PER_AXIS = 4
# Compare distances at micrometre precision so that floating-point error does not break ties.
_RESOLUTION_KM = 1e-9


def nearest_points(
    locations: DataFrame, points: DataFrame, max_km: float, points_per_cube: int = 48
) -> DataFrame:
    """Find the nearest of ``points`` within ``max_km`` of each distinct position in ``locations``.

    Both inputs must have valid ``latitude`` and ``longitude``. The result adds ``point_latitude``,
    ``point_longitude`` and ``distance_km``, and omits locations with no point in range. Ties are
    broken by lowest latitude, then longitude.
    """
    xyz = cartesian_km()
    points = store(
        points.select(_PLACE_COLUMNS)
        .distinct()
        .select("*", *xyz)
        .toDF(*_POINT_COLUMNS, *_POINT_AXES)
    )
    # A power of two keeps subcube boundaries exactly aligned with those of their parents.
    side_km = 2.0 ** math.ceil(math.log2(2 * max_km + 4 * _RESOLUTION_KM))
    radius_km = max_km + _RESOLUTION_KM
    corners = product(
        *([f"{axis} - {radius_km}D", f"{axis} + {radius_km}D"] for axis in _AXES)
    )
    nearby_cubes = F.array_distinct(
        F.array(*(_cube_index(corner, side_km) for corner in corners))
    )
    searches = (
        locations.select(_PLACE_COLUMNS)
        .distinct()
        .withColumns(dict(zip(_AXES, xyz, strict=True)))
    )
    searches = searches.withColumns(
        {"bound": F.lit(radius_km), "cube": F.explode(nearby_cubes)}
    )

    candidates = []
    while True:
        points = points.withColumn("cube", _cube_index(_POINT_AXES, side_km))
        point_counts = points.groupBy("cube").count()
        dense_cubes = Lookup(
            point_counts.filter(F.col("count") > points_per_cube).select("cube")
        )
        if dense_cubes.is_empty or side_km < _RESOLUTION_KM:
            candidates.append(searches.join(points, "cube"))
            break
        candidates.append(
            searches.join(dense_cubes.join_to(points, ["cube"], "anti"), "cube")
        )
        points = store(dense_cubes.join_to(points, ["cube"], "semi"))
        side_km /= _SPLITS_PER_AXIS
        searches = store(_refine_searches(searches, points, side_km))

    distance = distance_km(*_PLACE_COLUMNS, *_POINT_COLUMNS)
    pairs = union_by_name(candidates).select(
        *_PLACE_COLUMNS, *_POINT_COLUMNS, distance.alias("distance_km")
    )
    in_range = pairs.filter(F.col("distance_km") <= max_km).withColumn(
        "micrometres", F.rint(F.col("distance_km") / _RESOLUTION_KM)
    )
    return first_per_key(
        in_range, _PLACE_COLUMNS, ["micrometres", *_POINT_COLUMNS]
    ).drop("micrometres")


def _cube_index(coordinates: Iterable[str], side_km: float) -> Column:
    indices = (
        f"floor(({c}) / {side_km:.17e}) AS {axis}"
        for c, axis in zip(coordinates, _AXES)
    )
    return F.expr(f"struct({', '.join(indices)})")


def _refine_searches(
    searches: DataFrame, points: DataFrame, side_km: float
) -> DataFrame:
    """Expand each search into subcubes, pruning those that cannot contain the nearest point."""
    subcubes = points.groupBy(
        "cube", _cube_index(_POINT_AXES, side_km).alias("part")
    ).agg(
        F.min(F.struct(*_POINT_AXES)).alias("member"),
        *(F.min(f"point_{axis}").alias(f"low_{axis}") for axis in _AXES),
        *(F.max(f"point_{axis}").alias(f"high_{axis}") for axis in _AXES),
    )
    member_distance = _euclidean_norm(f"member.point_{axis} - {axis}" for axis in _AXES)
    bbox_distance = _euclidean_norm(
        f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)" for axis in _AXES
    )
    is_within_bound = F.col("at_least") <= F.col("bound") + 2 * _RESOLUTION_KM
    return (
        lookup_join(searches, subcubes, ["cube"], "inner")
        .withColumns(
            {"at_least": bbox_distance, "bound": F.least("bound", member_distance)}
        )
        .filter(is_within_bound)
        .withColumn("bound", F.min("bound").over(Window.partitionBy(_PLACE_COLUMNS)))
        .filter(is_within_bound)
        .select(*_PLACE_COLUMNS, *_AXES, "bound", F.col("part").alias("cube"))
    )


def _euclidean_norm(components: Iterable[str]) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    )
