"""Geospatial distance joins.

Locations are indexed on a 3D grid of cubic cells. Each point maps to one cell, and each site is
replicated to the few cells that its search radius overlaps, so an equi-join finds all candidates.
Using three dimensions avoids special cases for the antimeridian and the poles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    explode_outer,
    floor,
    inline_outer,
    sequence,
    struct,
    transform,
    when,
)

from skyetl.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    distance_km,
    is_valid_coordinate,
)
from skyetl.operators.joins import lookup_join

Coordinates = tuple[str, str]

# With a cell edge of four radii, a site overlaps 3.4 cells on average and at most 8.
_CELL_EDGE_IN_RADII = 4
_ROUNDING_MARGIN_KM = 1e-6


def _grid_cell_id(indexes: Sequence[Column], edge_km: float) -> Column:
    cells_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / edge_km) + 4
    x, y, z = indexes
    return (x * cells_per_axis + y) * cells_per_axis + z


def _with_grid_cell(
    points: DataFrame, coords: Coordinates, radius_km: float
) -> DataFrame:
    edge_km = _CELL_EDGE_IN_RADII * radius_km
    indexes = [floor(axis / edge_km) for axis in cartesian_km(*coords)]
    return points.withColumn(
        "_cube", when(is_valid_coordinate(*coords), _grid_cell_id(indexes, edge_km))
    )


def _explode_cells_in_radius(
    sites: DataFrame, coords: Coordinates, radius_km: float
) -> DataFrame:
    edge_km = _CELL_EDGE_IN_RADII * radius_km
    buffer_km = radius_km + _ROUNDING_MARGIN_KM
    axes = dict(zip(("_x", "_y", "_z"), cartesian_km(*coords), strict=True))
    sites = sites.filter(is_valid_coordinate(*coords))
    for name, axis in axes.items():
        cell_indexes = sequence(
            floor((axis - buffer_km) / edge_km), floor((axis + buffer_km) / edge_km)
        )
        sites = sites.withColumn(name, explode_outer(cell_indexes))
    return sites.withColumn(
        "_cube", _grid_cell_id([col(name) for name in axes], edge_km)
    ).drop(*axes)


def join_within_distance(
    points: DataFrame,
    point_coords: Coordinates,
    sites: DataFrame,
    site_coords: Coordinates,
    radius_km: float,
) -> DataFrame:
    """Join each point to the sites at most ``radius_km`` away, adding ``distance_km``."""
    return (
        _with_grid_cell(points, point_coords, radius_km)
        .join(_explode_cells_in_radius(sites, site_coords, radius_km), "_cube")
        .withColumn("distance_km", distance_km(*point_coords, *site_coords))
        .filter(col("distance_km") <= radius_km)
        .drop("_cube")
    )


def with_nearest_site(
    points: DataFrame,
    point_coords: Coordinates,
    sites: DataFrame,
    site_coords: Coordinates,
    radius_km: float,
) -> DataFrame:
    """Add ``distance_km`` and the attributes of the nearest site within ``radius_km``, or nulls.

    Ties are broken by the site's attribute columns, ascending. The join returns one row per
    point and does not aggregate the points, so they may be a streaming DataFrame, and they are
    not shuffled as long as the sites fit Spark's broadcast threshold.

    Each cell's sites are collected into one array. This suits reference data that does not grow
    with traffic; otherwise, use ``join_within_distance`` and aggregate the resulting pairs.
    """
    attribute_columns = [name for name in sites.columns if name not in site_coords]
    sites_by_cell = (
        _explode_cells_in_radius(sites, site_coords, radius_km)
        .groupBy("_cube")
        .agg(collect_list(struct(*sites.columns)).alias("_sites"))
    )

    def with_distance(site: Column) -> Column:
        distance = distance_km(
            *point_coords, site[site_coords[0]], site[site_coords[1]]
        )
        return struct(
            distance.alias("distance_km"),
            *[site[name].alias(name) for name in attribute_columns],
        )

    sites_in_radius = F.filter(
        transform("_sites", with_distance),
        lambda site: site["distance_km"] <= radius_km,
    )
    candidates = lookup_join(
        _with_grid_cell(points, point_coords, radius_km), sites_by_cell, ["_cube"]
    )
    return candidates.select(
        *points.columns, inline_outer(array(array_min(sites_in_radius)))
    )
