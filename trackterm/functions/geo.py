"""Distances, directions and grid cells on a spherical earth. Angles are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
KMH_PER_KNOT = 1.852


def great_circle_km(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance in km, which stays accurate for points only metres apart."""
    hav_lon = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    hav_lat = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    half_chord = F.sqrt(
        hav_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * hav_lon
    )
    # For antipodal points, rounding can push the half chord just above 1, where asin returns NaN.
    return F.nanvl(F.asin(half_chord), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def distance_km(start, end) -> Column:
    """Return the distance in km between two structs or column mappings with ``longitude`` and ``latitude``."""
    return great_circle_km(
        start["longitude"], start["latitude"], end["longitude"], end["latitude"]
    )


def cartesian_km(longitude: Column, latitude: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (ECEF) coordinates, which are continuous at the antimeridian and the poles."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    xy_radius = F.cos(lat) * EARTH_RADIUS_KM
    return xy_radius * F.cos(lon), xy_radius * F.sin(lon), F.sin(lat) * EARTH_RADIUS_KM


def cartesian_velocity(
    longitude: Column, latitude: Column, speed: Column, course: Column
) -> tuple[Column, ...]:
    """Return the velocity components along the :func:`cartesian_km` axes, in the same unit as ``speed``."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    east = speed * F.sin(F.radians(course))
    north = speed * F.cos(F.radians(course))
    inward = north * F.sin(lat)
    return (
        -east * F.sin(lon) - inward * F.cos(lon),
        east * F.cos(lon) - inward * F.sin(lon),
        north * F.cos(lat),
    )


def grid_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid cell index along one axis; negative coordinates round down."""
    return F.floor(degrees * cells_per_degree).cast("int")


def wrap_degrees(angle: Column) -> Column:
    """Normalize an angle to the range [-180, 180)."""
    return F.pmod(angle + 180, F.lit(360.0)) - 180
