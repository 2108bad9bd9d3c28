"""Geospatial column expressions using Earth-centred Cartesian coordinates in kilometres.

Chord (straight-line) distance increases monotonically with great-circle distance, and a 3D grid
has no discontinuities at the antimeridian or the poles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0087714
AXES = ("x", "y", "z")

_CELLS_PER_AXIS = 2**16


def position(lat: Column | str, lng: Column | str) -> Column:
    """Convert latitude and longitude to a Cartesian (x, y, z) struct."""
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return F.struct(
        (xy_radius * F.cos(lng_rad)).alias("x"),
        (xy_radius * F.sin(lng_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def _vector_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def chord(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two positions."""
    return _vector_norm(*(left[axis] - right[axis] for axis in AXES))


def bounding_box(low: Column, high: Column) -> list[Column]:
    """Return aggregate expressions for the `low` and `high` corners of the box enclosing all input boxes."""
    return [
        F.struct(*(F.min(low[axis]).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(high[axis]).alias(axis) for axis in AXES)).alias("high"),
    ]


def min_chord_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the minimum chord distance between two bounding boxes, given their min and max corners."""
    return _vector_norm(
        *(
            F.greatest(low[a] - other_high[a], other_low[a] - high[a], F.lit(0.0))
            for a in AXES
        )
    )


def max_chord_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the maximum chord distance between two bounding boxes, given their min and max corners."""
    return _vector_norm(
        *(F.greatest(high[a] - other_low[a], other_high[a] - low[a]) for a in AXES)
    )


def chord_of(distance_km: Column) -> Column:
    """Convert a great-circle distance to a chord length."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * F.sin(F.least(distance_km / diameter, F.pi() / 2))


def chord_to_great_circle(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * F.asin(
        F.when(chord_km > diameter, 1.0).otherwise(chord_km / diameter)
    )


def cell_number(x: Column, y: Column, z: Column) -> Column:
    """Pack a grid cell's three coordinates into a single id."""
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z


def cell_of(point: Column, cell_km: Column | float) -> Column:
    """Return the id of the grid cell containing a position."""
    return cell_number(*(F.floor(point[axis] / cell_km) for axis in AXES))
