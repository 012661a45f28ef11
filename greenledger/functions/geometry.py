"""Spherical distances and disc intersection areas. Angles are in degrees and lengths are in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from greenledger.functions import ColumnOrName, to_column

EARTH_RADIUS_M = 6_371_008.8


def is_valid_lat_long(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def haversine_distance(
    lat_a: ColumnOrName, long_a: ColumnOrName, lat_b: ColumnOrName, long_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_lat = sin(radians(to_column(lat_b) - to_column(lat_a)) / 2)
    sin_long = sin(radians(to_column(long_b) - to_column(long_a)) / 2)
    haversine = (
        sin_lat * sin_lat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_long * sin_long
    )
    return chord_to_arc(sqrt(haversine) * (2 * EARTH_RADIUS_M))


def to_earth_centred(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert a point on the sphere to earth-centred Cartesian columns `x`, `y` and `z`.

    Euclidean distance between these points is monotonic in great-circle distance, so a neighbour search
    needs no special case at the poles or the antimeridian.
    """
    lat = radians(latitude)
    long = radians(longitude)
    axis_distance = cos(lat) * EARTH_RADIUS_M
    return [
        (axis_distance * cos(long)).alias("x"),
        (axis_distance * sin(long)).alias("y"),
        (sin(lat) * EARTH_RADIUS_M).alias("z"),
    ]


def chord_to_arc(chord: ColumnOrName) -> Column:
    """Convert a chord length to a great-circle distance."""
    sine = to_column(chord) / (2 * EARTH_RADIUS_M)
    return asin(when(sine > 1, 1.0).otherwise(sine)) * (2 * EARTH_RADIUS_M)


def arc_to_chord(arc: ColumnOrName) -> Column:
    """Convert a great-circle distance to a chord length; arcs reaching the antipode map to just over the diameter."""
    half_angle = to_column(arc) / (2 * EARTH_RADIUS_M)
    return when(half_angle >= math.pi / 2, 1.001).otherwise(sin(half_angle)) * (
        2 * EARTH_RADIUS_M
    )


def disc_overlap_area(radius_a: Column, radius_b: Column, distance: Column) -> Column:
    """Compute the intersection area of two planar discs, given the distance between their centres.

    The angles come from `atan2` of the common chord, which is numerically stable for discs of very
    different sizes, where the textbook `acos` formula loses precision.
    """
    r_sum = radius_a + radius_b
    r_diff = F.abs(radius_a - radius_b)
    twice_kite_area = sqrt(
        (r_sum + distance)
        * (r_sum - distance)
        * (distance + r_diff)
        * (distance - r_diff)
    )
    distance_sq = distance * distance
    r_sq_diff = r_sum * (radius_a - radius_b)
    lens_area = (
        radius_a * radius_a * atan2(twice_kite_area, distance_sq + r_sq_diff)
        + radius_b * radius_b * atan2(twice_kite_area, distance_sq - r_sq_diff)
        - twice_kite_area / 2
    )
    r_min = least(radius_a, radius_b)
    return (
        when(distance >= r_sum, 0.0)
        .when(distance <= r_diff, r_min * r_min * math.pi)
        .when(distance.isNotNull(), greatest(lens_area, lit(0.0)))
    )
