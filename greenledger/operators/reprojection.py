"""S-JTSK (Krovak) grid metres to WGS84 degrees, as plain column arithmetic.

The projection follows IOGP Guidance Note 7-2, the latitude series Snyder's "Map Projections: A
Working Manual" (3-5), and the last step Bowring's 1976 formula. Every stage is its own projection,
so each sine is computed once per row. A filter on the output would be pushed through the stages
and repeat them; filter on the grid columns instead.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, atan, atan2, col, cos, degrees, hypot, sin, tan


class Ellipsoid(NamedTuple):
    """An earth model, by its semi-major axis in metres and its flattening."""

    a: float
    flattening: float

    @property
    def e2(self) -> float:
        """The squared eccentricity."""
        return self.flattening * (2 - self.flattening)


class DatumShift(NamedTuple):
    """A seven-parameter position-vector (Helmert) transformation."""

    translation_m: tuple[float, float, float]
    rotation_arcsec: tuple[float, float, float]
    scale_ppm: float


BESSEL_1841 = Ellipsoid(6_377_397.155, 1 / 299.1528128)
WGS84 = Ellipsoid(6_378_137.0, 1 / 298.257223563)
SJTSK_TO_WGS84 = DatumShift((570.8, 85.7, 462.8), (4.998, 1.587, 5.261), 3.56)

# Defining parameters of the Krovak projection.
_CENTRE_LATITUDE = math.radians(49.5)
_ORIGIN_LONGITUDE = math.radians(24 + 50 / 60)
_AXIS_COLATITUDE = math.radians(30 + 17 / 60 + 17.30311 / 3600)
_STANDARD_PARALLEL = math.radians(78.5)
_SCALE = 0.9999

# Constants derived from them, named as in the guidance note.
_E2 = BESSEL_1841.e2
_E_SIN = math.sqrt(_E2) * math.sin(_CENTRE_LATITUDE)
_A = BESSEL_1841.a * math.sqrt(1 - _E2) / (1 - _E_SIN**2)
_B = math.sqrt(1 + _E2 * math.cos(_CENTRE_LATITUDE) ** 4 / (1 - _E2))
_T0 = (
    math.tan(math.pi / 4 + math.asin(math.sin(_CENTRE_LATITUDE) / _B) / 2)
    * ((1 + _E_SIN) / (1 - _E_SIN)) ** (math.sqrt(_E2) * _B / 2)
    / math.tan(math.pi / 4 + _CENTRE_LATITUDE / 2) ** _B
)
_N = math.sin(_STANDARD_PARALLEL)
_R0 = _SCALE * _A / math.tan(_STANDARD_PARALLEL)

# Factors of sin 2c, sin 4c, sin 6c and sin 8c that turn a conformal latitude c into a geodetic one.
_LATITUDE_SERIES = (
    _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    4279 * _E2**4 / 161280,
)


def reproject_points(
    df: DataFrame,
    southing: str,
    westing: str,
    shift: DatumShift | None = SJTSK_TO_WGS84,
) -> DataFrame:
    """Add `lat` and `long` in degrees; both are null where either grid coordinate is.

    Without a `shift` the result stays on the grid's own datum, the Bessel ellipsoid.
    """
    points = _invert_krovak(df, southing, westing)
    if shift is not None:
        points = _to_wgs84(_shift_datum(points, shift))
    return points.select(
        *df.columns, degrees("_lat").alias("lat"), degrees("_long").alias("long")
    )


def _invert_krovak(df: DataFrame, southing: str, westing: str) -> DataFrame:
    """Add `_lat` and `_long`, in radians on the Bessel ellipsoid."""
    radius = hypot(southing, westing) / _R0
    stretch = F.pow(radius, -1 / _N) * math.tan(math.pi / 4 + _STANDARD_PARALLEL / 2)
    on_cone = df.withColumns(
        {
            "_lat": atan(stretch) * 2 - math.pi / 2,
            "_long": atan2(westing, southing) / _N,
        }
    )

    # Turn the sphere from the cone's oblique axis to the earth's.
    up = sin("_lat")
    forward = cos("_lat") * cos("_long")
    sideways = cos("_lat") * sin("_long")
    cos_tilt = math.cos(_AXIS_COLATITUDE)
    sin_tilt = math.sin(_AXIS_COLATITUDE)
    spherical = asin(up * cos_tilt - forward * sin_tilt)
    conformal = on_cone.withColumns(
        {
            "_lat": atan(F.pow(tan(spherical / 2 + math.pi / 4) / _T0, 1 / _B)) * 2
            - math.pi / 2,
            "_long": _ORIGIN_LONGITUDE
            - atan2(sideways, forward * cos_tilt + up * sin_tilt) / _B,
        }
    )
    latitude = col("_lat")
    terms = (
        sin(latitude * (2 * order)) * factor
        for order, factor in enumerate(_LATITUDE_SERIES, start=1)
    )
    return conformal.withColumn("_lat", sum(terms, start=latitude))


def _shift_datum(df: DataFrame, shift: DatumShift) -> DataFrame:
    """Add earth-centred `_x`, `_y` and `_z` in the target datum, for points at height 0."""
    normal = F.pow(1 - sin("_lat") * sin("_lat") * _E2, -0.5) * BESSEL_1841.a
    centred = df.withColumns(
        {
            "_x": normal * cos("_lat") * cos("_long"),
            "_y": normal * cos("_lat") * sin("_long"),
            "_z": normal * sin("_lat") * (1 - _E2),
        }
    )
    x, y, z = col("_x"), col("_y"), col("_z")
    dx, dy, dz = shift.translation_m
    rx, ry, rz = (math.radians(angle / 3600) for angle in shift.rotation_arcsec)
    scale = 1 + shift.scale_ppm / 1e6
    return centred.withColumns(
        {
            "_x": (x - y * rz + z * ry) * scale + dx,
            "_y": (x * rz + y - z * rx) * scale + dy,
            "_z": (y * rx - x * ry + z) * scale + dz,
        }
    )


def _to_wgs84(df: DataFrame) -> DataFrame:
    """Set `_lat` and `_long` from the earth-centred coordinates."""
    squash = 1 - WGS84.flattening
    from_axis, z = hypot("_x", "_y"), col("_z")
    reduced = df.withColumns(
        {"_from_axis": from_axis, "_lat": atan2(z, from_axis * squash)}
    )
    north = z + F.pow(sin("_lat"), 3) * (WGS84.e2 * WGS84.a / squash)
    outward = col("_from_axis") - F.pow(cos("_lat"), 3) * (WGS84.e2 * WGS84.a)
    return reduced.withColumns(
        {"_lat": atan2(north, outward), "_long": atan2("_y", "_x")}
    )
