"""DuckDB expressions shared by the `sql` modules.

Those modules define reference queries that independently validate the Spark plans. The queries run
against views named after the raw tables and favour simplicity over scalability.
"""

from collections.abc import Iterable

_NUMBER = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def norm(text: str) -> str:
    """Return SQL that trims surrounding spaces and converts to upper case."""
    return f"upper(trim({text}, ' '))"


def norm_columns(col_names: Iterable[str]) -> str:
    """Return a SELECT list that normalizes the given columns."""
    return ", ".join(f"{norm(name)} AS {name}" for name in col_names)


def blank(text: str) -> str:
    """Return a predicate that matches null, empty or space-only strings."""
    return f"(coalesce(trim({text}, ' '), '') = '')"


def literals(values: Iterable[str]) -> str:
    """Format values as a comma-separated list of SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def point_number(text: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that parses a finite number with a point as decimal separator, or null if invalid."""
    is_valid = f"regexp_full_match({text}, '{_NUMBER}') AND isfinite(TRY_CAST({text} AS DOUBLE))"
    return f"(CASE WHEN {is_valid} THEN TRY_CAST({text} AS {sql_type}) END)"


def comma_number(text: str) -> str:
    """Return SQL that parses a finite number with a comma or point as decimal separator, or null if invalid."""
    return point_number(f"replace({text}, ',', '.')")


def whole_number(text: str) -> str:
    """Return SQL that parses a 64-bit integer, or null if invalid."""
    return f"(CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS BIGINT) END)"


def in_grid(x: str, y: str) -> str:
    """Return a predicate that matches S-JTSK points inside the country's bounding box."""
    return f"({x} BETWEEN 900000 AND 1300000 AND {y} BETWEEN 400000 AND 950000)"


def great_circle(lat_a: str, long_a: str, lat_b: str, long_b: str) -> str:
    """Return SQL for the haversine distance in metres."""
    return f"""(2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({long_b} - {long_a}) / 2), 2)))))"""


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def reprojected(query: str, x: str, y: str) -> str:
    """Add WGS84 `lat` and `long` to `query`, using the EPSG guidance note's constants and iterative formulas."""
    a, e2 = 6377397.155, 0.006674372231802145
    b = 1.0005974983716484
    t0 = 1.0034191639671806
    n = 0.9799247046208296
    r0 = 1298039.0046228222
    colat = "radians(30 + 17 / 60 + 17.30311 / 3600)"
    arcsec = "radians(1 / 3600)"
    wgs_a, wgs_e2 = 6378137.0, 0.0066943799901413165
    return f"""
    SELECT * EXCLUDE (_d, _t, _u, _long, _lat, _normal, _x0, _y0, _z0, _x, _y, _z, _p) FROM (
        SELECT *,
            atan2({y}, {x}) / {n} AS _d,
            2 * atan(pow({r0} / sqrt({x} * {x} + {y} * {y} + 1e-9), 1 / {n}) * tan(radians(84.25))) - pi() / 2 AS _t,
            asin(cos({colat}) * sin(_t) - sin({colat}) * cos(_t) * cos(_d)) AS _u,
            radians(24 + 50 / 60) - asin(cos(_t) * sin(_d) / cos(_u)) / {b} AS _long
        FROM ({query})
    ), LATERAL (
        SELECT list_reduce([_u, 0, 0, 0, 0, 0, 0], lambda guess, step:
            2 * atan(pow(tan(_u / 2 + pi() / 4) / {t0}, 1 / {b})
            * pow((1 + sqrt({e2}) * sin(guess)) / (1 - sqrt({e2}) * sin(guess)), sqrt({e2}) / 2)) - pi() / 2) AS _lat
    ), LATERAL (
        SELECT {a} / sqrt(1 - {e2} * sin(_lat) * sin(_lat)) AS _normal,
            _normal * cos(_lat) * cos(_long) AS _x0,
            _normal * cos(_lat) * sin(_long) AS _y0,
            _normal * (1 - {e2}) * sin(_lat) AS _z0
    ), LATERAL (
        SELECT 570.8 + 1.00000356 * (_x0 + {arcsec} * (1.587 * _z0 - 5.261 * _y0)) AS _x,
            85.7 + 1.00000356 * (_y0 + {arcsec} * (5.261 * _x0 - 4.998 * _z0)) AS _y,
            462.8 + 1.00000356 * (_z0 + {arcsec} * (4.998 * _y0 - 1.587 * _x0)) AS _z,
            sqrt(_x * _x + _y * _y) AS _p
    ), LATERAL (
        SELECT degrees(list_reduce([_lat, 0, 0, 0, 0, 0], lambda guess, step:
                atan2(_z + sin(guess) * {wgs_e2} * {wgs_a} / sqrt(1 - {wgs_e2} * sin(guess) * sin(guess)), _p))) AS lat,
            degrees(atan2(_y, _x)) AS long
    )"""
