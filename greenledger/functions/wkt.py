"""Parse well-known text (WKT) polygons into the nested arrays of a GeoJSON MultiPolygon: parts, rings, points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    concat,
    element_at,
    lit,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from greenledger.functions import ColumnOrName, to_column


def _bracketed_list_pattern(item_pattern: str, least: int = 1) -> str:
    return rf"\( *+{item_pattern}(?: *+, *+{item_pattern}){{{least - 1},}}+ *+\)"


# All quantifiers are possessive, which lets Java match a ring of any length without recursion.
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:E[+-]?+[0-9]++)?+"
_PART = _bracketed_list_pattern(
    _bracketed_list_pattern(f"{_NUMBER} ++{_NUMBER}", least=3)
)
_POLYGON_PATTERN = rf"(?i)\A *+(?:POLYGON *+{_PART}|MULTIPOLYGON *+{_bracketed_list_pattern(_PART)}) *+\z"
_ANY_RING = r"\(([^()]*+)\)"


def parse_polygon(wkt: ColumnOrName) -> Column:
    """Parse a POLYGON or MULTIPOLYGON with at least three points per ring; return null for any other text.

    Returned rings are closed, with exteriors anticlockwise and holes clockwise, so the interior is left of every edge.
    """

    def parse_points(ring: Column) -> Column:
        return transform(
            split(ring, ","), lambda point: array_remove(split(point, " "), "")
        )

    def parse_rings(part: Column) -> Column:
        raw_rings = transform(regexp_extract_all(part, lit(_ANY_RING), 1), parse_points)
        return transform(
            transform(raw_rings.cast("array<array<array<double>>>"), _close_ring),
            _orient_ring,
        )

    parts = regexp_extract_all(wkt, lit(_bracketed_list_pattern(_ANY_RING)), 0)
    return when(to_column(wkt).rlike(_POLYGON_PATTERN), transform(parts, parse_rings))


def ring_edges(ring: Column) -> Column:
    """Return the edges of a closed ring as structs with start (`x0`, `y0`) and end (`x1`, `y1`)."""

    def build_edge(start: Column, end: Column) -> Column:
        return struct(
            start[0].alias("x0"),
            start[1].alias("y0"),
            end[0].alias("x1"),
            end[1].alias("y1"),
        )

    return zip_with(
        F.slice(ring, 1, size(ring) - 1), F.slice(ring, 2, size(ring) - 1), build_edge
    )


def _close_ring(ring: Column) -> Column:
    is_closed = (size(ring) > 3) & (ring[0] == element_at(ring, -1))
    return when(is_closed, ring).otherwise(concat(ring, F.slice(ring, 1, 1)))


def _orient_ring(ring: Column, place: Column) -> Column:
    def add_shoelace_term(twice_area: Column, edge: Column) -> Column:
        return twice_area + (edge["x0"] - edge["x1"]) * (
            edge["y0"] + edge["y1"] - 2 * ring[0][1]
        )

    is_anticlockwise = aggregate(ring_edges(ring), lit(0.0), add_shoelace_term) > 0
    return when(is_anticlockwise == (place == 0), ring).otherwise(reverse(ring))
