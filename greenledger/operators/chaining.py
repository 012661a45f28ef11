"""Single-linkage clustering of 2D points with a distance threshold.

Enumerating all nearby pairs would be quadratic in dense regions, and a single edge is enough to connect
two cells. The plane is therefore divided into grid cells whose diagonal is at most the threshold. Points
in the same cell are linked without a distance check, and two nearby cells are linked if any pair of their
points is within the threshold.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    exists,
    explode,
    floor,
    greatest,
    lit,
    struct,
)

from greenledger.operators.components import connected_components, shared_value_links
from greenledger.sources.workspace import materialize


def cluster_points_by_distance(points: DataFrame, max_distance: int) -> DataFrame:
    """Return the `connected_components` formed by linking nodes that have points at most `max_distance` apart.

    `points` must have a `node` column and integer coordinates `x` and `y`. A node may have multiple points.
    """
    cell_size = math.isqrt(max_distance**2 // 2) + 1
    cell = struct(*(floor(col(axis) / cell_size).alias(axis) for axis in "xy"))
    points = materialize(points.select("node", "x", "y").distinct()).withColumn(
        "cell", cell
    )
    edges = shared_value_links(points, "node", "cell").unionByName(
        _links_between_cells(points, cell_size, max_distance)
    )
    return connected_components(points, edges)


def _cell_outlines(points: DataFrame) -> DataFrame:
    """Return each cell's smallest `node` and its `outline`: the bounding box and the endpoints of each row and column.

    A cell's nearest point to any outside point is always one of these endpoints, so the outline is
    sufficient for comparing neighbouring cells. It has at most four points per unit of cell width.
    """
    lines = points.groupingSets([["cell", "x"], ["cell", "y"]], "cell", "x", "y").agg(
        F.min("node").alias("node"),
        array(
            *(
                struct(agg("x").alias("x"), agg("y").alias("y"))
                for agg in (F.min, F.max)
            )
        ).alias("ends"),
    )
    endpoints = lines.select("cell", "node", explode("ends").alias("point"))
    bbox = struct(
        *(
            array(F.min(f"point.{axis}"), F.max(f"point.{axis}")).alias(axis)
            for axis in "xy"
        )
    )
    outline = struct(collect_set("point").alias("points"), bbox.alias("box"))
    return endpoints.groupBy("cell").agg(
        F.min("node").alias("node"), outline.alias("outline")
    )


def _links_between_cells(
    points: DataFrame, cell_size: int, max_distance: int
) -> DataFrame:
    cells = materialize(_cell_outlines(points))
    offset_range = range(
        -math.ceil(max_distance / cell_size), math.ceil(max_distance / cell_size) + 1
    )
    forward_offsets = lit(
        [[dx, dy] for dx in offset_range for dy in offset_range if (dx, dy) > (0, 0)]
    )
    neighbour = struct(
        *(
            (col("own")[axis] + col("step")[i]).alias(axis)
            for i, axis in enumerate("xy")
        )
    )
    pairs = (
        cells.toDF("own", "a", "own_outline")
        .withColumn("step", explode(forward_offsets))
        .withColumn("other", neighbour)
        .join(cells.toDF("other", "b", "other_outline"), "other")
    )

    def is_within_distance(dx: Column, dy: Column) -> Column:
        return dx * dx + dy * dy <= max_distance**2

    def is_near_bbox(outline: str, extent: Mapping[str, Sequence[Column]]) -> Column:
        """Check whether `extent` (a range per axis) is within `max_distance` of an outline's bounding box."""
        bbox = col(outline)["box"]
        gaps = (
            greatest(
                bbox[axis][0] - extent[axis][1], extent[axis][0] - bbox[axis][1], lit(0)
            )
            for axis in "xy"
        )
        return is_within_distance(*gaps)

    def get_candidate_points(outline: str, other: str) -> Column:
        return F.filter(
            f"{outline}.points",
            lambda p: is_near_bbox(other, {axis: [p[axis]] * 2 for axis in "xy"}),
        )

    def any_within_distance(other_points: Column) -> Column:
        return exists(
            get_candidate_points("own_outline", "other_outline"),
            lambda p: exists(
                other_points,
                lambda q: is_within_distance(p["x"] - q["x"], p["y"] - q["y"]),
            ),
        )

    # Bind the other cell's candidate points through a single-element array so they are filtered only once.
    has_close_pair = exists(
        array(get_candidate_points("other_outline", "own_outline")), any_within_distance
    )
    return pairs.filter(
        is_near_bbox("own_outline", col("other_outline.box")) & has_close_pair
    ).select("a", "b")
