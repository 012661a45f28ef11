"""Compute the union area of overlapping polygons, with guaranteed lower and upper bounds.

Every polygon, however small, is clipped to a grid, and each part's area is computed exactly. A cell's covered area is
at least that of its largest part, and at most the smaller of the sum of its parts and the cell area. The bounds are
equal if the cell contains a single polygon or one polygon fills it, which avoids comparing the potentially thousands
of polygons underneath. Other cells with few vertices get an exact union. Dense (`crowded`) cells are subdivided until
their group's bounds are within the tolerance. Once a cell fits in a task, its subdivisions are generated and measured
within that task, without being shuffled or stored.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    concat,
    cos,
    flatten,
    greatest,
    least,
    lit,
    log2,
    radians,
    reverse,
    sin,
    size,
    sqrt,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from greenledger.functions.geometry import EARTH_RADIUS_M
from greenledger.functions.numbers import sum_where
from greenledger.operators.arrays import (
    map_batches,
    sizes_to_offsets,
    positions_within_runs,
    list_lengths,
    slice_batches_by_weight,
)
from greenledger.operators.clipping import Paths
from greenledger.operators.joins import skew_join
from greenledger.operators.sizing import spread
from greenledger.sources.workspace import Scratch, materialize

TOLERANCE = 0.001
# Maximum number of vertices in a cell for an exact union.
EXACT_CORNERS = 256

# Maximum number of cells across a polygon in the initial grid. Each pass then subdivides the dense cells.
_INITIAL_CELLS = 64
_SUBDIVISION_FACTOR = 4
# In degrees: about 0.1 micrometres, near the limit of coordinate precision.
_MIN_CELL_SIDE = 2.0**-40
_CORNERS_PER_BATCH = 200_000
# Cells with more vertices than this are subdivided across multiple tasks.
_TASK_CORNERS = 50_000


def union_area(
    shapes: DataFrame,
    group_cols: Sequence[str],
    tolerance: float = TOLERANCE,
    exact_corners: int = EXACT_CORNERS,
) -> DataFrame:
    """Compute the `area_m2` of the polygon union for each group of `read_polygons` rows.

    The result is within `error_m2` of the true area, and `error_m2` is at most `tolerance` times the area. Groups with
    zero area are omitted.
    """
    width = col("east") - col("west")
    height = col("north") - col("south")
    # Size the cells so that an average polygon spans only a few.
    side = greatest(
        sqrt(avg(width * height)),
        avg(width + height),
        F.max(width + height) / _INITIAL_CELLS,
    )
    shapes = shapes.filter(col("area_m2") > 0).withColumn("_group", struct(*group_cols))
    low = col("low")
    high = col("high")
    needs_refinement = col("vague")
    with Scratch() as scratch:
        sides = scratch.store(
            shapes.groupBy("_group").agg(F.pow(2.0, ceil(log2(side))).alias("side"))
        )
        paths = skew_join(
            shapes.select("_group", _rings_to_path("polygon").alias("path")),
            sides,
            "_group",
        )
        resolved_bounds = sides.selectExpr(
            "_group", "0D AS low", "0D AS high", "false AS crowded"
        )
        cell_paths_by_depth = {}
        for depth in count():
            bounds_dfs = [resolved_bounds]
            if paths is not None:
                parts = scratch.store(_clip_to_grid(paths))
                cells = scratch.store(
                    _compute_cell_bounds(parts, tolerance, exact_corners)
                )
                unresolved_parts = parts.join(
                    cells.filter("for_task"), "cell", "left_semi"
                )
                cell_paths_by_depth[depth] = scratch.store(
                    _collect_paths_by_cell(unresolved_parts, exact_corners)
                )
                bounds_dfs.append(
                    cells.filter("NOT for_task").select(
                        "cell._group", "low", "high", "crowded"
                    )
                )
            for start_depth, cell_paths in cell_paths_by_depth.items():
                if start_depth < depth:
                    cell_paths = skew_join(
                        cell_paths.filter("crowded"),
                        totals.filter(needs_refinement),
                        "_group",
                        "left_semi",
                    )
                bounds_dfs.append(
                    _refine_cells(
                        cell_paths, depth - start_depth, tolerance, exact_corners
                    )
                )
            totals = scratch.store(
                _totals(reduce(DataFrame.union, bounds_dfs), tolerance)
            )
            if totals.filter(needs_refinement).isEmpty():
                area, error = ((high + low) / 2).alias("area_m2"), (
                    (high - low) / 2
                ).alias("error_m2")
                return materialize(totals.select("_group.*", area, error))

            resolved_cols = (
                when(needs_refinement, col(f"settled_{name}")).otherwise(col(name))
                for name in ("low", "high")
            )
            resolved_bounds = totals.select("_group", *resolved_cols, lit(False)).toDF(
                *resolved_bounds.columns
            )
            if paths is not None:
                large_cells = cells.filter("crowded AND NOT for_task").select(
                    "cell", "cell._group"
                )
                large_cells, paths = (
                    skew_join(
                        large_cells,
                        totals.filter(needs_refinement),
                        "_group",
                        "left_semi",
                    ),
                    None,
                )
                if not large_cells.isEmpty():
                    parts_to_split = parts.join(
                        large_cells, "cell", "left_semi"
                    ).withColumn("side", col("cell.side") / _SUBDIVISION_FACTOR)
                    paths = spread(
                        scratch.store(
                            parts_to_split.select(
                                "cell._group", "path", "side"
                            ).distinct()
                        )
                    )
                scratch.free(parts, cells)


def _rings_to_path(polygon_col: str) -> Column:
    """Join all rings into one path, backtracking through their first points so the connecting edges enclose no area."""
    rings = flatten(polygon_col)
    return flatten(
        concat(flatten(rings), reverse(transform(rings, lambda ring: ring[0])))
    )


def _clip_to_grid(paths: DataFrame) -> DataFrame:
    """Clip paths to a grid with cell size `side`, returning the `cell`, `path` and `area` of each part."""

    def estimate_output_vertices(batch: pa.RecordBatch):
        input_paths = Paths.of(batch["path"])
        return input_paths.sizes + 4 * input_paths.cells(batch["side"].to_numpy())[
            1
        ].prod(axis=1)

    def clip_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_weight(
            batches, estimate_output_vertices, _CORNERS_PER_BATCH
        ):
            sides = batch["side"].to_numpy()
            parts, source_idx = Paths.of(batch["path"]).cut(sides)
            x, y = parts.cells(sides[source_idx])[0].T
            cell = {
                "_group": batch["_group"].take(source_idx),
                "side": sides[source_idx],
                "x": x,
                "y": y,
            }
            areas = parts.areas()
            yield pa.record_batch(
                {**cell, "path": parts.as_lists(), "area": areas}
            ).filter(areas > 0)

    fields = StructType.fromDDL(
        "side double, x long, y long, path array<double>, area double"
    )
    parts = map_batches(
        paths, clip_batches, StructType([paths.schema["_group"], *fields])
    )
    return parts.select(
        struct("_group", "side", "x", "y").alias("cell"), "path", "area"
    )


def _compute_cell_bounds(
    parts: DataFrame, tolerance: float, exact_corners: int
) -> DataFrame:
    """Compute `low` and `high` bounds on the covered area of each `cell`.

    A cell whose bounds differ either qualifies for an exact union or is marked `crowded`. Both kinds are flagged
    `for_task` unless they have too many vertices for a single task.
    """
    side, row = col("cell.side"), col("cell.y")
    south, north = (
        radians(least(greatest(edge * side, lit(-90)), lit(90)))
        for edge in (row, row + 1)
    )
    cell_area = (
        math.radians(2 * EARTH_RADIUS_M**2)
        * side
        * cos((south + north) / 2)
        * sin((north - south) / 2)
    )
    low = F.max("area")
    is_small = F.sum(size("path")) <= 2 * exact_corners
    high = greatest(low, least(F.sum("area"), cell_area))
    bounds_differ = high - low > low * (tolerance / 100)
    is_dense = bounds_differ & ~is_small & (side > _MIN_CELL_SIDE)
    refine_in_task = (bounds_differ & is_small) | (
        is_dense & (F.sum(size("path")) <= 2 * _TASK_CORNERS)
    )
    return (
        parts.groupBy("cell")
        .agg(low, high, refine_in_task, is_dense)
        .toDF("cell", "low", "high", "for_task", "crowded")
    )


def _collect_paths_by_cell(parts: DataFrame, exact_corners: int) -> DataFrame:
    """Group parts into one row per cell, with their `paths` and total vertex count (`corners`)."""
    vertex_count = F.sum(size("path") / 2).cast("long").alias("corners")
    cells = (
        spread(parts, "cell")
        .groupBy("cell")
        .agg(collect_list("path").alias("paths"), vertex_count)
    )
    is_dense = (col("corners") > exact_corners).alias("crowded")
    return cells.select("cell._group", "cell.side", "paths", "corners", is_dense)


def _refine_cells(
    cell_paths: DataFrame, steps: int, tolerance: float, exact_corners: int
) -> DataFrame:
    """Subdivide the dense cells in `cell_paths` `steps` times and return the area bounds of the resulting cells."""

    def refine_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_weight(
            batches, lambda rows: rows["corners"].to_numpy(), _TASK_CORNERS
        ):
            parts = Paths.of(batch["paths"].flatten())
            part_roots = np.repeat(np.arange(len(batch)), list_lengths(batch["paths"]))
            for cell_roots, *bounds in _iter_refined_bounds(
                parts,
                part_roots,
                batch["side"].to_numpy(),
                steps,
                tolerance,
                exact_corners,
            ):
                yield pa.record_batch(
                    [batch["_group"].take(cell_roots), *bounds],
                    ["_group", "low", "high", "crowded"],
                )

    fields = StructType.fromDDL("low double, high double, crowded boolean")
    return map_batches(
        cell_paths, refine_batches, StructType([cell_paths.schema["_group"], *fields])
    )


def _iter_refined_bounds(
    parts: Paths,
    part_roots: np.ndarray,
    sides: np.ndarray,
    steps: int,
    tolerance: float,
    exact_corners: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of refined cells as (root cell index, low, high, is_dense), mirroring `_compute_cell_bounds`."""
    areas = parts.areas()
    keys = np.vstack([parts.cells(sides[part_roots])[0].T, part_roots])
    order = np.lexsort(keys)
    if not len(order := order[areas[order] > 0]):
        return
    parts = parts.take(order)
    areas = areas[order]
    keys = keys[:, order]
    starts = np.flatnonzero(np.append(True, np.diff(keys).any(axis=0)))
    (_, row, cell_roots), part_counts = keys[:, starts], np.diff(
        starts, append=len(order)
    )
    side = sides[cell_roots]
    vertex_counts = np.add.reduceat(parts.sizes, starts)
    south, north = (np.radians((edge * side).clip(-90, 90)) for edge in (row, row + 1))
    cell_area = (
        math.radians(2 * EARTH_RADIUS_M**2)
        * side
        * np.cos((south + north) / 2)
        * np.sin((north - south) / 2)
    )
    low = np.maximum.reduceat(areas, starts)
    high = np.maximum(low, np.minimum(np.add.reduceat(areas, starts), cell_area))
    bounds_differ = high - low > low * (tolerance / 100)
    is_small = vertex_counts <= exact_corners
    is_dense = bounds_differ & ~is_small & (side > _MIN_CELL_SIDE)
    if not steps:
        offsets = sizes_to_offsets(vertex_counts)
        for cell in np.flatnonzero(bounds_differ & is_small):
            cell_parts = (
                parts.points[offsets[cell] : offsets[cell + 1]],
                parts.sizes[starts[cell] :][: part_counts[cell]],
            )
            low[cell] = high[cell] = Paths(*cell_parts).covered_area()
        yield cell_roots, low, high, is_dense
    elif len(dense_cells := np.flatnonzero(is_dense)):
        for chunk in np.split(
            dense_cells,
            np.flatnonzero(
                np.diff(np.cumsum(vertex_counts[dense_cells]) // _TASK_CORNERS)
            )
            + 1,
        ):
            cell = np.repeat(chunk, part_counts[chunk])
            dense_parts = parts.take(
                starts[cell] + positions_within_runs(part_counts[chunk])
            )
            unique_idx = np.unique(
                cell * len(cell) + dense_parts.numbers(), return_index=True
            )[1]
            subparts, source_idx = dense_parts.take(unique_idx).cut(
                side[cell[unique_idx]] / _SUBDIVISION_FACTOR
            )
            part_roots = cell_roots[cell[unique_idx][source_idx]]
            yield from _iter_refined_bounds(
                subparts,
                part_roots,
                sides / _SUBDIVISION_FACTOR,
                steps - 1,
                tolerance,
                exact_corners,
            )


def _totals(cells: DataFrame, tolerance: float) -> DataFrame:
    """Sum each group's bounds with and without its dense cells, flagging groups that need refinement as `vague`."""
    exceeds_tolerance = F.sum("high") - F.sum("low") > 2 * tolerance * F.sum("low")
    return cells.groupBy("_group").agg(
        *(F.sum(name).alias(name) for name in ("low", "high")),
        *(
            sum_where(~col("crowded"), name).alias(f"settled_{name}")
            for name in ("low", "high")
        ),
        (exceeds_tolerance & F.max("crowded")).alias("vague"),
    )
