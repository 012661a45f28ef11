"""Polygon measurements in longitude and latitude, implemented as joins and aggregations over edges.

Each edge is an independent row, oriented with the polygon interior on its left, so the edge pairs of a million-edge
boundary are distributed across many tasks. Each polygon has its own grid, sized by its average edge, and edges are only
compared within a cell. Points and discs are evaluated in the task that holds the polygon, which avoids shuffling their
pairings with its edges.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    explode,
    explode_outer,
    flatten,
    floor,
    forall,
    greatest,
    hypot,
    inline,
    least,
    lit,
    pmod,
    radians,
    sequence,
    signum,
    sin,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from greenledger.functions.geometry import EARTH_RADIUS_M, to_earth_centred
from greenledger.functions.wkt import parse_polygon, ring_edges
from greenledger.operators.arrays import (
    map_batches,
    list_lengths,
    slice_batches_by_weight,
)
from greenledger.operators.joins import skew_join
from greenledger.operators.outlines import Outlines, trim_polygons
from greenledger.operators.point_trees import PointTree, vector_norms
from greenledger.operators.proximity import PointIndex
from greenledger.operators.sizing import shuffle_partitions, spread
from greenledger.operators.tiled_joins import drop_null_keys
from greenledger.sources.workspace import materialize

METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
# The `read_polygons` columns needed to compute overlaps.
OUTLINE = ("polygon", "edge_count")

# Grid cell size, as a multiple of the average edge extent.
_EDGES_PER_CELL = 4
# Up to this many edges, comparing all pairs map-side is cheaper than shuffling the edges by cell.
_FEW_EDGES = 256
# Cells with more edges than this have too many pairs for a single task.
_CROWDED_CELL = 64
_EDGES_AT_A_TIME = 200_000


def read_polygons(df: DataFrame, wkt_col: str = "wkt") -> DataFrame:
    """Replace the WKT column with the parsed `polygon` and the metrics that the other functions in this module expect.

    The metrics are the bounding box (`west`, `south`, `east`, `north`), the spherical `area_m2`, the `edge_count` and
    the total edge extent in degrees of longitude (`run`) and latitude (`rise`). All are null if the WKT cannot be
    parsed or has out-of-range coordinates.
    """
    edges = col("edges")

    def sum_over_edges(term: Callable[[Column], Column]) -> Column:
        return aggregate(edges, lit(0.0), lambda acc, edge: acc + term(edge))

    def signed_area_below(edge: Column) -> Column:
        mid_lat = radians(edge["y0"] + edge["y1"]) / 2
        half_dlat = radians(edge["y1"] - edge["y0"]) / 2
        mean_sine = sin(mid_lat) * coalesce(
            try_divide(sin(half_dlat), half_dlat), lit(1.0)
        )
        return radians(edge["x0"] - edge["x1"]) * (
            mean_sine - sin(radians(edges[0]["y0"]))
        )

    metrics = {
        "polygon": col("polygon"),
        "west": array_min(edges["x0"]),
        "south": array_min(edges["y0"]),
        "east": array_max(edges["x0"]),
        "north": array_max(edges["y0"]),
        "area_m2": greatest(
            sum_over_edges(signed_area_below) * EARTH_RADIUS_M**2, lit(0.0)
        ),
        "edge_count": size(edges),
        "run": sum_over_edges(lambda edge: F.abs(edge["x1"] - edge["x0"])),
        "rise": sum_over_edges(lambda edge: F.abs(edge["y1"] - edge["y0"])),
    }
    has_valid_coords = forall(
        edges, lambda edge: (F.abs(edge["x0"]) <= 180) & (F.abs(edge["y0"]) <= 90)
    )
    metrics_struct = when(
        has_valid_coords,
        struct(*(value.alias(name) for name, value in metrics.items())),
    )
    # Generator outputs are evaluated once; Spark would inline plain columns into every expression that uses them.
    return (
        df.withColumn("polygon", explode(array(parse_polygon(wkt_col))))
        .withColumn("edges", explode(array(_extract_edges("polygon"))))
        .select(
            *(name for name in df.columns if name != wkt_col),
            inline(array(metrics_struct)),
        )
    )


def bounding_circles(shapes: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    """Return each polygon's bounding circle as an earth-centred `x`, `y`, `z` position and a `radius`."""
    west, south, east, north = map(col, ("west", "south", "east", "north"))
    max_cos_lat = cos(radians(greatest(south, -north, lit(0.0))))
    radius = hypot((east - west) * max_cos_lat, north - south) * (METRES_PER_DEGREE / 2)
    return shapes.select(
        key,
        *to_earth_centred((south + north) / 2, (west + east) / 2),
        radius.alias("radius"),
        *extra_cols,
    )


def points_in_polygons(points: DataFrame, shapes: DataFrame, key: str) -> DataFrame:
    """Return the `points` whose `long` and `lat` lie inside the polygon with the same `key`.

    `points` must be distinct. Each takes one pass over its polygon's edges, which are never stored or shuffled as
    individual rows.
    """
    windings = (
        _north_ray_crossings(points, shapes, key)
        .groupBy(*points.columns)
        .agg(F.sum("turn").alias("winding"))
    )
    return windings.filter(col("winding") > 0).drop("winding")


def overlap_with_discs(
    discs: DataFrame,
    shapes: DataFrame,
    key: str,
    centres: PointIndex | None = None,
    count: str = "count",
) -> DataFrame:
    """Return the discs that intersect the polygon with the same `key`, with the `overlap` in square metres.

    `discs` must be distinct rows with `long`, `lat` and `radius`. Overlaps use a planar approximation, so the radius
    should be at most a few kilometres.

    If there are too many discs to list per polygon, pass their `centres` as an index of earth-centred points, each with
    a `count`. A row of `discs` then represents discs of its `radius` around every indexed point, and holds the centre
    (`x`, `y`, `z`) and radius (`extent`) of its polygon's bounding circle. It is returned once per index block whose
    discs intersect the polygon, with the `count` of those discs and their mean `overlap`. If the rows include their
    polygon's `OUTLINE` columns and the index supports it, the join to `shapes` is skipped and each polygon is shuffled
    only to the blocks within range.
    """
    rings = transform(flatten("polygon"), lambda ring: flatten(ring))
    outline_cols = rings.alias("_rings"), col("edge_count").alias("_edges")
    outlines = shapes.select(key, *outline_cols)
    if centres is not None:
        has_outline = set(OUTLINE) <= set(discs.columns)
        base_discs = discs.drop(*OUTLINE) if has_outline else discs
        skip_join = has_outline and centres.routes_in_place

        def attach_outlines(block_queries: DataFrame) -> DataFrame:
            return _clip_to_block(
                block_queries.select("*", *outline_cols).drop(*OUTLINE)
                if skip_join
                else block_queries.join(outlines, key)
            )

        schema = (
            StructType([*base_discs.schema]).add(count, "long").add("overlap", "double")
        )
        queries = (discs if skip_join else base_discs).withColumn(
            "reach", col("extent") + col("radius")
        )
        compute_overlaps = partial(
            _compute_block_overlaps, columns=base_discs.columns, count=count
        )
        return centres.measure(
            queries, [count], compute_overlaps, schema, attach_outlines
        )
    salt = pmod(xxhash64("long", "lat"), lit(shuffle_partitions(discs)))
    disc_buckets = discs.groupBy(key, salt.alias("_lot")).agg(
        collect_list(struct(*discs.columns)).alias("_discs")
    )
    schema = StructType([*discs.schema]).add("overlap", "double")
    return map_batches(
        skew_join(disc_buckets, outlines, key), _compute_listed_overlaps, schema
    )


def find_self_intersections(shapes: DataFrame, key: str) -> DataFrame:
    """Return the `key` of each polygon in which two edges cross.

    Edges that can be ruled out cheaply are filtered first. The rest are compared only within a grid cell: in the cell's
    own partition or, for dense cells, in a skew join that distributes the pairs across tasks.
    """
    cell_sizes = {"x": _default_cell_size("run"), "y": _default_cell_size("rise")}
    candidates = _candidate_crossing_edges(shapes, key, "run", "rise", "edge_count")
    segments = _pieces(candidates.select("*", "edge.*"), *cell_sizes.values())
    for axis, cell_size in cell_sizes.items():
        low, high = (
            bound_fn(f"{axis}0", f"{axis}1") / cell_size
            for bound_fn in (least, greatest)
        )
        segments = segments.withColumn(
            axis, explode(sequence(floor(low - 1e-6), floor(high + 1e-6)))
        )
    cells = materialize(_check_cell_crossings(segments, key, "x", "y"))
    dense_cells = cells.filter("crowded").drop("crowded")
    crossing_keys = cells.filter("NOT crowded").select(key)
    pairs = skew_join(
        dense_cells,
        dense_cells.withColumnRenamed("edge", "other"),
        [key, "x", "y"],
        many_to_many=True,
    )
    return (
        pairs.filter(_edges_cross(col("edge"), col("other")))
        .select(key)
        .union(crossing_keys)
        .distinct()
    )


def polygon_edges(shapes: DataFrame) -> DataFrame:
    """Explode `polygon` into one row per edge, from (`x0`, `y0`) to (`x1`, `y1`), and drop the original column."""
    return shapes.select("*", inline(_extract_edges("polygon"))).drop("polygon")


def _extract_edges(polygon: str) -> Column:
    return flatten(transform(flatten(polygon), ring_edges))


def _edges_cross(first: Column, second: Column) -> Column:
    """Return whether two edges properly intersect; touching does not count."""

    def separates_endpoints(line: Column, other: Column) -> Column:
        def orientation(endpoint: int) -> Column:
            x = other[f"x{endpoint}"] - line["x0"]
            y = other[f"y{endpoint}"] - line["y0"]
            return signum((line["x1"] - line["x0"]) * y - (line["y1"] - line["y0"]) * x)

        return orientation(0) * orientation(1) < 0

    return separates_endpoints(first, second) & separates_endpoints(second, first)


def _candidate_crossing_edges(shapes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each `edge` that may cross another: the crossing edges of small polygons and all edges of larger ones."""
    is_small = col("edge_count") <= _FEW_EDGES
    # A plain explode would make Spark recompute the edge array just to check that it is non-empty.
    pairs = (
        shapes.filter(is_small)
        .withColumn("edges", _extract_edges("polygon"))
        .withColumn("edge", explode_outer("edges"))
        .withColumn("other", explode_outer("edges"))
    )
    crossing_edges = (
        pairs.filter(_edges_cross(col("edge"), col("other")))
        .select(*extra_cols, "edge")
        .distinct()
    )
    unchecked_edges = polygon_edges(shapes.filter(~is_small)).select(
        *extra_cols, struct("x0", "y0", "x1", "y1").alias("edge")
    )
    return crossing_edges.unionByName(unchecked_edges)


def _check_cell_crossings(segments: DataFrame, *cell_cols: str) -> DataFrame:
    """Return a row per crossing in sparse cells, and a row per unchecked `edge` in dense (`crowded`) cells."""
    cell_window = Window.partitionBy(*cell_cols)
    edge = col("edge")
    is_dense = col("crowded")
    return (
        spread(drop_null_keys(segments, cell_cols).select(*cell_cols, edge), *cell_cols)
        .withColumn("crowded", F.count("*").over(cell_window) > _CROWDED_CELL)
        .withColumn("others", collect_list(when(~is_dense, edge)).over(cell_window))
        .withColumn("other", explode_outer("others"))
        .filter(is_dense | _edges_cross(edge, col("other")))
        .select(*cell_cols, is_dense, when(is_dense, edge).alias("edge"))
    )


def _default_cell_size(extent_col: str) -> Column:
    return greatest(_EDGES_PER_CELL * col(extent_col) / col("edge_count"), lit(1e-9))


def _pieces(edges: DataFrame, width: Column, height: Column) -> DataFrame:
    """Split each edge into equal segments no larger than `width` by `height`, dropping zero-length edges."""
    num_segments = ceil(
        greatest(
            F.abs(col("x1") - col("x0")) / width, F.abs(col("y1") - col("y0")) / height
        )
    )
    segments = edges.withColumn("pieces", num_segments).filter(col("pieces") > 0)
    segments = segments.withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    )

    def interpolate(axis: str, endpoint: int) -> Column:
        fraction = (col("piece") + endpoint) / col("pieces")
        return col(f"{axis}0") * (1 - fraction) + col(f"{axis}1") * fraction

    return segments.withColumns(
        {f"{axis}{end}": interpolate(axis, end) for axis in "xy" for end in (0, 1)}
    )


def _north_ray_crossings(points: DataFrame, shapes: DataFrame, key: str) -> DataFrame:
    """Return a row per edge crossed by a northward ray from each point; `turn` sums to 1 inside and 0 outside."""
    x0, y0, x1, y1, long = map(col, ("x0", "y0", "x1", "y1", "long"))
    joined = skew_join(points, shapes.select(key, "polygon"), key, many_to_many=True)
    crosses_ray = when(
        (x0 <= long) != (x1 <= long),
        y0 + (y1 - y0) * (long - x0) / (x1 - x0) > col("lat"),
    )
    crossings = polygon_edges(joined).filter(crosses_ray)
    return crossings.select(*points.columns, signum(x0 - x1).cast("int").alias("turn"))


def _slice_by_edge_count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return slice_batches_by_weight(
        batches, lambda batch: batch["_edges"].to_numpy(), _EDGES_AT_A_TIME
    )


def _clip_to_block(block_queries: DataFrame) -> DataFrame:
    """Trim each copy of a polygon, keeping only the detail within range of its block's discs."""

    def trim_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_by_edge_count(batches):
            low, high = (
                np.array([axis.to_numpy() for axis in batch[name].flatten()])
                for name in ("_low", "_high")
            )
            centre = np.array(_to_long_lat((low + high) / 2))
            block_radius_deg = np.degrees(
                np.arcsin(
                    np.minimum(vector_norms(high - low) / (2 * EARTH_RADIUS_M), 1)
                )
            )
            lat_margin = 1.01 * (
                block_radius_deg + batch["radius"].to_numpy() / METRES_PER_DEGREE
            )
            long_margin = lat_margin / np.cos(
                np.radians(np.minimum(np.abs(centre[1]) + lat_margin, 90))
            )
            margin = np.where(
                np.abs(centre[0]) + long_margin < 180, [long_margin, lat_margin], np.inf
            )
            rings, edge_counts = trim_polygons(
                batch["_rings"], centre - margin, centre + margin
            )
            passthrough = batch.drop_columns(["_rings", "_edges"])
            yield passthrough.append_column("_rings", rings).append_column(
                "_edges", pa.array(edge_counts)
            )

    fields = StructType.fromDDL("_rings array<array<double>>, _edges long")
    return map_batches(
        block_queries,
        trim_batches,
        StructType([*block_queries.drop(*fields.names).schema, *fields]),
    )


def _to_long_lat(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x, y, z = positions
    return np.degrees(np.arctan2(y, x)), np.degrees(np.arctan2(z, np.hypot(x, y)))


def _compute_listed_overlaps(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each polygon's overlap with the discs in its `_discs` list."""
    for batch in _slice_by_edge_count(batches):
        discs = pa.RecordBatch.from_struct_array(batch["_discs"].flatten())
        long, lat, radius = (
            np.asarray(discs[name], float) for name in ("long", "lat", "radius")
        )
        polygon = np.repeat(np.arange(len(batch)), list_lengths(batch["_discs"]))
        fraction, _ = Outlines(batch["_rings"]).shares(
            polygon, long, lat, radius / METRES_PER_DEGREE
        )
        yield discs.append_column(
            "overlap", pa.array(fraction * math.pi * radius * radius)
        ).filter(fraction > 0)


def _compute_block_overlaps(
    tree: PointTree, rows: pa.RecordBatch, columns: list[str], count: str
) -> Iterator[pa.RecordBatch]:
    """Compute each polygon's overlap with the discs centred on the points of one index block."""
    for batch in _slice_by_edge_count([rows]):
        disc_counts, total_overlap = _sum_overlaps(
            tree, batch, tree.points[count].to_numpy()
        )
        totals = batch.select(columns).append_column(count, pa.array(disc_counts))
        yield totals.append_column(
            "overlap", pa.array(total_overlap / np.maximum(disc_counts, 1))
        ).filter(disc_counts > 0)


def _sum_overlaps(
    tree: PointTree, polygons: pa.RecordBatch, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of discs that intersect each polygon and their total overlap area.

    A box of centres is aggregated in one step if all its discs contain the whole polygon, or if none is near an edge.
    """
    outlines = Outlines(polygons["_rings"])
    extent, radius = (
        np.asarray(polygons[name], float) for name in ("extent", "radius")
    )
    (long, lat), disc_area = _to_long_lat(tree.positions), math.pi * radius * radius
    box_counts = tree.totals(counts)
    box_scales = tree.totals(counts * np.cos(np.radians(lat)) * METRES_PER_DEGREE**2)
    disc_counts = np.zeros(len(polygons), np.int64)
    total_overlap = np.zeros(len(polygons))

    def accumulate(
        polygon: np.ndarray, count: np.ndarray, overlaps: np.ndarray
    ) -> None:
        np.add.at(disc_counts, polygon, count * (overlaps > 0))
        np.add.at(total_overlap, polygon, overlaps.clip(0, count * disc_area[polygon]))

    def aggregate_and_prune(
        level: int, polygon: np.ndarray, box_idx: np.ndarray, max_distance: np.ndarray
    ) -> np.ndarray:
        pruned = max_distance <= (radius - extent)[polygon]
        covered = polygon[pruned]
        covering_boxes = box_idx[pruned]
        accumulate(
            covered,
            box_counts[level][covering_boxes],
            outlines.square_degrees[covered] * box_scales[level][covering_boxes],
        )

        point_idx = box_idx * tree.sizes[level]
        probe_radius = radius[polygon]
        to_probe = ~pruned
        if level:
            # Probe with one larger disc that contains all the box's discs, even where their projections are narrower.
            low, high = tree.corners[level]
            diagonal = vector_norms(high - low)
            first_lat = np.radians(np.abs(lat[:: tree.sizes[level]]))
            distortion = np.cos(first_lat) / np.cos(
                np.minimum(first_lat + 2 * diagonal / EARTH_RADIUS_M, math.pi / 2)
            )
            probe_radius = (
                (probe_radius + diagonal[box_idx]) * 1.01 * distortion[box_idx]
            )
            to_probe &= probe_radius < extent[polygon]
        if to_probe.any():
            polygon = polygon[to_probe]
            count = box_counts[level][box_idx[to_probe]]
            point_idx = point_idx[to_probe]
            fraction, hits_edge = outlines.shares(
                polygon,
                long[point_idx],
                lat[point_idx],
                probe_radius[to_probe] / METRES_PER_DEGREE,
            )
            pruned[to_probe] = is_uniform = ~hits_edge | (level == 0)
            accumulate(
                polygon, count, is_uniform * count * fraction * disc_area[polygon]
            )
        return pruned

    for level, polygon, point_idx, distance in tree.walk(
        polygons, extent + radius, aggregate_and_prune
    ):
        if not level:
            aggregate_and_prune(level, polygon, point_idx, distance)
    return disc_counts, total_overlap
