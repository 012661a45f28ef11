"""Rasterize polygons and points into Web Mercator map tiles.

Features are converted to horizontal pixel runs, and runs to 64-pixel bitmasks. Masks are merged with a bitwise OR,
which is applied map-side before the shuffle. Each tile is therefore built from at most 1,024 masks per layer, even the
zoom 0 tile that contains every feature.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    atan,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    degrees,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lead,
    least,
    lit,
    radians,
    sequence,
    signum,
    sinh,
    tan,
    when,
)

from greenledger.operators.arrays import map_batches
from greenledger.operators.polygons import polygon_edges
from greenledger.operators.sizing import spread
from greenledger.sources.workspace import materialize

TILE_PIXELS = 256
TILE_KEY = ("zoom", "tile_x", "tile_y")

_MASK_PIXELS = 64
_MASKS_PER_ROW = TILE_PIXELS // _MASK_PIXELS
# Slightly beyond the maximum latitude of the Web Mercator extent.
_LATITUDE_LIMIT = 86.0
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def polygon_runs(shapes: DataFrame, key: str, zooms: Sequence[int]) -> DataFrame:
    """Return runs [`first`, `beyond`) of pixels centred inside a `polygon`, per `layer`, `zoom` and `row`.

    Edges are linear in longitude and latitude, so intersections are computed at each scanline's true latitude.
    """
    x0, y0, x1, y1 = map(col, ("x0", "y0", "x1", "y1"))
    # Project each edge once, before exploding by zoom level.
    y_bounds = {
        "top": _latitude_to_mercator_y(greatest(y0, y1)),
        "bottom": _latitude_to_mercator_y(least(y0, y1)),
    }
    top, bottom = map(col, y_bounds)
    latitude = degrees(
        atan(sinh(math.pi * (1 - 2 * (col("row") + 0.5) / _world_pixels())))
    )
    fraction = least(greatest((latitude - y0) / (y1 - y0), lit(0.0)), lit(1.0))
    crossings = (
        _explode_zooms(
            polygon_edges(shapes.select(key, "layer", "polygon")).withColumns(y_bounds),
            zooms,
        )
        .withColumns(
            {name: _first_pixel_index(col(name) * _world_pixels()) for name in y_bounds}
        )
        .withColumn("row", explode(when(top < bottom, sequence(top, bottom - 1))))
        .withColumns(
            {
                "first": _first_pixel_index(
                    _longitude_to_pixel_x(x0 + (x1 - x0) * fraction)
                ),
                "turn": signum(y0 - y1),
            }
        )
        .select(key, "layer", "zoom", "row", "first", "turn")
    )
    scanline_window = Window.partitionBy(key, "zoom", "row").orderBy("first")
    return (
        spread(crossings, key, "zoom", "row")
        .withColumns(
            {
                "winding": F.sum("turn").over(scanline_window),
                "beyond": lead("first").over(scanline_window),
            }
        )
        .filter("winding > 0 AND first < beyond")
        .select("layer", "zoom", "row", "first", "beyond")
    )


def point_runs(points: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Return a one-pixel run per `long` and `lat`, in the `polygon_runs` format. Out-of-bounds points are dropped."""
    row = floor(col("south") * _world_pixels())
    first = floor(_longitude_to_pixel_x(col("long")))
    projected = _explode_zooms(
        points.dropna(subset=["long", "lat"]).withColumn(
            "south", _latitude_to_mercator_y(col("lat"))
        ),
        zooms,
    )
    pixels = projected.select(
        "layer",
        "zoom",
        row.alias("row"),
        first.alias("first"),
        (first + 1).alias("beyond"),
    )
    return pixels.filter(
        (least("row", "first") >= 0) & (greatest("row", "first") < _world_pixels())
    )


def layer_masks(runs: DataFrame, layers: Iterable[str]) -> DataFrame:
    """Aggregate runs into 64-pixel segments, each with its tile key, index (`place`) and one bitmask per layer."""
    offset = col("stretch") * _MASK_PIXELS
    start = greatest(col("first") - offset, lit(0))
    end = least(col("beyond") - offset, lit(_MASK_PIXELS))
    segments = expr(
        f"sequence(first div {_MASK_PIXELS}, (beyond - 1) div {_MASK_PIXELS})"
    )
    return (
        runs.withColumn("stretch", explode(segments))
        .withColumns({"first": start.cast("int"), "beyond": end.cast("int")})
        .withColumn(
            "mask",
            expr(
                f"shiftleft(-1L, first) & shiftrightunsigned(-1L, {_MASK_PIXELS} - beyond)"
            ),
        )
        .groupBy(
            "zoom",
            expr(f"int(stretch div {_MASKS_PER_ROW})").alias("tile_x"),
            expr(f"int(row div {TILE_PIXELS})").alias("tile_y"),
            expr(
                f"row % {TILE_PIXELS} * {_MASKS_PER_ROW} + stretch % {_MASKS_PER_ROW}"
            ).alias("place"),
        )
        .agg(
            *(
                bit_or(when(col("layer") == name, col("mask")).otherwise(0)).alias(name)
                for name in layers
            )
        )
    )


def draw_tiles(masks: DataFrame, colours: Mapping[str, str]) -> DataFrame:
    """Render `layer_masks` output to one `png` per tile, with `<layer>_pixels` counts, sorted by tile key.

    `colours` are hexadecimal RGB. Later layers are drawn over earlier ones, and the background is transparent.
    """
    palette = bytes(3) + bytes.fromhex("".join(colours.values()))
    counts = (F.sum(bit_count(name)).alias(f"{name}_pixels") for name in colours)
    # Materialize because range partitioning reads its input twice.
    by_tile = materialize(masks).repartitionByRange(*TILE_KEY)
    tiles = by_tile.groupBy(*TILE_KEY).agg(
        *counts, flatten(collect_list(array("place", *colours))).alias("masks")
    )

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_segments = (
                tile.values.to_numpy().reshape(-1, len(palette) // 3)
                for tile in batch["masks"]
            )
            images = pa.array(
                [_encode_png(_render_pixels(rows), palette) for rows in tile_segments],
                pa.binary(),
            )
            yield batch.drop_columns("masks").append_column("png", images)

    return map_batches(
        tiles.sortWithinPartitions(*TILE_KEY),
        render,
        tiles.drop("masks").schema.add("png", "binary"),
    )


def _explode_zooms(df: DataFrame, zooms: Sequence[int]) -> DataFrame:
    return df.withColumn("zoom", explode(lit(list(zooms))))


def _world_pixels() -> Column:
    return expr(f"shiftleft({TILE_PIXELS}L, zoom)")


def _longitude_to_pixel_x(longitude: Column) -> Column:
    return (longitude / 360 + 0.5) * _world_pixels()


def _latitude_to_mercator_y(latitude: Column) -> Column:
    """Convert a latitude to normalized Web Mercator y (0 at the map's north edge, 1 at its south edge)."""
    clamped = least(greatest(latitude, lit(-_LATITUDE_LIMIT)), lit(_LATITUDE_LIMIT))
    return 0.5 - asinh(tan(radians(clamped))) / (2 * math.pi)


def _first_pixel_index(position: Column) -> Column:
    return least(greatest(ceil(position - 0.5), lit(0)), _world_pixels())


def _render_pixels(segments: np.ndarray) -> np.ndarray:
    """Build a tile's palette indices from rows holding a segment index and one bitmask per layer."""
    segment_indices, *layers = segments.T
    canvas = np.zeros((TILE_PIXELS * _MASKS_PER_ROW, _MASK_PIXELS), np.uint8)
    for colour, masks in enumerate(layers, 1):
        bits = np.unpackbits(
            masks.astype("<i8").view(np.uint8), bitorder="little"
        ).reshape(-1, _MASK_PIXELS)
        canvas[segment_indices] = np.where(bits, colour, canvas[segment_indices])
    return canvas.reshape(TILE_PIXELS, TILE_PIXELS)


def _encode_png(pixels: np.ndarray, palette: bytes) -> bytes:
    """Encode an indexed PNG whose first colour is transparent. Each scanline starts with filter type 0 (none)."""
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", TILE_PIXELS, TILE_PIXELS, 8, 3, 0, 0, 0),
        b"PLTE" + palette,
        b"tRNS\0",
        b"IDAT" + zlib.compress(np.pad(pixels, ((0, 0), (1, 0))).tobytes()),
        b"IEND",
    )
    return _PNG_SIGNATURE + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )
