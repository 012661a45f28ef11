"""Export the pressure map as GeoJSON layers and raster tiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    expr,
    flatten,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from greenledger.functions.grid import in_grid_range
from greenledger.functions.numbers import (
    M2_PER_HECTARE,
    or_zero,
    parse_int,
    ratio,
    weighted_sum,
)
from greenledger.operators.joins import skew_join
from greenledger.operators.raster import (
    draw_tiles,
    layer_masks,
    point_runs,
    polygon_runs,
)
from greenledger.operators.reprojection import reproject_points
from greenledger.operators.reshape import stack_tables
from greenledger.plans.emissions.tables import (
    emitter_totals,
    read_releases_and_facilities,
)
from greenledger.plans.pressure.overlay import EmitterZones, geolocate_emitters
from greenledger.plans.sites.tables import has_polygon, read_boundaries, register_rows
from greenledger.plans.trees.tables import SOUTHING, WESTING, read_grid_trees
from greenledger.session import run_concurrently
from greenledger.sources.raw import read_raw
from greenledger.sources.store import OutputStore, OutputTarget
from greenledger.sources.workspace import materialize

MAX_ZOOM = 10
# Layer colours in draw order: sites (index of 0, up to 1, above 1), then emitters, then trees.
TILE_COLOURS = {
    "none": "b8e186",
    "partial": "fdb863",
    "cumulative": "d7301f",
    "emitter": "3f007d",
    "tree": "00441b",
}


def map_layers_export(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Export the three map layers as GeoJSON and return the saved features with their bounding boxes.

    Each feature has a `code`, `name` and `value`. The value is the pressure index for site polygons, air
    emissions in kilograms for emitters, and the tree count for protected tree objects.
    """
    store = OutputStore.for_job(spark, input_dir, output_dir)
    layers = _read_layers(spark, input_dir)
    export_tasks = (
        partial(store.save_geojson, name, _to_geojson_features(*layer))
        for name, layer in layers.items()
    )
    saved_layers = dict(zip(layers, run_concurrently(spark, *export_tasks)))
    return stack_tables(
        {
            name: _flatten_features(layers[name][0], features)
            for name, features in saved_layers.items()
        },
        label="layer",
    )


def pressure_map_tiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: OutputTarget = None,
    max_zoom: int = MAX_ZOOM,
) -> DataFrame:
    """Render Web Mercator tiles from zoom 0 to `max_zoom` and return pixel counts per tile and colour.

    Writes one `png` per non-empty tile to `pressure_map_tiles`, keyed by `zoom`, `tile_x` and `tile_y`. A pixel
    whose centre lies in multiple sites uses their highest index. Emitters and trees are drawn on top of the sites
    but do not reduce the site pixel counts.
    """
    layers = {
        name: features for name, (_, features) in _read_layers(spark, input_dir).items()
    }
    zooms = range(max_zoom + 1)
    index = col("value")
    coordinates = col("coordinates")
    band = when(index == 0, "none").when(index > 1, "cumulative").otherwise("partial")
    sites = materialize(
        layers["sites"].select(
            "code", band.alias("layer"), coordinates.alias("polygon")
        )
    )
    long_lat = coordinates[0].alias("long"), coordinates[1].alias("lat")
    points = stack_tables(
        {name: layers[f"{name}s"].select(*long_lat) for name in ("emitter", "tree")},
        label="layer",
    )

    masks = layer_masks(
        polygon_runs(sites, "code", zooms).union(
            point_runs(materialize(points), zooms)
        ),
        TILE_COLOURS,
    )
    exclusive_masks = {
        "none": expr("none & ~(partial | cumulative)"),
        "partial": expr("partial & ~cumulative"),
    }
    tiles = draw_tiles(masks.withColumns(exclusive_masks), TILE_COLOURS)
    return (
        OutputStore.for_job(spark, input_dir, output_dir)
        .save_table("pressure_map_tiles", tiles)
        .drop("png")
    )


def _read_layers(
    spark: SparkSession, input_dir: str
) -> dict[str, tuple[str, DataFrame]]:
    """Return each layer's geometry type and its features as `code`, `name`, `value` and `coordinates`."""
    emitters = materialize(
        geolocate_emitters(
            emitter_totals(*read_releases_and_facilities(spark, input_dir))
        )
    )
    grid_trees = read_grid_trees(spark, input_dir).filter(
        in_grid_range(SOUTHING, WESTING)
    )
    trees = reproject_points(grid_trees, SOUTHING, WESTING)
    coordinates = array("long", "lat")
    layers = {
        "sites": (
            "MultiPolygon",
            _read_site_shapes_with_index(spark, input_dir, EmitterZones(emitters)),
        ),
        "emitters": (
            "Point",
            emitters.select("icp", "provozovna", "celkem_mnozstvi", coordinates),
        ),
        "trees": (
            "Point",
            trees.select("kod", "nazev", parse_int("pocet_skutecny"), coordinates),
        ),
    }
    return {
        name: (kind, df.toDF("code", "name", "value", "coordinates"))
        for name, (kind, df) in layers.items()
    }


def _read_site_shapes_with_index(
    spark: SparkSession, input_dir: str, zones: EmitterZones
) -> DataFrame:
    shapes = read_boundaries(spark, input_dir).filter(has_polygon())
    weighted_area = weighted_sum("weight", "overlap_ha").alias("vaha_area")
    register = register_rows(read_raw(spark, input_dir, "protected_sites"), "sitename")
    index = or_zero(ratio("vaha_area", col("area_m2") / M2_PER_HECTARE))
    # Union names and overlaps first so that the large polygon column goes through only one join.
    attributes = zones.overlay_boundaries(shapes).unionByName(
        _names_by_code(shapes, register), allowMissingColumns=True
    )
    # Repartition first: with few rows per site, sort-based partial aggregation before the shuffle only wastes memory.
    per_site = (
        attributes.repartition("sitecode")
        .groupBy("sitecode")
        .agg(F.max("sitename").alias("sitename"), weighted_area)
    )
    return shapes.join(per_site, "sitecode", "left").select(
        "sitecode", "sitename", index, "polygon"
    )


def _names_by_code(shapes: DataFrame, register: DataFrame) -> DataFrame:
    """Return a `sitename` lookup keyed by normalized `sitecode` and by each variant used in the boundaries."""
    code_variants = materialize(
        shapes.select("sitecode", "site_key").filter(col("sitecode") != col("site_key"))
    )
    normalized_register = register.withColumn("sitecode", col("site_key"))
    return normalized_register.unionByName(
        skew_join(code_variants, register, "site_key")
    ).select("sitecode", "sitename")


def _to_geojson_features(kind: str, df: DataFrame) -> DataFrame:
    return df.select(
        lit("Feature").alias("type"),
        struct(lit(kind).alias("type"), "coordinates").alias("geometry"),
        struct("code", "name", "value").alias("properties"),
    )


def _flatten_features(kind: str, features: DataFrame) -> DataFrame:
    coordinates = col("geometry.coordinates")
    points = array(coordinates) if kind == "Point" else flatten(flatten(coordinates))
    longs = transform(points, lambda point: point[0])
    lats = transform(points, lambda point: point[1])
    return features.select(
        "properties.code",
        "properties.name",
        col("properties.value").cast("double").alias("value"),
        to_json("geometry").alias("geometry"),
        array_min(longs).alias("west"),
        array_min(lats).alias("south"),
        array_max(longs).alias("east"),
        array_max(lats).alias("north"),
    )
