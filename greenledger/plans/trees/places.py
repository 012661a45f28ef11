"""Spatial analysis of trees: group extents, grove clustering and nearest-municipality lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hypot,
    lit,
    rint,
    struct,
    when,
)

from greenledger.functions.geometry import (
    arc_to_chord,
    chord_to_arc,
    to_earth_centred,
    is_valid_lat_long,
)
from greenledger.functions.grid import (
    parse_coordinate_block,
    extract_coordinate_blocks,
    in_grid_range,
)
from greenledger.functions.numbers import parse_decimal_point
from greenledger.functions.text import is_blank, normalized
from greenledger.operators.chaining import cluster_points_by_distance
from greenledger.operators.joins import skew_join
from greenledger.operators.proximity import PointIndex, nearest_broadcast_join
from greenledger.operators.reprojection import reproject_points
from greenledger.plans.sites.tables import site_discs
from greenledger.plans.trees.tables import (
    MUNICIPALITY,
    SOUTHING,
    WESTING,
    locate_municipalities,
    object_tree_count,
    read_gazetteer,
    read_grid_trees,
    tree_points,
    drop_footer,
)
from greenledger.sources.raw import read_raw
from greenledger.sources.workspace import materialize

_CENTIMETRES = 100
# Only sets the cell size of the spatial index; larger sites start at coarser cells.
_USUAL_SITE_RADIUS_M = 2000.0
# Spatial index layers for single-point and multi-point objects.
_SINGLE, _SCATTERED = 1, 2


def tree_group_extent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each object's distinct point count, centroid and bounding box diagonal from all coordinate blocks."""
    points_df = _extract_distinct_points(_read_objects(spark, input_dir))
    return points_df.groupBy("kod").agg(
        count("*").alias("points"),
        avg("x").alias("centre_x"),
        avg("y").alias("centre_y"),
        hypot(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("extent_m"),
    )


def tree_groves(
    spark: SparkSession, input_dir: str, max_gap_m: float = 50.0
) -> DataFrame:
    """Cluster objects with coordinates into groves: connected components of neighbours at most `max_gap_m` apart."""
    # The register has centimetre precision, so integer centimetres make the distance comparison exact.
    points_df = tree_points(read_grid_trees(spark, input_dir)).select(
        col("kod").alias("node"),
        *(rint(col(axis) * _CENTIMETRES).cast("long").alias(axis) for axis in "xy")
    )
    clusters_df = cluster_points_by_distance(
        points_df.filter(col("node") != ""), round(max_gap_m * _CENTIMETRES)
    )
    return clusters_df.toDF("kod", "grove", "grove_objects")


def tree_nearest_municipality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each tree's nearest municipality and flag whether it matches the one in the register."""
    latitude = parse_decimal_point("lat_obec")
    longitude = parse_decimal_point("long_obec")
    municipalities_df = (
        locate_municipalities(*read_gazetteer(spark, input_dir))
        .filter(col(MUNICIPALITY).isNotNull() & is_valid_lat_long(latitude, longitude))
        .groupBy(*to_earth_centred(latitude, longitude))
        .agg(F.min(normalized(MUNICIPALITY)).alias("nearest"))
    )
    grid = (
        read_grid_trees(spark, input_dir)
        .select("kod", col(MUNICIPALITY).alias("stated"), SOUTHING, WESTING)
        .filter(in_grid_range(SOUTHING, WESTING))
        .distinct()
    )
    points_df = reproject_points(grid, SOUTHING, WESTING).select(
        *grid.columns, *to_earth_centred("lat", "long")
    )
    return nearest_broadcast_join(
        points_df, municipalities_df, "xyz", "nearest"
    ).select(
        "kod",
        "stated",
        col(SOUTHING).alias("x"),
        col(WESTING).alias("y"),
        "nearest",
        chord_to_arc("distance").alias("distance_m"),
        (col("nearest") == col("stated")).eqNullSafe(True).alias("agrees"),
    )


def trees_in_protected_sites(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the objects and individual trees in each protected site that contains protected trees.

    A site is approximated by a disc of equal area. An object is counted once for each site that contains any point in
    its coordinate blocks. Its tree count is split evenly across its distinct points within the grid range, so a site
    containing a third of an avenue's points is allocated a third of its `trees`.
    """
    register = _read_objects(spark, input_dir)
    points = materialize(
        _extract_distinct_points(register).filter(in_grid_range("x", "y"))
    )
    counts = (
        points.groupBy("kod")
        .count()
        .join(register.groupBy("kod").agg(object_tree_count().alias("trees")), "kod")
    )
    points = materialize(
        reproject_points(skew_join(points, counts, "kod"), "x", "y").select(
            "kod",
            struct(*to_earth_centred("lat", "long")).alias("point"),
            when(col("count") == 1, _SINGLE).otherwise(_SCATTERED).alias("layer"),
            (col("trees") / col("count")).alias("trees"),
        )
    )
    is_single = col("layer") == _SINGLE
    point_totals_df = points.groupBy("point.x", "point.y", "point.z", "layer").agg(
        count_if(is_single).alias("objects"), F.sum("trees").alias("trees")
    )

    # Single-point objects can be pre-aggregated per cell. The rest are matched per point to avoid double counting.
    sites_df = site_discs(read_raw(spark, input_dir, "protected_sites"))
    radius_queries_df = (
        materialize(
            sites_df.select("sitecode", *"xyz", arc_to_chord("radius").alias("reach"))
        )
        .withColumn("layer", explode(lit([_SINGLE, _SCATTERED])))
        .withColumn("lump_within", when(is_single, col("reach")).otherwise(-1.0))
    )
    spatial_index = PointIndex(
        point_totals_df, "xyz", reach=_USUAL_SITE_RADIUS_M, layer="layer"
    )
    matches_df = materialize(
        spatial_index.within(radius_queries_df, ["objects", "trees"])
    )
    multi_point_matches_df = skew_join(
        matches_df.filter(~is_single).select("sitecode", "point"),
        points.filter(~is_single),
        "point",
        many_to_many=True,
    )
    return (
        matches_df.select("sitecode", "objects", "trees")
        .unionByName(
            multi_point_matches_df.select("sitecode", "kod"), allowMissingColumns=True
        )
        .groupBy("sitecode")
        .agg(
            (F.sum("objects") + count_distinct("kod")).alias("objects"),
            F.sum("trees").alias("trees"),
        )
    )


def _read_objects(spark: SparkSession, input_dir: str) -> DataFrame:
    register_df = drop_footer(read_raw(spark, input_dir, "tree_register"))
    return register_df.filter(~is_blank("kod")).withColumn("kod", normalized("kod"))


def _extract_distinct_points(register_df: DataFrame) -> DataFrame:
    """Extract each object's distinct (`x`, `y`) points from all coordinate blocks across its rows."""
    x, y = parse_coordinate_block("block")
    blocks_df = register_df.select(
        "kod", explode(extract_coordinate_blocks("souradnice")).alias("block")
    )
    return blocks_df.select("kod", x.alias("x"), y.alias("y")).dropna().distinct()
