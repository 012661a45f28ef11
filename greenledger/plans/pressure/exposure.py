"""Proximity reports for emitters near protected sites and trees."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, when

from greenledger.functions.geometry import (
    EARTH_RADIUS_M,
    chord_to_arc,
    to_earth_centred,
    is_valid_lat_long,
)
from greenledger.functions.grid import in_grid_range
from greenledger.functions.numbers import (
    or_zero,
    parse_decimal_comma,
    parse_decimal_point,
)
from greenledger.operators.proximity import PointIndex
from greenledger.plans.emissions.tables import (
    emitter_totals,
    read_releases_and_facilities,
)
from greenledger.plans.trees.tables import read_grid_trees, tree_points
from greenledger.sources.raw import read_raw
from greenledger.sources.workspace import materialize


def emission_tree_grid(
    spark: SparkSession, input_dir: str, cell_m: float = 10_000.0
) -> DataFrame:
    """Aggregate emitter counts, air emissions and protected tree object counts by national grid cell."""
    points = _read_grid_emitters(spark, input_dir).unionByName(
        tree_points(read_grid_trees(spark, input_dir)), allowMissingColumns=True
    )
    return (
        points.filter(in_grid_range("x", "y"))
        .groupBy(
            *(
                floor(col(axis) / cell_m).cast("int").alias(f"cell_{axis}")
                for axis in "xy"
            )
        )
        .agg(
            count("amount").alias("emitters"),
            or_zero(F.sum("amount")).alias("total_amount"),
            count_distinct("kod").alias("tree_objects"),
        )
    )


def site_nearest_facility(
    spark: SparkSession, input_dir: str, max_distance_m: float = 10_000.0
) -> DataFrame:
    """Return every site with the nearest registered facility within `max_distance_m` of its centre, if any."""
    facilities = (
        read_raw(spark, input_dir, "facilities")
        .withColumns(
            {
                "lat": parse_decimal_comma("wgs84y"),
                "long": parse_decimal_comma("wgs84x"),
            }
        )
        .filter(is_valid_lat_long("lat", "long"))
        .groupBy(*to_earth_centred("lat", "long"))
        .agg(F.min("icp").alias("icp"))
    )
    sites = (
        read_raw(spark, input_dir, "protected_sites")
        .withColumns(
            {
                "lat": parse_decimal_point("latitude"),
                "long": parse_decimal_point("longitude"),
            }
        )
        .select(
            "sitecode",
            *to_earth_centred(
                when(is_valid_lat_long("lat", "long"), col("lat")), "long"
            ),
        )
    )
    max_chord_m = (
        2
        * EARTH_RADIUS_M
        * math.sin(min(max_distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )
    nearest = PointIndex(facilities, "xyz", reach=max_chord_m).nearest(sites, "icp")
    return nearest.select(
        "sitecode", "icp", chord_to_arc("distance").alias("distance_m")
    )


def tree_emitter_exposure(
    spark: SparkSession, input_dir: str, radius_m: float = 1000.0
) -> DataFrame:
    """Summarize emitters within `radius_m` of each tree with coordinates: count, air emissions and nearest distance."""
    emitter_locations = (
        _read_grid_emitters(spark, input_dir)
        .filter(col("amount") > 0)
        .dropna()
        .groupBy("x", "y")
        .agg(
            count("*").alias("emitters"),
            F.sum("amount").alias("amount"),
            F.min("icp").alias("icp"),
        )
    )
    index = PointIndex(emitter_locations, "xy", reach=radius_m)
    trees = materialize(tree_points(read_grid_trees(spark, input_dir)).distinct())
    totals = (
        index.within(trees, ["emitters", "amount"])
        .groupBy(*trees.columns)
        .agg(F.sum("emitters").alias("emitters"), F.sum("amount").alias("amount"))
    )
    return (
        index.nearest(trees, "icp")
        .join(totals, trees.columns, "left")
        .select(
            *trees.columns,
            or_zero("emitters").alias("emitters"),
            or_zero("amount").alias("total_amount"),
            col("distance").alias("nearest_m"),
        )
    )


def _read_grid_emitters(spark: SparkSession, input_dir: str) -> DataFrame:
    emitters = emitter_totals(*read_releases_and_facilities(spark, input_dir))
    return emitters.selectExpr(
        "icp",
        "jtsk_x_provozovna AS x",
        "jtsk_y_provozovna AS y",
        "celkem_mnozstvi AS amount",
    )
