"""Site boundary validation and net protected area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    flatten,
    isnull,
    lit,
    nullif,
    when,
)

from greenledger.functions.geometry import is_valid_lat_long
from greenledger.functions.numbers import (
    HECTARES_PER_KM2,
    M2_PER_HECTARE,
    parse_decimal_point,
    sum_where,
)
from greenledger.functions.text import normalized
from greenledger.operators.joins import skew_join
from greenledger.operators.polygon_union import union_area
from greenledger.operators.polygons import points_in_polygons, find_self_intersections
from greenledger.plans.pressure.tables import BIRD_AREAS, HABITAT_SITES, site_kinds
from greenledger.plans.sites.tables import (
    has_polygon,
    known_area_ha,
    read_boundaries,
    register_rows,
)
from greenledger.plans.threats.taxonomy import country_of
from greenledger.sources.raw import read_raw
from greenledger.sources.workspace import materialize

_ALL_SITES = "ALL"


def site_boundary_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each boundary before use and compare it with the area and centre in the register.

    `status` is UNREADABLE, CROSSING (self-intersecting) or OK. Registered sites without a boundary
    are reported as MISSING.
    """
    sites = read_raw(spark, input_dir, "protected_sites")
    boundaries = read_boundaries(spark, input_dir)
    stated_ha = nullif(known_area_ha(), lit(0.0)).alias("stated_ha")
    centre_cols = parse_decimal_point("latitude").alias("lat"), parse_decimal_point(
        "longitude"
    ).alias("long")
    num_parts = array_size("polygon")
    num_rings = array_size(flatten("polygon"))
    boundary_sites = boundaries.select(
        "sitecode",
        "site_key",
        "area_m2",
        num_parts.alias("parts"),
        (num_rings - num_parts).alias("holes"),
    )
    boundary_sites = materialize(
        skew_join(
            boundary_sites,
            register_rows(sites, stated_ha, *centre_cols),
            "site_key",
            "left",
        )
    )

    shapes = boundaries.filter(has_polygon())
    can_check_centre = has_polygon() & is_valid_lat_long("lat", "long")
    check_results = {
        "on_land": points_in_polygons(
            boundary_sites.filter(can_check_centre).select("sitecode", "long", "lat"),
            shapes,
            "sitecode",
        ),
        "crosses": find_self_intersections(shapes, "sitecode"),
    }
    for flag, flagged_sites in check_results.items():
        boundary_sites = boundary_sites.join(
            flagged_sites.select("sitecode", lit(True).alias(flag)), "sitecode", "left"
        )
    measured_ha = col("area_m2") / M2_PER_HECTARE
    audited = boundary_sites.select(
        "sitecode",
        when(~has_polygon(), "UNREADABLE")
        .when(col("crosses"), "CROSSING")
        .otherwise("OK")
        .alias("status"),
        col("register_code").isNotNull().alias("registered"),
        *("stated_ha", "parts", "holes"),
        measured_ha.alias("measured_ha"),
        (measured_ha / col("stated_ha")).alias("area_ratio"),
        when(can_check_centre, col("on_land").isNotNull()).alias("centre_inside"),
    )
    missing = sites.join(
        boundaries.select("site_key"),
        normalized("sitecode") == col("site_key"),
        "left_anti",
    )
    missing = missing.select(
        "sitecode",
        lit("MISSING").alias("status"),
        lit(True).alias("registered"),
        stated_ha,
    )
    return audited.unionByName(missing, allowMissingColumns=True)


def net_protected_area(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the union area of site polygons per country, for all sites, bird areas and habitat sites.

    Union areas count overlaps once and are accurate to within 0.1%. `summed_km2` is the plain sum, for comparison.
    A site's country is derived from its site code prefix.
    """
    register = register_rows(
        read_raw(spark, input_dir, "protected_sites"), site_kinds().alias("kinds")
    )
    shapes = (
        read_boundaries(spark, input_dir)
        .filter(has_polygon())
        .select("*", country_of("site_key"))
    )
    kinds = array_append(coalesce("kinds", array()), _ALL_SITES)
    shapes_by_kind = skew_join(
        shapes, materialize(register), "site_key", "left"
    ).withColumn("kind", explode(kinds))

    area_km2 = col("area_m2") / (M2_PER_HECTARE * HECTARES_PER_KM2)
    kind_by_column = {
        "net_km2": _ALL_SITES,
        "bird_km2": BIRD_AREAS,
        "habitat_km2": HABITAT_SITES,
    }
    return (
        union_area(shapes_by_kind, ["country_code", "kind"])
        .unionByName(shapes.select("country_code", "area_m2"), allowMissingColumns=True)
        .groupBy("country_code")
        .agg(
            count_if(isnull("kind")).alias("sites"),
            sum_where(isnull("kind"), area_km2).alias("summed_km2"),
            *(
                sum_where(col("kind") == kind, area_km2).alias(name)
                for name, kind in kind_by_column.items()
            ),
        )
    )
