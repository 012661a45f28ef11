"""Spatial overlay of emitter buffer zones on protected sites, without a desktop GIS.

Each zone is a disc whose radius grows with the emitter's size class. Sites use their boundary polygon.
The register has only a centre and an area, so sites without a boundary fall back to an equal-area disc.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, explode_outer, lit

from greenledger.functions.geometry import (
    arc_to_chord,
    chord_to_arc,
    disc_overlap_area,
    to_earth_centred,
    is_valid_lat_long,
)
from greenledger.functions.numbers import M2_PER_HECTARE, or_zero, weighted_sum
from greenledger.functions.text import normalized
from greenledger.operators.joins import skew_join
from greenledger.operators.polygons import OUTLINE, bounding_circles, overlap_with_discs
from greenledger.operators.proximity import PointIndex
from greenledger.plans.emissions.sizes import SIZE_WEIGHTS, size_class, size_weight
from greenledger.plans.emissions.tables import (
    emitter_totals,
    read_releases_and_facilities,
)
from greenledger.plans.pressure.tables import site_kinds
from greenledger.plans.sites.tables import (
    has_polygon,
    known_area_ha,
    read_boundaries,
    register_rows,
    site_discs,
)
from greenledger.sources.raw import read_raw
from greenledger.sources.workspace import materialize

# Minimum total emissions for medium and large emitters, and the zone radius per unit of weight.
SIZE_THRESHOLDS_KG = (100_000.0, 10_000_000.0)
ZONE_RADIUS_M = 1000.0


def geolocate_emitters(emitters: DataFrame) -> DataFrame:
    """Add `lat` and `long`, keeping only emitters with positive emissions and valid coordinates."""
    with_coordinates = emitters.withColumns(
        {"lat": col("wgs84_y_provozovna"), "long": col("wgs84_x_provozovna")}
    )
    return with_coordinates.filter(
        (col("celkem_mnozstvi") > 0) & is_valid_lat_long("lat", "long")
    )


class EmitterZones:
    """Buffer zones of all emitters with positive emissions and valid coordinates.

    Both overlay methods return one row per `sitecode` and emitter `weight`, with the number of intersecting
    `zones` and their summed overlap area, `overlap_ha`.
    """

    def __init__(
        self,
        emitters: DataFrame,
        thresholds: Sequence[float] = SIZE_THRESHOLDS_KG,
        zone_radius: float = ZONE_RADIUS_M,
    ):
        zone_centres = (
            geolocate_emitters(emitters)
            .groupBy(
                *to_earth_centred("lat", "long"),
                size_weight("celkem_mnozstvi", thresholds).alias("weight"),
            )
            .agg(count("*").alias("zones"))
        )
        self._zone_radius = zone_radius
        self._index = PointIndex(
            zone_centres, "xyz", reach=2 * zone_radius, layer="weight"
        )

    def overlay_discs(self, discs: DataFrame) -> DataFrame:
        """Overlay the zones on the output of `site_discs`.

        When one disc contains the other, the overlap is independent of distance. Those emitters are aggregated
        per grid cell, so a site is only paired individually with emitters whose zone crosses its edge.
        """
        site_radius = col("radius")
        zone_radius = col("zone_radius")
        discs = discs.select("sitecode", *"xyz", site_radius)
        candidates = self._near(
            discs,
            reach=arc_to_chord(site_radius + zone_radius),
            lump_within=arc_to_chord(F.abs(site_radius - zone_radius)),
        )
        overlaps = candidates.filter(col("distance") < col("reach")).withColumn(
            "apart", chord_to_arc("distance")
        )
        return self._totals(
            overlaps.withColumn(
                "overlap", disc_overlap_area(site_radius, zone_radius, col("apart"))
            )
        )

    def overlay_boundaries(self, shapes: DataFrame) -> DataFrame:
        """Overlay the zones on the parsed polygons from `read_boundaries`, handling holes and multipart geometries.

        Zones that contain an entire site, or lie far from its edges, are processed in aggregate.
        """
        circles = bounding_circles(shapes, "sitecode", *OUTLINE).withColumnRenamed(
            "radius", "extent"
        )
        discs = self._per_class(circles).withColumnRenamed("zone_radius", "radius")
        return self._totals(
            overlap_with_discs(
                discs, shapes, "sitecode", centres=self._index, count="zones"
            )
        )

    def _near(self, sites: DataFrame, reach: Column, lump_within: Column) -> DataFrame:
        """Find the `zones` within `reach` of each site, using one radius query per size class."""
        queries = self._per_class(sites).withColumns(
            {"reach": reach, "lump_within": lump_within}
        )
        return self._index.within(queries, ["zones"])

    def _per_class(self, sites: DataFrame) -> DataFrame:
        per_class = sites.withColumn(
            "weight", explode(lit(list(SIZE_WEIGHTS.values())))
        )
        return per_class.withColumn("zone_radius", col("weight") * self._zone_radius)

    @staticmethod
    def _totals(overlaps: DataFrame) -> DataFrame:
        return overlaps.groupBy("sitecode", "weight").agg(
            F.sum("zones").alias("zones"),
            (weighted_sum("zones", "overlap") / M2_PER_HECTARE).alias("overlap_ha"),
        )


def overlay_sites(
    sites: DataFrame, boundaries: DataFrame, zones: EmitterZones
) -> DataFrame:
    """Return the overlap in hectares per site and emitter size class, in the overlay export format.

    `shape` identifies the geometry used. BOUNDARY rows have the boundary's own site code, its measured area as
    `rozl`, and the matching `register_code`, if any. Registered sites without a parseable boundary fall back to
    a DISC; `site_boundary_audit` reports the reason.

    Overlaps are summed per site and size class and counted in `zones`, so `pressure_index` gives the same
    result as on the unaggregated rows. Type C sites appear under both kinds, and sites of unknown type have
    a null `site_kind`.
    """
    attribute_cols = col("sitename").alias("nazev"), site_kinds().alias("kinds")
    shapes = boundaries.filter(has_polygon())
    boundary_areas = shapes.select(
        "sitecode", "site_key", (col("area_m2") / M2_PER_HECTARE).alias("rozl")
    )
    boundary_sites = skew_join(
        boundary_areas, register_rows(sites, *attribute_cols), "site_key", "left"
    ).withColumn("shape", lit("BOUNDARY"))

    unmatched_sites = sites.join(
        shapes.select("site_key"),
        normalized("sitecode") == col("site_key"),
        "left_anti",
    )
    unmatched_sites = materialize(
        unmatched_sites.select(
            "sitecode", "areaha", "latitude", "longitude", *attribute_cols
        )
    )
    fallback_sites = unmatched_sites.withColumns(
        {"rozl": known_area_ha(), "register_code": col("sitecode")}
    )

    boundary_overlaps = zones.overlay_boundaries(shapes).join(
        boundary_sites, "sitecode"
    )
    disc_overlaps = zones.overlay_discs(site_discs(unmatched_sites)).join(
        fallback_sites.withColumn("shape", lit("DISC")), "sitecode"
    )
    return boundary_overlaps.unionByName(
        disc_overlaps, allowMissingColumns=True
    ).select(
        *("sitecode", "nazev", "rozl"),
        col("overlap_ha").alias("area_impact"),
        size_class("weight").alias("layer"),
        explode_outer("kinds").alias("site_kind"),
        *("zones", "shape", "register_code"),
    )


def source_site_overlay(
    spark: SparkSession,
    input_dir: str,
    thresholds_kg: Sequence[float] = SIZE_THRESHOLDS_KG,
) -> DataFrame:
    """Compute the area of each site affected by small, medium and large emitters, as input to the pressure index."""
    sites = read_raw(spark, input_dir, "protected_sites")
    zones = _read_zones(spark, input_dir, thresholds_kg)
    return overlay_sites(sites, read_boundaries(spark, input_dir), zones)


def pressure_from_emitters(
    spark: SparkSession,
    input_dir: str,
    thresholds_kg: Sequence[float] = SIZE_THRESHOLDS_KG,
) -> DataFrame:
    """Compute the pressure index directly from raw releases for every site with a known area and coordinates.

    Use `emitter_size_classes` to derive alternative `thresholds_kg` for medium and large emitters from the data.
    """
    discs = materialize(site_discs(read_raw(spark, input_dir, "protected_sites")))
    totals = (
        _read_zones(spark, input_dir, thresholds_kg)
        .overlay_discs(discs)
        .groupBy("sitecode")
        .agg(
            F.sum("zones").alias("sources"),
            weighted_sum("weight", "overlap_ha").alias("vaha_area"),
        )
    )
    return discs.join(totals, "sitecode", "left").select(
        "sitecode",
        or_zero("sources").alias("sources"),
        or_zero("vaha_area").alias("vaha_area"),
        (or_zero("vaha_area") / col("area_ha")).alias("tlak_index"),
    )


def _read_zones(
    spark: SparkSession, input_dir: str, thresholds: Sequence[float]
) -> EmitterZones:
    return EmitterZones(
        emitter_totals(*read_releases_and_facilities(spark, input_dir)), thresholds
    )
