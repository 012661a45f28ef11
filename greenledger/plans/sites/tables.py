"""Transformations for the site register, site boundaries and land-use statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, sqrt, struct, when

from greenledger.functions.geometry import to_earth_centred, is_valid_lat_long
from greenledger.functions.numbers import M2_PER_HECTARE, parse_decimal_point
from greenledger.functions.text import fill_tokens, normalized, recode, split_code_label
from greenledger.operators.audit import duplicate_keys
from greenledger.operators.joins import skew_join
from greenledger.operators.polygons import read_polygons
from greenledger.operators.sizing import repartition_small_scan
from greenledger.sources.raw import InputError, read_raw
from greenledger.sources.workspace import materialize

# Land-use measures for a country's area, including and excluding inland water.
AREA_MEASURES = {
    "INC_FRESH": "TOTAL:Total area",
    "EXC_FRESH": "L0008:Land area - total",
}
# Maps country codes in the land-use statistics to site register codes where they differ.
STATISTICS_COUNTRY_CODES = {"EL": "GR"}

# Areas at or above this threshold are data entry errors and would overflow the decimal columns.
_IMPLAUSIBLE_AREA_HA = 1e14
# Boundary parsing is expensive, so keep the input size per task small.
_BYTES_PER_TASK = 256 * 1024


def known_area_ha() -> Column:
    """Parse a raw site's area in hectares; return null if it is malformed, implausible or the -99 sentinel."""
    area = parse_decimal_point("areaha")
    return when((area >= 0) & (area < _IMPLAUSIBLE_AREA_HA), area)


def site_discs(sites: DataFrame) -> DataFrame:
    """Model raw sites with a valid area and coordinates as discs: `area_ha`, centre `x`, `y`, `z` and `radius`."""
    latitude = parse_decimal_point("latitude")
    longitude = parse_decimal_point("longitude")
    parsed_sites = sites.withColumns(
        {"area_ha": known_area_ha(), "latitude": latitude, "longitude": longitude}
    )
    return parsed_sites.filter(
        (col("area_ha") > 0) & is_valid_lat_long("latitude", "longitude")
    ).select(
        "sitecode",
        "area_ha",
        *to_earth_centred("latitude", "longitude"),
        sqrt(col("area_ha") * (M2_PER_HECTARE / math.pi)).alias("radius"),
    )


def register_rows(sites: DataFrame, *cols: Column | str) -> DataFrame:
    """Deduplicate raw sites by normalized site code, returning `site_key`, `register_code` and `cols`.

    Among duplicates, keep the row whose raw site code sorts first.
    """
    row = struct(col("sitecode").alias("register_code"), *cols)
    deduplicated = sites.groupBy(normalized("sitecode").alias("site_key")).agg(
        min_by(row, "sitecode").alias("row")
    )
    return deduplicated.select("site_key", "row.*")


def read_boundaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse and materialize boundaries, returning `sitecode`, normalized `site_key` and the `read_polygons` columns.

    Raise `InputError` on duplicate site codes, since the rows could be either parts or versions of a boundary.
    """
    raw_df = read_raw(spark, input_dir, "site_boundaries")
    if duplicate := duplicate_keys(raw_df, ["sitecode"]).first():
        raise InputError(
            f"site_boundaries: {duplicate[0]} has several rows; give its parts as one MULTIPOLYGON"
        )
    keyed = repartition_small_scan(raw_df, "sitecode", _BYTES_PER_TASK).withColumn(
        "site_key", normalized("sitecode")
    )
    return materialize(read_polygons(keyed))


def has_polygon() -> Column:
    """Check whether a row from `read_boundaries` has a polygon."""
    return col("area_m2").isNotNull()


def country_area(areas: DataFrame, measure: str) -> DataFrame:
    """Return country areas for one of `AREA_MEASURES`, using the site register's country codes."""
    code, name = split_code_label("geo")
    return areas.filter(col("landuse") == AREA_MEASURES[measure]).select(
        lit(measure).alias("measure"),
        code.alias("zeme_zkratka_prac"),
        name.alias("country_name"),
        recode(code, STATISTICS_COUNTRY_CODES, keep_other=True).alias("country_code"),
        col("obs_value").alias("area_km2"),
    )


def clean_sites(
    sites: DataFrame, total_areas: DataFrame, land_areas: DataFrame
) -> DataFrame:
    """Normalize sites and join their country's total and land areas. Duplicate country rows fan out the join."""
    total_lookup = total_areas.selectExpr(
        "country_code",
        "country_code AS country_code_inc",
        "country_name",
        "area_km2 AS country_area_inc_fresh_km2",
    )
    land_lookup = land_areas.selectExpr(
        "country_code", "area_km2 AS country_area_exc_fresh_km2"
    )
    cleaned = sites.selectExpr(
        "upper(country_code) AS country_code",
        "upper(sitecode) AS site_code",
        "upper(sitename) AS site_name",
        "upper(sitetype) AS site_type",
        "areaha AS site_area_ha",
        "lengthkm AS site_length_km",
        "marine_area_percentage AS site_marine_per",
        "latitude AS site_latitude",
        "longitude AS site_longitude",
    ).withColumn("site_marine_per_0", fill_tokens("site_marine_per", [""], "0"))
    enriched = skew_join(
        skew_join(cleaned, total_lookup, "country_code", "left"),
        land_lookup,
        "country_code",
        "left",
    )
    return enriched.select(
        *(
            name
            for df in (total_lookup, land_lookup, cleaned)
            for name in df.columns[1:]
        )
    )


def site_lookup(
    sites: DataFrame,
    country: str | None = None,
    names: Sequence[str] = (),
    pattern: str | None = None,
) -> DataFrame:
    """Filter cleaned sites by `country`, `names` and a LIKE `pattern`. All supplied filters must match."""
    if country:
        sites = sites.filter(col("country_code_inc") == country)
    if names:
        sites = sites.filter(col("site_name").isin(*names))
    if pattern:
        sites = sites.filter(col("site_name").like(pattern))
    return sites
