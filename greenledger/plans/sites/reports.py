"""Reports on the protected sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, upper, when

from greenledger.functions.numbers import (
    HECTARES_PER_KM2,
    or_zero,
    parse_decimal_point,
    ratio,
)
from greenledger.operators.joins import skew_join
from greenledger.operators.ranking import exact_median, rank_rows
from greenledger.operators.reshape import repeat_per_level, subtotals
from greenledger.plans.sites.tables import (
    AREA_MEASURES,
    clean_sites,
    country_area,
    known_area_ha,
    site_lookup,
)
from greenledger.sources.raw import read_raw
from greenledger.sources.workspace import materialize

# The sites that make up the Czech national parks.
NATIONAL_PARK_SITES = (
    "ŠUMAVA",
    "KRKONOŠE",
    "ČESKÉ ŠVÝCARSKO",
    "PODYJÍ",
    "LABSKÉ PÍSKOVCE",
)


def park_site_lookup(
    spark: SparkSession, input_dir: str, names: Sequence[str] = NATIONAL_PARK_SITES
) -> DataFrame:
    """Return the national park sites, sorted by name and type."""
    return _rank_and_sort(
        site_lookup(_read_clean_sites(spark, input_dir), names=names),
        ["site_name", "site_type"],
    )


def country_sites_sorted(
    spark: SparkSession, input_dir: str, country: str = "CZ", pattern: str | None = None
) -> DataFrame:
    """Rank a country's sites by name, optionally filtered by a LIKE `pattern`. Ties share a position."""
    return _rank_and_sort(
        site_lookup(_read_clean_sites(spark, input_dir), country, pattern=pattern),
        ["site_name"],
    )


def protected_share_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank countries by the share of their land area covered by protected sites.

    Marine area is excluded. Overlaps between sites are not subtracted, so a share can exceed 1.
    """
    marine_pct = parse_decimal_point("marine_area_percentage")
    protected_areas = (
        read_raw(spark, input_dir, "protected_sites")
        .select(
            upper("country_code").alias("country_code"),
            (known_area_ha() / HECTARES_PER_KM2).alias("km2"),
            (1 - or_zero(when(marine_pct.between(0, 100), marine_pct)) / 100).alias(
                "on_land"
            ),
        )
        .groupBy("country_code")
        .agg(
            count("*").alias("sites"),
            or_zero(F.sum("km2")).alias("protected_km2"),
            or_zero(F.sum(col("km2") * col("on_land"))).alias("protected_land_km2"),
        )
    )
    areas = read_raw(spark, input_dir, "country_areas")
    for measure, col_name in (("INC_FRESH", "total_km2"), ("EXC_FRESH", "land_km2")):
        max_area = F.max(parse_decimal_point("area_km2")).alias(col_name)
        area_lookup = (
            country_area(areas, measure)
            .groupBy("country_code")
            .agg(max_area)
            .filter(col(col_name) > 0)
        )
        protected_areas = protected_areas.join(area_lookup, "country_code", "left")

    shares = protected_areas.withColumns(
        {
            "share_of_total": ratio("protected_land_km2", "total_km2"),
            "share_of_land": ratio("protected_land_km2", "land_km2"),
        }
    )
    # An unpartitioned window is safe here: there is only one row per country.
    rank = F.rank().over(Window.orderBy(desc_nulls_last("share_of_land")))
    return shares.withColumn("position", when(col("share_of_land").isNotNull(), rank))


def site_type_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute site count, total area and exact median area by country and site type, with subtotals."""
    keys = ["country_code", "site_type"]
    grouping_sets = {
        "COUNTRY_TYPE": keys,
        "COUNTRY": ["country_code"],
        "TYPE": ["site_type"],
        "ALL": [],
    }
    sites = read_raw(spark, input_dir, "protected_sites").select(
        upper("country_code").alias("country_code"),
        upper("sitetype").alias("site_type"),
        known_area_ha().alias("area_ha"),
    )
    group_stats = sites.groupBy(*keys).agg(
        count("*").alias("sites"),
        count("area_ha").alias("known"),
        F.sum("area_ha").alias("area_ha"),
    )
    totals = subtotals(
        group_stats,
        grouping_sets,
        or_zero(F.sum("sites")).alias("sites"),
        or_zero(F.sum("sites") - F.sum("known")).alias("unknown_area_sites"),
        F.sum("area_ha").alias("area_ha"),
    )
    medians = exact_median(
        repeat_per_level(sites, grouping_sets), "area_ha", ["level", *keys]
    )
    return skew_join(
        totals, medians, ["level", *keys], "left", null_safe=True
    ).withColumnRenamed("median", "median_area_ha")


def _read_clean_sites(spark: SparkSession, input_dir: str) -> DataFrame:
    areas = read_raw(spark, input_dir, "country_areas")
    sites = read_raw(spark, input_dir, "protected_sites")
    return clean_sites(
        sites, *(country_area(areas, measure) for measure in AREA_MEASURES)
    )


def _rank_and_sort(sites: DataFrame, sort_keys: list[str]) -> DataFrame:
    """Rank and sort sites. The sort breaks ties by site code to spread frequent names across tasks."""
    return (
        rank_rows(materialize(sites), sort_keys)
        .select("position", *sites.columns)
        .orderBy("position", "site_code")
    )
