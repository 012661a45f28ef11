"""Threat reports aggregated by site, country and threat code."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    size,
    split,
    transform,
    upper,
    xxhash64,
)

from greenledger.functions.numbers import or_zero, sum_where
from greenledger.operators.joins import skew_join
from greenledger.operators.ranking import top_k
from greenledger.operators.reshape import subtotals
from greenledger.plans.threats.tables import (
    keep_listed,
    read_records_and_codes,
    site_attributes,
    validate_records,
)
from greenledger.plans.threats.taxonomy import (
    INTENSITIES,
    code_stem,
    country_of,
    is_negative,
    is_rated_threat_inside,
)
from greenledger.sources.raw import read_raw

HABITAT_SITE_TYPE = "B"

# 2^14 registers keep the standard error of a distinct count near 0.8%.
_SKETCH_BITS = 14


def top_pressured_sites(
    spark: SparkSession, input_dir: str, country: str = "CZ", k: int = 10
) -> DataFrame:
    """Return the top `k` habitat sites in `country` by number of distinct threats inside the site."""
    sites = _threats_per_site_name(spark, input_dir).filter(
        col("country_code") == country
    )
    return top_k(sites, k, _threat_count_order()).select(
        "position", "site_name", "threat_codes"
    )


def top_pressured_sites_per_country(
    spark: SparkSession, input_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` habitat sites per country by number of distinct threats inside the site."""
    ranked = top_k(
        _threats_per_site_name(spark, input_dir),
        k,
        _threat_count_order(),
        by=["country_code"],
    )
    return ranked.select("country_code", "position", "site_name", "threat_codes")


def threat_mix_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate negative impacts by country and category: record counts by intensity, affected sites and area."""
    group_keys = ["country_code", "l1_code", "l1_meaning"]
    intensity = col("intensity")
    conditions = {
        f"{level.lower()}_records": intensity == level for level in INTENSITIES
    }
    conditions["other_records"] = ~intensity.isin(*INTENSITIES)

    site_counts = (
        validate_records(*read_records_and_codes(spark, input_dir))
        .filter(is_negative())
        .groupBy(*group_keys, "sitecode")
        .agg(
            count("*").alias("records"),
            *(count_if(cond).alias(name) for name, cond in conditions.items()),
        )
    )
    category_totals = (
        site_counts.join(
            site_attributes(read_raw(spark, input_dir, "protected_sites")),
            "sitecode",
            "left",
        )
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("records", *conditions)),
            count("*").alias("sites"),
            sum_where(col("area_km2") >= 0, "area_km2")
            .cast("double")
            .alias("site_area_km2"),
        )
    )
    share = col("records") / F.sum("records").over(Window.partitionBy("country_code"))
    return category_totals.select(
        *group_keys, *conditions, share.alias("country_share"), "sites", "site_area_km2"
    )


def threat_taxonomy_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listed code's own record count, plus record and site totals that include its descendants."""
    records, codes = read_records_and_codes(spark, input_dir)
    totals = (
        skew_join(
            records.select("impactcode", "sitecode"),
            _code_ancestors(codes),
            "impactcode",
        )
        .groupBy("code")
        .agg(
            count_if(col("code") == col("impactcode")).alias("own_records"),
            count("*").alias("total_records"),
            count_distinct("sitecode").alias("sites"),
        )
    )
    return codes.select("code").distinct().join(totals, "code", "left").fillna(0)


def approx_sites_per_threat(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct site counts per code, per country and overall in a single pass.

    Builds one HyperLogLog sketch per code and country and merges them at each of the three levels,
    so that sketches are shuffled instead of site codes.
    """
    # Hash first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("sitecode"), _SKETCH_BITS)
    partial_aggregates = (
        keep_listed(*read_records_and_codes(spark, input_dir))
        .groupBy("impactcode", country_of())
        .agg(count("*").alias("records"), sketch.alias("sites"))
    )
    return subtotals(
        partial_aggregates,
        {"CODE": ["impactcode"], "COUNTRY": ["country_code"], "ALL": []},
        or_zero(F.sum("records")).alias("records"),
        hll_sketch_estimate(hll_union_agg("sites")).alias("approx_sites"),
    )


def _threat_count_order():
    return [desc("threat_codes"), asc_nulls_last("site_name")]


def _threats_per_site_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct threats inside habitat sites, treating sites with the same country and name as one."""
    records, codes = read_records_and_codes(spark, input_dir)
    # After `distinct`, no site has more rows than the code list, so the join has no hot key.
    threats = (
        keep_listed(records.filter(is_rated_threat_inside()), codes)
        .select("sitecode", "impactcode")
        .distinct()
    )
    habitat_sites = (
        read_raw(spark, input_dir, "protected_sites")
        .filter(upper("sitetype") == HABITAT_SITE_TYPE)
        .select(
            upper("sitecode").alias("sitecode"), upper("sitename").alias("site_name")
        )
    )
    return (
        threats.join(habitat_sites, "sitecode")
        .groupBy(country_of(), "site_name")
        .agg(count_distinct("impactcode").alias("threat_codes"))
    )


def _code_ancestors(codes: DataFrame) -> DataFrame:
    """Pair each listed `impactcode` with every ancestor `code`: itself, its category and its dotted prefixes."""
    children = codes.select(
        col("code").alias("impactcode"),
        "level1_code",
        split("code", r"\.").alias("parts"),
    )
    self_and_category = children.select(
        "impactcode", explode(array("impactcode", "level1_code")).alias("code")
    )

    prefix_array = transform(
        "parts", lambda _, index: array_join(F.slice("parts", 1, index), ".")
    )
    prefixes = children.select(
        "impactcode", explode(F.slice(prefix_array, 2, size("parts"))).alias("stem")
    )
    stems = codes.select("code", code_stem("code").alias("stem"))
    return self_and_category.unionByName(
        prefixes.join(stems, "stem").drop("stem")
    ).distinct()
