"""The pressure index: a site's overlap with emitter zones, weighted by emitter size and divided by site area.

0 means no pressure; 1 is equivalent to small-emitter zones covering the whole site once. Overlapping
zones are each counted, so the index can exceed 1.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, when

from greenledger.functions.numbers import ratio, sum_where, weighted_sum
from greenledger.functions.text import classify_pattern, normalized
from greenledger.plans.emissions.sizes import SIZE_WEIGHTS
from greenledger.sources.csv_files import csv_scan_inferred

# The two overlay exports: habitat sites and bird areas.
HABITAT_SITES, BIRD_AREAS = "EVL", "PO"
SITE_KEY = ("site_kind", "sitecode", "nazev", "rozl")

# The site types that belong to each export: A is for birds, B for habitats and C for both.
_SITE_TYPES = {HABITAT_SITES: ("B", "C"), BIRD_AREAS: ("A", "C")}


def site_kinds() -> Column:
    """Map a raw `sitetype` to an array of the exports it belongs to: none, one or both."""
    kinds = (
        when(normalized("sitetype").isin(*types), kind)
        for kind, types in _SITE_TYPES.items()
    )
    return array_compact(array(*kinds))


def load_overlay_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a GIS attribute table from CSV with schema inference, keeping any extra columns."""
    return csv_scan_inferred(
        spark, path, text_columns=("sitecode", "nazev", "layer", "site_kind")
    )


def layer_weight() -> Column:
    """Return the weight of the largest size class named in `layer`, defaulting to 1."""
    return classify_pattern(
        "layer",
        {f"%{name}%": weight for name, weight in reversed(SIZE_WEIGHTS.items())},
        1,
    )


def pressure_index(overlays: DataFrame, strict: bool = False) -> DataFrame:
    """Compute the overlap count (`pieces`), weighted area, index and large-emitter share per site and export.

    A site with zero area gets a null index, or fails the job if `strict` is set.
    """
    weight = col("weight")
    area = col("area_impact")
    totals = (
        overlays.filter(col("site_kind").isin(HABITAT_SITES, BIRD_AREAS))
        .withColumn("weight", layer_weight())
        .groupBy(*SITE_KEY)
        .agg(
            count("*").alias("pieces"),
            weighted_sum(weight, area).alias("vaha_area"),
            sum_where(weight == max(SIZE_WEIGHTS.values()), weight * area).alias(
                "large_area"
            ),
        )
    )
    ratio_cols = {
        "tlak_index": ratio("vaha_area", "rozl", strict),
        "large_share": ratio("large_area", "vaha_area"),
    }
    return totals.withColumns(ratio_cols).drop("large_area")
