"""Data quality audits for the overlay export used to compute the pressure index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    explode,
    struct,
    when,
)

from greenledger.functions.numbers import is_finite
from greenledger.functions.text import normalized
from greenledger.plans.pressure.tables import site_kinds
from greenledger.plans.sites.tables import register_rows
from greenledger.sources.raw import read_raw


def overlay_export_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find sites in each overlay export with an unreliable pressure index, returning one row per `problem`.

    UNKNOWN_SITE: the code is not in the site register, ignoring case and padding.
    WRONG_EXPORT: the site type does not match the export.
    SPLIT_SITE: the site has multiple names or areas, so its pressure is split across several index rows.
    NO_SITE_AREA: a fragment has no valid site area. OVERSIZED_PIECE: a fragment is larger than the site.
    """
    name_and_area = struct("nazev", "rozl")
    has_area = (col("rozl") > 0) & is_finite("rozl")
    site_stats = (
        read_raw(spark, input_dir, "site_overlays")
        .groupBy("site_kind", "sitecode")
        .agg(
            count("*").alias("pieces"),
            (F.min(name_and_area) != F.max(name_and_area)).alias("split"),
            count_if(has_area).alias("measured"),
            count_if(has_area & (col("area_impact") > col("rozl"))).alias("oversized"),
        )
    )
    register = register_rows(
        read_raw(spark, input_dir, "protected_sites"), site_kinds().alias("kinds")
    )
    checks = {
        "UNKNOWN_SITE": col("kinds").isNull(),
        "WRONG_EXPORT": ~array_contains("kinds", col("site_kind")),
        "SPLIT_SITE": col("split"),
        "NO_SITE_AREA": col("measured") < col("pieces"),
        "OVERSIZED_PIECE": col("oversized") > 0,
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return site_stats.join(
        register, normalized("sitecode") == col("site_key"), "left"
    ).select("site_kind", "sitecode", explode(failed_checks).alias("problem"), "pieces")
