"""Reports on the pressure index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, floor, when

from greenledger.functions.numbers import is_finite
from greenledger.functions.text import normalized
from greenledger.operators.joins import skew_join
from greenledger.operators.ranking import exact_median, rank_rows
from greenledger.plans.pressure.tables import SITE_KEY, pressure_index
from greenledger.plans.threats.tables import read_records_and_codes, validate_records
from greenledger.plans.threats.taxonomy import POLLUTION_CATEGORY, is_negative
from greenledger.sources.raw import read_raw
from greenledger.sources.workspace import materialize


def pressure_map_classes(
    spark: SparkSession, input_dir: str, colours: int = 5
) -> DataFrame:
    """Assign each site a pressure band and a quantile class within its site kind, for a map colour scale."""
    # Materialize because floating-point sums can differ in the last digit between evaluations.
    sites = materialize(_read_sites_with_index(spark, input_dir))
    index = col("tlak_index")
    return rank_rows(sites, ["tlak_index"], by=["site_kind"]).select(
        *SITE_KEY,
        index,
        when(index <= 0, "NONE")
        .when(index <= 1, "PARTIAL")
        .otherwise("CUMULATIVE")
        .alias("band"),
        (floor((col("position") - 1) * colours / col("group_rows")) + 1)
        .cast("int")
        .alias("colour_class"),
        "large_share",
    )


def pressure_vs_reported_pollution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the mean and median pressure index of sites reporting pollution, only other threats, or no threats."""
    pollution_counts = (
        validate_records(*read_records_and_codes(spark, input_dir))
        .groupBy("sitecode")
        .agg(
            count_if((col("l1_code") == POLLUTION_CATEGORY) & is_negative()).alias(
                "pollution"
            )
        )
    )
    sitecode = normalized("sitecode").alias("sitecode")
    site_pressure = _read_sites_with_index(spark, input_dir).select(
        "site_kind", sitecode, "tlak_index"
    )
    reporting_status = (
        when(col("pollution") > 0, "POLLUTION")
        .when(col("pollution") == 0, "OTHER")
        .otherwise("NONE")
    )
    sites = materialize(
        skew_join(site_pressure, pollution_counts, "sitecode", "left").select(
            "site_kind", reporting_status.alias("reporting"), "tlak_index"
        )
    )
    group_cols = ["site_kind", "reporting"]
    means = sites.groupBy(*group_cols).agg(
        count("*").alias("sites"), avg("tlak_index").alias("mean_index")
    )
    return means.join(
        exact_median(sites, "tlak_index", group_cols), group_cols
    ).withColumnRenamed("median", "median_index")


def _read_sites_with_index(spark: SparkSession, input_dir: str) -> DataFrame:
    return pressure_index(read_raw(spark, input_dir, "site_overlays")).filter(
        is_finite("tlak_index")
    )
