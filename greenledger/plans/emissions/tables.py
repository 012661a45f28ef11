"""Transforms from reported releases to air emissions per facility.

Releases and facilities are each pre-aggregated to one row per key, so even a facility that files a
third of all reports does not skew the join. A facility with duplicate register rows has its amounts
counted once per row; `release_facility_match_audit` reports these facilities.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from greenledger.functions.numbers import parse_decimal_comma, row_total, sum_where
from greenledger.functions.text import is_missing
from greenledger.operators.ranking import latest_per_key
from greenledger.operators.reshape import pivot_sum
from greenledger.plans.emissions.substances import AIR_RELEASE, SUBSTANCES
from greenledger.sources.raw import read_raw

FACILITY_KEY = ["icp", "provozovna"]

# A series is one facility's yearly reports for one release type and substance.
SERIES = ["icp", "nazev_typu_uniku", "nazev_latky"]
REPORT_KEY = [*SERIES, "rok"]
FILING_ORDER = ["reported_at", "amount", "nazev_provozovny"]

# Maps each coordinate column in the emission tables to its raw source column.
COORDINATES = {
    "jtsk_x_provozovna": "jtskx",
    "jtsk_y_provozovna": "jtsky",
    "wgs84_x_provozovna": "wgs84x",
    "wgs84_y_provozovna": "wgs84y",
}


def with_amount(releases: DataFrame, strict: bool = False) -> DataFrame:
    """Add each release's `amount` in kilograms. Unparseable values become null, or fail the job if `strict` is set."""
    return releases.withColumn("amount", parse_decimal_comma("mnozstvi_celkem", strict))


def positive_amount() -> Column:
    """Return `amount` if it is positive, otherwise null.

    Aggregating this is cheaper than filtering, which would parse every amount a second time.
    """
    return when(col("amount") > 0, col("amount"))


def latest_reports(releases: DataFrame) -> DataFrame:
    """Return the latest report for each series and year, dropping reports with an incomplete key."""
    valid_releases = with_amount(releases.filter(~is_missing(SERIES)))
    reports = valid_releases.select(
        *REPORT_KEY, "nazev_provozovny", "amount", "reported_at"
    )
    return latest_per_key(reports, REPORT_KEY, FILING_ORDER)


def air_releases(releases: DataFrame, strict: bool = False) -> DataFrame:
    """Filter to air releases, add `amount` and rename the facility name column to `provozovna`."""
    filtered = releases.filter(col("nazev_typu_uniku") == AIR_RELEASE)
    return with_amount(filtered, strict).withColumnRenamed(
        "nazev_provozovny", "provozovna"
    )


def facility_register(facilities: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate facilities by ID and name, returning a `register_rows` count and the maximum of each coordinate."""
    return facilities.groupBy("icp", col("nazev_provozovny").alias("provozovna")).agg(
        count("*").alias("register_rows"),
        *(
            F.max(parse_decimal_comma(raw, strict)).alias(name)
            for name, raw in COORDINATES.items()
        ),
    )


def emissions_by_substance(
    releases: DataFrame, facilities: DataFrame, strict: bool = False
) -> DataFrame:
    """Aggregate air emissions by facility and substance, and add the facility's coordinates."""
    totals = (
        air_releases(releases, strict)
        .groupBy(*FACILITY_KEY, "nazev_latky")
        .agg(F.sum("amount").alias("amount"))
    )
    return totals.join(
        facility_register(facilities, strict), FACILITY_KEY, "left"
    ).select(
        *FACILITY_KEY,
        "nazev_latky",
        (col("amount") * _register_row_count()).alias("mnozstvi_celkem"),
        *COORDINATES,
        _is_listed(SUBSTANCES).alias("listed"),
    )


def air_emissions(
    releases: DataFrame,
    facilities: DataFrame,
    substances: Mapping[str, str] = SUBSTANCES,
    strict: bool = False,
) -> DataFrame:
    """Pivot to one row per facility for mapping: coordinates, a column per listed substance, and their total."""
    long_df = emissions_by_substance(releases, facilities, strict)
    wide_df = pivot_sum(
        long_df,
        [*FACILITY_KEY, *COORDINATES],
        "nazev_latky",
        "mnozstvi_celkem",
        substances,
    )
    total = row_total(substances).alias("celkem_mnozstvi")
    return wide_df.select(
        *FACILITY_KEY, lit(AIR_RELEASE).alias("unik"), *COORDINATES, *substances, total
    )


def emitter_totals(
    releases: DataFrame,
    facilities: DataFrame,
    substances: Mapping[str, str] = SUBSTANCES,
) -> DataFrame:
    """Return the keys, coordinates and total of `air_emissions` without the cost of pivoting by substance."""
    listed_amount = sum_where(_is_listed(substances), "amount")
    totals = (
        air_releases(releases).groupBy(*FACILITY_KEY).agg(listed_amount.alias("amount"))
    )
    return totals.join(facility_register(facilities), FACILITY_KEY, "left").select(
        *FACILITY_KEY,
        *COORDINATES,
        (col("amount") * _register_row_count()).alias("celkem_mnozstvi"),
    )


def read_releases_and_facilities(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw pollutant releases and facilities tables."""
    return read_raw(spark, input_dir, "pollutant_releases"), read_raw(
        spark, input_dir, "facilities"
    )


def _is_listed(substances: Mapping[str, str]) -> Column:
    return col("nazev_latky").isin(*substances.values()).eqNullSafe(True)


def _register_row_count() -> Column:
    return coalesce("register_rows", lit(1))
