"""Data quality audits for reported amounts and the facility register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from greenledger.functions.geometry import haversine_distance, is_valid_lat_long
from greenledger.functions.grid import in_grid_range
from greenledger.functions.numbers import or_zero, parse_decimal_comma, ratio
from greenledger.functions.text import is_blank, is_missing
from greenledger.operators.components import connected_components, shared_value_links
from greenledger.operators.joins import skew_join
from greenledger.operators.ranking import exact_median
from greenledger.operators.reprojection import reproject_points
from greenledger.operators.reshape import stack_tables
from greenledger.plans.emissions.tables import (
    COORDINATES,
    FACILITY_KEY,
    FILING_ORDER,
    REPORT_KEY,
    SERIES,
    air_releases,
    facility_register,
    positive_amount,
    read_releases_and_facilities,
    with_amount,
)
from greenledger.sources.raw import read_raw
from greenledger.sources.workspace import materialize

_NUMBER_COLUMNS = {
    "pollutant_releases": ["mnozstvi_celkem"],
    "facilities": list(COORDINATES.values()),
}


def release_number_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find non-blank amounts and coordinates that cannot be parsed as numbers and would fail a strict run."""
    values = stack_tables(
        {
            table: read_raw(spark, input_dir, table).unpivot(
                "icp", columns, "column_name", "value"
            )
            for table, columns in _NUMBER_COLUMNS.items()
        }
    )
    return (
        values.filter(~is_blank("value") & parse_decimal_comma("value").isNull())
        .groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("row_count"), F.min("icp").alias("first_icp"))
    )


def release_facility_match_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find air emitters missing from or duplicated in the facility register, and the amount duplicates overcount."""
    releases, facilities = read_releases_and_facilities(spark, input_dir)
    emitters = (
        air_releases(releases)
        .groupBy(*FACILITY_KEY)
        .agg(
            count("*").alias("air_rows"),
            or_zero(F.sum("amount")).alias("reported_amount"),
        )
    )
    match_count = or_zero("register_rows")
    mismatched = emitters.join(
        facility_register(facilities), FACILITY_KEY, "left"
    ).filter(match_count != 1)
    known_ids = facilities.select("icp").distinct().withColumn("id_known", lit(True))
    status = (
        when(match_count > 1, "REPEATED")
        .when(col("id_known"), "NAME_DIFFERS")
        .otherwise("UNREGISTERED")
    )
    return skew_join(mismatched.drop(*COORDINATES), known_ids, "icp", "left").select(
        *FACILITY_KEY,
        status.alias("status"),
        match_count.alias("register_rows"),
        "air_rows",
        "reported_amount",
        or_zero(
            when(match_count > 1, col("reported_amount") * (match_count - 1))
        ).alias("excess_amount"),
    )


def superseded_release_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much duplicate and corrected reports inflate yearly totals, relative to using only the latest.

    The emission tables count every report. Reports with an incomplete key cannot be matched and are excluded.
    """
    per_report_key = (
        with_amount(
            read_raw(spark, input_dir, "pollutant_releases").filter(~is_missing(SERIES))
        )
        .groupBy(*REPORT_KEY)
        .agg(
            count("*").alias("reports"),
            F.sum("amount").alias("reported"),
            F.max(struct(*FILING_ORDER))["amount"].alias("standing"),
        )
    )
    totals = per_report_key.groupBy("nazev_typu_uniku", "nazev_latky", "rok").agg(
        F.sum("reports").alias("reports"),
        F.sum(col("reports") - 1).alias("superseded_reports"),
        F.sum("reported").alias("reported_amount"),
        F.sum("standing").alias("standing_amount"),
    )
    return totals.withColumn("inflation", ratio("reported_amount", "standing_amount"))


def release_outliers(
    spark: SparkSession, input_dir: str, max_factor: float = 100.0, min_reports: int = 5
) -> DataFrame:
    """Find reports that differ from their series median by more than a factor of `max_factor`.

    A series is one facility's positive amounts for one substance and release type. It can only contain an
    outlier if its max/min ratio reaches `max_factor`, so the expensive exact median is skipped for most series.
    """
    releases = read_raw(spark, input_dir, "pollutant_releases")
    candidate_series = (
        with_amount(releases)
        .withColumn("amount", positive_amount())
        .groupBy(*SERIES)
        .agg(
            count("amount").alias("reports"),
            (F.max("amount") / F.min("amount")).alias("spread"),
        )
        .filter((col("reports") >= min_reports) & (col("spread") >= max_factor))
    )
    reports = with_amount(
        skew_join(
            releases, materialize(candidate_series.select(*SERIES)), SERIES, "left_semi"
        )
    )
    reports = materialize(
        reports.select(*SERIES, "rok", positive_amount().alias("amount"))
    )

    factor = col("amount") / col("median")
    return (
        skew_join(reports, exact_median(reports, "amount", SERIES), SERIES)
        .filter((factor > max_factor) | (factor < 1 / max_factor))
        .select(
            *SERIES,
            "rok",
            "amount",
            col("median").alias("median_amount"),
            factor.alias("factor"),
        )
    )


def facility_coordinate_check(
    spark: SparkSession, input_dir: str, tolerance_m: float = 100.0
) -> DataFrame:
    """Check that each facility's grid and WGS84 coordinates agree, and report the distance between them."""
    facilities = read_raw(spark, input_dir, "facilities").distinct()
    coordinate_columns = {
        "x": "jtskx",
        "y": "jtsky",
        "stated_long": "wgs84x",
        "stated_lat": "wgs84y",
    }
    parsed = facilities.withColumns(
        {name: parse_decimal_comma(raw) for name, raw in coordinate_columns.items()}
    )

    is_complete = (
        isnotnull("x")
        & isnotnull("y")
        & isnotnull("stated_lat")
        & isnotnull("stated_long")
    )
    is_in_range = in_grid_range("x", "y") & is_valid_lat_long(
        "stated_lat", "stated_long"
    )
    distance = when(
        is_in_range, haversine_distance("lat", "long", "stated_lat", "stated_long")
    )
    status = (
        when(~is_complete, "MISSING")
        .when(~is_in_range, "OUT_OF_RANGE")
        .when(col("distance_m") > tolerance_m, "MISMATCH")
        .otherwise("OK")
    )
    with_distance = reproject_points(parsed, "x", "y").withColumn(
        "distance_m", distance
    )
    return with_distance.select(
        *facilities.columns, "distance_m", status.alias("status")
    )


def facility_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group facility IDs connected by shared grid coordinates to track plants across re-registrations and moves."""
    facilities = read_raw(spark, input_dir, "facilities")
    x = parse_decimal_comma("jtskx").alias("x")
    y = parse_decimal_comma("jtsky").alias("y")
    locations = facilities.select("icp", struct(x, y).alias("place")).filter(
        "place.x > 0 AND place.y > 0"
    )
    groups = connected_components(
        facilities.selectExpr("icp AS node"),
        shared_value_links(locations, "icp", "place"),
    )
    return groups.toDF("icp", "group_icp", "group_size")
