"""Transformations for threat records and their reference code list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)

from greenledger.functions.numbers import area_units, try_decimal
from greenledger.functions.text import fill_tokens, is_blank, normalized, recode
from greenledger.operators.cleaning import normalize_text
from greenledger.operators.joins import skew_join
from greenledger.operators.sizing import fits_broadcast
from greenledger.plans.threats.taxonomy import (
    CATEGORY_LABELS,
    PLACEHOLDER_VALUES,
    UNKNOWN,
    code_level,
    country_of,
)
from greenledger.sources.raw import read_raw
from greenledger.sources.workspace import materialize


def code_list(raw_codes: DataFrame) -> DataFrame:
    """Return the normalized code list that records are validated against."""
    return normalize_text(raw_codes.drop("code_edit"))


def read_records_and_codes(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read and normalize the threat records and the code list."""
    records = normalize_text(read_raw(spark, input_dir, "site_impacts"))
    return records, code_list(read_raw(spark, input_dir, "impact_codes"))


def listed_codes(codes: DataFrame) -> DataFrame:
    """Return the distinct codes in the code list as `impactcode`."""
    return codes.select(col("code").alias("impactcode")).distinct()


def keep_listed(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the rows whose `impactcode` is in the code list."""
    return skew_join(records, _code_column(codes), "impactcode", "left_semi").select(
        *records.columns
    )


def keep_unlisted(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the rows whose `impactcode` is non-empty but not in the code list."""
    records_with_code = records.filter(col("impactcode") != "")
    return skew_join(
        records_with_code, _code_column(codes), "impactcode", "left_anti"
    ).select(*records.columns)


def mark_listed(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Add a `listed` flag and a `status`: BLANK if the code is missing, otherwise VALID or INVALID."""
    joined = skew_join(
        records,
        listed_codes(codes).withColumn("listed", lit(True)),
        "impactcode",
        "left",
    )
    is_listed = col("listed").isNotNull()
    status = (
        when(is_blank("impactcode"), "BLANK")
        .when(is_listed, "VALID")
        .otherwise("INVALID")
    )
    return joined.select(
        *records.columns, is_listed.alias("listed"), status.alias("status")
    )


def validate_records(
    records: DataFrame, codes: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return normalized records with a listed code, joined to its description, category and `extra_cols`."""
    lookup = _code_lookup(codes, *extra_cols)
    filled_cols = (
        fill_tokens(name, tokens, UNKNOWN, fill_null=True).alias(name)
        for name, tokens in PLACEHOLDER_VALUES.items()
    )
    cleaned = records.select("impactcode", *filled_cols, country_of(), "sitecode")
    return skew_join(cleaned, lookup, "impactcode").select(
        *lookup.columns, *cleaned.columns[1:]
    )


def site_attributes(sites: DataFrame) -> DataFrame:
    """Return each raw site's type, with its area and coordinates as exact decimals (null if unparseable)."""
    parsed = sites.select(
        "sitecode",
        "sitetype",
        try_decimal("areaha", 18, 4).alias("area_ha"),
        try_decimal("latitude", 10, 6).alias("latitude"),
        try_decimal("longitude", 10, 6).alias("longitude"),
    )
    km2, m2 = area_units("area_ha")
    return parsed.select(
        "sitecode",
        "sitetype",
        "area_ha",
        km2.alias("area_km2"),
        m2.alias("area_m2"),
        "latitude",
        "longitude",
    )


def add_site_attributes(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Left join records to their `site_attributes`; unmatched records get nulls.

    In streaming, every micro-batch sends all sites through this join, so it carries only `area_ha`
    and the other area units are derived afterwards.
    """
    derived_areas = dict(zip(("area_km2", "area_m2"), area_units("area_ha")))
    joined = skew_join(records, sites.drop(*derived_areas), "sitecode", "left")
    return joined.withColumns(derived_areas).select(
        *records.columns, *sites.columns[1:]
    )


def clean_impacts(
    raw_records: DataFrame, codes: DataFrame, sites: DataFrame
) -> DataFrame:
    """Build the clean threat table: valid records with code metadata and `site_attributes`. Duplicates are kept.

    Code metadata accounts for most of the row size. When the site join requires a shuffle, records therefore carry
    only a surrogate key into the code list, and the metadata is added afterwards with a broadcast join.
    """
    records = normalize_text(raw_records)
    if fits_broadcast(sites) or not fits_broadcast(codes):
        return add_site_attributes(validate_records(records, codes), sites)
    # Materialize so that both joins see the same surrogate keys.
    indexed = materialize(codes.withColumn("entry", monotonically_increasing_id()))
    code_cols = _code_lookup(codes).columns
    joined = add_site_attributes(
        validate_records(records, indexed, "entry").drop(*code_cols), sites
    )
    return (
        skew_join(joined, _code_lookup(indexed, "entry"), "entry")
        .select(*code_cols, *joined.columns)
        .drop("entry")
    )


def rejected_impacts(raw_records: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the unmodified raw records that `clean_impacts` drops, each with a rejection `reason`."""
    keyed = raw_records.withColumn("code", normalized("impactcode"))
    reason = when(is_blank("impactcode"), "BLANK_CODE").otherwise("UNLISTED_CODE")
    return skew_join(keyed, codes.select("code"), "code", "left_anti").select(
        *raw_records.columns, reason.alias("reason")
    )


def site_code_sets(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Collect each site's distinct listed codes into a sorted `codes` array.

    Each set is bounded by the size of the code list regardless of the site's record count,
    and records are partially aggregated into sets before the shuffle.
    """
    return (
        keep_listed(records, codes)
        .groupBy("sitecode")
        .agg(sort_array(collect_set("impactcode")).alias("codes"))
    )


def _code_lookup(codes: DataFrame, *extra_cols: str) -> DataFrame:
    return codes.select(
        col("code").alias("impactcode"),
        col("description_use_for_reporting").alias("description"),
        col("level1_code").alias("l1_code"),
        recode("level1_code", CATEGORY_LABELS).alias("l1_meaning"),
        code_level("code").alias("impact_code_hierarchy"),
        *extra_cols,
    )


def _code_column(codes: DataFrame) -> DataFrame:
    return codes.select(col("code").alias("impactcode"))
