"""Data quality audits of threat records: what cleaning drops or overwrites, and which countries reported it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    rank,
    sort_array,
    struct,
    when,
)

from greenledger.functions.numbers import or_zero, sum_where
from greenledger.functions.text import is_blank, is_unlisted, normalized
from greenledger.operators.audit import (
    audit_functional_dependency,
    duplicate_keys,
    duplicate_rows,
    paired_missing_counts,
    diff_selections,
    value_counts,
)
from greenledger.operators.joins import skew_join
from greenledger.plans.threats.tables import (
    add_site_attributes,
    keep_listed,
    keep_unlisted,
    listed_codes,
    mark_listed,
    read_records_and_codes,
    site_attributes,
    validate_records,
)
from greenledger.plans.threats.taxonomy import (
    ALLOWED_VALUES,
    PLACEHOLDER_VALUES,
    code_level,
    code_skeleton,
    country_of,
)
from greenledger.sources.raw import read_raw


def cleaning_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize threat record and code counts by validation status (blank, invalid or valid) in one row."""
    records, codes = read_records_and_codes(spark, input_dir)
    code_counts = records.groupBy("impactcode").agg(
        count("*").alias("records"),
        count_if(is_blank("description")).alias("undescribed"),
    )
    code_stats = code_counts.join(
        listed_codes(codes).withColumn("listed", lit(True)), "impactcode", "full"
    )
    is_used = col("records").isNotNull()
    is_missing = is_blank("impactcode")
    is_listed = col("listed").isNotNull()
    is_invalid = ~is_missing & ~is_listed
    is_valid = is_used & ~is_missing & is_listed
    return code_stats.agg(
        or_zero(F.sum("records")).alias("total_records"),
        sum_where(is_missing, "records").alias("blank_records"),
        sum_where(is_invalid, "records").alias("invalid_records"),
        sum_where(is_valid, "records").alias("valid_records"),
        count_if(is_invalid | is_valid).alias("distinct_codes"),
        count_if(is_invalid).alias("invalid_codes"),
        count_if(is_valid).alias("valid_codes"),
        count_if(~is_used).alias("unused_codes"),
        sum_where(is_valid, "undescribed").alias("valid_without_description"),
    )


def missing_pairs_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each combination of missing code and description per country, and flag countries with no codes."""
    records = read_raw(spark, input_dir, "site_impacts").select(
        country_of(normalized("sitecode")),
        col("impactcode").alias("code"),
        "description",
    )
    num_with_code = col("only_description_missing") + col("neither_missing")
    return paired_missing_counts(
        records, "code", "description", ["country_code"]
    ).withColumn("reports_no_code", num_with_code == 0)


def invalid_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return reported codes that are not in the code list, with their record and site counts."""
    return (
        keep_unlisted(*read_records_and_codes(spark, input_dir))
        .groupBy("impactcode")
        .agg(
            count("*").alias("records"),
            count_if(is_blank("description")).alias("undescribed"),
            count_distinct("sitecode").alias("sites"),
        )
    )


def invalid_code_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest a correction for each invalid code that matches exactly one valid code after normalizing typos."""
    records, codes = read_records_and_codes(spark, input_dir)
    invalid_counts = keep_unlisted(
        records.groupBy("impactcode").agg(count("*").alias("records")), codes
    )
    unique_match = when(F.min("code") == F.max("code"), F.min("code"))
    suggestions = codes.groupBy(code_skeleton("code").alias("skeleton")).agg(
        unique_match.alias("suggested_code")
    )
    return invalid_counts.join(
        suggestions, code_skeleton("impactcode") == col("skeleton"), "left"
    ).drop("skeleton")


def unused_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return code list entries that no record references."""
    records, codes = read_records_and_codes(spark, input_dir)
    return codes.join(
        records.select(col("impactcode").alias("code")).distinct(), "code", "left_anti"
    )


def errors_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank countries by the number of records with a code but no description."""
    error_counts = (
        read_raw(spark, input_dir, "site_impacts")
        .filter(is_blank("description") & ~is_blank("impactcode"))
        .groupBy(country_of(normalized("sitecode")))
        .agg(count("*").alias("faulty_records"))
    )
    # An unpartitioned window is safe here: there is only one row per country.
    return error_counts.withColumn(
        "position", rank().over(Window.orderBy(desc("faulty_records")))
    )


def country_reporting_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each country's valid, invalid and blank record counts and its most frequent invalid code."""
    records, codes = read_records_and_codes(spark, input_dir)
    code_counts = mark_listed(
        records.groupBy(country_of(), "impactcode").agg(count("*").alias("records")),
        codes,
    )
    is_valid, is_invalid, is_missing = (
        col("status") == status for status in ("VALID", "INVALID", "BLANK")
    )
    top_invalid = F.min(when(is_invalid, struct(-col("records"), "impactcode")))
    return code_counts.groupBy("country_code").agg(
        sum_where(is_valid, "records").alias("valid_records"),
        sum_where(is_invalid, "records").alias("invalid_records"),
        sum_where(is_missing, "records").alias("blank_records"),
        (sum_where(is_valid, "records") / F.sum("records")).alias("valid_share"),
        top_invalid["impactcode"].alias("top_invalid_code"),
    )


def invalid_vs_undescribed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return distinct records with either an invalid code or a missing description, but not both."""
    records, codes = read_records_and_codes(spark, input_dir)
    coded_df = mark_listed(records.filter(col("impactcode") != ""), codes)
    return diff_selections(
        coded_df,
        records.columns,
        {"ONLY_INVALID": ~col("listed"), "ONLY_UNDESCRIBED": is_blank("description")},
    )


def code_description_dependency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each code-description pair in the valid records and flag whether the mapping is one-to-one."""
    pairs = audit_functional_dependency(
        keep_listed(*read_records_and_codes(spark, input_dir)),
        "impactcode",
        "description",
    )
    has_description = col("description") != ""
    num_descriptions = col("partners_of_left")
    num_codes = col("partners_of_right")
    return pairs.select(
        "impactcode",
        "description",
        "records",
        num_descriptions.alias("descriptions_of_code"),
        when(has_description, num_codes).alias("codes_of_description"),
        (has_description & (num_descriptions == 1) & (num_codes == 1)).alias(
            "one_to_one"
        ),
    )


def shared_code_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find canonical descriptions shared by multiple reported codes, which grouping by description would merge."""
    records, codes = read_records_and_codes(spark, input_dir)
    descriptions = (
        codes.select("code", "description_use_for_reporting")
        .toDF("impactcode", "description")
        .distinct()
    )
    return (
        records.groupBy("impactcode")
        .count()
        .join(descriptions, "impactcode")
        .groupBy("description")
        .agg(
            array_join(sort_array(collect_list("impactcode")), "|").alias("codes"),
            count("*").alias("code_count"),
            F.sum("count").alias("records"),
        )
        .filter((col("code_count") > 1) & (col("description") != ""))
    )


def unexpected_field_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count values that the reporting form does not allow, and flag those that cleaning maps to UNKNOWN."""
    records, _ = read_records_and_codes(spark, input_dir)
    field = col("column_name")
    value = col("value")
    unexpected_flags = (
        when(field == name, is_unlisted(value, allowed))
        for name, allowed in ALLOWED_VALUES.items()
    )
    placeholder_flags = (
        when(field == name, value.isin(*tokens))
        for name, tokens in PLACEHOLDER_VALUES.items()
    )
    return (
        value_counts(records, list(ALLOWED_VALUES))
        .filter(coalesce(*unexpected_flags))
        .withColumn("becomes_unknown", coalesce(*placeholder_flags, lit(False)))
    )


def canonical_description_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return valid records whose description matches any code list entry, not necessarily their own code's."""
    records, codes = read_records_and_codes(spark, input_dir)
    return skew_join(
        keep_listed(records, codes),
        _select_descriptions(codes),
        "description",
        "left_semi",
    ).select(*records.columns)


def description_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return descriptions on valid records that are not in the code list, flagging double spaces."""
    records, codes = read_records_and_codes(spark, input_dir)
    pair_counts = records.groupBy("description", "impactcode").agg(
        count("*").alias("records")
    )
    unmatched_df = skew_join(
        keep_listed(pair_counts, codes),
        _select_descriptions(codes),
        "description",
        "left_anti",
    )
    return unmatched_df.withColumn(
        "double_space", col("description").contains("  ").eqNullSafe(True)
    )


def repeated_impact_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate (impact code, site) keys. More than one variant indicates conflicting records."""
    keys = ["impactcode", "sitecode"]
    num_variants = count_distinct("intensity", "occurrence", "impact_type").alias(
        "variants"
    )
    return duplicate_keys(
        validate_records(*read_records_and_codes(spark, input_dir)), keys, num_variants
    )


def repeated_impact_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all cleaned threat records with a duplicate (impact code, site) key."""
    duplicates = duplicate_rows(
        validate_records(*read_records_and_codes(spark, input_dir)),
        ["impactcode", "sitecode"],
    )
    return add_site_attributes(
        duplicates, site_attributes(read_raw(spark, input_dir, "protected_sites"))
    )


def code_level_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count records and distinct codes per taxonomy level, separately for listed and unlisted codes."""
    records, codes = read_records_and_codes(spark, input_dir)
    return (
        mark_listed(records.groupBy("impactcode").count(), codes)
        .groupBy(code_level("impactcode").alias("code_level"), "listed")
        .agg(F.sum("count").alias("records"), count("impactcode").alias("codes"))
    )


def site_impact_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, per country, sites with no valid threat records and orphan records with no matching site."""
    record_counts = (
        mark_listed(*read_records_and_codes(spark, input_dir))
        .groupBy("sitecode")
        .agg(count("*").alias("records"), count_if("listed").alias("valid_records"))
    )
    sites = read_raw(spark, input_dir, "protected_sites").select(
        "sitecode", lit(True).alias("registered")
    )
    is_registered = col("registered").isNotNull()
    return (
        sites.join(record_counts, "sitecode", "full")
        .groupBy(country_of(normalized("sitecode")))
        .agg(
            count_if(is_registered).alias("sites"),
            count_if(col("records").isNull()).alias("sites_without_records"),
            count_if(is_registered & (or_zero("valid_records") == 0)).alias(
                "sites_without_valid_records"
            ),
            sum_where(~is_registered, "records").alias("orphan_records"),
            count_if(~is_registered).alias("orphan_sitecodes"),
        )
    )


def _select_descriptions(codes: DataFrame) -> DataFrame:
    return codes.select(col("description_use_for_reporting").alias("description"))
