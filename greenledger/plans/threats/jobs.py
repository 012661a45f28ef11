"""Jobs that write the code list, the cleaned threat table and the rejected records."""

from pyspark.sql import DataFrame, SparkSession

from greenledger.plans.threats.tables import (
    clean_impacts,
    code_list,
    rejected_impacts,
    site_attributes,
)
from greenledger.sources.raw import read_raw
from greenledger.sources.store import OutputStore, OutputTarget


def ref_codes(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Write the normalized reference table of threat codes."""
    store = OutputStore.for_job(spark, input_dir, output_dir)
    return store.save_table(
        "ref_codes", code_list(read_raw(spark, input_dir, "impact_codes"))
    )


def impact_clean(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Write threat records with a valid code, enriched with description, category, country and site attributes."""
    store = OutputStore.for_job(spark, input_dir, output_dir)
    records = read_raw(spark, input_dir, "site_impacts")
    sites = site_attributes(read_raw(spark, input_dir, "protected_sites"))
    return store.save_table(
        "impact_clean",
        clean_impacts(records, ref_codes(spark, input_dir, store), sites),
    )


def impact_rejects(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Quarantine threat records with a blank or invalid code so that reporters can correct them."""
    store = OutputStore.for_job(spark, input_dir, output_dir)
    codes = code_list(read_raw(spark, input_dir, "impact_codes"))
    return store.save_table(
        "impact_rejects",
        rejected_impacts(read_raw(spark, input_dir, "site_impacts"), codes),
    )
