"""Jobs that write the country area tables and the cleaned site table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from greenledger.operators.audit import find_invalid_keys
from greenledger.plans.sites.tables import AREA_MEASURES, clean_sites, country_area
from greenledger.session import run_concurrently
from greenledger.sources.raw import read_raw
from greenledger.sources.store import OutputStore, OutputTarget


def country_area_tables(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Write the country area tables, including and excluding inland water, and return their union."""
    total_areas, land_areas = _save_country_areas(
        spark, input_dir, OutputStore.for_job(spark, input_dir, output_dir)
    )
    return total_areas.unionByName(land_areas)


def sites_clean(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Write the sites enriched with their country's total and land area, and report blank or duplicate site codes."""
    store = OutputStore.for_job(spark, input_dir, output_dir)
    sites = read_raw(spark, input_dir, "protected_sites")
    areas, _ = run_concurrently(
        spark,
        partial(_save_country_areas, spark, input_dir, store),
        partial(store.report, "bad_site_codes", find_invalid_keys(sites, ["sitecode"])),
    )
    return store.save_table("sites_clean", clean_sites(sites, *areas))


def sites_csv_round_trip(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Export the site register as CSV and read it back with all columns as strings and nulls as ''."""
    store = OutputStore.for_job(spark, input_dir, output_dir)
    return store.save_csv(
        "protected_sites", read_raw(spark, input_dir, "protected_sites")
    )


def _save_country_areas(
    spark: SparkSession, input_dir: str, store: OutputStore
) -> list[DataFrame]:
    areas = read_raw(spark, input_dir, "country_areas")
    save_tasks = (
        partial(
            store.save_table,
            f"country_area_{measure.lower()}",
            country_area(areas, measure),
        )
        for measure in AREA_MEASURES
    )
    return run_concurrently(spark, *save_tasks)
