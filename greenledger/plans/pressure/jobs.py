"""Jobs that load the overlay export and write the pressure index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from greenledger.plans.pressure.tables import (
    BIRD_AREAS,
    HABITAT_SITES,
    load_overlay_export,
    pressure_index,
)
from greenledger.sources.raw import read_raw
from greenledger.sources.store import OutputStore, OutputTarget


def habitat_pressure_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: OutputTarget = None,
    replace: bool = False,
) -> DataFrame:
    """Write the pressure index for each habitat site. Fails if the table exists, unless `replace` is set."""
    store = OutputStore.for_job(spark, input_dir, output_dir)
    return store.save_table(
        "habitat_pressure_index",
        _read_pressure_index(spark, input_dir, HABITAT_SITES),
        replace,
    )


def bird_area_pressure_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: OutputTarget = None,
    replace: bool = False,
) -> DataFrame:
    """Write the pressure index for each bird area. Fails if the table exists, unless `replace` is set."""
    store = OutputStore.for_job(spark, input_dir, output_dir)
    return store.save_table(
        "bird_area_pressure_index",
        _read_pressure_index(spark, input_dir, BIRD_AREAS),
        replace,
    )


def overlays_csv_typed_load(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Export the site overlays as CSV and read them back, inferring the types of the measure columns."""
    store = OutputStore.for_job(spark, input_dir, output_dir)
    store.save_csv("site_overlays", read_raw(spark, input_dir, "site_overlays"))
    return load_overlay_export(spark, store.csv_path("site_overlays"))


def _read_pressure_index(
    spark: SparkSession, input_dir: str, site_kind: str
) -> DataFrame:
    overlays = read_raw(spark, input_dir, "site_overlays").filter(
        col("site_kind") == site_kind
    )
    return pressure_index(overlays).select(
        "sitecode", "nazev", "rozl", "vaha_area", "tlak_index"
    )
