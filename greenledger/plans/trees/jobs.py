"""Jobs that write the tree tables and their CSV exports."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    raise_error,
    when,
)

from greenledger.functions.numbers import is_finite, row_total
from greenledger.operators.cleaning import sentinel_to_null
from greenledger.operators.reprojection import reproject_points
from greenledger.plans.trees.pages import latest_details, extract_listing, read_pages
from greenledger.plans.trees.tables import (
    GRID_SCHEMA,
    LISTING_SCHEMA,
    PACKED_TAXA_SCHEMA,
    SOUTHING,
    WESTING,
    clean_trees,
    has_grid_point,
    locate_municipalities,
    pack_taxa,
    read_gazetteer,
    read_grid_trees,
    read_packed_taxa,
    unlocated_municipalities,
    unpack_taxa,
)
from greenledger.session import run_concurrently
from greenledger.sources.csv_files import csv_scan
from greenledger.sources.store import DataCheckError, OutputStore, OutputTarget

# Sentinel value that some coordinate converters write when a conversion fails.
UNCONVERTED = "inf"


def tree_listing_extract(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Export the code, web id, name and tree count of every object on the stored listing pages."""
    store = OutputStore.for_job(spark, input_dir, output_dir)
    listing_df = store.save_csv(
        "tree_listing_extract", extract_listing(read_pages(spark, input_dir))
    )
    return sentinel_to_null(listing_df, ["pocet_skutecny"], "")


def taxa_full(
    spark: SparkSession,
    input_dir: str,
    output_dir: OutputTarget = None,
    listing_csv: str | None = None,
) -> DataFrame:
    """Export each listed object with its species as delimited lists and a check of the total tree count.

    Objects are read from `listing_csv` if provided, otherwise from the listing pages.
    """
    pages_df = read_pages(spark, input_dir)
    listing_df = (
        csv_scan(spark, listing_csv, LISTING_SCHEMA)
        if listing_csv
        else extract_listing(pages_df)
    )
    store = OutputStore.for_job(spark, input_dir, output_dir)
    return store.save_csv("taxa_full", pack_taxa(listing_df, latest_details(pages_df)))


def taxa_clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: OutputTarget = None,
    taxa_csv: str | None = None,
) -> DataFrame:
    """Write one row per object and species, read from `taxa_csv` if provided, otherwise from the pages."""
    packed_df = (
        csv_scan(spark, taxa_csv, PACKED_TAXA_SCHEMA)
        if taxa_csv
        else read_packed_taxa(spark, input_dir)
    )
    return OutputStore.for_job(spark, input_dir, output_dir).save_table(
        "taxa_clean", unpack_taxa(packed_df)
    )


def trees_sjtsk(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Write the cleaned register with each object's first grid point, and export it for reprojection."""
    store = OutputStore.for_job(spark, input_dir, output_dir)
    grid = save_grid(read_grid_trees(spark, input_dir), store)
    store.save_csv("trees_sjtsk", grid)
    return grid


def trees_wgs84(
    spark: SparkSession,
    input_dir: str,
    output_dir: OutputTarget = None,
    grid_csv: str | None = None,
) -> DataFrame:
    """Export trees with WGS84 coordinates, read from `grid_csv` if provided, otherwise from the register."""
    grid = (
        csv_scan(spark, grid_csv, GRID_SCHEMA)
        if grid_csv
        else read_grid_trees(spark, input_dir)
    )
    return export_positions(grid, OutputStore.for_job(spark, input_dir, output_dir))


def municipality_gps(
    spark: SparkSession, input_dir: str, output_dir: OutputTarget = None
) -> DataFrame:
    """Write the register's municipalities with their coordinates, and report those without coordinates."""
    store = OutputStore.for_job(spark, input_dir, output_dir)
    gazetteer = read_gazetteer(spark, input_dir)
    geocoded_df, _ = run_concurrently(
        spark,
        partial(
            store.save_table, "municipality_gps", locate_municipalities(*gazetteer)
        ),
        partial(
            store.report,
            "municipalities_without_point",
            unlocated_municipalities(*gazetteer),
        ),
    )
    return geocoded_df


def trees_clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: OutputTarget = None,
    taxa_csv: str | None = None,
    max_growth: float = math.inf,
) -> DataFrame:
    """Write the final tree table and its upstream grid, species and municipality tables.

    If join fan-out would produce more than `max_growth` times the register's row count, the job fails before the
    joins, reports the object that contributes most, and leaves the existing tree table unchanged.
    """
    store = OutputStore.for_job(spark, input_dir, output_dir)
    upstream_dfs = run_concurrently(
        spark,
        partial(save_grid, read_grid_trees(spark, input_dir), store),
        partial(taxa_clean, spark, input_dir, store, taxa_csv),
        partial(municipality_gps, spark, input_dir, store),
    )
    return store.save_table("trees_clean", clean_trees(*upstream_dfs, max_growth))


def save_grid(grid: DataFrame, store: OutputStore) -> DataFrame:
    """Write the grid table and return the saved DataFrame."""
    return store.save_table("trees_sjtsk", grid)


def export_positions(grid: DataFrame, store: OutputStore) -> DataFrame:
    """Add WGS84 coordinates to the grid table and export the result as CSV.

    The export fails if any row loses or gains coordinates during reprojection. Rows are
    validated as they are written, which avoids an extra pass over the data.
    """
    reprojected_df = reproject_points(grid, SOUTHING, WESTING)
    is_converted = is_finite(col("lat") + col("long")).eqNullSafe(True)
    error_message = concat_ws(
        " ", lit("Reprojection lost or invented the point of object"), "kod"
    )
    validated_lat = when(is_converted == has_grid_point(), col("lat")).otherwise(
        raise_error(error_message)
    )
    store.save_csv("trees_wgs84", reprojected_df.withColumn("lat", validated_lat))
    return reprojected_df


def repair_imported_points(
    imported_df: DataFrame, store: OutputStore, columns: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Write imported coordinates to a table, then overwrite it with 'inf' values replaced by null.

    The `repaired` column counts the values replaced in each row. The table is only overwritten if each
    column's null count increased by exactly its number of 'inf' values.
    """
    raw_df = store.save_table("imported_points", imported_df)
    sentinel_count = row_total(
        (col(name) == UNCONVERTED).cast("int") for name in columns
    )
    repaired_df = sentinel_to_null(
        raw_df.withColumn("repaired", sentinel_count), columns, UNCONVERTED
    )

    expected = raw_df.agg(
        *(count_if(isnull(name) | (col(name) == UNCONVERTED)) for name in columns)
    ).first()
    actual = repaired_df.agg(*(count_if(isnull(name)) for name in columns)).first()
    if actual != expected:
        raise DataCheckError(
            f"Expected {tuple(expected)} nulls in {tuple(columns)}, but found {tuple(actual)}"
        )
    return store.save_table("imported_points", repaired_df)
