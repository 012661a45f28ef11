"""Transforms from the tree register, its species lists and the gazetteer to the final tree table."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, lit, size, when
from pyspark.sql.types import BooleanType, DoubleType, LongType

from greenledger.functions.grid import first_coordinate
from greenledger.functions.numbers import or_zero, parse_int
from greenledger.functions.text import fill_tokens, join_array
from greenledger.operators.cleaning import delete_where, normalize_text, update_where
from greenledger.operators.join_chains import Lookup, check_fan_out, left_join_chain
from greenledger.operators.joins import skew_join
from greenledger.operators.reprojection import reproject_points
from greenledger.operators.reshape import zip_explode
from greenledger.plans.trees.pages import (
    latest_details,
    extract_listing,
    read_pages,
    trees_on_page,
)
from greenledger.sources.raw import read_raw
from greenledger.sources.schemas import text_schema

# The register's axis names are misleading: its "longitude" is X and its "latitude" is Y.
SOUTHING = "longitude_krovak"
WESTING = "latitude_krovak"
MUNICIPALITY = "obec_s_rozsirenou_pusobnosti"

# The `kod` value of an export's footer row, and the Czech placeholders for "unknown" and "not stated".
EXPORT_FOOTER = "COUNT:"
UNKNOWN_DATE = "NEZNÁMÉ"
NOT_STATED = "NEUVEDENO"

# Schemas of the CSV exports that downstream jobs can use as input.
LISTING_SCHEMA = text_schema("kod id nazev pocet_skutecny")
PACKED_TAXA_SCHEMA = text_schema(
    "kod id nazev taxon_cz taxon_lat taxon_cnt taxon_cnt_sum pocet_skutecny taxon_confirmed taxon_warning",
    taxon_cnt_sum=LongType(),
    pocet_skutecny=LongType(),
    taxon_confirmed=BooleanType(),
)
GRID_SCHEMA = text_schema(
    """kod stary_kod typ_objektu nazev datum_vyhlaseni_edit datum_zruseni_vyrazeni ochranne_pasmo_typ
    ochranne_pasmo_popis pocet_vyhlaseny pocet_skutecny poznamka souradnice zpusob_urceni_souradnic
    puvod_souradnic kraj okres obec_s_rozsirenou_pusobnosti organ_ochrany_prirody ostatni_informace
    longitude_krovak latitude_krovak""",
    longitude_krovak=DoubleType(),
    latitude_krovak=DoubleType(),
)

# The columns of the final tree table, in order.
_FINAL_COLUMNS = (
    "kod",
    "nazev",
    "typ_objektu",
    "taxon_cz",
    "taxon_lat",
    "pocet_stromu_na_tento_taxon",
    "pocet_vsech_stromu_na_stanovisti",
    "pocet_vyhlaseny",
    "pocet_skutecny",
    "taxon_warning",
    "lat AS lat_wgs84_strom",
    "long AS long_wgs84_strom",
    "poznamka",
    "obec",
    "lat_obec AS lat_wgs84_obec",
    "long_obec AS long_wgs84_obec",
    "okres",
    "kraj",
    "organ_ochrany_prirody",
    "datum_vyhlaseni_edit AS datum_vyhlaseni",
    "datum_zruseni_vyrazeni",
    "ochranne_pasmo_typ",
    "ochranne_pasmo_popis",
    "ostatni_informace",
    "latitude_krovak AS lat_krovak_strom",
    "longitude_krovak AS long_krovak_strom",
    "souradnice AS puvodni_souradnice",
    "zpusob_urceni_souradnic",
    "puvod_souradnic",
    "id_web",
)


def has_grid_point() -> Column:
    """Return a predicate that is true when both grid coordinates are non-null."""
    return col(SOUTHING).isNotNull() & col(WESTING).isNotNull()


def object_tree_count() -> Column:
    """Aggregate an object's tree count as the maximum integer count across its rows, defaulting to 0."""
    return greatest(F.max(parse_int("pocet_skutecny")), lit(0))


def drop_footer(register_df: DataFrame) -> DataFrame:
    """Remove each export's row-count footer from the raw register."""
    return delete_where(register_df, col("kod") == EXPORT_FOOTER)


def grid_trees(register_df: DataFrame) -> DataFrame:
    """Build the grid table: the register with normalized text and each object's first grid point."""
    southing, westing = first_coordinate("souradnice")
    # Parse coordinates before normalizing, because only blocks that are upper case in the raw text are valid.
    coordinates_df = drop_footer(register_df).withColumns(
        {SOUTHING: southing, WESTING: westing}
    )
    declared_on = fill_tokens("datum_vyhlaseni", [""], UNKNOWN_DATE)
    return (
        normalize_text(coordinates_df)
        .withColumn("datum_vyhlaseni_edit", declared_on)
        .select(*GRID_SCHEMA.names)
    )


def read_grid_trees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw register and build the grid table."""
    return grid_trees(read_raw(spark, input_dir, "tree_register"))


def tree_points(grid_df: DataFrame) -> DataFrame:
    """Select `kod`, `x` and `y` from the grid table, dropping rows where any of them is null."""
    return grid_df.select(
        "kod", col(SOUTHING).alias("x"), col(WESTING).alias("y")
    ).dropna()


def locate_municipalities(
    municipalities_df: DataFrame, points_df: DataFrame
) -> DataFrame:
    """Inner join municipalities to their gazetteer points, returning one row per match."""
    joined_df = municipalities_df.join(points_df, col("stromy_key") == col("gps_key"))
    return joined_df.select(
        MUNICIPALITY, "obec", "okres", "kraj", "lat_obec", "long_obec"
    )


def unlocated_municipalities(
    municipalities_df: DataFrame, points_df: DataFrame
) -> DataFrame:
    """Return the municipalities with no match in the gazetteer."""
    return municipalities_df.join(
        points_df, col("stromy_key") == col("gps_key"), "left_anti"
    )


def read_gazetteer(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the municipalities and the gazetteer points."""
    return read_raw(spark, input_dir, "municipalities"), read_raw(
        spark, input_dir, "municipality_points"
    )


def reconcile_counts(
    num_species: Column, total_count: Column, listed_count: Column
) -> tuple[Column, Column]:
    """Return whether the species total matches the listed count (null if none is listed), and a warning code."""
    is_match = total_count == listed_count
    warnings = concat_ws(
        "+", when(num_species > 1, "MULTIPLE_TAXON"), when(~is_match, "COUNT_MISMATCH")
    )
    return is_match, fill_tokens(warnings, [""], "OK")


def pack_taxa(listing_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Add each listed object's species as three parallel lists and reconcile them with the listed count."""
    counts_df = skew_join(
        listing_df, details_df.select("id", "species"), "id", "left"
    ).withColumns(
        {
            "taxon_cnt_sum": or_zero(trees_on_page()),
            "pocet_skutecny": parse_int("pocet_skutecny"),
        }
    )
    is_match, warning = reconcile_counts(
        size("species"), col("taxon_cnt_sum"), col("pocet_skutecny")
    )
    list_columns = {
        f"taxon_{field}": join_array(f"species.{field}")
        for field in ("cz", "lat", "cnt")
    }
    packed_df = counts_df.withColumns(
        {**list_columns, "taxon_confirmed": is_match, "taxon_warning": warning}
    )
    return packed_df.select(*PACKED_TAXA_SCHEMA.names)


def read_packed_taxa(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the stored pages and build the packed species lists."""
    pages_df = read_pages(spark, input_dir)
    return pack_taxa(extract_listing(pages_df), latest_details(pages_df))


def unpack_taxa(packed_df: DataFrame) -> DataFrame:
    """Explode to one all-string row per object and species, filling missing names and counts with `NOT_STATED`."""
    is_name_missing = (col("taxon_cz") == "") | (col("taxon_lat") == "")
    filled_df = update_where(
        packed_df, is_name_missing, dict.fromkeys(["taxon_cz", "taxon_lat"], NOT_STATED)
    )
    exploded_df = zip_explode(
        filled_df, ["taxon_cz", "taxon_lat", "taxon_cnt"]
    ).selectExpr(
        "kod",
        "id AS id_web",
        "nazev",
        "taxon_cz",
        "taxon_lat",
        "taxon_cnt AS pocet_stromu_na_tento_taxon",
        "string(taxon_cnt_sum) AS pocet_vsech_stromu_na_stanovisti",
        "coalesce(string(pocet_skutecny), '') AS pocet_skutecny",
        "CASE taxon_confirmed WHEN true THEN 'True' WHEN false THEN 'False' ELSE '' END AS pocet_confirmed",
        "taxon_warning",
    )
    taxon_count_col = "pocet_stromu_na_tento_taxon"
    total_count_col = "pocet_vsech_stromu_na_stanovisti"
    is_count_missing = col(taxon_count_col).isin("", "0") | col(total_count_col).isin(
        "", "0"
    )
    return update_where(
        exploded_df,
        is_count_missing,
        dict.fromkeys([taxon_count_col, total_count_col], NOT_STATED),
    )


def tree_lookups(taxa_df: DataFrame, municipalities_df: DataFrame) -> list[Lookup]:
    """Return the lookups that enrich each register row in the final tree table.

    The species lookup comes last: it scales with the register, so its join output is the one to repartition.
    """
    # Leave the join keys as stored, and normalize the other columns before the join fans out.
    species_df = normalize_text(
        taxa_df.drop("nazev", "pocet_skutecny"), trim_only=["id_web"], untouched=["kod"]
    )
    gps = normalize_text(
        municipalities_df, trim_only=["lat_obec", "long_obec"], untouched=[MUNICIPALITY]
    )
    return [
        Lookup("municipality_gps", gps, [MUNICIPALITY]),
        Lookup("taxa_clean", species_df, ["kod"], fans_out=True),
    ]


def clean_trees(
    grid: DataFrame,
    taxa: DataFrame,
    municipalities: DataFrame,
    max_growth: float = math.inf,
) -> DataFrame:
    """Build the final tree table: one row per object and species, with WGS84 coordinates and the municipality.

    Object-level counts repeat on each of an object's rows, so they must not be summed over this table. Fails if the
    average join fan-out per register row would exceed `max_growth`.
    """
    lookups = tree_lookups(taxa, municipalities)
    check_fan_out(grid, lookups, max_growth)
    trees_df = reproject_points(grid.drop("okres", "kraj"), SOUTHING, WESTING)
    return left_join_chain(trees_df, lookups).selectExpr(*_FINAL_COLUMNS)
