"""Data quality profiles for new input data: key uniqueness, missing values and value distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from greenledger.functions.grid import EMPTY_BLOCK
from greenledger.operators import audit
from greenledger.operators.cleaning import normalize_text
from greenledger.operators.reshape import stack_tables
from greenledger.plans.trees.tables import MUNICIPALITY, read_grid_trees
from greenledger.sources.raw import read_raw

INTENDED_KEYS = {
    "protected_sites": ("sitecode",),
    "site_impacts": ("sitecode", "impactcode"),
    "country_areas": ("geo", "landuse"),
    "tree_register": ("kod",),
    "tree_centroids": ("kod",),
    "municipality_points": ("gps_key",),
    "facilities": ("icp", "nazev_provozovny"),
}

# Sentinel values the registers use for an unknown area, an unconverted point and missing grid coordinates.
SENTINELS = ("-99", "inf", EMPTY_BLOCK)

_MAIN_REGISTERS = ("protected_sites", "site_impacts", "tree_register")
_THREAT_CATEGORIES = (
    "impactcode",
    "intensity",
    "pollutioncode",
    "occurrence",
    "impact_type",
)
_TREE_CATEGORIES = ("kraj", "okres", MUNICIPALITY, "organ_ochrany_prirody")
_JOIN_COLUMNS = {
    "pollutant_releases": ("icp", "nazev_latky"),
    "site_impacts": ("sitecode", "impactcode"),
}


def key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether the intended key of each raw table is a valid primary key."""
    return stack_tables(
        {
            table: audit.key_audit(read_raw(spark, input_dir, table), keys)
            for table, keys in INTENDED_KEYS.items()
        }
    )


def missing_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null, blank, sentinel and populated values in every column of the three main registers."""
    return stack_tables(
        {
            table: audit.missing_profile(read_raw(spark, input_dir, table), SENTINELS)
            for table in _MAIN_REGISTERS
        }
    )


def domain_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the frequency of each normalized value in the categorical threat and tree columns."""
    threats = normalize_text(read_raw(spark, input_dir, "site_impacts"))
    return stack_tables(
        {
            "site_impacts": audit.domain_profile(threats, _THREAT_CATEGORIES),
            "tree_register": audit.domain_profile(
                read_grid_trees(spark, input_dir), _TREE_CATEGORIES
            ),
        }
    )


def approx_frequent_values(
    spark: SparkSession, input_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find facilities, substances, sites and threat codes that occur in at least `min_share` of their table's rows."""
    frequent_values = stack_tables(
        {
            table: audit.frequent_values(
                read_raw(spark, input_dir, table), columns, min_share
            )
            for table, columns in _JOIN_COLUMNS.items()
        }
    )
    return frequent_values.select(
        "table_name",
        "column_name",
        "value",
        "table_rows",
        col("row_count").alias("approx_rows"),
    )
