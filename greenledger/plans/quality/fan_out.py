"""Profile the fan-out of the core tables' outer joins before running them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from greenledger.operators.join_chains import Lookup, profile_fan_out
from greenledger.operators.reshape import stack_tables
from greenledger.plans.emissions.tables import (
    FACILITY_KEY,
    air_releases,
    read_releases_and_facilities,
)
from greenledger.plans.sites.tables import AREA_MEASURES, country_area
from greenledger.plans.threats.tables import read_records_and_codes, validate_records
from greenledger.plans.trees.tables import (
    locate_municipalities,
    read_gazetteer,
    read_grid_trees,
    read_packed_taxa,
    tree_lookups,
    unpack_taxa,
)
from greenledger.sources.raw import read_raw
from greenledger.sources.workspace import materialize


def join_fan_out(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows with no match and with multiple matches in each outer join of each core table.

    Unmatched rows get nulls, and multiple matches inflate counts and sums. Only per-key counts are joined, so
    detecting a row explosion costs about as much as scanning the input.
    """
    taxa = materialize(unpack_taxa(read_packed_taxa(spark, input_dir)))
    municipalities = locate_municipalities(*read_gazetteer(spark, input_dir))
    sites, areas = (
        read_raw(spark, input_dir, table)
        for table in ("protected_sites", "country_areas")
    )
    releases, facilities = read_releases_and_facilities(spark, input_dir)
    area_tables = {
        f"country_area_{measure.lower()}": country_area(areas, measure)
        for measure in AREA_MEASURES
    }
    join_chains = {
        "trees_clean": (
            read_grid_trees(spark, input_dir),
            tree_lookups(taxa, municipalities),
        ),
        "sites_clean": (
            sites.select(upper("country_code").alias("country_code")),
            [
                Lookup(name, table, ["country_code"])
                for name, table in area_tables.items()
            ],
        ),
        "impact_clean": (
            validate_records(*read_records_and_codes(spark, input_dir)),
            [Lookup("protected_sites", sites, ["sitecode"])],
        ),
        "air_emissions_wide": (
            air_releases(releases),
            [
                Lookup(
                    "facilities",
                    facilities.withColumnRenamed("nazev_provozovny", "provozovna"),
                    FACILITY_KEY,
                )
            ],
        ),
    }
    return stack_tables(
        {table: profile_fan_out(*chain) for table, chain in join_chains.items()}
    )
