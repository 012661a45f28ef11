"""DuckDB reference query for the output row counts of a full refresh."""

from greenledger.plans.emissions import sql as emissions
from greenledger.plans.pressure import sql as pressure
from greenledger.plans.sites import sql as sites
from greenledger.plans.sql_fragments import union_all
from greenledger.plans.threats import sql as threats
from greenledger.plans.trees import sql as trees

FULL_REFRESH = union_all(
    f"SELECT '{name}' AS output_name, '{kind}' AS kind, count(*) AS row_count FROM ({query})"
    for name, kind, query in (
        (
            "country_area_inc_fresh",
            "table",
            f"FROM ({sites.COUNTRY_AREA_TABLES}) WHERE measure = 'INC_FRESH'",
        ),
        (
            "country_area_exc_fresh",
            "table",
            f"FROM ({sites.COUNTRY_AREA_TABLES}) WHERE measure = 'EXC_FRESH'",
        ),
        ("sites_clean", "table", sites.SITES_CLEAN),
        ("ref_codes", "table", threats.REF_CODES),
        ("impact_clean", "table", threats.IMPACT_CLEAN),
        ("trees_sjtsk", "table", trees.TREES_SJTSK),
        ("municipality_gps", "table", trees.MUNICIPALITY_GPS),
        ("taxa_clean", "table", trees.TAXA_CLEAN),
        ("trees_clean", "table", trees.TREES_CLEAN),
        ("air_emissions_wide", "table", emissions.AIR_EMISSIONS_WIDE),
        ("habitat_pressure_index", "table", pressure.HABITAT_PRESSURE_INDEX),
        ("bird_area_pressure_index", "table", pressure.BIRD_AREA_PRESSURE_INDEX),
        ("tree_listing_extract", "csv", trees.TREE_LISTING_EXTRACT),
        ("taxa_full", "csv", trees.TAXA_FULL),
        ("trees_wgs84", "csv", trees.TREES_WGS84),
    )
)
