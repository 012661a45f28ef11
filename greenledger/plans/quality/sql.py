"""DuckDB SQL equivalents of the data quality profiles and the join fan-out audit."""

from greenledger.plans.quality.profiles import INTENDED_KEYS
from greenledger.plans.sites.sql import COUNTRY_AREA_TABLES
from greenledger.plans.sql_fragments import blank, norm, union_all
from greenledger.plans.trees.sql import MUNICIPALITY_GPS, TAXA_CLEAN, TREES_SJTSK
from greenledger.plans.trees.tables import MUNICIPALITY
from greenledger.sources.schemas import RAW_SCHEMAS

KEY_AUDIT = union_all(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER (gap) AS blank_key_rows,
           count(DISTINCT key) FILTER (NOT gap) AS distinct_keys,
           count(DISTINCT key) FILTER (NOT gap AND copies > 1) AS repeated_keys,
           count(*) FILTER (NOT gap AND copies > 1) AS rows_with_repeated_key,
           distinct_keys = row_count AS is_primary_key
    FROM (
        SELECT [{", ".join(keys)}] AS key, {" OR ".join(map(blank, keys))} AS gap,
               count(*) OVER (PARTITION BY {", ".join(keys)}) AS copies
        FROM {table}
    )
    """ for table, keys in INTENDED_KEYS.items())

MISSING_PROFILE = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count(value) AS null_rows,
           count(*) FILTER (value = '') AS blank_rows,
           count(*) FILTER (value IN ('-99', 'inf', '{{X:, Y:}}')) AS sentinel_rows,
           count(value) - blank_rows - sentinel_rows AS filled_rows
    FROM (SELECT trim({column}, ' ') AS value FROM {table})
    """
    for table in ("protected_sites", "site_impacts", "tree_register")
    for column in RAW_SCHEMAS[table].names
)

DOMAIN_PROFILE = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, value, count(*) AS row_count,
           count(nullif(value, '')) OVER () AS cardinality
    FROM (SELECT {norm(column)} AS value FROM {table} WHERE {predicate}) GROUP BY value
    """
    for table, predicate, columns in (
        (
            "site_impacts",
            "true",
            "impactcode intensity pollutioncode occurrence impact_type",
        ),
        (
            "tree_register",
            "kod IS DISTINCT FROM 'COUNT:'",
            f"kraj okres {MUNICIPALITY} organ_ochrany_prirody",
        ),
    )
    for column in columns.split()
)

APPROX_FREQUENT_VALUES = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
           sum(count(*)) OVER ()::BIGINT AS table_rows, count(*) AS approx_rows
    FROM {table} GROUP BY {column} QUALIFY {column} IS NOT NULL AND 100 * approx_rows >= table_rows
    """
    for table, columns in {
        "pollutant_releases": "icp nazev_latky",
        "site_impacts": "sitecode impactcode",
    }.items()
    for column in columns.split()
)


def _join_fan_out_sql(table: str, left_sql: str, *lookups: tuple[str, str, str]) -> str:
    """Build SQL that measures fan-out by running each join in full and counting the resulting rows."""
    step_queries = []
    for step, (name, lookup_sql, join_keys) in enumerate(lookups, 1):
        step_queries.append(f"""
        SELECT '{table}' AS table_name, {step} AS step, '{name}' AS lookup, count(*) AS rows_in,
               count(*) FILTER (partners = 0) AS unmatched_rows, count(*) FILTER (partners > 1) AS multiplied_rows,
               coalesce(max(partners), 0) AS most_partners, coalesce(sum(made), 0)::BIGINT AS rows_out
        FROM (
            SELECT count(found) AS partners, count(*) AS made
            FROM (SELECT *, row_number() OVER () AS number FROM {left_sql})
            LEFT JOIN (SELECT {join_keys}, 1 AS found FROM {lookup_sql}) USING ({join_keys}) GROUP BY number
        )
        """)
        left_sql = f"(SELECT base.* FROM {left_sql} base LEFT JOIN {lookup_sql} USING ({join_keys}))"
    return union_all(step_queries)


JOIN_FAN_OUT = union_all(
    [
        _join_fan_out_sql(
            "trees_clean",
            f"({TREES_SJTSK})",
            ("municipality_gps", f"({MUNICIPALITY_GPS})", MUNICIPALITY),
            ("taxa_clean", f"({TAXA_CLEAN})", "kod"),
        ),
        _join_fan_out_sql(
            "sites_clean",
            "(SELECT upper(country_code) AS country_code FROM protected_sites)",
            (
                "country_area_inc_fresh",
                f"(FROM ({COUNTRY_AREA_TABLES}) WHERE measure = 'INC_FRESH')",
                "country_code",
            ),
            (
                "country_area_exc_fresh",
                f"(FROM ({COUNTRY_AREA_TABLES}) WHERE measure = 'EXC_FRESH')",
                "country_code",
            ),
        ),
        _join_fan_out_sql(
            "impact_clean",
            f"""(SELECT {norm("sitecode")} AS sitecode
                 FROM site_impacts JOIN impact_codes ON {norm("impactcode")} = {norm("code")})""",
            ("protected_sites", "protected_sites", "sitecode"),
        ),
        _join_fan_out_sql(
            "air_emissions_wide",
            "(FROM pollutant_releases WHERE nazev_typu_uniku = 'Úniky do ovzduší')",
            ("facilities", "facilities", "icp, nazev_provozovny"),
        ),
    ]
)
