"""DuckDB SQL equivalents of the threat queries."""

from greenledger.plans.sql_fragments import (
    blank,
    literals,
    norm,
    norm_columns,
    point_number,
    union_all,
)
from greenledger.plans.threats.taxonomy import (
    ALLOWED_VALUES,
    CATEGORY_LABELS,
    PLACEHOLDER_VALUES,
)
from greenledger.sources.schemas import RAW_SCHEMAS

REF_CODES = f"""
SELECT * EXCLUDE (code_edit) FROM (SELECT {norm_columns(RAW_SCHEMAS["impact_codes"].names)} FROM impact_codes)
"""

# Shared CTEs: normalized `records` and `codes`, `marked` (records with validation flags) and `valid` records.
WITH_RECORDS = f"""
WITH RECURSIVE codes AS ({REF_CODES}),
records AS (SELECT {norm_columns(RAW_SCHEMAS["site_impacts"].names)} FROM site_impacts),
marked AS (
    SELECT *, left(sitecode, 2) AS country_code, coalesce(impactcode, '') <> '' AS coded,
           coalesce(impactcode IN (SELECT code FROM codes), false) AS listed,
           coalesce(description, '') = '' AS no_description
    FROM records
),
valid AS (SELECT * FROM records WHERE impactcode IN (SELECT code FROM codes))
"""

_CODE_LEVEL = f"""
CASE len(string_split(coalesce(impactcode, ''), '.'))
    WHEN 1 THEN if({point_number("impactcode[2:]")} IS NULL, 'L1', 'L2') WHEN 2 THEN 'L3' ELSE 'L4'
END
"""

IMPACT_CLEAN = f"""{WITH_RECORDS},
labels AS (
    SELECT unnest([{literals(CATEGORY_LABELS)}]) AS letter, unnest([{literals(CATEGORY_LABELS.values())}]) AS label
)
SELECT impactcode, description_use_for_reporting AS description, level1_code AS l1_code, label AS l1_meaning,
       {_CODE_LEVEL} AS impact_code_hierarchy,
       if(occurrence NOT IN ('', 'A', '-'), occurrence, 'UNKNOWN') AS occurrence,
       if(impact_type <> '', impact_type, 'UNKNOWN') AS impact_type,
       if(intensity NOT IN ('', 'A', 'O', 'X', 'C', 'E', 'I'), intensity, 'UNKNOWN') AS intensity,
       left(sitecode, 2) AS country_code, sitecode, sitetype,
       {point_number("areaha", "DECIMAL(18, 4)")} AS area_ha,
       (area_ha::DECIMAL(28, 4) * 0.01)::DECIMAL(22, 8) AS area_km2,
       (area_ha::DECIMAL(28, 4) * 10000)::DECIMAL(24, 4) AS area_m2,
       {point_number("latitude", "DECIMAL(10, 6)")} AS latitude,
       {point_number("longitude", "DECIMAL(10, 6)")} AS longitude
FROM records
JOIN codes ON impactcode = code
LEFT JOIN labels ON level1_code = letter
LEFT JOIN protected_sites USING (sitecode)
"""

IMPACT_REJECTS = f"""
SELECT *, if({blank("impactcode")}, 'BLANK_CODE', 'UNLISTED_CODE') AS reason
FROM site_impacts ANTI JOIN impact_codes ON {norm("impactcode")} = {norm("code")}
"""

CLEANING_FUNNEL = f"""{WITH_RECORDS}
SELECT count(*) AS total_records, count(*) FILTER (NOT coded) AS blank_records,
       count(*) FILTER (coded AND NOT listed) AS invalid_records, count(*) FILTER (coded AND listed) AS valid_records,
       count(DISTINCT impactcode) FILTER (coded) AS distinct_codes,
       count(DISTINCT impactcode) FILTER (coded AND NOT listed) AS invalid_codes,
       count(DISTINCT impactcode) FILTER (coded AND listed) AS valid_codes,
       (SELECT count(*) FROM (SELECT code FROM codes EXCEPT SELECT impactcode FROM records)) AS unused_codes,
       count(*) FILTER (coded AND listed AND no_description) AS valid_without_description
FROM marked
"""

MISSING_PAIRS_BY_COUNTRY = f"""{WITH_RECORDS}
SELECT country_code, count(*) FILTER (NOT coded AND no_description) AS both_missing,
       count(*) FILTER (NOT coded AND NOT no_description) AS only_code_missing,
       count(*) FILTER (coded AND no_description) AS only_description_missing,
       count(*) FILTER (coded AND NOT no_description) AS neither_missing, NOT bool_or(coded) AS reports_no_code
FROM marked GROUP BY 1
"""

INVALID_CODES = f"""{WITH_RECORDS}
SELECT impactcode, count(*) AS records, count(*) FILTER (no_description) AS undescribed,
       count(DISTINCT sitecode) AS sites
FROM marked WHERE coded AND NOT listed GROUP BY 1
"""

_NORMALIZED_CODE_TEMPLATE = "rtrim(translate(replace({}, ' ', ''), ',OΑΒΕΗΙΚΜΧАВСЕНІЈКМХ', '.0ABEHIKMXABCEHIJKMX'), '.')"

INVALID_CODE_REPAIR = f"""
SELECT impactcode, records, if(count(DISTINCT code) = 1, min(code), NULL) AS suggested_code
FROM ({INVALID_CODES}) LEFT JOIN ({REF_CODES}) ON {_NORMALIZED_CODE_TEMPLATE.format("impactcode")} = {_NORMALIZED_CODE_TEMPLATE.format("code")}
GROUP BY 1, 2
"""

UNUSED_CODES = (
    f"{WITH_RECORDS} SELECT * FROM codes ANTI JOIN records ON code = impactcode"
)

ERRORS_BY_COUNTRY = f"""{WITH_RECORDS}
SELECT country_code, count(*) AS faulty_records, rank() OVER (ORDER BY count(*) DESC)::INT AS position
FROM marked WHERE coded AND no_description GROUP BY 1
"""

COUNTRY_REPORTING_QUALITY = f"""{WITH_RECORDS},
commonest AS (
    SELECT country_code, impactcode AS top_invalid_code FROM marked WHERE coded AND NOT listed GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, impactcode) = 1
)
SELECT country_code, count(*) FILTER (coded AND listed) AS valid_records,
       count(*) FILTER (coded AND NOT listed) AS invalid_records, count(*) FILTER (NOT coded) AS blank_records,
       valid_records / count(*) AS valid_share, min(top_invalid_code) AS top_invalid_code
FROM marked LEFT JOIN commonest USING (country_code) GROUP BY 1
"""

INVALID_VS_UNDESCRIBED = f"""{WITH_RECORDS},
invalid AS (SELECT * FROM records WHERE impactcode <> '' EXCEPT SELECT * FROM valid),
undescribed AS (SELECT * FROM records WHERE impactcode <> '' AND {blank("description")})
SELECT 'ONLY_INVALID' AS side, * FROM (FROM invalid EXCEPT FROM undescribed)
UNION ALL
SELECT 'ONLY_UNDESCRIBED', * FROM (FROM undescribed EXCEPT FROM invalid)
"""

CODE_DESCRIPTION_DEPENDENCY = f"""{WITH_RECORDS}
SELECT impactcode, description, count(*) AS records,
       count(*) OVER (PARTITION BY impactcode) AS descriptions_of_code,
       if(description = '', NULL, count(*) OVER (PARTITION BY description)) AS codes_of_description,
       coalesce(descriptions_of_code = 1 AND codes_of_description = 1, false) AS one_to_one
FROM valid WHERE description IS NOT NULL GROUP BY 1, 2
"""

SHARED_CODE_DESCRIPTIONS = f"""{WITH_RECORDS}
SELECT wording AS description, string_agg(DISTINCT impactcode, '|' ORDER BY impactcode) AS codes,
       count(DISTINCT impactcode) AS code_count, count(*) AS records
FROM records JOIN (SELECT DISTINCT code, description_use_for_reporting AS wording FROM codes) ON impactcode = code
WHERE wording <> '' GROUP BY 1 HAVING code_count > 1
"""

UNEXPECTED_FIELD_VALUES = WITH_RECORDS + union_all(f"""
    SELECT '{field}' AS column_name, {field} AS value, count(*) AS row_count,
           {field} IN ({literals(PLACEHOLDER_VALUES.get(field, [""]))}) AS becomes_unknown
    FROM records WHERE {field} NOT IN ('', {literals(allowed)}) GROUP BY {field}
    """ for field, allowed in ALLOWED_VALUES.items())

CANONICAL_DESCRIPTION_RECORDS = f"""{WITH_RECORDS}
SELECT * FROM valid SEMI JOIN codes ON description = description_use_for_reporting
"""

DESCRIPTION_DRIFT = f"""{WITH_RECORDS}
SELECT description, impactcode, count(*) AS records, coalesce(contains(description, '  '), false) AS double_space
FROM valid ANTI JOIN codes ON description = description_use_for_reporting GROUP BY 1, 2
"""

REPEATED_IMPACT_PAIRS = f"""
SELECT impactcode, sitecode, count(*) AS records, count(DISTINCT (intensity, occurrence, impact_type)) AS variants
FROM ({IMPACT_CLEAN}) GROUP BY 1, 2 HAVING count(*) > 1
"""

REPEATED_IMPACT_ROWS = f"SELECT * FROM ({IMPACT_CLEAN}) QUALIFY count(*) OVER (PARTITION BY impactcode, sitecode) > 1"

CODE_LEVEL_COUNTS = f"""{WITH_RECORDS}
SELECT {_CODE_LEVEL} AS code_level, listed, count(*) AS records, count(DISTINCT impactcode) AS codes
FROM marked GROUP BY 1, 2
"""

SITE_IMPACT_COVERAGE = f"""{WITH_RECORDS},
sites AS (
    SELECT left({norm("sitecode")}, 2) AS country_code, count(*) AS total,
           count(*) FILTER (sitecode NOT IN (SELECT sitecode FROM records)) AS silent,
           count(*) FILTER (sitecode NOT IN (SELECT sitecode FROM valid)) AS unusable
    FROM protected_sites GROUP BY 1
), orphans AS (
    SELECT left(sitecode, 2) AS country_code, count(*) AS strays, count(DISTINCT sitecode) AS stray_codes
    FROM records ANTI JOIN protected_sites USING (sitecode) GROUP BY 1
)
SELECT country_code, coalesce(total, 0) AS sites, coalesce(silent, 0) AS sites_without_records,
       coalesce(unusable, 0) AS sites_without_valid_records, coalesce(strays, 0) AS orphan_records,
       coalesce(stray_codes, 0) AS orphan_sitecodes
FROM sites FULL JOIN orphans USING (country_code)
"""

TOP_PRESSURED_SITES_PER_COUNTRY = f"""
SELECT threat.country_code,
       row_number() OVER (
           PARTITION BY threat.country_code ORDER BY count(DISTINCT impactcode) DESC, upper(sitename) NULLS LAST
       )::INT AS position,
       upper(sitename) AS site_name, count(DISTINCT impactcode) AS threat_codes
FROM ({IMPACT_CLEAN}) threat JOIN protected_sites site ON upper(site.sitecode) = threat.sitecode
WHERE upper(site.sitetype) = 'B' AND impact_type = 'N' AND occurrence = 'IN' AND intensity IN ('HIGH', 'MEDIUM', 'LOW')
GROUP BY threat.country_code, upper(sitename)
QUALIFY position <= 10
"""

TOP_PRESSURED_SITES = f"""
SELECT * EXCLUDE (country_code) FROM ({TOP_PRESSURED_SITES_PER_COUNTRY}) WHERE country_code = 'CZ'
"""

THREAT_MIX_BY_COUNTRY = f"""
SELECT country_code, l1_code, l1_meaning, count(*) FILTER (intensity = 'HIGH') AS high_records,
       count(*) FILTER (intensity = 'MEDIUM') AS medium_records, count(*) FILTER (intensity = 'LOW') AS low_records,
       count(*) - high_records - medium_records - low_records AS other_records,
       count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS country_share, count(DISTINCT sitecode) AS sites,
       coalesce(sum(area_km2) FILTER (mention = 1 AND area_km2 >= 0), 0)::DOUBLE AS site_area_km2
FROM (
    SELECT *, row_number() OVER (PARTITION BY sitecode, l1_code) AS mention
    FROM ({IMPACT_CLEAN}) WHERE impact_type = 'N'
)
GROUP BY 1, 2, 3
"""

THREAT_TAXONOMY_ROLLUP = f"""{WITH_RECORDS},
beneath AS (
    SELECT DISTINCT upper_code.code, lower_code.code AS impactcode
    FROM codes upper_code JOIN codes lower_code
      ON upper_code.code IN (lower_code.code, lower_code.level1_code)
      OR starts_with(lower_code.code, rtrim(upper_code.code, '.') || '.')
)
SELECT code, count(sitecode) FILTER (code = impactcode) AS own_records, count(sitecode) AS total_records,
       count(DISTINCT sitecode) AS sites
FROM beneath LEFT JOIN records USING (impactcode) GROUP BY 1
"""

_WITH_THREATS = f"""{WITH_RECORDS},
threats AS (SELECT DISTINCT sitecode, impactcode FROM valid WHERE impact_type = 'N'),
threatened AS (SELECT count(DISTINCT sitecode) AS total FROM threats)
"""

THREAT_COOCCURRENCE = f"""{_WITH_THREATS},
counted AS (SELECT *, count(*) OVER (PARTITION BY impactcode) AS sites FROM threats)
SELECT a.impactcode AS code_a, b.impactcode AS code_b, count(*) AS sites_both, a.sites AS sites_a, b.sites AS sites_b,
       count(*) * (SELECT total FROM threatened) / (a.sites * b.sites) AS lift
FROM counted a JOIN counted b ON a.sitecode = b.sitecode AND a.impactcode < b.impactcode
GROUP BY 1, 2, 4, 5
"""

FREQUENT_THREAT_SETS = f"""{_WITH_THREATS},
grown AS (
    SELECT DISTINCT sitecode, []::VARCHAR[] AS members FROM threats
    UNION ALL
    SELECT sitecode, list_append(members, impactcode) FROM grown JOIN threats USING (sitecode)
    WHERE len(members) = 0 OR impactcode > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, impactcode) >= (SELECT greatest(5, total / 100) FROM threatened)
)
SELECT array_to_string(members, '|') AS codes, len(members)::INT AS set_size, count(*) AS sites,
       count(*) / (SELECT total FROM threatened) AS support
FROM grown WHERE len(members) > 0 GROUP BY members
"""

SIMILAR_THREAT_SITES = f"""{WITH_RECORDS},
members AS (
    SELECT sitecode, impactcode, count(*) OVER (PARTITION BY sitecode) AS size
    FROM valid GROUP BY 1, 2 QUALIFY size >= 8
)
SELECT a.sitecode AS site_a, b.sitecode AS site_b, count(*) AS shared_codes,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.impactcode = b.impactcode AND a.sitecode < b.sitecode
GROUP BY a.sitecode, b.sitecode, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

COPIED_REPORT_GROUPS = f"""{WITH_RECORDS},
links AS (SELECT unnest([site_a, site_b]) AS here, unnest([site_b, site_a]) AS there FROM ({SIMILAR_THREAT_SITES})),
reached AS (
    SELECT here AS sitecode, here FROM links
    UNION
    SELECT sitecode, there FROM reached JOIN links USING (here)
),
families AS (SELECT sitecode, min(here) AS family FROM reached GROUP BY 1),
reports AS (SELECT sitecode, list_sort(list(DISTINCT impactcode)) AS report FROM valid GROUP BY 1)
SELECT sitecode, family, count(*) OVER (PARTITION BY family) AS family_sites,
       count(DISTINCT report) OVER (PARTITION BY family) AS family_versions
FROM families JOIN reports USING (sitecode)
"""
