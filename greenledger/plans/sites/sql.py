"""DuckDB reference queries for the site outputs."""

from greenledger.plans.sql_fragments import norm, point_number
from greenledger.sources.schemas import RAW_SCHEMAS

COUNTRY_AREA_TABLES = """
SELECT if(landuse = 'TOTAL:Total area', 'INC_FRESH', 'EXC_FRESH') AS measure,
       upper(split_part(geo, ':', 1)) AS zeme_zkratka_prac,
       upper(split_part(geo, ':', 2)) AS country_name,
       if(zeme_zkratka_prac = 'EL', 'GR', zeme_zkratka_prac) AS country_code,
       obs_value AS area_km2
FROM country_areas
WHERE landuse IN ('TOTAL:Total area', 'L0008:Land area - total')
"""

SITES_CLEAN = f"""
WITH areas AS ({COUNTRY_AREA_TABLES})
SELECT total.country_code AS country_code_inc, total.country_name,
       total.area_km2 AS country_area_inc_fresh_km2, land.area_km2 AS country_area_exc_fresh_km2,
       upper(sitecode) AS site_code, upper(sitename) AS site_name, upper(sitetype) AS site_type,
       areaha AS site_area_ha, lengthkm AS site_length_km, marine_area_percentage AS site_marine_per,
       latitude AS site_latitude, longitude AS site_longitude,
       if(site_marine_per = '', '0', site_marine_per) AS site_marine_per_0
FROM protected_sites site
LEFT JOIN areas total ON total.measure = 'INC_FRESH' AND total.country_code = upper(site.country_code)
LEFT JOIN areas land ON land.measure = 'EXC_FRESH' AND land.country_code = upper(site.country_code)
"""

SITES_CSV_ROUND_TRIP = f"""
SELECT {", ".join(f"coalesce({name}, '') AS {name}" for name in RAW_SCHEMAS["protected_sites"].names)}
FROM protected_sites
"""

PARK_SITE_LOOKUP = f"""
SELECT rank() OVER (ORDER BY site_name, site_type NULLS LAST) AS position, *
FROM ({SITES_CLEAN})
WHERE site_name IN ('ŠUMAVA', 'KRKONOŠE', 'ČESKÉ ŠVÝCARSKO', 'PODYJÍ', 'LABSKÉ PÍSKOVCE')
"""

COUNTRY_SITES_SORTED = f"""
SELECT rank() OVER (ORDER BY site_name NULLS LAST) AS position, *
FROM ({SITES_CLEAN})
WHERE country_code_inc = 'CZ'
ORDER BY position, site_code
"""

MEASURED_SITES = f"""
SELECT *, {point_number("areaha")} AS stated_ha, if(stated_ha >= 0 AND stated_ha < 1e14, stated_ha, NULL) AS hectares
FROM protected_sites
"""

GEOLOCATED_SITES = f"""
SELECT sitecode, sitename, sitetype, hectares, {point_number("latitude")} AS lat, {point_number("longitude")} AS long
FROM ({MEASURED_SITES}) WHERE abs(lat) <= 90 AND abs(long) <= 180
"""

PROTECTED_SHARE_BY_COUNTRY = f"""
WITH protected AS (
    SELECT upper(country_code) AS country_code, count(*) AS sites,
           coalesce(sum(hectares) / 100, 0) AS protected_km2,
           coalesce(sum(hectares * if(marine BETWEEN 0 AND 100, 1 - marine / 100, 1)) / 100, 0) AS protected_land_km2
    FROM (SELECT *, {point_number("marine_area_percentage")} AS marine FROM ({MEASURED_SITES}))
    GROUP BY 1
), territory AS (
    SELECT country_code, max(km2) FILTER (measure = 'INC_FRESH') AS total_km2,
           max(km2) FILTER (measure = 'EXC_FRESH') AS land_km2
    FROM (SELECT *, {point_number("area_km2")} AS km2 FROM ({COUNTRY_AREA_TABLES}))
    WHERE km2 > 0
    GROUP BY 1
)
SELECT *, protected_land_km2 / total_km2 AS share_of_total, protected_land_km2 / land_km2 AS share_of_land,
       if(share_of_land IS NULL, NULL, rank() OVER (ORDER BY share_of_land DESC NULLS LAST))::INT AS position
FROM protected LEFT JOIN territory USING (country_code)
"""

SITE_TYPE_TOTALS = f"""
SELECT ['COUNTRY_TYPE', 'COUNTRY', 'TYPE', 'ALL'][1 + grouping(country_code, site_type)] AS level,
       country_code, site_type, count(*) AS sites, count(*) - count(hectares) AS unknown_area_sites,
       sum(hectares) AS area_ha, median(hectares) AS median_area_ha
FROM (SELECT upper(country_code) AS country_code, upper(sitetype) AS site_type, hectares FROM ({MEASURED_SITES}))
GROUP BY CUBE (country_code, site_type)
"""

REGISTER_ROWS = f"""
SELECT *, {norm("sitecode")} AS site_key FROM protected_sites
QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY sitecode) = 1
"""
