"""DuckDB reference queries for the emissions jobs and reports."""

from greenledger.plans.emissions.substances import AIR_RELEASE, SUBSTANCES
from greenledger.plans.sql_fragments import (
    blank,
    comma_number,
    great_circle,
    in_grid,
    literals,
    reprojected,
    union_all,
)

RELEASES = f"""
SELECT *, nazev_provozovny AS provozovna, {comma_number("mnozstvi_celkem")} AS amount FROM pollutant_releases
"""
_AIR = f"SELECT * FROM ({RELEASES}) WHERE nazev_typu_uniku = '{AIR_RELEASE}'"

FACILITY_POSITIONS = f"""
SELECT *, {comma_number("jtskx")} AS x, {comma_number("jtsky")} AS y,
       {comma_number("wgs84x")} AS stated_long, {comma_number("wgs84y")} AS stated_lat
FROM facilities
"""

_LOCATED_AIR = (
    f"({_AIR}) LEFT JOIN ({FACILITY_POSITIONS}) USING (icp, nazev_provozovny)"
)
_COORDINATES = """max(x) AS jtsk_x_provozovna, max(y) AS jtsk_y_provozovna,
       max(stated_long) AS wgs84_x_provozovna, max(stated_lat) AS wgs84_y_provozovna"""
_LISTED = f"nazev_latky IN ({literals(SUBSTANCES.values())})"

AIR_EMISSIONS_LONG = f"""
SELECT icp, provozovna, nazev_latky, sum(amount) AS mnozstvi_celkem, {_COORDINATES},
       coalesce({_LISTED}, false) AS listed
FROM {_LOCATED_AIR} GROUP BY 1, 2, 3
"""

AIR_EMISSIONS_WIDE = f"""
SELECT icp, provozovna, nazev_typu_uniku AS unik, {_COORDINATES},
       {", ".join(f"sum(amount) FILTER (nazev_latky = '{label}') AS {name}" for name, label in SUBSTANCES.items())},
       coalesce(sum(amount) FILTER ({_LISTED}), 0) AS celkem_mnozstvi
FROM {_LOCATED_AIR} GROUP BY 1, 2, 3
"""

RELEASE_NUMBER_CHECK = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS row_count,
           min(icp) AS first_icp
    FROM {table} WHERE NOT {blank(column)} AND {comma_number(column)} IS NULL GROUP BY {column}
    """
    for table, columns in {
        "pollutant_releases": "mnozstvi_celkem",
        "facilities": "jtskx jtsky wgs84x wgs84y",
    }.items()
    for column in columns.split()
)

RELEASE_FACILITY_MATCH_AUDIT = f"""
WITH emitters AS (
    SELECT icp, provozovna, count(*) AS air_rows, coalesce(sum(amount), 0) AS reported_amount,
           (SELECT count(*) FROM facilities WHERE icp = air.icp AND nazev_provozovny = air.provozovna) AS register_rows
    FROM ({_AIR}) air GROUP BY 1, 2
)
SELECT icp, provozovna,
       CASE WHEN register_rows > 1 THEN 'REPEATED' WHEN icp IN (SELECT icp FROM facilities) THEN 'NAME_DIFFERS'
            ELSE 'UNREGISTERED' END AS status,
       register_rows, air_rows, reported_amount,
       if(register_rows > 1, reported_amount * (register_rows - 1), 0) AS excess_amount
FROM emitters WHERE register_rows <> 1
"""

_KEYED_REPORTS = f"""
SELECT * FROM ({RELEASES}) WHERE NOT ({blank("icp")} OR {blank("nazev_typu_uniku")} OR {blank("nazev_latky")})
"""

LATEST_REPORTS = f"""
SELECT icp, nazev_typu_uniku, nazev_latky, rok, nazev_provozovny, amount, reported_at FROM ({_KEYED_REPORTS})
QUALIFY row_number() OVER (
    PARTITION BY icp, nazev_typu_uniku, nazev_latky, rok
    ORDER BY reported_at DESC, amount DESC NULLS LAST, nazev_provozovny DESC NULLS LAST
) = 1
"""

SUPERSEDED_RELEASE_TOTALS = f"""
WITH filed AS (
    SELECT nazev_typu_uniku, nazev_latky, rok, count(*) AS reports, sum(amount) AS reported_amount
    FROM ({_KEYED_REPORTS}) GROUP BY 1, 2, 3
), standing AS (
    SELECT nazev_typu_uniku, nazev_latky, rok, count(*) AS kept, sum(amount) AS standing_amount
    FROM ({LATEST_REPORTS}) GROUP BY 1, 2, 3
)
SELECT nazev_typu_uniku, nazev_latky, rok, reports, reports - kept AS superseded_reports, reported_amount,
       standing_amount, reported_amount / nullif(standing_amount, 0) AS inflation
FROM filed JOIN standing USING (nazev_typu_uniku, nazev_latky, rok)
"""

RELEASE_OUTLIERS = f"""
SELECT icp, nazev_typu_uniku, nazev_latky, rok, amount, median(amount) OVER series AS median_amount,
       amount / median_amount AS factor
FROM ({RELEASES}) WHERE amount > 0 AND icp || nazev_typu_uniku || nazev_latky IS NOT NULL
WINDOW series AS (PARTITION BY icp, nazev_typu_uniku, nazev_latky)
QUALIFY count(*) OVER series >= 5 AND (factor > 100 OR factor < 0.01)
"""

FACILITY_COORDINATE_CHECK = f"""
SELECT icp, nazev_provozovny, jtskx, jtsky, wgs84x, wgs84y,
       if({in_grid("x", "y")} AND abs(stated_lat) <= 90 AND abs(stated_long) <= 180,
          {great_circle("lat", "long", "stated_lat", "stated_long")}, NULL) AS distance_m,
       CASE WHEN x + y + stated_lat + stated_long IS NULL THEN 'MISSING' WHEN distance_m IS NULL THEN 'OUT_OF_RANGE'
            WHEN distance_m > 100 THEN 'MISMATCH' ELSE 'OK' END AS status
FROM ({reprojected(f"SELECT DISTINCT * FROM ({FACILITY_POSITIONS})", "x", "y")})
"""

FACILITY_IDENTITY_GROUPS = f"""
WITH RECURSIVE places AS (SELECT * FROM ({FACILITY_POSITIONS}) WHERE x > 0 AND y > 0),
links AS (SELECT a.icp AS here, b.icp AS there FROM places a JOIN places b USING (x, y)),
reached AS (SELECT icp, icp AS here FROM facilities UNION SELECT icp, there FROM reached JOIN links USING (here))
SELECT icp, min(here) AS group_icp, count(DISTINCT here) AS group_size FROM reached GROUP BY 1
"""

TOP_EMITTERS_PER_SUBSTANCE = f"""
SELECT nazev_latky, row_number() OVER (PARTITION BY nazev_latky ORDER BY sum(amount) DESC, icp)::INT AS position, icp,
       sum(amount) AS total_amount, sum(amount) / sum(sum(amount)) OVER (PARTITION BY nazev_latky) AS share
FROM ({_AIR}) WHERE icp IS NOT NULL AND NOT {blank("nazev_latky")} AND amount > 0
GROUP BY nazev_latky, icp QUALIFY position <= 10
"""

EMISSION_TREND_BY_YEAR = f"""
WITH yearly AS (
    SELECT nazev_typu_uniku, nazev_latky, rok, sum(amount) AS total_amount, count(DISTINCT icp) AS facilities
    FROM ({RELEASES}) GROUP BY 1, 2, 3
)
SELECT this.*, earlier.total_amount AS previous_amount, this.total_amount / nullif(previous_amount, 0) AS ratio
FROM yearly this LEFT JOIN yearly earlier
  ON earlier.rok = this.rok - 1 AND earlier.nazev_typu_uniku IS NOT DISTINCT FROM this.nazev_typu_uniku
 AND earlier.nazev_latky IS NOT DISTINCT FROM this.nazev_latky
"""

EMISSION_FORECAST = f"""
SELECT icp, nazev_latky, count(*) AS years, exp(regr_slope(level, rok)) AS yearly_factor, max(rok) + 1 AS forecast_year,
       exp(regr_intercept(level, rok) + regr_slope(level, rok) * forecast_year) AS forecast_amount
FROM (
    SELECT icp, nazev_latky, rok, ln(sum(amount)) AS level
    FROM ({_AIR}) WHERE icp || nazev_latky IS NOT NULL AND amount > 0 GROUP BY 1, 2, 3
)
GROUP BY 1, 2 HAVING count(*) >= 5
"""
