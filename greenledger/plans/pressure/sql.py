"""DuckDB SQL equivalents of the pressure queries."""

from greenledger.plans.emissions.sql import AIR_EMISSIONS_WIDE, FACILITY_POSITIONS
from greenledger.plans.sites.sql import GEOLOCATED_SITES, REGISTER_ROWS
from greenledger.plans.sql_fragments import great_circle, in_grid, norm, union_all
from greenledger.plans.threats.sql import IMPACT_CLEAN
from greenledger.plans.trees.sql import TREE_POINTS

PRESSURE_INDEX = """
SELECT site_kind, sitecode, nazev, rozl, count(*) AS pieces,
       sum(area_impact * if(contains(layer, 'VELKE'), 3, if(contains(layer, 'STREDNI'), 2, 1))) AS vaha_area,
       vaha_area / nullif(rozl, 0) AS tlak_index,
       coalesce(sum(area_impact * 3) FILTER (contains(layer, 'VELKE')), 0) / nullif(vaha_area, 0) AS large_share
FROM site_overlays WHERE site_kind IN ('EVL', 'PO') GROUP BY 1, 2, 3, 4
"""

_INDEX_TABLE = (
    f"SELECT sitecode, nazev, rozl, vaha_area, tlak_index FROM ({PRESSURE_INDEX})"
)
HABITAT_PRESSURE_INDEX = f"{_INDEX_TABLE} WHERE site_kind = 'EVL'"
BIRD_AREA_PRESSURE_INDEX = f"{_INDEX_TABLE} WHERE site_kind = 'PO'"

OVERLAYS_CSV_TYPED_LOAD = """
SELECT nullif(sitecode, '') AS sitecode, nullif(nazev, '') AS nazev, rozl, area_impact, nullif(layer, '') AS layer,
       nullif(site_kind, '') AS site_kind
FROM site_overlays
"""

_SITE_KINDS = "(VALUES ('A', 'PO'), ('B', 'EVL'), ('C', 'PO'), ('C', 'EVL')) kinds(site_type, site_kind)"

OVERLAY_EXPORT_AUDIT = union_all(
    f"""
    SELECT piece.site_kind, piece.sitecode, '{problem}' AS problem, count(*) AS pieces
    FROM (SELECT *, coalesce(rozl > 0 AND isfinite(rozl), false) AS measured FROM site_overlays) piece
    LEFT JOIN ({REGISTER_ROWS}) site ON site_key = {norm("piece.sitecode")}
    LEFT JOIN {_SITE_KINDS} ON site_type = {norm("sitetype")} AND kinds.site_kind = piece.site_kind
    GROUP BY 1, 2 HAVING {condition}
    """
    for problem, condition in {
        "UNKNOWN_SITE": "count(site.sitecode) = 0",
        "WRONG_EXPORT": "count(site.sitecode) > count(site_type)",
        "SPLIT_SITE": "count(DISTINCT (nazev, rozl)) > 1",
        "NO_SITE_AREA": "NOT bool_and(measured)",
        "OVERSIZED_PIECE": "bool_or(measured AND area_impact > rozl)",
    }.items()
)

PRESSURE_MAP_CLASSES = f"""
SELECT site_kind, sitecode, nazev, rozl, tlak_index,
       CASE WHEN tlak_index > 1 THEN 'CUMULATIVE' WHEN tlak_index > 0 THEN 'PARTIAL' ELSE 'NONE' END AS band,
       (1 + 5 * (rank() OVER (kind ORDER BY tlak_index) - 1) // count(*) OVER kind)::INT AS colour_class, large_share
FROM ({PRESSURE_INDEX}) WHERE isfinite(tlak_index)
WINDOW kind AS (PARTITION BY site_kind)
"""

PRESSURE_VS_REPORTED_POLLUTION = f"""
WITH threats AS ({IMPACT_CLEAN})
SELECT site_kind,
       CASE WHEN site IN (SELECT sitecode FROM threats WHERE l1_code = 'H' AND impact_type = 'N') THEN 'POLLUTION'
            WHEN site IN (SELECT sitecode FROM threats) THEN 'OTHER' ELSE 'NONE' END AS reporting,
       count(*) AS sites, avg(tlak_index) AS mean_index, median(tlak_index) AS median_index
FROM (SELECT *, {norm("sitecode")} AS site FROM ({PRESSURE_INDEX})) WHERE isfinite(tlak_index) GROUP BY 1, 2
"""

_EMITTERS = f"""
SELECT jtsk_x_provozovna AS x, jtsk_y_provozovna AS y, wgs84_y_provozovna AS stated_lat,
       wgs84_x_provozovna AS stated_long, celkem_mnozstvi AS amount
FROM ({AIR_EMISSIONS_WIDE})
"""

EMISSION_TREE_GRID = f"""
SELECT floor(x / 10000)::INT AS cell_x, floor(y / 10000)::INT AS cell_y, count(amount) AS emitters,
       coalesce(sum(amount), 0) AS total_amount, count(DISTINCT kod) AS tree_objects
FROM (({_EMITTERS}) UNION ALL BY NAME ({TREE_POINTS})) WHERE {in_grid("x", "y")} GROUP BY 1, 2
"""

TREE_EMITTER_EXPOSURE = f"""
SELECT kod, tree.x, tree.y, count(amount) AS emitters, coalesce(sum(amount), 0) AS total_amount,
       min(sqrt(pow(tree.x - source.x, 2) + pow(tree.y - source.y, 2))) AS nearest_m
FROM ({TREE_POINTS}) tree LEFT JOIN (SELECT * FROM ({_EMITTERS}) WHERE amount > 0) source
  ON sqrt(pow(tree.x - source.x, 2) + pow(tree.y - source.y, 2)) <= 1000
GROUP BY 1, 2, 3
"""

_VALID_COORDINATES = "abs(stated_lat) <= 90 AND abs(stated_long) <= 180"
_DISTANCE = great_circle("lat", "long", "stated_lat", "stated_long")

SITE_NEAREST_FACILITY = f"""
SELECT sitecode, icp, distance_m FROM protected_sites LEFT JOIN (
    SELECT sitecode, icp, {_DISTANCE} AS distance_m
    FROM ({GEOLOCATED_SITES}) JOIN ({FACILITY_POSITIONS}) ON {_VALID_COORDINATES} AND {_DISTANCE} <= 10000
    QUALIFY row_number() OVER (PARTITION BY sitecode ORDER BY round(distance_m, 6), icp) = 1
) USING (sitecode)
"""

_WITH_PIECES = f"""
WITH sites AS (SELECT *, sqrt(hectares * 10000 / pi()) AS r FROM ({GEOLOCATED_SITES}) WHERE hectares > 0),
zones AS (
    SELECT *, CASE WHEN amount >= 1e7 THEN 3 WHEN amount >= 1e5 THEN 2 ELSE 1 END AS weight, weight * 1e3 AS z
    FROM ({_EMITTERS}) WHERE amount > 0 AND {_VALID_COORDINATES}
), pieces AS (
    SELECT sitecode, weight, CASE WHEN d <= abs(r - z) THEN pi() * pow(least(r, z), 2) ELSE
        r * r * acos(greatest(-1, least(1, (d * d + r * r - z * z) / (2 * d * r))))
        + z * z * acos(greatest(-1, least(1, (d * d + z * z - r * r) / (2 * d * z))))
        - sqrt((r + z - d) * (d + r - z) * (d - r + z) * (d + r + z)) / 2 END / 10000 AS overlap
    FROM (SELECT *, {_DISTANCE} AS d FROM sites JOIN zones ON {_DISTANCE} < r + z)
)
"""

PRESSURE_FROM_EMITTERS = f"""{_WITH_PIECES}
SELECT sitecode, count(weight) AS sources, coalesce(sum(weight * overlap), 0) AS vaha_area,
       vaha_area / hectares AS tlak_index
FROM sites LEFT JOIN pieces USING (sitecode) GROUP BY sitecode, hectares
"""
