"""DuckDB SQL equivalents of the tree tables and reports.

SQL cannot parse arbitrary HTML. Queries that read pages assume tables are closed, are not nested and
use only the entities listed below; the parser's own tests cover all other markup.
"""

from functools import reduce
from html import unescape

from greenledger.plans.sites.sql import GEOLOCATED_SITES
from greenledger.plans.sql_fragments import (
    blank,
    great_circle,
    in_grid,
    norm,
    norm_columns,
    point_number,
    reprojected,
    union_all,
    whole_number,
)
from greenledger.plans.trees.tables import GRID_SCHEMA
from greenledger.sources.schemas import RAW_SCHEMAS

_ENTITIES = ("&quot;", "&nbsp;", "&iacute;", "&#225;", "&amp;")
_DATA_TABLE = r"""(?is)<table class="(?:[^"]* )?table-body(?: [^"]*)?">.*?</table>"""
_LINK_TARGET = r"""(?i)<a href=["'']([^"'']*)"""


def _decode_entities(text_expr: str) -> str:
    return reduce(
        lambda acc, entity: f"replace({acc}, '{entity}', '{unescape(entity)}')",
        _ENTITIES,
        text_expr,
    )


def _cell_text(index: int) -> str:
    trimmed = f"trim({_decode_entities('part')}, ' ' || chr(9) || chr(10) || chr(13) || chr(160))"
    return f"array_to_string([{trimmed} FOR part IN regexp_split_to_array(cells[{index + 1}], '<[^>]*>')], '')"


def _table_rows(page_kind: str, html_expr: str) -> str:
    return f"""
    SELECT page_ref, fetch_id, place, regexp_extract_all(markup, '(?is)<td[^>]*>(.*?)</td>', 1) AS cells
    FROM (
        SELECT page_ref, fetch_id, regexp_replace(html, '(?s)<!--.*?-->', '<>', 'g') AS page
        FROM tree_pages WHERE page_kind = '{page_kind}' AND html IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY page_ref ORDER BY fetched_at DESC, fetch_id DESC) = 1
    ), unnest(regexp_extract_all({html_expr}, '(?is)<tr>.*?</tr>')) WITH ORDINALITY AS found(markup, place)
    """


def _grid_metres(block_expr: str, axis: str) -> str:
    number_expr = (
        f"replace(regexp_extract({block_expr}, '{axis}:([0-9]+,[0-9]+)', 1), ',', '.')"
    )
    return f"TRY_CAST({number_expr} AS DECIMAL(10, 2))::DOUBLE"


TREE_LISTING_EXTRACT = f"""
SELECT {_cell_text(2)} AS kod, split_part(link, 'ID=', 2) AS id, {_cell_text(3)} AS nazev,
       nullif({_cell_text(6)}, '') AS pocet_skutecny
FROM (
    SELECT cells, {_decode_entities(f"regexp_extract(cells[2], '{_LINK_TARGET}', 1)")} AS link
    FROM ({_table_rows("listing", f"regexp_extract(page, '{_DATA_TABLE}')")})
)
WHERE len(cells) >= 7 AND contains(link, 'ID=')
"""

_SPECIES_FORM = (
    """regexp_extract(page, '(?s)<form name="frm_strom_druhy">.*?</form>')"""
)
_SPECIES_TABLE = f"regexp_extract({_SPECIES_FORM}, '{_DATA_TABLE}')"
_SPECIES_BODY = (
    rf"regexp_replace({_SPECIES_TABLE}, '(?s).*?<tbody>(.*?)</tbody>.*', '\1')"
)

FETCHED_TAXA = f"""
SELECT page_ref AS id, row_number() OVER (PARTITION BY page_ref ORDER BY place)::INT AS pos, cz, lat,
       coalesce({whole_number("stated")}, 0) AS cnt, fetch_id
FROM (
    SELECT *, {_cell_text(0)} AS cz, {_cell_text(1)} AS lat, {_cell_text(2)} AS stated
    FROM ({_table_rows("detail", _SPECIES_BODY)}) WHERE len(cells) >= 3
)
WHERE cz || lat <> ''
"""

TREE_TAXA_EXTRACT = f"SELECT * EXCLUDE (fetch_id) FROM ({FETCHED_TAXA})"

TAXA_FULL = f"""
WITH lists AS (
    SELECT id, string_agg(cz, '; ' ORDER BY pos) AS local_names, string_agg(lat, '; ' ORDER BY pos) AS latin_names,
           string_agg(cnt, '; ' ORDER BY pos) AS counts, sum(cnt)::BIGINT AS total, count(*) AS species
    FROM ({TREE_TAXA_EXTRACT}) GROUP BY id
), listing AS (SELECT kod, id, nazev, {whole_number("pocet_skutecny")} AS listed FROM ({TREE_LISTING_EXTRACT}))
SELECT kod, id, nazev, coalesce(local_names, '') AS taxon_cz, coalesce(latin_names, '') AS taxon_lat,
       coalesce(counts, '') AS taxon_cnt, coalesce(total, 0) AS taxon_cnt_sum, listed AS pocet_skutecny,
       taxon_cnt_sum = listed AS taxon_confirmed,
       CASE WHEN species > 1 AND NOT taxon_confirmed THEN 'MULTIPLE_TAXON+COUNT_MISMATCH'
            WHEN species > 1 THEN 'MULTIPLE_TAXON' WHEN NOT taxon_confirmed THEN 'COUNT_MISMATCH' ELSE 'OK'
       END AS taxon_warning
FROM listing LEFT JOIN lists USING (id)
"""

TAXA_CLEAN = f"""
WITH items AS (
    SELECT *, unnest(string_split(if(taxon_cz = '' OR taxon_lat = '', 'NEUVEDENO', taxon_cz), ';')) AS cz,
           unnest(string_split(if(taxon_cz = '' OR taxon_lat = '', 'NEUVEDENO', taxon_lat), ';')) AS lat,
           trim(unnest(string_split(taxon_cnt, ';')), ' ') AS cnt
    FROM ({TAXA_FULL})
)
SELECT kod, id AS id_web, nazev, trim(cz, ' ') AS taxon_cz, trim(lat, ' ') AS taxon_lat,
       if(counted, cnt, 'NEUVEDENO') AS pocet_stromu_na_tento_taxon,
       if(counted, taxon_cnt_sum::VARCHAR, 'NEUVEDENO') AS pocet_vsech_stromu_na_stanovisti,
       concat(pocet_skutecny) AS pocet_skutecny,
       coalesce(['False', 'True'][1 + taxon_confirmed::INT], '') AS pocet_confirmed, taxon_warning
FROM (SELECT *, cnt NOT IN ('', '0') AND taxon_cnt_sum <> 0 AS counted FROM items WHERE cz || lat || cnt IS NOT NULL)
"""

_REGISTER = "(SELECT * FROM tree_register WHERE kod IS DISTINCT FROM 'COUNT:')"
_BLOCKS = r"regexp_extract_all(souradnice, '\{X:[^}]*\}')"

TREES_SJTSK = f"""
SELECT {", ".join(GRID_SCHEMA.names)}
FROM (
    SELECT *, if(datum_vyhlaseni = '', 'NEZNÁMÉ', datum_vyhlaseni) AS datum_vyhlaseni_edit,
           {_grid_metres("block", "X")} AS longitude_krovak, {_grid_metres("block", "Y")} AS latitude_krovak
    FROM (SELECT {_BLOCKS}[1] AS block, {norm_columns(RAW_SCHEMAS["tree_register"].names)} FROM {_REGISTER})
)
"""

TREES_WGS84 = reprojected(TREES_SJTSK, "longitude_krovak", "latitude_krovak")

MUNICIPALITY_GPS = """
SELECT obec_s_rozsirenou_pusobnosti, obec, okres, kraj, lat_obec, long_obec
FROM municipalities JOIN municipality_points ON stromy_key = gps_key
"""

TREES_CLEAN = f"""
SELECT kod, tree.nazev, typ_objektu,
       {norm_columns(["taxon_cz", "taxon_lat", "pocet_stromu_na_tento_taxon", "pocet_vsech_stromu_na_stanovisti"])},
       pocet_vyhlaseny, tree.pocet_skutecny, taxon_warning, lat AS lat_wgs84_strom, long AS long_wgs84_strom, poznamka,
       {norm("obec")} AS obec, trim(lat_obec, ' ') AS lat_wgs84_obec, trim(long_obec, ' ') AS long_wgs84_obec,
       {norm("town.okres")} AS okres, {norm("town.kraj")} AS kraj, organ_ochrany_prirody,
       datum_vyhlaseni_edit AS datum_vyhlaseni, datum_zruseni_vyrazeni, ochranne_pasmo_typ, ochranne_pasmo_popis,
       ostatni_informace, latitude_krovak AS lat_krovak_strom, longitude_krovak AS long_krovak_strom,
       souradnice AS puvodni_souradnice, zpusob_urceni_souradnic, puvod_souradnic, trim(id_web, ' ') AS id_web
FROM ({TREES_WGS84}) tree
LEFT JOIN ({TAXA_CLEAN}) USING (kod)
LEFT JOIN ({MUNICIPALITY_GPS}) town USING (obec_s_rozsirenou_pusobnosti)
"""

REGISTER_CENTROID_RECONCILE = f"""
WITH trees AS ({TREES_SJTSK})
SELECT 'ONLY_REGISTER' AS side, kod, nazev FROM trees ANTI JOIN tree_centroids USING (kod)
UNION ALL
SELECT 'ONLY_CENTROIDS', kod, NULL FROM tree_centroids ANTI JOIN trees USING (kod)
"""

TREE_MUNICIPALITY_GAPS = f"""
WITH trees AS ({TREES_SJTSK}), gaps AS (
    SELECT 'NO_POINT' AS problem, stromy_key, obec_s_rozsirenou_pusobnosti AS municipality
    FROM municipalities ANTI JOIN municipality_points ON stromy_key = gps_key
    UNION
    SELECT 'NO_MUNICIPALITY', NULL, obec_s_rozsirenou_pusobnosti
    FROM trees ANTI JOIN municipalities USING (obec_s_rozsirenou_pusobnosti) WHERE obec_s_rozsirenou_pusobnosti <> ''
)
SELECT *, (SELECT count(*) FROM trees WHERE obec_s_rozsirenou_pusobnosti = municipality) AS register_rows FROM gaps
"""

MULTIPLIED_TREE_OBJECTS = f"""
WITH listing AS ({TREE_LISTING_EXTRACT}), towns AS ({MUNICIPALITY_GPS}), trees AS (
    SELECT kod, (SELECT count(*) FROM listing WHERE kod = tree.kod) AS listed,
           (SELECT count(*) FROM towns WHERE obec_s_rozsirenou_pusobnosti = tree.obec_s_rozsirenou_pusobnosti) AS points
    FROM ({TREES_SJTSK}) tree
)
SELECT kod, count(*) AS register_rows, max(listed) AS listing_rows, max(points) AS gazetteer_points, final_rows
FROM trees JOIN (SELECT kod, count(*) AS final_rows FROM ({TREES_CLEAN}) GROUP BY kod) USING (kod)
GROUP BY kod, final_rows HAVING greatest(register_rows, listing_rows, gazetteer_points) > 1
"""

SPECIES_WITHOUT_OBJECT = f"""
WITH register AS ({TREES_SJTSK}), lost AS (
    SELECT kod, id_web, min(nazev) AS nazev, count(*) AS species_rows,
           sum(try_cast(pocet_stromu_na_tento_taxon AS BIGINT))::BIGINT AS trees
    FROM ({TAXA_CLEAN}) ANTI JOIN register USING (kod) GROUP BY kod, id_web
)
SELECT *, CASE WHEN {blank("kod")} THEN 'NO_CODE'
               WHEN {norm("kod")} IN (SELECT kod FROM register) THEN 'OTHER_SPELLING' ELSE 'NOT_REGISTERED' END AS cause
FROM lost
"""

TREES_WITHOUT_POSITION = f"""
SELECT kod, nazev, obec_s_rozsirenou_pusobnosti, organ_ochrany_prirody, souradnice,
       CASE WHEN {blank("souradnice")} OR trim(souradnice, ' ') = '{{X:, Y:}}' THEN 'NOT_MEASURED'
            WHEN list_count(points) > 0 THEN 'LATER_BLOCK' ELSE 'MALFORMED' END AS reason
FROM (
    SELECT *, [{_grid_metres("block", "X")} + {_grid_metres("block", "Y")} FOR block IN {_BLOCKS}] AS points
    FROM {_REGISTER}
)
WHERE points[1] IS NULL
"""

_NAME_GAPS = f"""
WITH species AS ({TREE_TAXA_EXTRACT})
SELECT id NOT IN (SELECT id FROM species WHERE cz <> ''), id NOT IN (SELECT id FROM species WHERE lat <> '')
FROM ({TREE_LISTING_EXTRACT})
"""

TREE_MISSING_PAIRS = union_all(
    f"""
    SELECT '{pair}' AS pair, count(*) FILTER (no_first AND no_second) AS both_missing,
           count(*) FILTER (no_first) - both_missing AS only_first_missing,
           count(*) FILTER (no_second) - both_missing AS only_second_missing,
           count(*) FILTER (NOT (no_first OR no_second)) AS neither_missing
    FROM ({missing_flags_query}) gaps(no_first, no_second)
    """
    for pair, missing_flags_query in (
        (
            "GRID_X_Y",
            f"SELECT longitude_krovak IS NULL, latitude_krovak IS NULL FROM ({TREES_SJTSK})",
        ),
        ("LOCAL_LATIN_NAMES", _NAME_GAPS),
    )
)

TREE_COUNT_RECONCILE = f"""
WITH register AS (SELECT kod, max({whole_number("pocet_skutecny")}) AS register_count FROM ({TREES_SJTSK}) GROUP BY 1),
details AS (SELECT id, sum(cnt)::BIGINT AS total FROM ({TREE_TAXA_EXTRACT}) GROUP BY 1),
web AS (
    SELECT kod, max({whole_number("pocet_skutecny")}) AS listing_count, max(total) AS detail_count
    FROM ({TREE_LISTING_EXTRACT}) LEFT JOIN details USING (id) GROUP BY 1
)
SELECT *, CASE register_count = listing_count AND listing_count = detail_count AND detail_count = register_count
              WHEN true THEN 'AGREE' WHEN false THEN 'MISMATCH' ELSE 'INCOMPLETE' END AS status
FROM register FULL JOIN web USING (kod) WHERE kod <> ''
"""

DETAIL_REFETCH_LIST = f"""
SELECT id, kod, count(fetch_id) AS attempts,
       CASE WHEN attempts = 0 THEN 'NEVER_FETCHED' WHEN count(html) > 0 THEN 'NO_SPECIES'
            WHEN attempts >= 5 THEN 'GAVE_UP' ELSE 'RETRY' END AS status
FROM (SELECT id, min(kod) AS kod FROM ({TREE_LISTING_EXTRACT}) ANTI JOIN ({TREE_TAXA_EXTRACT}) USING (id) GROUP BY 1)
LEFT JOIN tree_pages ON page_kind = 'detail' AND page_ref = id
GROUP BY 1, 2
"""

COORDINATE_COVERAGE = f"""
SELECT coalesce(lat_wgs84_strom, long_wgs84_strom) IS NOT NULL AS has_coordinates, count(*) AS row_count,
       count(DISTINCT kod) AS objects
FROM ({TREES_CLEAN}) GROUP BY 1
"""

TAXON_FREQUENCY = f"""
SELECT upper(taxon_cz) AS taxon_cz, count(*) AS records, count(DISTINCT kod) AS objects FROM ({TAXA_CLEAN}) GROUP BY 1
"""

LINDEN_FREQUENCY = f"""
SELECT taxon_cz, count(*) AS records, rank() OVER (ORDER BY count(*) DESC)::INT AS position
FROM ({TREES_CLEAN}) WHERE contains(taxon_cz, 'LÍPA') GROUP BY 1
"""

SPECIES_NAME_VARIANTS = f"""
SELECT *, first(local_name) OVER (PARTITION BY latin_name ORDER BY records DESC, local_name) AS preferred_name,
       records / sum(records) OVER (PARTITION BY latin_name) AS share
FROM (
    SELECT upper(lat) AS latin_name, upper(cz) AS local_name, count(*) AS records
    FROM ({TREE_TAXA_EXTRACT}) WHERE cz <> '' AND lat <> '' GROUP BY 1, 2
)
"""

TOP_SPECIES_PER_REGION = f"""
SELECT kraj, row_number() OVER (PARTITION BY kraj ORDER BY sum(cnt) DESC, upper(lat))::INT AS position,
       upper(lat) AS species, sum(cnt)::BIGINT AS trees, count(DISTINCT kod) AS objects
FROM (SELECT DISTINCT kod, kraj FROM ({TREES_SJTSK}))
JOIN (SELECT DISTINCT kod, id FROM ({TREE_LISTING_EXTRACT})) USING (kod)
JOIN ({TREE_TAXA_EXTRACT}) USING (id)
WHERE lat <> '' GROUP BY kraj, upper(lat) QUALIFY position <= 5
"""

TREES_BY_REGION = f"""
WITH objects AS (
    SELECT kod, kraj, okres, coalesce(max(stated) FILTER (stated >= 0), 0) AS size,
           count(longitude_krovak + latitude_krovak) > 0 AS located
    FROM (SELECT *, {whole_number("pocet_skutecny")} AS stated FROM ({TREES_SJTSK})) WHERE kod <> '' GROUP BY 1, 2, 3
)
SELECT CASE grouping(kraj, okres) WHEN 0 THEN 'DISTRICT' WHEN 1 THEN 'REGION' ELSE 'ALL' END AS level, kraj, okres,
       count(*) AS objects, coalesce(sum(size), 0)::BIGINT AS trees,
       coalesce(sum(size) FILTER (located), 0)::BIGINT AS located_trees, trees - located_trees AS unlocated_trees
FROM objects GROUP BY ROLLUP (kraj, okres)
"""

_PARSE_DATE_TEMPLATE = r"""
if(regexp_full_match({0}, '\d\d\.\d\d\.\d\d\d\d') AND {0}[7:] <> '0000', try_strptime({0}, '%d.%m.%Y'), NULL)
"""

TREE_DECLARATIONS_BY_YEAR = f"""
WITH dated AS (
    SELECT kod, min({_PARSE_DATE_TEMPLATE.format("datum_vyhlaseni_edit")}) OVER (PARTITION BY kod) AS began,
           {_PARSE_DATE_TEMPLATE.format("datum_zruseni_vyrazeni")} AS ended
    FROM ({TREES_SJTSK}) WHERE kod <> ''
), lives AS (
    SELECT year(min(began)) AS first_year, year(max(ended) FILTER (ended >= began)) AS last_year FROM dated GROUP BY kod
), years AS (SELECT unnest(generate_series(min(first_year), max(coalesce(last_year, first_year)))) AS year FROM lives)
SELECT year::INT AS year, (SELECT count(*) FROM lives WHERE first_year = year) AS declared,
       (SELECT count(*) FROM lives WHERE last_year = year) AS revoked,
       (SELECT count(*) FROM lives WHERE first_year <= year AND coalesce(last_year > year, true)) AS in_force
FROM years
"""

_ALL_POINTS = f"""
SELECT DISTINCT {norm("kod")} AS kod, {_grid_metres("block", "X")} AS x, {_grid_metres("block", "Y")} AS y
FROM (SELECT kod, unnest({_BLOCKS}) AS block FROM {_REGISTER} WHERE NOT {blank("kod")})
"""

TREE_GROUP_EXTENT = f"""
SELECT kod, count(*) AS points, avg(x) AS centre_x, avg(y) AS centre_y,
       sqrt(pow(max(x) - min(x), 2) + pow(max(y) - min(y), 2)) AS extent_m
FROM ({_ALL_POINTS}) WHERE x + y IS NOT NULL GROUP BY 1
"""

TREE_POINTS = f"""
SELECT DISTINCT kod, longitude_krovak AS x, latitude_krovak AS y
FROM ({TREES_SJTSK}) WHERE kod IS NOT NULL AND x + y IS NOT NULL
"""

TREE_GROVES = f"""
WITH RECURSIVE points AS (SELECT kod, round(x * 100) AS x, round(y * 100) AS y FROM ({TREE_POINTS}) WHERE kod <> ''),
links AS (
    SELECT a.kod AS here, b.kod AS there FROM points a JOIN points b
    ON b.x BETWEEN a.x - 5000 AND a.x + 5000 AND pow(a.x - b.x, 2) + pow(a.y - b.y, 2) <= 5000 * 5000
), reached AS (SELECT kod, kod AS here FROM points UNION SELECT kod, there FROM reached JOIN links USING (here))
SELECT kod, min(here) AS grove, count(DISTINCT here) AS grove_objects FROM reached GROUP BY 1
"""

_STATED_POINTS = f"""
SELECT DISTINCT kod, obec_s_rozsirenou_pusobnosti AS stated, longitude_krovak AS x, latitude_krovak AS y
FROM ({TREES_SJTSK}) WHERE {in_grid("x", "y")}
"""

TREE_NEAREST_MUNICIPALITY = f"""
WITH towns AS (
    SELECT {norm("obec_s_rozsirenou_pusobnosti")} AS nearest, {point_number("lat_obec")} AS town_lat,
           {point_number("long_obec")} AS town_long
    FROM ({MUNICIPALITY_GPS}) WHERE nearest IS NOT NULL AND abs(town_lat) <= 90 AND abs(town_long) <= 180
)
SELECT kod, stated, x, y, nearest,
       if(nearest IS NULL, NULL, {great_circle("lat", "long", "town_lat", "town_long")}) AS distance_m,
       coalesce(nearest = stated, false) AS agrees
FROM ({reprojected(_STATED_POINTS, "x", "y")}) LEFT JOIN towns ON true
QUALIFY row_number() OVER (PARTITION BY kod, stated, x, y ORDER BY distance_m, nearest) = 1
"""

_TREES_PER_POINT = f"""
SELECT kod, x, y, size / count(*) OVER (PARTITION BY kod) AS share
FROM (SELECT kod, greatest(max({whole_number("pocet_skutecny")}), 0) AS size FROM ({TREES_SJTSK}) GROUP BY 1)
JOIN ({_ALL_POINTS}) USING (kod)
WHERE {in_grid("x", "y")}
"""

TREES_IN_PROTECTED_SITES = f"""
SELECT sitecode, count(DISTINCT kod) AS objects, sum(share) AS trees
FROM ({GEOLOCATED_SITES}) site JOIN ({reprojected(_TREES_PER_POINT, "x", "y")}) tree
  ON {great_circle("site.lat", "site.long", "tree.lat", "tree.long")} <= sqrt(hectares * 10000 / pi())
GROUP BY 1
"""
