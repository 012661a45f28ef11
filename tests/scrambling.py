"""Deliberately corrupted copies of the sample tables. The fuzz values are synthetic."""

import math
import random

import pyarrow as pa

# Columns that are never null in the source data, and tables whose first column is a unique key.
NON_NULL_COLUMNS = {
    "protected_sites": ["sitecode"],
    "site_boundaries": ["sitecode"],
    "country_areas": ["geo", "landuse"],
    "site_impacts": ["sitecode"],
    "impact_codes": ["code"],
    "site_overlays": ["site_kind"],
    "tree_register": [],
    "tree_centroids": ["kod"],
    "tree_pages": ["fetch_id", "fetched_at", "page_kind", "page_ref"],
    "municipalities": ["stromy_key"],
    "municipality_points": ["gps_key"],
    "facilities": ["icp"],
    "pollutant_releases": ["reported_at", "rok"],
}
KEYED_TABLES = {
    "protected_sites",
    "site_boundaries",
    "impact_codes",
    "tree_centroids",
    "tree_pages",
    "municipalities",
}

# To simulate skew, a third of the rows in each table share one row's values in these columns.
SKEWED_COLUMNS = {
    "protected_sites": ["country_code", "sitename", "latitude", "longitude"],
    "site_impacts": ["sitecode"],
    "site_overlays": ["sitecode", "nazev", "rozl"],
    "tree_register": ["kod"],
    "tree_pages": ["page_ref"],
    "facilities": ["jtskx", "jtsky", "wgs84x", "wgs84y"],
    "pollutant_releases": [
        "icp",
        "nazev_provozovny",
        "nazev_typu_uniku",
        "nazev_latky",
    ],
}

FUZZ_STRINGS = [
    *(
        None,
        None,
        "",
        "",
        " ",
        "\t",
        "\n",
        "a\r\nb",
        '"',
        "'",
        "\\",
        ",",
        ";",
        "|",
        ".",
        "..",
        "é",
        "😀x",
        "\uffff",
    ),
    *(
        "0",
        "-0",
        "-99",
        "inf",
        "NaN",
        "1e5",
        "1,5",
        " 7 ",
        "+3",
        "90",
        "-180",
        "1e-320",
        "99999999999999.99995",
    ),
    *(
        "A",
        "H",
        "N",
        "IN",
        "EL",
        "HIGH",
        "VELKE",
        "COUNT:",
        "{X:1,5, Y:2,5}{X:}",
        "31.12.2199",
        "01.01.1501",
    ),
]
FUZZ_DOUBLES = [None, 0.0, -0.0, -1.0, 1e-300, 1e21, math.nan, math.inf]
FUZZ_PAGES = [None, "", "<p>"]


def scrambled(table_name: str, table: pa.Table) -> pa.Table:
    """Return a copy with a hot key, duplicate rows, and about 10% of cells fuzzed or copied from other rows."""
    rng, rows = random.Random(table_name), table.to_pylist()
    hot_key = {
        column: rows[len(rows) // 2][column]
        for column in SKEWED_COLUMNS.get(table_name, [])
    }
    if table_name in KEYED_TABLES:
        rows[::3] = [row | hot_key for row in rows[::3]]
    elif hot_key:
        rows += [row | hot_key for row in rows[::2]]

    for field in list(table.schema)[1 if table_name in KEYED_TABLES else 0 :]:
        column_values = [row[field.name] for row in rows]
        fuzz_values = {pa.string(): FUZZ_STRINGS, pa.float64(): FUZZ_DOUBLES}.get(
            field.type, column_values
        )
        for row in rng.sample(rows, len(rows) // 10):
            value = rng.choice(
                rng.choice(
                    [column_values, FUZZ_PAGES if field.name == "html" else fuzz_values]
                )
            )
            if value is not None or field.name not in NON_NULL_COLUMNS[table_name]:
                row[field.name] = value

    if table_name not in KEYED_TABLES:
        rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)
