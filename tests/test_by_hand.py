"""Check every report against hand-computed results on small synthetic inputs with nulls, ties and duplicates."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from greenledger.catalog import JOBS
from greenledger.plans.emissions.substances import AIR_RELEASE as AIR
from tests.odd_rows import (
    at,
    block,
    code,
    make_detail_page,
    make_listing_page,
    make_release_row,
    site,
    make_impact_row,
    tree,
)
from tests.support import assert_same_rows, collect_rows, write_raw_tables


class ExpectedResult(NamedTuple):
    """The expected `rows` of a job after applying the `where` filter and selecting `columns` (all by default)."""

    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


RAW_THREATS = {
    "impact_codes": [
        *(code("A", "farming"), code("A01"), code(" a01 "), code("A01.02", "mowing")),
        *(code("A02"), code("H01", "smoke"), code("J03.08.", "dams")),
    ],
    "site_impacts": [
        *[make_impact_row("CZ1", "A01")] * 2,
        make_impact_row(" cz2", " a02 ", "Grazing "),
        make_impact_row("CZ2", "A01.02", "hard  mowing", "x"),
        make_impact_row("CZ2", "A01.02", None, "Z"),
        make_impact_row("DE1", "H01", ""),
        make_impact_row("CZ1", "A 01", None),
        *(make_impact_row("CZ2", "a 01"), make_impact_row("CZ2", "A 01")),
        *(
            make_impact_row("DE1", "J03,08", "dams"),
            make_impact_row("DE1", "ZZ", "other"),
        ),
        *(make_impact_row("FR1", None, None), make_impact_row("FR1", " ", "text")),
    ],
    "protected_sites": [site("CZ1"), site("cz2"), site("CZ3"), site("FR1")],
}
RAW_THREATS_EXPECTED = {
    "ref_codes": ExpectedResult(
        [("A01", "GRAZING", "GRAZING", "A", None, None)] * 2, where="code = 'A01'"
    ),
    "cleaning_funnel": ExpectedResult([(13, 2, 5, 6, 7, 3, 4, 2, 2)]),
    "missing_pairs_by_country": ExpectedResult(
        [("CZ", 0, 0, 2, 6, False), ("DE", 0, 0, 1, 2, False), ("FR", 1, 1, 0, 0, True)]
    ),
    "invalid_codes": ExpectedResult(
        [("A 01", 3, 1, 2), ("J03,08", 1, 0, 1), ("ZZ", 1, 0, 1)]
    ),
    "invalid_code_repair": ExpectedResult(
        [("A 01", 3, "A01"), ("J03,08", 1, "J03.08."), ("ZZ", 1, None)]
    ),
    "unused_codes": ExpectedResult(
        [
            ("A", "FARMING", "FARMING", "A", None, None),
            ("J03.08.", "DAMS", "DAMS", "J", None, None),
        ]
    ),
    "country_reporting_quality": ExpectedResult(
        [
            ("CZ", 5, 3, 0, 5 / 8, "A 01"),
            ("DE", 1, 2, 0, 1 / 3, "J03,08"),
            ("FR", 0, 0, 2, 0.0, None),
        ]
    ),
    "invalid_vs_undescribed": ExpectedResult(
        [
            ("ONLY_INVALID", "CZ2", "A 01", "GRAZING"),
            ("ONLY_INVALID", "DE1", "J03,08", "DAMS"),
            ("ONLY_INVALID", "DE1", "ZZ", "OTHER"),
            ("ONLY_UNDESCRIBED", "CZ2", "A01.02", None),
            ("ONLY_UNDESCRIBED", "DE1", "H01", ""),
        ],
        "side sitecode impactcode description",
    ),
    "code_description_dependency": ExpectedResult(
        [
            ("A01", "GRAZING", 2, 1, 2, False),
            ("A02", "GRAZING", 1, 1, 2, False),
            ("A01.02", "HARD  MOWING", 1, 1, 1, True),
            ("H01", "", 1, 1, None, False),
        ]
    ),
    "shared_code_descriptions": ExpectedResult([("GRAZING", "A01|A02", 2, 3)]),
    "unexpected_field_values": ExpectedResult(
        [("intensity", "X", 1, True), ("intensity", "Z", 1, False)]
    ),
    "canonical_description_records": ExpectedResult(
        [("CZ1", "A01"), ("CZ1", "A01"), ("CZ2", "A02")], "sitecode impactcode"
    ),
    "description_drift": ExpectedResult(
        [
            ("HARD  MOWING", "A01.02", 1, True),
            (None, "A01.02", 1, False),
            ("", "H01", 1, False),
        ]
    ),
    "code_level_counts": ExpectedResult(
        [
            ("L1", False, 4, 3),
            ("L2", False, 3, 1),
            ("L2", True, 4, 3),
            ("L3", True, 2, 1),
        ]
    ),
    "site_impact_coverage": ExpectedResult(
        [("CZ", 3, 2, 2, 5, 1), ("DE", 0, 0, 0, 3, 1), ("FR", 1, 0, 1, 0, 0)]
    ),
    "threat_taxonomy_rollup": ExpectedResult(
        [
            *(("A", 0, 5, 2), ("A01", 2, 4, 2), ("A01.02", 2, 2, 1), ("A02", 1, 1, 1)),
            *(("H01", 1, 1, 1), ("J03.08.", 0, 0, 0)),
        ]
    ),
    "threat_cooccurrence": ExpectedResult([("A01.02", "A02", 1, 1, 1, 3.0)]),
    "site_threat_counts_stream": ExpectedResult(
        [("CZ1", 3, 2, 1), ("CZ2", 5, 3, 1), ("DE1", 3, 1, 1), ("FR1", 2, 0, 0)]
    ),
}

CLEAN_THREATS = {
    "impact_codes": [code("A01"), code("A02"), code("H01")],
    "site_impacts": [
        *[make_impact_row("CZ1", "A01", None)] * 2,
        make_impact_row("CZ1", "A01", intensity="x"),
        *(
            make_impact_row("CZ2", "A02", intensity="LOW"),
            make_impact_row(" cz2", "a02", intensity="low"),
        ),
        make_impact_row("CZ2", "H01", intensity="MEDIUM"),
        *(
            make_impact_row("CZ3", "A01", impact_type="P"),
            make_impact_row("CZ4", "A01"),
            make_impact_row("DE1", "A01", ""),
        ),
        *(
            make_impact_row("de2", "ZZ", " "),
            make_impact_row("FR1", "ZZ", ""),
            make_impact_row("PL1", "", ""),
        ),
    ],
    "protected_sites": [
        site("CZ1"),
        site("CZ2", name=None, area="-99"),
        site("CZ4", name="Bor", area="50"),
        site("DE1"),
    ],
}
CLEAN_THREATS_EXPECTED = {
    "errors_by_country": ExpectedResult([("CZ", 2, 1), ("DE", 2, 1), ("FR", 1, 3)]),
    "repeated_impact_pairs": ExpectedResult(
        [("A01", "CZ1", 3, 2), ("A02", "CZ2", 2, 1)]
    ),
    "repeated_impact_rows": ExpectedResult(
        [("A01", level, Decimal("100.0000")) for level in ("HIGH", "HIGH", "UNKNOWN")]
        + [("A02", "LOW", Decimal("-99.0000"))] * 2,
        "impactcode intensity area_ha",
    ),
    "threat_mix_by_country": ExpectedResult(
        [
            ("CZ", "A", "AGRICULTURE", 3, 0, 2, 1, 6 / 7, 3, 1.5),
            ("CZ", "H", "POLLUTION", 0, 1, 0, 0, 1 / 7, 1, 0.0),
            ("DE", "A", "AGRICULTURE", 1, 0, 0, 0, 1.0, 1, 1.0),
        ]
    ),
    "top_pressured_sites_per_country": ExpectedResult(
        [
            ("CZ", 1, None, 2),
            ("CZ", 2, "BOR", 1),
            ("CZ", 3, "LOUKA", 1),
            ("DE", 1, "LOUKA", 1),
        ]
    ),
    "impact_clean_stream": ExpectedResult(
        [("CZ1", "B"), ("CZ2", "B")] * 3 + [("CZ3", None), ("CZ4", "B"), ("DE1", "B")],
        "sitecode sitetype",
    ),
}

THREAT_CODES_BY_SITE = {
    "S1": "ABCDEFGHI",
    "S2": "IHGFEDCBAA",
    "S3": "BCDEFGHIJ",
    "S4": "CDEFGHIJK?",
    "S5": "HIPQRST",
    "S6": "HIPQRST",
}
THREAT_SETS = {
    "impact_codes": [code(threat_code) for threat_code in "ABCDEFGHIJKPQRST"],
    "site_impacts": [
        make_impact_row(sitecode, threat_code)
        for sitecode, threat_codes in THREAT_CODES_BY_SITE.items()
        for threat_code in threat_codes
    ],
}
THREAT_SETS_EXPECTED = {
    "frequent_threat_sets": ExpectedResult(
        [("H", 1, 6, 1.0), ("I", 1, 6, 1.0), ("H|I", 2, 6, 1.0)]
    ),
    "similar_threat_sites": ExpectedResult(
        [
            ("S1", "S2", 9, 1.0),
            ("S1", "S3", 8, 0.8),
            ("S2", "S3", 8, 0.8),
            ("S3", "S4", 8, 0.8),
        ]
    ),
    "copied_report_groups": ExpectedResult(
        [(sitecode, "S1", 4, 3) for sitecode in ("S1", "S2", "S3", "S4")]
    ),
}

TOTAL = "TOTAL:Total area"
LAND = "L0008:Land area - total"
SITES = {
    "country_areas": [
        *(("CZ:Czechia", TOTAL, "100"), ("CZ:Czechia", LAND, "50")),
        *(("el:Greece:x", TOTAL, "10"), ("EL:Greece", LAND, "5")),
        *(
            ("EL01", TOTAL, None),
            ("EL01", TOTAL, None),
            ("DE:Germany", TOTAL.lower(), "9"),
        ),
    ],
    "protected_sites": [
        site("CZ1", name="Šumava"),
        site("CZ2", name="šumava", kind="a", area="300", marine_area_percentage="50"),
        *(site("CZ3", name=None, area="-99"), site("CZ4", name="Zlín", area="750")),
        *(site("GR1", "gr", " Šumava", "C"), site("XX1", None, "Podyjí", None, "n/a")),
    ],
}
SITES_EXPECTED = {
    "country_area_tables": ExpectedResult(
        [
            *(
                ("INC_FRESH", "CZ", "CZECHIA", "CZ", "100"),
                ("EXC_FRESH", "CZ", "CZECHIA", "CZ", "50"),
            ),
            *(
                ("INC_FRESH", "EL", "GREECE", "GR", "10"),
                ("EXC_FRESH", "EL", "GREECE", "GR", "5"),
            ),
            *[("INC_FRESH", "EL01", "", "EL01", None)] * 2,
        ]
    ),
    "protected_share_by_country": ExpectedResult(
        [
            ("CZ", 4, 11.5, 10.0, 100.0, 50.0, 0.1, 0.2, 1),
            ("GR", 1, 1.0, 1.0, 10.0, 5.0, 0.1, 0.2, 1),
            (None, 1, 0.0, 0.0, None, None, None, None, None),
        ]
    ),
    "site_type_totals": ExpectedResult(
        [
            *(
                ("COUNTRY_TYPE", "CZ", "A", 1, 0, 300.0, 300.0),
                ("TYPE", None, "A", 1, 0, 300.0, 300.0),
            ),
            *(
                ("COUNTRY_TYPE", "CZ", "B", 3, 1, 850.0, 425.0),
                ("TYPE", None, "B", 3, 1, 850.0, 425.0),
            ),
            *(
                ("COUNTRY_TYPE", "GR", "C", 1, 0, 100.0, 100.0),
                ("TYPE", None, "C", 1, 0, 100.0, 100.0),
            ),
            *(
                ("COUNTRY", "CZ", None, 4, 1, 1150.0, 300.0),
                ("COUNTRY", "GR", None, 1, 0, 100.0, 100.0),
            ),
            *(
                (level, None, None, 1, 1, None, None)
                for level in ("COUNTRY_TYPE", "COUNTRY", "TYPE")
            ),
            ("ALL", None, None, 6, 2, 1250.0, 200.0),
        ]
    ),
    "park_site_lookup": ExpectedResult(
        [(1, "XX1"), (2, "CZ2"), (3, "CZ1")], "position site_code"
    ),
    "country_sites_sorted": ExpectedResult(
        [(1, "ZLÍN"), (2, "ŠUMAVA"), (2, "ŠUMAVA"), (4, None)], "position site_name"
    ),
    "sites_csv_round_trip": ExpectedResult(
        [("gr", " Šumava", "C"), ("", "Podyjí", "")],
        "country_code sitename sitetype",
        "sitecode > 'D'",
    ),
}

PROFILING_TABLES = {
    "site_impacts": [
        make_impact_row("S", "A"),
        make_impact_row("S", "A"),
        make_impact_row("S", "a"),
        make_impact_row("S", " ", intensity=None),
    ],
    "tree_register": [
        tree("1", kraj=" jih "),
        tree("COUNT:", None, kraj="x"),
        tree(None, "inf", kraj=""),
    ],
}
PROFILING_EXPECTED = {
    "key_audit": ExpectedResult(
        [
            ("site_impacts", 4, 1, 2, 1, 2, False),
            ("tree_register", 3, 1, 2, 0, 0, False),
            ("tree_centroids", 0, 0, 0, 0, 0, True),
        ],
        where="table_name > 's'",
    ),
    "missing_profile": ExpectedResult(
        [
            ("tree_register", "souradnice", 1, 0, 2, 0),
            ("site_impacts", "impactcode", 0, 1, 0, 3),
            ("protected_sites", "areaha", 0, 0, 0, 0),
        ],
        where="column_name IN ('souradnice', 'impactcode', 'areaha')",
    ),
    "domain_profile": ExpectedResult(
        [
            ("A", 3, 1),
            ("", 1, 1),
            ("HIGH", 3, 1),
            (None, 1, 1),
            ("JIH", 1, 1),
            ("", 1, 1),
        ],
        "value row_count cardinality",
        "column_name IN ('impactcode', 'intensity', 'kraj')",
    ),
    "approx_frequent_values": ExpectedResult(
        [("S", 4, 4), ("A", 4, 2), ("a", 4, 1), (" ", 4, 1)],
        "value table_rows approx_rows",
    ),
}

# A reference point in grid coordinates, with its latitude and longitude.
X = 1046949.0
Y = 540446.0
LAT = "50.26649"
LONG = "17.24122"
AVENUE_FIELDS = {
    "kraj": "Jih",
    "okres": "A",
    "pocet_skutecny": "3",
    "datum_vyhlaseni": "01.02.2000",
}
REVOKED_FIELDS = {
    "pocet_skutecny": "2",
    "datum_vyhlaseni": "05.05.2000",
    "datum_zruseni_vyrazeni": "01.01.2002",
}
LISTING_ENTRIES = [
    ("1", "a", "3"),
    ("2", "b", ""),
    ("3", "c", "4"),
    *((tree_code, page, "") for tree_code, page in zip("46578", "deefg")),
]
FETCHED_PAGES = [
    (
        "a",
        2,
        make_detail_page(("Lípa malolistá", "Tilia", "2"), ("dub", "Quercus", "1")),
    ),
    ("b", 1, make_detail_page(("", "Quercus", "1"), ("", "Acer", "x"), ("", "", "5"))),
    (
        "c",
        1,
        make_detail_page(
            ("lípa malolistá", "Tilia", "1"), ("Lipa", "tilia", "1"), ("lípa", "", "0")
        ),
    ),
    *[("d", 1, None)] * 5,
    *(
        ("f", 1, None),
        ("g", 1, make_detail_page(("buk", "Fagus", "1"))),
        ("g", 1, make_detail_page()),
    ),
    *(("a", 1, make_detail_page(("buk", "Fagus", "9"))), ("a", 3, None)),
]
TREES = {
    "tree_register": [
        *[tree("1", block(X, Y) + block(X + 30, Y + 40) + block(X, Y), **AVENUE_FIELDS)]
        * 2,
        tree(
            " 2 ",
            town="Jinde",
            kraj="Jih",
            okres="B",
            pocet_skutecny="x",
            datum_vyhlaseni="31.02.2001",
        ),
        tree("3", "{X:, Y:} " + block(X + 1000, Y), "Bezbod", **REVOKED_FIELDS),
        *(tree(None, "{X:1,5, Y:}", ""), tree("COUNT:", town="Patička")),
    ],
    "tree_centroids": [("1",), (" 2",)],
    "municipalities": [("N", "NOVÝ DŮL"), ("X", "BEZBOD"), ("F", "DALEKO")],
    "municipality_points": [
        ("N", LAT, LONG),
        ("F", "49", "15"),
        ("F", "49", "15"),
        ("x", "1", "1"),
    ],
    "tree_pages": [
        (
            0,
            "listing",
            "0",
            at(1),
            make_listing_page(
                *(
                    (tree_code, page, "", count)
                    for tree_code, page, count in LISTING_ENTRIES
                )
            ),
        ),
        *(
            (fetch_id, "detail", page, at(day), html)
            for fetch_id, (page, day, html) in enumerate(FETCHED_PAGES, 1)
        ),
    ],
}
SPECIES = [
    *(("a", 1, "Lípa malolistá", "Tilia", 2, 1), ("a", 2, "dub", "Quercus", 1, 1)),
    *(("b", 1, "", "Quercus", 1, 2), ("b", 2, "", "Acer", 0, 2)),
    *(
        ("c", 1, "lípa malolistá", "Tilia", 1, 3),
        ("c", 2, "Lipa", "tilia", 1, 3),
        ("c", 3, "lípa", "", 0, 3),
    ),
]
TREES_EXPECTED = {
    "tree_taxa_extract": ExpectedResult([row[:-1] for row in SPECIES]),
    "taxa_refresh_stream": ExpectedResult(SPECIES),
    "taxa_clean": ExpectedResult(
        [
            ("2", "", "1", ""),
            ("2", "", "NEUVEDENO", ""),
            ("4", "NEUVEDENO", "NEUVEDENO", ""),
        ],
        "kod taxon_cz pocet_stromu_na_tento_taxon pocet_confirmed",
        "kod IN ('2', '4')",
    ),
    "taxon_frequency": ExpectedResult(
        [
            ("LÍPA MALOLISTÁ", 2, 2),
            ("DUB", 1, 1),
            ("", 2, 1),
            ("LIPA", 1, 1),
            ("LÍPA", 1, 1),
            ("NEUVEDENO", 5, 5),
        ]
    ),
    "linden_frequency": ExpectedResult([("LÍPA MALOLISTÁ", 3, 1), ("LÍPA", 1, 2)]),
    "coordinate_coverage": ExpectedResult([(True, 4, 1), (False, 6, 2)]),
    "species_name_variants": ExpectedResult(
        [
            ("TILIA", "LÍPA MALOLISTÁ", 2, "LÍPA MALOLISTÁ", 2 / 3),
            ("TILIA", "LIPA", 1, "LÍPA MALOLISTÁ", 1 / 3),
            ("QUERCUS", "DUB", 1, "DUB", 1.0),
        ]
    ),
    "top_species_per_region": ExpectedResult(
        [
            ("JIH", 1, "QUERCUS", 2, 2),
            ("JIH", 2, "TILIA", 2, 1),
            ("JIH", 3, "ACER", 0, 1),
            (None, 1, "TILIA", 2, 1),
        ]
    ),
    "trees_by_region": ExpectedResult(
        [
            *(
                ("DISTRICT", "JIH", "A", 1, 3, 3, 0),
                ("DISTRICT", "JIH", "B", 1, 0, 0, 0),
            ),
            *(("DISTRICT", None, None, 1, 2, 0, 2), ("REGION", None, None, 1, 2, 0, 2)),
            *(("REGION", "JIH", None, 2, 3, 3, 0), ("ALL", None, None, 3, 5, 3, 2)),
        ]
    ),
    "tree_declarations_by_year": ExpectedResult(
        [(2000, 2, 0, 2), (2001, 0, 0, 2), (2002, 0, 1, 1)]
    ),
    "tree_count_reconcile": ExpectedResult(
        [
            ("1", 3, 3, 3, "AGREE"),
            ("2", None, None, 1, "INCOMPLETE"),
            ("3", 2, 4, 2, "MISMATCH"),
        ]
        + [(tree_code, None, None, None, "INCOMPLETE") for tree_code in "45678"]
    ),
    "tree_group_extent": ExpectedResult(
        [("1", 2, X + 15, Y + 20, 50.0), ("3", 1, X + 1000, Y, 0.0)]
    ),
    "detail_refetch_list": ExpectedResult(
        [
            ("d", "4", 5, "GAVE_UP"),
            ("e", "5", 0, "NEVER_FETCHED"),
            ("f", "7", 1, "RETRY"),
            ("g", "8", 2, "NO_SPECIES"),
        ]
    ),
    "register_centroid_reconcile": ExpectedResult(
        [
            *(("ONLY_REGISTER", tree_code, None) for tree_code in ("2", "3", None)),
            ("ONLY_CENTROIDS", " 2", None),
        ]
    ),
    "tree_municipality_gaps": ExpectedResult(
        [("NO_POINT", "X", "BEZBOD", 1), ("NO_MUNICIPALITY", None, "JINDE", 1)]
    ),
    "trees_without_position": ExpectedResult(
        [(" 2 ", "NOT_MEASURED"), ("3", "LATER_BLOCK"), (None, "MALFORMED")],
        "kod reason",
    ),
    "tree_missing_pairs": ExpectedResult(
        [("GRID_X_Y", 2, 0, 1, 2), ("LOCAL_LATIN_NAMES", 5, 1, 0, 2)]
    ),
    "municipality_gps": ExpectedResult(
        [("NOVÝ DŮL", None, None, None, LAT, LONG)]
        + [("DALEKO", None, None, None, "49", "15")] * 2
    ),
    "tree_nearest_municipality": ExpectedResult(
        [("1", X, Y, "NOVÝ DŮL", True)], "kod x y nearest agrees"
    ),
}

INSIDE = block(X, Y)
OUTSIDE = block(X + 5000, Y) + block(X + 6000, Y)
AVENUES = {
    "protected_sites": [site("S", lat=LAT, long=LONG), site("FAR")],
    "tree_register": [
        *[tree("first", INSIDE + OUTSIDE, pocet_skutecny="6")] * 2,
        tree("last", OUTSIDE + INSIDE, pocet_skutecny="6"),
        tree("after a gap", "{X:, Y:} " + INSIDE + OUTSIDE, pocet_skutecny="6"),
        tree("wholly", INSIDE + block(X + 10, Y), pocet_skutecny="4"),
        *(
            tree("single", INSIDE, pocet_skutecny="1"),
            tree("outside", OUTSIDE),
            tree(None, INSIDE),
        ),
    ],
}
AVENUES_EXPECTED = {"trees_in_protected_sites": ExpectedResult([("S", 5, 11.0)])}

EMISSIONS = {
    "pollutant_releases": [
        *[make_release_row("P", "1,5")] * 2,
        *(
            make_release_row("P", "6", year=2021),
            make_release_row("P", "2", year=2023),
            make_release_row("Q", "11", name="Stará", year=2021),
        ),
        *(
            make_release_row("R", "<0,1", "Jiná", year=2021),
            make_release_row(None, "<0,1", name=None),
            make_release_row("P", "7", kind="voda"),
        ),
    ],
    "facilities": [
        *(
            ("P", "Pec", "1046949", "540446", LONG, LAT),
            ("P", "Pec", "1046949", "540446", "17,3", LAT),
        ),
        ("Q", "Nová", "1 000", "", "15", "50"),
        *[("S", "Pec", "0", "0", "15", "50")] * 2,
    ],
}
EMISSIONS_EXPECTED = {
    "air_emissions_long": ExpectedResult(
        [
            ("P", "Pec", "Benzen", 22.0, X, Y, 17.3, float(LAT), True),
            ("Q", "Stará", "Benzen", 11.0, None, None, None, None, True),
            ("R", "Pec", "Jiná", None, None, None, None, None, False),
            (None, None, "Benzen", None, None, None, None, None, True),
        ]
    ),
    "release_number_check": ExpectedResult(
        [
            ("pollutant_releases", "mnozstvi_celkem", "<0,1", 2, "R"),
            ("facilities", "jtskx", "1 000", 1, "Q"),
        ]
    ),
    "release_facility_match_audit": ExpectedResult(
        [
            *(
                ("P", "Pec", "REPEATED", 2, 4, 11.0, 11.0),
                ("Q", "Stará", "NAME_DIFFERS", 0, 1, 11.0, 0.0),
            ),
            *(
                ("R", "Pec", "UNREGISTERED", 0, 1, 0.0, 0.0),
                (None, None, "UNREGISTERED", 0, 1, 0.0, 0.0),
            ),
        ]
    ),
    "top_emitters_per_substance": ExpectedResult(
        [("Benzen", 1, "P", 11.0, 0.5), ("Benzen", 2, "Q", 11.0, 0.5)]
    ),
    "emission_trend_by_year": ExpectedResult(
        [
            *(
                (AIR, "Benzen", 2020, 3.0, 1, None, None),
                (AIR, "Benzen", 2021, 17.0, 2, 3.0, 17 / 3),
            ),
            *(
                (AIR, "Benzen", 2023, 2.0, 1, None, None),
                (AIR, "Jiná", 2021, None, 1, None, None),
            ),
            ("voda", "Benzen", 2020, 7.0, 1, None, None),
        ]
    ),
    "superseded_release_totals": ExpectedResult(
        [
            *(
                (AIR, "Benzen", 2020, 2, 1, 3.0, 1.5, 2.0),
                (AIR, "Benzen", 2021, 2, 0, 17.0, 17.0, 1.0),
            ),
            *(
                (AIR, "Benzen", 2023, 1, 0, 2.0, 2.0, 1.0),
                (AIR, "Jiná", 2021, 1, 0, None, None, None),
            ),
            ("voda", "Benzen", 2020, 1, 0, 7.0, 7.0, 1.0),
        ]
    ),
    "facility_coordinate_check": ExpectedResult(
        [
            ("P", LONG, "OK"),
            ("P", "17,3", "MISMATCH"),
            ("Q", "15", "MISSING"),
            ("S", "15", "OUT_OF_RANGE"),
        ],
        "icp wgs84x status",
    ),
}

YEAR_END_TIMESTAMP = datetime(2021, 12, 31, 23, 30, tzinfo=UTC)
FILINGS = {
    "pollutant_releases": [
        *(
            make_release_row("P", "n/a", filed=at(2)),
            make_release_row("Q", "1,5", name=None),
            make_release_row("Q", "1.5"),
            make_release_row("Q", "1"),
        ),
        *(
            make_release_row("P", "9", filed=YEAR_END_TIMESTAMP),
            make_release_row("R", None, kind=None),
            make_release_row("R", None, kind=None),
        ),
        make_release_row("Q", "1,5", name=None),
    ]
}
FILINGS_EXPECTED = {
    "release_dedup_stream": ExpectedResult(
        [("P", "n/a"), ("P", "9"), ("Q", "1,5"), ("Q", "1.5"), ("Q", "1"), ("R", None)],
        "icp mnozstvi_celkem",
    ),
    "release_latest_upsert": ExpectedResult(
        [("P", "Pec", None), ("Q", "Pec", 1.5)], "icp nazev_provozovny amount"
    ),
    "release_monthly_stream": ExpectedResult(
        [
            ("2025-09", AIR, 5, 5, 5.5),
            ("2025-09", None, 2, 2, None),
            ("2021-12", AIR, 1, 0, 9.0),
        ]
    ),
}

DOUBLING_AMOUNTS = [
    (2010, "1"),
    (2011, "2"),
    (2012, "4"),
    (2013, "4"),
    (2013, "4"),
    (2014, "0"),
    (2015, "32"),
]
SERIES = {
    "pollutant_releases": [
        *(
            make_release_row(facility_id, amount, year=year)
            for facility_id in ("P", None)
            for year, amount in DOUBLING_AMOUNTS
        ),
        *(
            make_release_row("Q", amount)
            for amount in ("0,001", "10", "10", "30", "5000", "5000", "0")
        ),
        *(
            make_release_row("R", amount, year=2010 + year_offset)
            for year_offset, amount in enumerate(("1", "1", "1", "1e9"))
        ),
    ],
    "facilities": [
        *(
            ("C", "Pec", "2,0", "2"),
            ("B", None, "1", "1"),
            ("B", "Pec", "2", "2"),
            ("A", "Pec", "1", "1"),
        ),
        *(
            ("A", "Pec", "1", "1"),
            ("D", "Pec", "0", "0"),
            ("E", "Pec", "0", "0"),
            ("F", "Pec", None, "1"),
        ),
    ],
    "tree_register": [
        *(
            tree("C", block(X + 60, Y + 80)),
            tree("B", block(X + 30, Y + 40)),
            tree("B", block(X + 30, Y + 40)),
        ),
        *(
            tree("A", block(X, Y)),
            tree("D", block(X + 60, Y + 130.01)),
            tree("", block(X + 60, Y + 100)),
            tree("E"),
        ),
    ],
}
SERIES_EXPECTED = {
    "emission_forecast": ExpectedResult([("P", "Benzen", 5, 2.0, 2016, 64.0)]),
    "release_outliers": ExpectedResult(
        [("Q", 20.0, 5e-5), ("Q", 20.0, 250.0), ("Q", 20.0, 250.0)],
        "icp median_amount factor",
    ),
    "facility_identity_groups": ExpectedResult(
        [
            *((facility_id, "A", 3) for facility_id in "ABC"),
            *((facility_id, facility_id, 1) for facility_id in "DEF"),
        ]
    ),
    "tree_groves": ExpectedResult(
        [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]
    ),
}

OVERLAYS = {
    "site_overlays": [
        *[("S1", "L", 100.0, 10.0, "VELKE", "EVL")] * 2,
        ("s2", "M", 10.0, 20.0, "MALE", "EVL"),
        *(
            ("S3", "N", 10.0, 0.0, None, "EVL"),
            ("S3", "", 10.0, 3.0, "x STREDNI", "EVL"),
        ),
        (None, None, 0.0, 1.0, None, "PO"),
    ],
    "protected_sites": [site("s1"), site("S2", kind="A"), site("s2", kind="B")],
    "impact_codes": [code("H01")],
    "site_impacts": [
        make_impact_row("S1", "H01"),
        make_impact_row("S1", "H01"),
        make_impact_row("S2", "H01", impact_type="P"),
    ],
}
OVERLAYS_EXPECTED = {
    "overlay_export_audit": ExpectedResult(
        [
            *(("EVL", "s2", "WRONG_EXPORT", 1), ("EVL", "s2", "OVERSIZED_PIECE", 1)),
            *(("EVL", "S3", "UNKNOWN_SITE", 2), ("EVL", "S3", "SPLIT_SITE", 2)),
            *(("PO", None, "UNKNOWN_SITE", 1), ("PO", None, "NO_SITE_AREA", 1)),
        ]
    ),
    "pressure_map_classes": ExpectedResult(
        [
            *(
                ("EVL", "S3", "N", 10.0, 0.0, "NONE", 1, None),
                ("EVL", "S3", "", 10.0, 0.6, "PARTIAL", 2, 0.0),
            ),
            *(
                ("EVL", "S1", "L", 100.0, 0.6, "PARTIAL", 2, 1.0),
                ("EVL", "s2", "M", 10.0, 2.0, "CUMULATIVE", 4, 0.0),
            ),
        ]
    ),
    "pressure_vs_reported_pollution": ExpectedResult(
        [
            ("EVL", "POLLUTION", 1, 0.6, 0.6),
            ("EVL", "OTHER", 1, 2.0, 2.0),
            ("EVL", "NONE", 2, 0.3, 0.3),
        ]
    ),
    "pressure_index_stream": ExpectedResult(
        [
            ("L", 2, 60.0, 0.6),
            ("M", 1, 20.0, 2.0),
            ("N", 1, 0.0, 0.0),
            ("", 1, 6.0, 0.6),
            (None, 1, 1.0, None),
        ],
        "nazev pieces vaha_area tlak_index",
    ),
    "overlays_csv_typed_load": ExpectedResult(
        [(row[0], row[1] or None, *row[2:]) for row in OVERLAYS["site_overlays"]]
    ),
}

NEIGHBOURS = {
    "pollutant_releases": [
        make_release_row("A", "1"),
        make_release_row("B", "100000"),
        make_release_row("C", "4"),
    ],
    "facilities": [
        *(
            (facility_id, "Pec", str(X + 600), str(Y + 800), "15", "50,005")
            for facility_id in "BA"
        ),
        ("C", "Pec", str(X + 1001), str(Y), "", ""),
    ],
    "tree_register": [
        tree("1", block(X, Y)),
        tree("1", block(X, Y)),
        tree("2", block(1.1e6, 6e5)),
        tree(None, INSIDE),
    ],
    "protected_sites": [
        site("NEAR", area="1"),
        site("FAR", lat="51"),
        site("LOST", lat=None),
    ],
}
NEIGHBOURS_EXPECTED = {
    "tree_emitter_exposure": ExpectedResult(
        [("1", X, Y, 2, 100_001.0, 1000.0), ("2", 1.1e6, 6e5, 0, 0.0, None)]
    ),
    "emission_tree_grid": ExpectedResult(
        [(104, 54, 3, 100_005.0, 1), (110, 60, 0, 0.0, 1)]
    ),
    "site_nearest_facility": ExpectedResult(
        [
            ("NEAR", "A", math.radians(0.005) * 6371008.8),
            ("FAR", None, None),
            ("LOST", None, None),
        ]
    ),
    "pressure_from_emitters": ExpectedResult(
        [("NEAR", 2, 3.0, 3.0), ("FAR", 0, 0.0, 0.0)]
    ),
}

CASES = [
    (RAW_THREATS, RAW_THREATS_EXPECTED),
    (CLEAN_THREATS, CLEAN_THREATS_EXPECTED),
    (THREAT_SETS, THREAT_SETS_EXPECTED),
    (SITES, SITES_EXPECTED),
    (PROFILING_TABLES, PROFILING_EXPECTED),
    (TREES, TREES_EXPECTED),
    (AVENUES, AVENUES_EXPECTED),
    (EMISSIONS, EMISSIONS_EXPECTED),
    (FILINGS, FILINGS_EXPECTED),
    (SERIES, SERIES_EXPECTED),
    (OVERLAYS, OVERLAYS_EXPECTED),
    (NEIGHBOURS, NEIGHBOURS_EXPECTED),
]
EXPECTED_BY_JOB = {
    name: expected
    for _, expected_results in CASES
    for name, expected in expected_results.items()
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future for each selected job's output rows. Small jobs are mostly idle, so they run concurrently."""

    def run_job(name: str, input_dir: str) -> list[tuple]:
        return collect_rows(
            JOBS[name](spark, input_dir)
            .filter(EXPECTED_BY_JOB[name].where)
            .select(*EXPECTED_BY_JOB[name].columns.split())
        )

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    prepared_cases = [
        (write_raw_tables(tmp_path_factory.mktemp("raw"), **tables), expected_results)
        for tables, expected_results in CASES
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job, name, input_dir)
            for input_dir, expected_results in prepared_cases
            for name in expected_results
            if name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_BY_JOB)
def test_job_returns_expected_rows(outcomes, name):
    assert_same_rows(outcomes[name].result(), EXPECTED_BY_JOB[name].rows)
