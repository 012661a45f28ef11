"""Edge-case rows for every raw table. All data, including the web pages, is synthetic."""

from datetime import UTC, datetime

from greenledger.plans.emissions.substances import AIR_RELEASE


def at(day: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp in September 2025."""
    return datetime(2025, 9, day, hour, tzinfo=UTC)


def site(
    code,
    country="CZ",
    name="Louka",
    kind="B",
    area="100",
    lat="50.0",
    long="15.0",
    **overrides,
) -> dict:
    """Build a `protected_sites` row."""
    base_fields = {
        "sitecode": code,
        "country_code": country,
        "sitename": name,
        "sitetype": kind,
    }
    return {
        **base_fields,
        "areaha": area,
        "latitude": lat,
        "longitude": long,
        **overrides,
    }


def box(west: float, south: float, east: float, north: float) -> str:
    """Build an unclosed, anticlockwise WKT ring (the first point is not repeated)."""
    return f"({west} {south}, {east} {south}, {east} {north}, {west} {north})"


def make_impact_row(
    sitecode,
    code,
    description="grazing",
    intensity="HIGH",
    occurrence="IN",
    impact_type="N",
) -> tuple:
    """Build a `site_impacts` row."""
    return sitecode, code, description, intensity, "", occurrence, impact_type


def code(name, description="grazing", category=None) -> tuple:
    """Build an `impact_codes` row."""
    return (
        name,
        name,
        description,
        description,
        name.strip()[:1] if category is None else category,
    )


def tree(kod, coordinates="{X:, Y:} ", town="Nový Důl", **overrides) -> dict:
    """Build a `tree_register` row."""
    return {
        "kod": kod,
        "souradnice": coordinates,
        "obec_s_rozsirenou_pusobnosti": town,
        **overrides,
    }


def block(x: float, y: float) -> str:
    """Build a coordinate block in the tree register's format, with decimal commas."""
    x_text, y_text = (f"{metres:.2f}".replace(".", ",") for metres in (x, y))
    return f"{{X:{x_text}, Y:{y_text}}} "


def make_release_row(
    icp, amount, substance="Benzen", name="Pec", kind=AIR_RELEASE, year=2020, filed=None
) -> tuple:
    """Build a `pollutant_releases` row."""
    return icp, name, kind, substance, amount, year, filed or at(1)


def make_html_table(rows) -> str:
    """Build an HTML table from rows of cell markup."""
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f'<table class="table-body">{body}</table>'


def make_listing_page(*entries) -> str:
    """Build a listing page from (kod, web id, name, count) tuples."""
    return make_html_table(
        ("", f'<a href="?ID={web_id}">x</a>', kod, name, "", "", count)
        for kod, web_id, name, count in entries
    )


def make_detail_page(*species) -> str:
    """Build a detail page from (local name, Latin name, count) species tuples."""
    return f'<form name="frm_strom_druhy">{make_html_table(species)}</form>'


EDGE_CASE_ROWS = {
    "protected_sites": [
        site(
            "CZ9000001",
            name="Šumava",
            area="12.34565",
            marine_area_percentage="",
            explanations='a,"b"\\\r\nc ',
        ),
        site(
            "cz9000001",
            name=None,
            kind="b",
            area="1.5E+03",
            marine_area_percentage="101",
        ),
        site(
            "CZ9000002",
            name="šumava",
            kind=None,
            area=" .5 ",
            marine_area_percentage=" 50",
        ),
        site("CZ9000003", name=" Šumava", area="1e14", lat="91"),
        site("CZ9000004", area="NaN", lat="1d", long="0x10"),
        site("CZ9000005", area="1e400", lat="-99", long="10000"),
        site("CZ9000006", kind="C", area="9e13"),
        site("CZ9000007", kind="A", area="0.01"),
        site("GR9000008", country="gr", area="0"),
        site("QQ9000009", country=None, lat="90", long="0"),
        site("QQ9000010", country="qq", lat="-16.5", long="179.999"),
        site(" qq900011", country=" CZ", area=None, lat=None),
        site("", country="", name="", kind="", area="", lat="", long=""),
    ],
    "site_boundaries": [
        ("CZ9000001", f"polygon({box(15, 50, 15.01, 50.01)})"),
        (
            " cz9000001",
            f"MULTIPOLYGON (({box(15, 50, 15.02, 50.01)}, {box(15.001, 50.001, 15.002, 50.002)}))",
        ),
        ("CZ9000002", "POLYGON ((15 50, 15 50, 15 50))"),
        ("CZ9000007", "POLYGON EMPTY"),
        ("QQ9000010", f"POLYGON ({box(179.99, -16.51, 180, -16.49)})"),
        ("", None),
    ],
    "country_areas": [
        ("qq", "TOTAL:Total area", "0"),
        ("QQ:Kew:Gardens", "TOTAL:Total area", None),
        ("QQ:Kew", "L0008:Land area - total", "12,5"),
        ("QQ:Kew", "total:total area", "7"),
        (":Nowhere", "L0008:Land area - total", "1e1"),
    ],
    "impact_codes": [
        code("Z", "all of it"),
        code("Z01"),
        code(" z01 ", "mowing", "H"),
        code("Z01.02.", None, ""),
        code("Z01.02.03", ""),
        code("ZO1"),
        code("Z 1"),
    ],
    "site_impacts": [
        make_impact_row(" cz9000001", " z01 "),
        make_impact_row("CZ9000001", "Z01", "grazing  ", " x", "-", ""),
        make_impact_row("CZ9000001", "Z01", "hard  grazing", "Z", "A", None),
        make_impact_row("CZ9000001", "Z01.02.", None, None, None),
        make_impact_row("CZ9000001", "Z01.02.03", "   "),
        make_impact_row("CZ9000001", "Z01,02", ""),
        make_impact_row("CZ9000001", "Z01,02", None),
        make_impact_row("CZ9000001", "Z 01"),
        *(make_impact_row(f"CZ900000{i}", "Z 1") for i in range(2, 8)),
        make_impact_row("Q", "   ", None),
        make_impact_row("", "Z"),
        make_impact_row("QQ0000000", None, ""),
        make_impact_row("QQ0000000", "..."),
    ],
    "site_overlays": [
        (" cz9000001", "", 10.0, 2.0, "VELKE,STREDNI", "EVL"),
        (" cz9000001", "", 10.0, None, None, "EVL"),
        ("007", ' "Louka" ', 0.0, 1.0, "velke", "PO"),
        (None, None, None, None, None, "PO"),
        ("CZ9000002", "Louka", 4.0, 0.0, "MALE", "PO"),
        ("CZ9000002", "Louka\nII", 1e-300, 1e300, "MALE", "PO"),
        ("CZ9000003", "Louka", -2.0, 1.0, "STREDNI", "EVL"),
        ("CZ9000003", "Louka", 2.0, 1.0, "STREDNI", "evl"),
    ],
    "tree_register": [
        tree(
            "9001", block(1_000_000, 500_000), datum_vyhlaseni=" ", pocet_skutecny="07"
        ),
        tree(
            "9001",
            block(1_200_000, 700_000),
            datum_vyhlaseni="29.02.1904",
            datum_zruseni_vyrazeni="28.02.1904",
        ),
        tree(
            " 9002a",
            block(1_000_030, 500_040) * 2 + block(1_000_000, 500_000),
            pocet_skutecny="-3",
        ),
        tree(
            "9003",
            block(1_000_030, 500_090.01),
            None,
            datum_vyhlaseni="29.02.1900",
            pocet_skutecny="1.0",
        ),
        tree(
            "9004",
            "{X:, Y:} " + block(1_100_000, 600_000),
            "",
            datum_vyhlaseni="01.01.0000",
        ),
        tree("9005", "{X:1200000,005, Y:700049,994}", datum_vyhlaseni="01.01.2030"),
        tree("9005", datum_zruseni_vyrazeni="01.01.2033"),
        tree("9006", "{x:1100000,00, y:600000,00} {X:99999999,995, Y:1,0}", "Nikde"),
        tree("9007", "{X:1100000,00, Y:600000,00"),
        tree("9008", block(900_000, 950_000)),
        tree("", block(1_000_030, 500_065)),
        tree(None, block(1_000_030, 500_065)),
        tree(" COUNT:", None),
        tree("COUNT:", block(1_000_000, 500_000)),
    ],
    "tree_centroids": [("9001",), ("9002a",), ("COUNT:",)],
    "tree_pages": [
        (
            900_001,
            "listing",
            "x",
            at(2),
            make_listing_page(("9009", "old", "Stará lípa", "1")),
        ),
        (
            900_002,
            "listing",
            "x",
            at(2),
            make_listing_page(
                ("9001", "a", "Dub <b>letní</b>", "5"),
                ("9001", "a", "Dub", ""),
                ("9002A", "b&amp;MAPID=2", "&nbsp;Lípa", "1.0"),
                ("9003", "c", "", "3"),
                ("9004", "d", "Jilm", "0"),
                ("", "e", "Buk", "+2"),
            ),
        ),
        (900_003, "listing", "x", at(3), None),
        (
            900_004,
            "detail",
            "a",
            at(5),
            make_detail_page(
                ("lípa; malá", "Tilia", "2"), ("", "", "9"), ("dub", "", "03")
            ),
        ),
        (900_005, "detail", "a", at(4), make_detail_page(("buk", "Fagus", "1"))),
        (900_006, "detail", "c", at(4), make_detail_page(("buk", "Fagus", "3"))),
        (900_007, "detail", "c", at(5), make_detail_page()),
        (900_008, "detail", "d", at(5), None),
        (
            900_009,
            "detail",
            "e",
            at(5),
            make_detail_page(
                ("LÍPA", "tilia", "2"), ("lipa", "Tilia", "-2"), ("a", "b", "x")
            ),
        ),
        (900_010, "other", "e", at(6), make_detail_page(("jilm", "Ulmus", "1"))),
    ],
    "municipalities": [
        ("N1", "NOVÝ DŮL", " Nový Důl", "", None),
        ("N2", "NOVÝ DŮL"),
        ("N3", None),
        ("N4", ""),
    ],
    "municipality_points": [
        ("N1", " 50.7 ", "17.7"),
        ("N1", "", None),
        ("N1", "95", "17"),
        ("n2", "50", "15"),
    ],
    "facilities": [
        ("Q1", "Pec", "1000600,0", "500800", "15,01", "50,0"),
        ("Q1", "Pec", "1000000", "500000", "14,0", "49"),
        ("Q2", "Pec", "1,0006E6", " 500800.00 ", "14,99", "50"),
        ("Q3", None, "1000000", "500000", "-179,999", "-16,5"),
        ("Q4", "Pec", "0", "0", "120", "89,99"),
        ("Q5", "Pec", "0", "0", "181", "50"),
        ("Q6", "Pec", "1 000", "inf", " ", "1e999"),
    ],
    "pollutant_releases": [
        make_release_row("Q1", "1,5"),
        make_release_row("Q1", "1,5"),
        make_release_row("Q1", "1.5"),
        make_release_row("Q1", "2,25", name=None),
        make_release_row("Q1", "NaN", filed=at(30, 23)),
        make_release_row("Q2", "1e7", "Azbest", year=2024),
        make_release_row("Q3", "5", name=None),
        make_release_row("Q4", "100000"),
        make_release_row("Q5", "3", "Neznámá látka"),
        make_release_row("Q6", "-4"),
        make_release_row("Q6", None, None),
        make_release_row("Q6", "1", " "),
        make_release_row(None, "\t1"),
        make_release_row("", "1", kind=None),
        *(
            make_release_row("Q7", amount, year=2010 + 2 * i)
            for i, amount in enumerate("0 1 2 4 5 999 ,01".split())
        ),
    ],
}
