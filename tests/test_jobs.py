"""Check job results and output files against hand-computed expectations on small inputs.

The web pages in these tests are synthetic.
"""

import math
from decimal import Decimal

import pytest

from greenledger.cli import build_parser, main
from greenledger.plans.emissions.jobs import air_emissions_wide
from greenledger.plans.pressure.jobs import (
    bird_area_pressure_index,
    habitat_pressure_index,
)
from greenledger.plans.sites.jobs import sites_clean
from greenledger.plans.sites.reports import country_sites_sorted
from greenledger.plans.sites.tables import site_lookup
from greenledger.plans.threats.jobs import impact_clean, impact_rejects
from greenledger.plans.threats.reports import top_pressured_sites
from greenledger.plans.threats.tables import code_list
from greenledger.plans.trees import jobs as trees
from greenledger.sources.store import OutputStore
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
from tests.support import assert_same_rows, create_df, collect_rows, write_raw_tables


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def test_sites_are_enriched_with_country_areas(spark, tmp_path, out):
    raw_dir = write_raw_tables(
        tmp_path / "in",
        protected_sites=[
            site("gr1", "gr", marine_area_percentage=""),
            site(" ", "zz", "Les"),
        ],
        country_areas=[
            ("EL:Greece", "TOTAL:Total area", "132"),
            ("EL:Greece", "L0008:Land area - total", "130"),
        ],
    )
    sites_df = sites_clean(spark, raw_dir, out)
    assert_same_rows(
        sites_df.select(*sites_df.columns[:5], "site_marine_per_0"),
        [
            ("GR", "GREECE", "132", "130", "GR1", "0"),
            (None, None, None, None, " ", None),
        ],
    )
    assert_same_rows(
        site_lookup(sites_df, pattern="L_S").select("site_name"), [("LES",)]
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/country_area_exc_fresh"),
        [("EXC_FRESH", "EL", "GREECE", "GR", "130")],
    )
    assert_same_rows(spark.read.parquet(f"{out}/findings/bad_site_codes"), [(" ", 1)])


def test_country_sites_are_sorted_by_position(cluster, dirty_dir):
    positions = [
        row[0] for row in collect_rows(country_sites_sorted(cluster, dirty_dir))
    ]
    assert positions == sorted(positions)


def test_each_threat_record_is_cleaned_or_rejected(spark, tmp_path, out):
    raw_dir = write_raw_tables(
        tmp_path / "in",
        site_impacts=[
            make_impact_row(" cz1", " a01 ", "own words", "x", "-", None),
            make_impact_row("CZ1", "A 01"),
            make_impact_row("CZ1", " "),
        ],
        impact_codes=[code("a01")],
        protected_sites=[site("CZ1", area="250.5", lat="50.1234565", long="n/a")],
    )
    code_attributes = ("A01", "GRAZING", "A", "AGRICULTURE", "L2")
    defaults = ("UNKNOWN",) * 3
    measures = (
        Decimal("250.5"),
        Decimal("2.505"),
        2_505_000,
        Decimal("50.123457"),
        None,
    )
    assert collect_rows(impact_clean(spark, raw_dir, out)) == [
        (*code_attributes, *defaults, "CZ", "CZ1", "B", *measures)
    ]
    rejects_df = impact_rejects(spark, raw_dir, out).select("impactcode", "reason")
    assert_same_rows(rejects_df, [("A 01", "UNLISTED_CODE"), (" ", "BLANK_CODE")])
    codes_df = spark.read.parquet(f"{out}/ref_codes")
    assert_same_rows(code_list(codes_df), codes_df)


def test_top_pressured_sites_groups_by_site_name(spark, tmp_path):
    codes_by_site = {"CZ1": "AB", "CZ2": "BC", "CZ3": "A", "CZ4": "A", "CZ5": "A"}
    sites = [
        site("CZ1"),
        site("CZ2"),
        site("CZ3", name=None),
        site("CZ4", name="Žár"),
        site("CZ5", kind="C"),
    ]
    raw_dir = write_raw_tables(
        tmp_path / "in",
        site_impacts=[
            make_impact_row(sitecode, impact_code)
            for sitecode, codes in codes_by_site.items()
            for impact_code in codes
        ],
        impact_codes=[code(impact_code) for impact_code in "ABC"],
        protected_sites=sites,
    )
    assert collect_rows(top_pressured_sites(spark, raw_dir)) == [
        (1, "LOUKA", 3),
        (2, "ŽÁR", 1),
        (3, None, 1),
    ]


def test_pressure_index_weights_overlaps_and_refuses_to_overwrite(spark, tmp_path, out):
    area_by_layer = {"VELKE": 10.0, "STREDNI": 20.0, "velke": 10.0}
    overlay_rows = [
        ("S", "Louka", 100.0, area, layer, "EVL")
        for layer, area in area_by_layer.items()
    ]
    raw_dir = write_raw_tables(
        tmp_path / "in",
        site_overlays=[*overlay_rows, ("T", "Les", 0.0, 1.0, None, "PO")],
    )
    assert_same_rows(
        habitat_pressure_index(spark, raw_dir, out), [("S", "Louka", 100.0, 80.0, 0.8)]
    )
    assert_same_rows(
        bird_area_pressure_index(spark, raw_dir, out), [("T", "Les", 0.0, 1.0, None)]
    )
    with pytest.raises(FileExistsError, match="already exists"):
        habitat_pressure_index(spark, write_raw_tables(tmp_path / "other"), out)
    assert spark.read.parquet(f"{out}/habitat_pressure_index").count() == 1


def test_air_emissions_per_facility(spark, tmp_path, out):
    raw_dir = write_raw_tables(
        tmp_path / "in",
        pollutant_releases=[
            *(make_release_row("twice", amount) for amount in ("1,5", "2,25", "1 000")),
            make_release_row("unlisted", "9", "Jiná látka"),
            make_release_row("water", "9", kind="Úniky do vody"),
        ],
        facilities=[("twice", "Pec", "1,5", "9"), ("twice", "Pec", "2", "")],
    )
    wide_df = air_emissions_wide(spark, raw_dir, out)
    assert len(wide_df.columns) == 67
    assert_same_rows(
        wide_df.select(
            "icp",
            "jtsk_x_provozovna",
            "jtsk_y_provozovna",
            "benzen",
            "azbest",
            "celkem_mnozstvi",
        ),
        [
            ("twice", 2.0, 9.0, 7.5, None, 7.5),
            ("unlisted", None, None, None, None, 0.0),
        ],
    )
    with pytest.raises(Exception, match="Not a number: 1 000"):
        air_emissions_wide(spark, raw_dir, strict=True)


def test_tree_jobs_run_standalone_from_csv_exports(spark, tmp_path, out):
    raw_dir = write_raw_tables(
        tmp_path / "in",
        tree_pages=[
            (
                1,
                "listing",
                "0",
                at(1),
                make_listing_page(("1", "a", "Alej", "6"), ("2", "b", "Dub", "")),
            ),
            (
                2,
                "detail",
                "a",
                at(1),
                make_detail_page(("dub", "Quercus", "2"), ("lípa", "Tilia", "x")),
            ),
            (3, "detail", "b", at(1), None),
        ],
        tree_register=[
            tree("1", block(1046949, 540446)),
            tree("2", town="Jinde"),
            tree("COUNT:"),
        ],
        municipalities=[("N", "NOVÝ DŮL", "Nový Důl "), ("X", "JINDE")],
        municipality_points=[("N", " 50.1", "17.2")],
    )
    assert_same_rows(
        trees.tree_listing_extract(spark, raw_dir, out),
        [("1", "a", "Alej", "6"), ("2", "b", "Dub", None)],
    )
    assert_same_rows(
        trees.taxa_full(
            spark, raw_dir, out, listing_csv=f"{out}/tree_listing_extract.csv"
        ).drop("id", "nazev"),
        [
            (
                "1",
                "dub; lípa",
                "Quercus; Tilia",
                "2; 0",
                2,
                6,
                False,
                "MULTIPLE_TAXON+COUNT_MISMATCH",
            ),
            ("2", "", "", "", 0, None, None, "OK"),
        ],
    )
    cleaned_df = trees.trees_clean(spark, raw_dir, out, taxa_csv=f"{out}/taxa_full.csv")
    assert_same_rows(
        cleaned_df.select(
            "kod",
            "taxon_cz",
            "pocet_vsech_stromu_na_stanovisti",
            "obec",
            "lat_wgs84_strom",
        ),
        [
            ("1", "DUB", "2", "NOVÝ DŮL", 50.2664934),
            ("1", "LÍPA", "NEUVEDENO", "NOVÝ DŮL", 50.2664934),
            ("2", "NEUVEDENO", "NEUVEDENO", None, None),
        ],
    )
    assert collect_rows(
        spark.read.parquet(f"{out}/findings/municipalities_without_point").select(
            "stromy_key"
        )
    ) == [("X",)]

    trees.trees_sjtsk(spark, raw_dir, out)
    trees.trees_wgs84(
        spark, str(tmp_path / "no register"), out, grid_csv=f"{out}/trees_sjtsk.csv"
    )
    exported_df = OutputStore.for_job(spark, raw_dir, out).csv("trees_wgs84")
    assert_same_rows(
        exported_df.selectExpr("kod", "left(long, 8)"), [("1", "17.24122"), ("2", "")]
    )


def test_export_fails_when_reprojection_loses_a_point(spark, tmp_path, out):
    grid_df = create_df(
        spark,
        "kod string, longitude_krovak double, latitude_krovak double",
        [("7", math.nan, 540446.0)],
    )
    with pytest.raises(Exception, match="lost or invented the point of object 7"):
        trees.export_positions(
            grid_df, OutputStore.for_job(spark, str(tmp_path / "in"), out)
        )
    assert not (tmp_path / "out" / "trees_wgs84.csv").exists()


def test_repair_imported_points_is_idempotent(spark, tmp_path):
    first_store, second_store = (
        OutputStore.for_job(spark, str(tmp_path / "in"), str(tmp_path / name))
        for name in "ab"
    )
    imported_rows = [("1", "inf", "inf"), ("2", "INF", "inf"), (None, None, "1.5")]
    repaired_df = trees.repair_imported_points(
        create_df(spark, "kod string, x string, y string", imported_rows), first_store
    )
    assert_same_rows(
        repaired_df,
        [("1", None, None, 2), ("2", "INF", None, 1), (None, None, "1.5", 0)],
    )
    assert_same_rows(
        trees.repair_imported_points(repaired_df, second_store),
        [(*row[:3], 0) for row in collect_rows(repaired_df)],
    )


def test_cli_writes_report(spark, sample_dir, out, capsys):
    main(
        [
            "top_pressured_sites",
            "--input",
            sample_dir,
            "--output",
            out,
            "--country",
            "DE",
            "--k",
            "3",
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/top_pressured_sites"),
        top_pressured_sites(spark, sample_dir, "DE", 3),
    )
    assert "threat_codes" in capsys.readouterr().out
    assert "full_refresh" in build_parser().format_help()
