"""Test site boundary parsing, area calculation and overlays against known shapes and brute-force results."""

import json
import math
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from greenledger.functions.geometry import EARTH_RADIUS_M
from greenledger.operators import polygons
from greenledger.operators.polygons import (
    METRES_PER_DEGREE,
    overlap_with_discs,
    read_polygons,
)
from greenledger.plans.emissions.sql import AIR_EMISSIONS_WIDE
from greenledger.plans.pressure.maps import map_layers_export
from greenledger.plans.pressure.overlay import (
    pressure_from_emitters,
    source_site_overlay,
)
from greenledger.plans.pressure.tables import pressure_index
from greenledger.plans.sites.boundaries import net_protected_area, site_boundary_audit
from greenledger.sources.raw import InputError, read_raw
from greenledger.sources.store import OutputStore
from tests.odd_rows import block, box, make_release_row, site, tree
from tests.support import (
    assert_same_rows,
    create_df,
    make_raw_table,
    collect_rows,
    run_sql,
    write_raw_tables,
)

EMISSION_SOURCES_SQL = f"""
SELECT wgs84_x_provozovna AS long, wgs84_y_provozovna AS lat,
       1 + (celkem_mnozstvi >= 1e5)::INT + (celkem_mnozstvi >= 1e7)::INT AS weight
FROM ({AIR_EMISSIONS_WIDE}) WHERE celkem_mnozstvi > 0 AND abs(lat) <= 90 AND abs(long) <= 180
"""
ONE_SMALL_SOURCE = {
    "pollutant_releases": [make_release_row("P", "5")],
    "facilities": [("P", "Pec", "", "", "15", "50")],
}
ZONE_HA = 100 * math.pi


def box_area_m2(west: float, south: float, east: float, north: float) -> float:
    sin_lat_diff = math.sin(math.radians(north)) - math.sin(math.radians(south))
    return EARTH_RADIUS_M**2 * math.radians(east - west) * sin_lat_diff


def create_polygons_df(spark, wkts):
    return read_polygons(create_df(spark, "id int, wkt string", enumerate(wkts)))


def test_read_polygons_returns_area_only_for_valid_wkt(spark):
    outer_area = box_area_m2(0, 0, 2, 60)
    hole_area = box_area_m2(0.5, 1, 1, 2)
    area_by_wkt = {
        f"POLYGON ({box(0, 0, 2, 60)})": outer_area,
        " polygon((0 0,0  60 , 2. +60,.2e1 0,2 0, 0 0) ) ": outer_area,
        f"MultiPolygon(({box(0, 0, 2, 60)},{box(0.5, 1, 1, 2)}), ({box(178, -60, 180, 0)}))": 2
        * outer_area
        - hole_area,
        "POLYGON ((1 1, 2 2, 1 1))": 0.0,
    }
    invalid_wkts = [
        None,
        "",
        "POLYGON EMPTY",
        "POINT (1 2)",
        "POLYGON ((1 1, 2 2))",
        "POLYGON ((0 0, 1 0, 1 1)",
    ]
    invalid_wkts += [
        f"POLYGON ({box(0, 0, 1, north)})"
        for north in ("91", "1,5", "1e999", "NaN", "1 1", "\t1")
    ]
    invalid_wkts += [
        f"MULTIPOLYGON ({box(0, 0, 1, 1)})",
        f"POLYGON ({box(0, 0, 1, 1)})\n",
    ]
    result_df = create_polygons_df(spark, [*area_by_wkt, *invalid_wkts]).select(
        "id", "area_m2"
    )
    assert_same_rows(
        result_df, enumerate([*area_by_wkt.values(), *[None] * len(invalid_wkts)])
    )


def make_ring(*vertices) -> str:
    """Build an unclosed WKT ring from offsets in metres east and north of longitude 0, latitude 0."""
    return (
        "("
        + ", ".join(
            f"{east / METRES_PER_DEGREE} {north / METRES_PER_DEGREE}"
            for east, north in vertices
        )
        + ")"
    )


def make_square(west: float, south: float, side: float) -> str:
    return make_ring(
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    )


def test_polygon_disc_overlap_area(spark):
    disc_area = math.pi * 100**2
    segment_area = 100**2 * math.acos(0.5) - 50 * math.sqrt(100**2 - 50**2)
    overlap_by_wkt = {
        f"POLYGON ({make_square(-50_000, -50_000, 100_000)})": disc_area,
        f"POLYGON({make_square(10, 10, 20)})": 400.0,
        f"POLYGON ({make_square(0, 0, 300)})": disc_area / 4,
        f"POLYGON ({make_square(50, -200, 400)})": segment_area,
        f"POLYGON ({make_square(-500, -500, 1000)}, {make_square(0, 0, 300)})": disc_area
        * 3
        / 4,
        f"POLYGON ({make_ring((0, 0), (0, 0), (200, 0), (200, -200), (-200, -200), (-200, 200), (0, 200))})": disc_area
        * 3
        / 4,
        f"MULTIPOLYGON (({make_square(0, 0, 300)}, {make_square(10, 10, 20)}), ( {make_square(-30, -30, 10)}))": disc_area
        / 4
        - 300,
        f"MULTIPOLYGON (({make_square(10, 10, 20)}), ({make_ring((-30, 0), (-30, 20), (-10, 20), (-10, 0))}))": 800.0,
    }
    polygons_df = create_polygons_df(
        spark, [*overlap_by_wkt, f"POLYGON ({make_square(80, 80, 50)})"]
    )
    discs_df = polygons_df.selectExpr("id", "0D AS long", "0D AS lat", "100D AS radius")
    result_df = overlap_with_discs(discs_df, polygons_df, "id").select("id", "overlap")
    assert_same_rows(result_df, enumerate(overlap_by_wkt.values()), 1e-3)


def test_disc_overlap_joins_only_nearby_edges(cluster, monkeypatch):
    angles = np.linspace(0, 2 * math.pi, 40_000, endpoint=False)
    polygons_df = create_polygons_df(
        cluster,
        [
            f"POLYGON ({make_ring(*zip(100_000 * np.cos(angles), 100_000 * np.sin(angles)))})"
        ],
    )
    centres = (
        np.outer(np.exp(1j * angles[::400]), [50_000, 100_000, 120_000]).ravel()
        / METRES_PER_DEGREE
    )
    disc_rows = [(0, centre.real, centre.imag, 1000.0) for centre in centres]
    discs_df = create_df(
        cluster, "id int, long double, lat double, radius double", disc_rows
    )
    original_skew_join = polygons.skew_join
    join_row_counts = []

    def skew_join_spy(*args, **kwargs):
        joined_df = original_skew_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(polygons, "skew_join", skew_join_spy)
    overlap_ratios = [
        overlap / (math.pi * 1e6)
        for *_, overlap in collect_rows(overlap_with_discs(discs_df, polygons_df, "id"))
    ]
    assert sorted(overlap_ratios) == pytest.approx([0.5] * 100 + [1] * 100, abs=0.002)
    assert sum(join_row_counts) < 0.01 * len(centres) * len(angles)


def scanline_overlap(
    vertices: np.ndarray, radius: float, num_scanlines: int = 4000
) -> float:
    """Approximate the intersection area of a ring and an origin-centred disc by summing thin horizontal strips."""
    y_min = max(vertices[:, 1].min(), -radius)
    y_max = min(vertices[:, 1].max(), radius)
    if (
        y_min >= y_max
        or vertices[:, 0].min() > radius
        or vertices[:, 0].max() < -radius
    ):
        return 0.0
    y = y_min + (np.arange(num_scanlines) + 0.5) * (y_max - y_min) / num_scanlines
    half_chord = np.sqrt(radius**2 - y**2)
    width = np.zeros(num_scanlines)
    for (x0, y0), (x1, y1) in zip(vertices, np.roll(vertices, -1, axis=0)):
        crossed_lines = slice(*np.searchsorted(y, sorted((y0, y1))))
        if crossed_lines.start < crossed_lines.stop:
            x = x0 + (y[crossed_lines] - y0) * (x1 - x0) / (y1 - y0)
            width[crossed_lines] += np.sign(y1 - y0) * np.clip(
                x, -half_chord[crossed_lines], half_chord[crossed_lines]
            )
    return abs(width.sum()) * (y_max - y_min) / num_scanlines


def test_sample_overlay_matches_scanline_reference(spark, sample_dir):
    overlay_rows = collect_rows(
        source_site_overlay(spark, sample_dir).select(
            "sitecode", "layer", "area_impact", "shape"
        )
    )
    actual = {
        (code, layer): area
        for code, layer, area, shape in overlay_rows
        if shape == "BOUNDARY"
    }
    polygons_df = read_polygons(
        read_raw(spark, sample_dir, "site_boundaries").withColumn("text", col("wkt"))
    )

    sources = np.array(collect_rows(run_sql(EMISSION_SOURCES_SQL, sample_dir)))
    expected = {}
    metres_per_degree = METRES_PER_DEGREE * np.column_stack(
        [np.cos(np.radians(sources[:, 1])), np.ones(len(sources))]
    )
    for code, wkt in collect_rows(polygons_df.dropna().select("sitecode", "text")):
        for exterior_marker, ring_text in re.findall(r"(\( *)?\(([^()]*)\)", wkt):
            vertices = np.array(
                [point.split() for point in ring_text.split(",")], dtype=float
            )
            bbox_distances = (
                np.maximum(
                    vertices.min(axis=0) - sources[:, :2],
                    sources[:, :2] - vertices.max(axis=0),
                )
                * metres_per_degree
            )
            for source_idx in np.flatnonzero((bbox_distances < 3000).all(axis=1)):
                area = scanline_overlap(
                    (vertices - sources[source_idx, :2])
                    * metres_per_degree[source_idx],
                    1000 * sources[source_idx, 2],
                )
                key = (
                    code,
                    ("MALE", "STREDNI", "VELKE")[int(sources[source_idx, 2]) - 1],
                )
                expected[key] = (
                    expected.get(key, 0) + (area if exterior_marker else -area) / 10_000
                )
    assert len(actual) > 20
    assert dict.fromkeys(expected, 0.0) | actual == pytest.approx(
        expected, rel=0.002, abs=0.02
    )


def test_overlay_includes_every_site_and_reports_shape_type(spark, tmp_path):
    quadrant_wkt = f"POLYGON ({box(15, 50, 15.02, 50.02)})"
    input_dir = write_raw_tables(
        tmp_path,
        protected_sites=[
            site("DRAWN", kind="C"),
            site("CUT", area="1", kind="?"),
            site("BARE", area="1", kind=None),
        ],
        site_boundaries=[
            (" drawn", quadrant_wkt),
            ("cut", quadrant_wkt[:-9]),
            ("STRAY", quadrant_wkt),
        ],
        **ONE_SMALL_SOURCE,
    )
    boundary_ha = box_area_m2(15, 50, 15.02, 50.02) / 10_000
    expected = [
        *(
            (
                " drawn",
                "Louka",
                boundary_ha,
                ZONE_HA / 4,
                "MALE",
                kind,
                1,
                "BOUNDARY",
                "DRAWN",
            )
            for kind in ("EVL", "PO")
        ),
        ("STRAY", None, boundary_ha, ZONE_HA / 4, "MALE", None, 1, "BOUNDARY", None),
        ("CUT", "Louka", 1.0, 1.0, "MALE", None, 1, "DISC", "CUT"),
        ("BARE", "Louka", 1.0, 1.0, "MALE", None, 1, "DISC", "BARE"),
    ]
    assert_same_rows(source_site_overlay(spark, input_dir), expected, tolerance=1e-4)
    medium_source_pressure_df = pressure_from_emitters(
        spark, input_dir, thresholds_kg=(5.0, 6.0)
    ).filter("sitecode = 'BARE'")
    assert_same_rows(medium_source_pressure_df, [("BARE", 1, 2.0, 2.0)])


def test_overlay_index_matches_disc_index_without_boundaries(
    spark, dirty_dir, tmp_path
):
    for table in ("protected_sites", "pollutant_releases", "facilities"):
        (tmp_path / f"{table}.parquet").write_bytes(
            Path(dirty_dir, f"{table}.parquet").read_bytes()
        )
    pq.write_table(
        make_raw_table("site_boundaries", []), tmp_path / "site_boundaries.parquet"
    )
    overlay_df = source_site_overlay(spark, str(tmp_path))
    overlay_index_df = pressure_index(overlay_df.fillna("EVL", "site_kind")).select(
        "sitecode", "tlak_index"
    )
    disc_index_df = (
        pressure_from_emitters(spark, dirty_dir)
        .filter("sources > 0")
        .select("sitecode", "tlak_index")
    )
    assert_same_rows(dict(collect_rows(overlay_index_df)).items(), disc_index_df)


def test_overlay_rejects_multiple_boundary_rows_per_site(spark, tmp_path):
    boundary_rows = [
        ("S", f"POLYGON ({box(15, 50, 15.01, 50.01)})"),
        ("S", f"POLYGON ({box(15, 50, 14.99, 50.01)})"),
    ]
    with pytest.raises(InputError, match="S has several rows"):
        source_site_overlay(
            spark,
            write_raw_tables(
                tmp_path, site_boundaries=boundary_rows, **ONE_SMALL_SOURCE
            ),
        )


def test_boundary_audit(spark, tmp_path):
    exterior = box(14, 49, 16, 51)
    hole = box(14.5, 49.5, 15.5, 50.5)
    input_dir = write_raw_tables(
        tmp_path,
        protected_sites=[
            *(
                site("A"),
                site("a", area="7"),
                site("HOLED"),
                site("ISLE", area="0"),
                site("BOW", lat="91"),
            ),
            *(
                site("OUT"),
                site("CUT", area="-99"),
                site("NONE"),
                site("none ", area="x"),
            ),
        ],
        site_boundaries=[
            ("a ", "POLYGON ((14 49, 14 51, 14 51, 16 51, 16 49, 14 49))"),
            ("HOLED", f"POLYGON ({exterior}, {hole})"),
            (
                "ISLE",
                f"MULTIPOLYGON (({exterior}, {hole}), ({box(14.9, 49.9, 15.1, 50.1)}))",
            ),
            ("BOW", "POLYGON ((0 -1, 2 1, 2 -1, 0 1))"),
            ("OUT", f"MULTIPOLYGON (({box(0, 0, 2, 2)}), ({box(1, 1, 3, 3)}))"),
            ("CUT", "POLYGON ((14 49, 14"),
            ("STRAY", f"POLYGON ({exterior})"),
        ],
    )
    outer_ha = box_area_m2(14, 49, 16, 51) / 1e4
    net_ha = (box_area_m2(14, 49, 16, 51) - box_area_m2(14.5, 49.5, 15.5, 50.5)) / 1e4
    summed_parts_ha = (box_area_m2(0, 0, 2, 2) + box_area_m2(1, 1, 3, 3)) / 1e4
    expected = [
        ("a ", "OK", True, 100.0, 1, 0, outer_ha, outer_ha / 100, True),
        ("HOLED", "OK", True, 100.0, 1, 1, net_ha, net_ha / 100, False),
        (
            "ISLE",
            "OK",
            True,
            None,
            2,
            1,
            net_ha + box_area_m2(14.9, 49.9, 15.1, 50.1) / 1e4,
            None,
            True,
        ),
        ("BOW", "CROSSING", True, 100.0, 1, 0, 0.0, 0.0, None),
        (
            "OUT",
            "CROSSING",
            True,
            100.0,
            2,
            0,
            summed_parts_ha,
            summed_parts_ha / 100,
            False,
        ),
        ("CUT", "UNREADABLE", True, *[None] * 6),
        ("STRAY", "OK", False, None, 1, 0, outer_ha, None, None),
        ("NONE", "MISSING", True, 100.0, *[None] * 5),
        ("none ", "MISSING", True, *[None] * 6),
    ]
    assert_same_rows(site_boundary_audit(spark, input_dir), expected)


def test_self_intersections_match_brute_force(cluster):
    rng, rings = np.random.default_rng(9), []
    for num_vertices in rng.integers(5, 400, 60):
        vertices = np.exp(
            2j * math.pi * np.arange(num_vertices) / num_vertices
        ) * rng.uniform(0.5, 1, num_vertices)
        swap_idx = rng.integers(1, num_vertices)
        if num_vertices % 2:
            vertices[[swap_idx - 1, swap_idx]] = vertices[[swap_idx, swap_idx - 1]]
        rings.append(vertices)

    def is_self_intersecting(ring: np.ndarray) -> bool:
        edge_vectors = np.roll(ring, -1) - ring
        orientation = np.sign(
            ((ring[None] - ring[:, None]) * edge_vectors[:, None].conj()).imag.round(12)
        )
        straddles = orientation * np.roll(orientation, -1, axis=1) < 0
        return (straddles & straddles.T).any()

    wkts = [
        "POLYGON ((" + ", ".join(f"{z.real} {z.imag}" for z in vertices) + "))"
        for vertices in rings
    ]
    expected = [
        (polygon_id,)
        for polygon_id, vertices in enumerate(rings)
        if is_self_intersecting(vertices)
    ]
    assert 5 < len(expected) < 55
    assert_same_rows(
        polygons.find_self_intersections(create_polygons_df(cluster, wkts), "id"),
        expected,
    )


def circle(num_vertices: int, twisted: bool = False) -> str:
    """Build a WKT polygon of 1 km radius around the origin. If `twisted`, swap two adjacent vertices so it self-intersects."""
    vertices = 1000 * np.exp(2j * math.pi * np.arange(num_vertices) / num_vertices)
    if twisted:
        vertices[[1, 2]] = vertices[[2, 1]]
    return f"POLYGON ({make_ring(*zip(vertices.real, vertices.imag))})"


def test_small_polygons_materialize_only_intersecting_edges(cluster, stored_rows):
    polygons_df = create_polygons_df(
        cluster, [circle(40, twisted=True), *[circle(40)] * 50]
    )
    assert_same_rows(polygons.find_self_intersections(polygons_df, "id"), [(0,)])
    assert sum(stored_rows) < 40


def test_large_polygons_materialize_only_intersecting_edges(cluster, stored_rows):
    polygons_df = create_polygons_df(
        cluster, [circle(400, twisted=True), *[circle(400)] * 5]
    )
    assert_same_rows(polygons.find_self_intersections(polygons_df, "id"), [(0,)])
    assert sum(stored_rows) < 40


def test_large_polygon_self_intersections_with_dense_cells_and_null_or_duplicate_keys(
    cluster,
):
    def add_distant_part(wkt: str) -> str:
        """Add a distant part whose long edges enlarge the grid cells, so the whole circle falls into a few cells."""
        return f"MULTIPOLYGON ({wkt.removeprefix('POLYGON ')}, ({box(10, 10, 30, 30)}))"

    rows = [
        ("crowded", add_distant_part(circle(400))),
        ("crowded, twisted", add_distant_part(circle(400, True))),
    ]
    rows += [
        (None, circle(400, True)),
        ("twice", circle(400)),
        ("twisted twice", circle(400, True)),
    ] * 2
    polygons_df = read_polygons(create_df(cluster, "id string, wkt string", rows))
    assert_same_rows(
        polygons.find_self_intersections(polygons_df, "id"),
        [("crowded, twisted",), ("twisted twice",)],
    )


def test_self_intersections_at_size_threshold_and_with_dirty_rows(cluster):
    rows = [
        (f"{num_vertices} {twisted}", circle(num_vertices, twisted))
        for num_vertices in (256, 257)
        for twisted in (True, False)
    ]
    rows += [
        (None, circle(8, True)),
        ("no text", None),
        ("cut", "POLYGON (("),
        ("dot", "POLYGON ((1 1, 1 1, 1 1))"),
    ]
    rows += [("twice", circle(8)), ("twisted twice", circle(8, True))] * 2
    polygons_df = read_polygons(create_df(cluster, "id string, wkt string", rows))
    assert_same_rows(
        polygons.find_self_intersections(polygons_df, "id"),
        [("256 True",), ("257 True",), ("twisted twice",)],
    )


def test_points_in_polygons_does_not_materialize_edges(cluster, stored_rows):
    points_df = create_df(
        cluster,
        "id int, long double, lat double",
        [(0, 0.001, 0.001), (1, 0.008, 0.008)],
    )
    result_df = polygons.points_in_polygons(
        points_df, create_polygons_df(cluster, [circle(500)] * 2), "id"
    )
    assert_same_rows(result_df, [(0, 0.001, 0.001)])
    assert sum(stored_rows) < 10


def test_points_in_polygons_handles_dirty_rows(cluster):
    polygon_rows = [
        (None, circle(8)),
        ("no text", None),
        ("cut", "POLYGON (("),
        ("A", circle(8)),
        *[("twice", circle(8))] * 2,
    ]
    point_rows = [
        (code, 0.001, 0.0)
        for code in (None, "no text", "cut", "undrawn", "A", "A", "twice")
    ]
    point_rows += [
        ("A", None, 0.0),
        ("A", 0.001, None),
        ("A", 0.002, 0.0),
        ("A", 1.0, 0.0),
    ]
    polygons_df = read_polygons(
        create_df(cluster, "id string, wkt string", polygon_rows)
    )
    result_df = polygons.points_in_polygons(
        create_df(cluster, "id string, long double, lat double", point_rows),
        polygons_df,
        "id",
    )
    assert_same_rows(
        result_df, [("A", 0.001, 0.0), ("A", 0.002, 0.0), ("twice", 0.001, 0.0)]
    )


def test_net_area_counts_overlaps_once(cluster, tmp_path):
    rng = np.random.default_rng(10)
    corners = rng.integers(0, 300, (150, 2))
    sizes = rng.integers(1, 60, (150, 2))
    sites = [
        (f"cz{n}", "ABC?"[n % 4], *corner, *(corner + size))
        for n, (corner, size) in enumerate(zip(corners, sizes))
    ]
    sites += [(f"DE{n}", "B", 0, 0, 37, 91) for n in range(50)] + [
        ("DE99", "B", 20, 33, 77, 140)
    ]
    input_dir = write_raw_tables(
        tmp_path,
        protected_sites=[
            site(code.upper(), kind=kind) for code, kind, *_ in sites if kind != "?"
        ],
        site_boundaries=[
            *(
                (code, f"POLYGON ({box(*(np.array(bounds) / 100 + [0, 50, 0, 50]))})")
                for code, _, *bounds in sites
            ),
            ("FR1", f"POLYGON ({box(0, 0, 3, 3)}, {box(1, 1, 2, 2)})"),
            ("FR2", f"POLYGON ({box(0.5, 0.5, 2.5, 2.5)})"),
            ("PL1", "POLYGON EMPTY"),
        ],
    )
    cell_km2 = np.array(
        [
            box_area_m2(0, 50 + row / 100, 0.01, 50.01 + row / 100) / 1e6
            for row in range(400)
        ]
    )

    def count_sites_per_cell(country: str, kinds: str) -> np.ndarray:
        counts = np.zeros((400, 400))
        for code, kind, west, south, east, north in sites:
            counts[west:east, south:north] += (
                code.upper().startswith(country) and kind in kinds
            )
        return counts

    actual = {
        country: metrics
        for country, *metrics in collect_rows(net_protected_area(cluster, input_dir))
    }
    for country, site_count in (("CZ", 150), ("DE", 51)):
        union_areas = (
            ((count_sites_per_cell(country, kinds) > 0) * cell_km2).sum()
            for kinds in ("ABC?", "AC", "BC")
        )
        gross_area = (count_sites_per_cell(country, "ABC?") * cell_km2).sum()
        assert actual.pop(country) == pytest.approx(
            [site_count, gross_area, *union_areas], 0.002
        )
    assert list(actual) == ["FR"] and actual["FR"][2:] == pytest.approx(
        [box_area_m2(0, 0, 3, 3) / 1e6, 0, 0], 0.002
    )


def test_map_layers_export(spark, tmp_path):
    input_dir = write_raw_tables(
        tmp_path / "in",
        protected_sites=[site("A", name='Žďár "x"')],
        site_boundaries=[
            (
                " a",
                f"POLYGON ((14.9 49.9, 14.9 50.1, 15.1 50.1, 15.1 49.9), {box(15.05, 50, 15.06, 50.01)})",
            ),
            ("FAR", f"POLYGON ({box(0, 0, 1, 1)})"),
            ("BAD", ""),
        ],
        tree_register=[
            *[tree("1", block(1046949, 540446), pocet_skutecny="x")] * 2,
            tree("2", block(1, 1)),
            tree("3"),
        ],
        **ONE_SMALL_SOURCE,
    )
    expected_index = (
        ZONE_HA
        * 1e4
        / (box_area_m2(14.9, 49.9, 15.1, 50.1) - box_area_m2(15.05, 50, 15.06, 50.01))
    )
    expected = [
        ("sites", " a", 'Žďár "x"', expected_index, 14.9, 49.9, 15.1, 50.1),
        ("sites", "FAR", None, 0.0, 0.0, 0.0, 1.0, 1.0),
        ("emitters", "P", "Pec", 5.0, 15.0, 50.0, 15.0, 50.0),
        *[("trees", "1", None, None, 17.241225, 50.266493, 17.241225, 50.266493)] * 2,
    ]
    assert_same_rows(
        map_layers_export(spark, input_dir, str(tmp_path / "out")).drop("geometry"),
        expected,
        tolerance=6e-6,
    )

    lines = (
        line
        for part_file in tmp_path.glob("out/sites.geojsonl/part-*")
        for line in part_file.read_bytes().splitlines()
    )
    feature_with_hole, far_feature = sorted(
        map(json.loads, lines), key=lambda feature: feature["properties"]["code"]
    )
    assert (far_feature["type"], far_feature["properties"]) == (
        "Feature",
        {"code": "FAR", "name": None, "value": 0.0},
    )
    exterior = [[14.9, 49.9], [15.1, 49.9], [15.1, 50.1], [14.9, 50.1], [14.9, 49.9]]
    hole = [[15.05, 50], [15.05, 50.01], [15.06, 50.01], [15.06, 50], [15.05, 50]]
    assert feature_with_hole["geometry"] == {
        "type": "MultiPolygon",
        "coordinates": [[exterior, hole]],
    }


def test_polygons_are_shuffled_once_for_name_and_index(
    cluster, tmp_path, monkeypatch, capsys
):
    boundary_rows = [("A", f"POLYGON ({box(14, 49, 16, 51)})")]
    input_dir = write_raw_tables(
        tmp_path,
        protected_sites=[site("A")],
        site_boundaries=boundary_rows,
        **ONE_SMALL_SOURCE,
    )
    layers = {}
    monkeypatch.setattr(
        OutputStore,
        "save_geojson",
        lambda _, name, features: layers.setdefault(name, features),
    )
    map_layers_export(cluster, input_dir)
    layers["sites"].explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert len([node for node in shuffles if "polygon#" in node]) == 1
    # Names and overlaps are shuffled without partial aggregation, which avoids a map-side sort.
    assert [node for node in shuffles if "sitename#" in node and "overlap_ha#" in node]


def test_site_code_variants_share_name_but_keep_separate_pressure_index(
    cluster, tmp_path
):
    near_wkt, far_wkt = (
        f"POLYGON ({box(west, 49.9, west + 0.2, 50.1)})" for west in (14.9, 0)
    )
    site_names = [
        ("A", "Louka"),
        ("A", "Louka"),
        ("a", "Mokřad"),
        (" b", "Les"),
        ("C", None),
        ("D", "Hora"),
        (None, "Sad"),
    ]
    boundary_rows = [
        ("A", far_wkt),
        ("a", near_wkt),
        (" A", far_wkt),
        ("B", near_wkt),
        ("c", near_wkt),
        ("D", None),
        ("e", near_wkt),
        (None, near_wkt),
    ]
    sites = [site(code, name=name) for code, name in site_names]
    input_dir = write_raw_tables(
        tmp_path,
        protected_sites=sites,
        site_boundaries=boundary_rows,
        **ONE_SMALL_SOURCE,
    )
    expected_index = ZONE_HA * 1e4 / box_area_m2(14.9, 49.9, 15.1, 50.1)
    expected = [
        ("A", "Louka", 0.0),
        ("a", "Louka", expected_index),
        (" A", "Louka", 0.0),
        ("B", "Les", expected_index),
    ]
    expected += [
        ("c", None, expected_index),
        ("e", None, expected_index),
        (None, None, 0.0),
    ]
    result_df = map_layers_export(cluster, input_dir).filter("layer = 'sites'")
    assert_same_rows(result_df.select("code", "name", "value"), expected)


@pytest.mark.parametrize(
    "job",
    [site_boundary_audit, net_protected_area, source_site_overlay, map_layers_export],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
