"""Jobs stay correct without materializing all pairs when every site and tree is near every emitter."""

import numpy as np
import pytest

from greenledger.operators.polygons import METRES_PER_DEGREE
from greenledger.plans.pressure import exposure, maps, overlay
from tests import support
from tests.odd_rows import block, make_release_row, site, tree
from tests.test_boundaries import make_ring, scanline_overlap

# Synthetic coordinates, in metres east and north of latitude 0, longitude 0.
EMITTERS = np.random.default_rng(1).integers(0, 2000, (1500, 2))
QUERY_POINTS = np.random.default_rng(2).integers(0, 2000, (100, 2))
ARROW_POLYGON = np.array([(0, 0), (300, 20), (120, 110), (30, 280)])
ARROW_AREA_M2 = scanline_overlap(ARROW_POLYGON, 1000)
MAX_ROWS = 4 * (len(EMITTERS) + len(QUERY_POINTS))


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory) -> str:
    def to_degrees(point: np.ndarray) -> list[str]:
        return [str(metres / METRES_PER_DEGREE) for metres in point]

    grid_origin = np.array([1_000_000, 600_000])
    return support.write_raw_tables(
        tmp_path_factory.mktemp("dense"),
        facilities=[
            (f"P{n}", "Pec", *map(str, grid_origin + point), *to_degrees(point))
            for n, point in enumerate(EMITTERS)
        ],
        pollutant_releases=[
            make_release_row(f"P{n}", str(n + 1)) for n in range(len(EMITTERS))
        ],
        site_boundaries=[
            (f"B{n}", f"POLYGON ({make_ring(*ARROW_POLYGON + point)})")
            for n, point in enumerate(QUERY_POINTS)
        ],
        protected_sites=[
            site(f"D{n}", long=to_degrees(point)[0], lat=to_degrees(point)[1])
            for n, point in enumerate(QUERY_POINTS)
        ],
        tree_register=[
            tree(str(n), block(*grid_origin + point))
            for n, point in enumerate(QUERY_POINTS)
        ],
    )


@pytest.fixture(scope="module")
def first_overlaps() -> np.ndarray:
    """Return the overlap area between each emitter zone and the first site boundary."""
    return np.array(
        [
            scanline_overlap(ARROW_POLYGON + QUERY_POINTS[0] - emitter, 1000)
            for emitter in EMITTERS
        ]
    )


def test_map_layers_do_not_materialize_pairs(
    cluster, dense_dir, stored_rows, first_overlaps
):
    ((pressure_index,),) = support.collect_rows(
        maps.map_layers_export(cluster, dense_dir).filter("code = 'B0'").select("value")
    )
    assert pressure_index == pytest.approx(
        first_overlaps.sum() / ARROW_AREA_M2, rel=1e-5
    )
    assert sum(stored_rows) < MAX_ROWS


def test_overlay_does_not_materialize_pairs(
    cluster, dense_dir, stored_rows, first_overlaps
):
    overlay_df = overlay.source_site_overlay(cluster, dense_dir).select(
        "sitecode", "zones", "area_impact"
    )
    metrics_by_site = {
        code: metrics for code, *metrics in support.collect_rows(overlay_df)
    }
    assert len(metrics_by_site) == 2 * len(QUERY_POINTS)
    assert metrics_by_site["B0"] == pytest.approx(
        [(first_overlaps > 1e-6).sum(), first_overlaps.sum() / 1e4], rel=1e-5
    )
    assert sum(stored_rows) < MAX_ROWS


def test_map_tiles_do_not_materialize_pairs(cluster, dense_dir, stored_rows):
    tiles = maps.pressure_map_tiles(cluster, dense_dir).groupBy()
    ((none, partial, cumulative),) = support.collect_rows(
        tiles.sum("none_pixels", "partial_pixels", "cumulative_pixels")
    )
    assert none == partial == 0 < cumulative
    assert sum(stored_rows) < MAX_ROWS


def test_tree_exposure_does_not_materialize_pairs(cluster, dense_dir, stored_rows):
    result_df = exposure.tree_emitter_exposure(cluster, dense_dir)
    assert support.assert_matches_sql(
        result_df, support.get_reference_sql("tree_emitter_exposure"), dense_dir
    ) == len(QUERY_POINTS)
    assert sum(stored_rows) < MAX_ROWS


def test_pressure_from_emitters_does_not_materialize_pairs(
    cluster, dense_dir, stored_rows
):
    result_df = overlay.pressure_from_emitters(cluster, dense_dir)
    assert support.assert_matches_sql(
        result_df, support.get_reference_sql("pressure_from_emitters"), dense_dir
    ) == len(QUERY_POINTS)
    assert sum(stored_rows) < MAX_ROWS
