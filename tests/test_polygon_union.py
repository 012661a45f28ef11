"""Union areas stay within their reported error bounds, and the bounds within tolerance, for any polygon size."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from greenledger.functions.geometry import EARTH_RADIUS_M
from greenledger.operators.clipping import Paths
from greenledger.operators.polygon_union import TOLERANCE, union_area
from greenledger.operators.polygons import read_polygons
from tests.odd_rows import box
from tests.support import create_df, collect_rows


def exact_union_area(boxes) -> float:
    """Compute the exact union area by summing the covered cells of the grid formed by all box edges."""
    bounds = np.unique(np.array(boxes, float), axis=0)
    xs = np.unique(bounds[:, ::2])
    ys = np.unique(bounds[:, 1::2])
    covered = np.zeros((len(xs) - 1, len(ys) - 1), bool)
    for west, south, east, north in bounds:
        covered[
            slice(*np.searchsorted(xs, [west, east])),
            slice(*np.searchsorted(ys, [south, north])),
        ] = True
    return (
        EARTH_RADIUS_M**2
        * np.radians(np.diff(xs))
        @ covered
        @ np.diff(np.sin(np.radians(ys)))
    )


def generate_random_boxes(
    seed: int, count: int, extent: float, min_size: float, max_size: float
) -> list:
    rng = np.random.default_rng(seed)
    corners = [14, 49] + rng.uniform(0, extent, (count, 2))
    sizes = np.exp(rng.uniform(np.log(min_size), np.log(max_size), (count, 2)))
    return np.hstack([corners, corners + sizes]).tolist()


def strips(offset: float) -> list:
    return [
        (14, 49 + offset, 15, 50 + offset),
        *[(14.05, 49.5012 + offset, 14.95, 49.5022 + offset)] * 12,
    ]


GROUPS = {
    **{
        f"strips in a square at {offset}": strips(offset)
        for offset in (0, 0.0007, 0.31, -49.5017, -120.2)
    },
    "copies in a square": [(14, 49, 15, 50), *[(14.5, 49.5, 14.502, 49.501)] * 10_000],
    "copies beside a square": [
        (14, 49, 14.01, 49.01),
        *[(14.5, 49.5, 14.502, 49.501)] * 3000,
    ],
    "a strip among specks": [
        (14, 49.5, 15, 49.50001),
        *generate_random_boxes(0, 300, 9, 1e-6, 1e-5),
    ],
    "nearly equal": generate_random_boxes(1, 100, 1e-4, 0.0099, 0.0101),
    "side by side": [
        (x / 10, y / 10, (x + 1) / 10, (y + 1) / 10)
        for x in range(-9, 9)
        for y in range(-9, 9)
    ],
    "a crowd far from a giant": [
        (-100, -60, -99.9, 20),
        *generate_random_boxes(2, 600, 3, 0.05, 0.5),
    ],
    "poles and date line": [
        (-180, -90, 180, -89),
        (170, 80, 180, 90),
        (175, 85, 180, 90),
    ],
    **{
        f"mixed sizes {seed}": generate_random_boxes(seed, 500, 1, 1e-5, 0.5)
        for seed in range(3, 7)
    },
    None: [(0, 0, 2, 1), (1, 0, 3, 1)],
}


def create_polygons_df(spark, groups):
    rows = [
        (name, f"POLYGON ({box(*bounds)})")
        for name, boxes in groups.items()
        for bounds in boxes
    ]
    return read_polygons(create_df(spark, "name string, wkt string", rows))


@pytest.fixture(scope="module")
def areas(cluster) -> dict:
    return {
        name: (area, error)
        for name, area, error in collect_rows(
            union_area(create_polygons_df(cluster, GROUPS), ["name"])
        )
    }


@pytest.mark.parametrize("name", GROUPS)
def test_union_area_is_within_reported_error_bound(areas, name):
    (area, error), exact_area = areas[name], exact_union_area(GROUPS[name])
    assert abs(area - exact_area) <= error + 1e-7 * exact_area
    assert error <= TOLERANCE * exact_area


def generate_star_polygon(rng: np.random.Generator, num_vertices: int) -> np.ndarray:
    angles = (
        2
        * np.pi
        * (np.arange(num_vertices) + rng.uniform(0, 0.4, num_vertices))
        / num_vertices
    )
    offsets = rng.uniform(0.2, 1, (num_vertices, 1)) * np.column_stack(
        [np.cos(angles), np.sin(angles)]
    )
    return rng.uniform(49, 50, 2) + offsets


def sampled_union_area(rings, grid_size: int = 500) -> float:
    """Estimate the union area with a ray-casting point-in-polygon test over a fine grid."""
    x, y = np.meshgrid(*[48 + 3 * (np.arange(grid_size) + 0.5) / grid_size] * 2)
    covered = np.zeros(x.shape, bool)
    for ring in rings:
        inside = np.zeros(x.shape, bool)
        for (x0, y0), (x1, y1) in zip(ring, np.roll(ring, -1, axis=0)):
            inside ^= ((y0 > y) != (y1 > y)) & (
                x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
            )
        covered |= inside
    return (np.cos(np.radians(y)) * covered).sum() * (
        np.radians(3 / grid_size) * EARTH_RADIUS_M
    ) ** 2


def test_concave_union_area_matches_with_and_without_subdivision(spark):
    rng = np.random.default_rng(4)
    rings = [
        generate_star_polygon(rng, num_vertices) for num_vertices in (5, 9, 14, 30, 41)
    ]
    merged_area = Paths(
        np.concatenate(rings), np.array([len(ring) for ring in rings])
    ).covered_area()
    assert merged_area == pytest.approx(sampled_union_area(rings), rel=0.002)
    wkt_rows = [
        (1, "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in ring) + "))")
        for ring in rings
    ]
    polygons = read_polygons(create_df(spark, "id int, wkt string", wkt_rows))
    ((_, area, error),) = collect_rows(
        union_area(polygons, ["id"], tolerance=1e-4, exact_corners=24)
    )
    assert abs(area - merged_area) <= error + 1 <= 1e-4 * merged_area


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(3, 40), st.integers(-4, 2))
def test_cut_produces_single_cell_fragments_and_preserves_area(
    seed, num_vertices, exponent
):
    path = Paths(
        generate_star_polygon(np.random.default_rng(seed), num_vertices).round(1),
        np.array([num_vertices]),
    )
    cell_size = 2.0**exponent
    fragments, source_indices = path.cut(np.array([cell_size]))
    assert fragments.cells(np.full(len(source_indices), cell_size))[1].max() <= 1
    assert fragments.areas().sum() == pytest.approx(path.areas()[0], abs=1)


def test_dense_union_does_not_materialize_subdivided_fragments(spark, stored_rows):
    boxes = generate_random_boxes(7, 1500, 0.2, 0.01, 0.1)
    ((_, area, error),) = collect_rows(
        union_area(create_polygons_df(spark, {"crowd": boxes}), ["name"])
    )
    assert abs(area - exact_union_area(boxes)) <= error + 1 <= TOLERANCE * area
    assert sum(stored_rows) < 3 * len(boxes)


def test_cells_exceeding_task_vertex_limit_give_same_bounds(spark, areas, monkeypatch):
    monkeypatch.setattr("greenledger.operators.polygon_union._TASK_CORNERS", 300)
    name = "a crowd far from a giant"
    ((_, *actual),) = collect_rows(
        union_area(create_polygons_df(spark, {name: GROUPS[name]}), ["name"])
    )
    assert actual == pytest.approx(areas[name], abs=1)
