"""Index polygons within a task to compute their overlap with many discs."""

import math

import numpy as np
import pyarrow as pa

from greenledger.operators.arrays import (
    as_lists,
    iter_range_members,
    sizes_to_offsets,
    positions_within_runs,
    list_lengths,
)

_EDGES_PER_RUN = 8
_BRANCHING_FACTOR = 4
# Sized so that a batch's edges fit in the CPU cache.
_RUNS_PER_BATCH = 1024
# Shift disc centres by about a micrometre so that they do not lie exactly on an edge or vertex.
_PERTURBATION = (1.3e-11, 0.7e-11)
# Overlap fractions below this are floating-point cancellation error.
_EPSILON = 1e-14


class Outlines:
    """A bounding box hierarchy over polygons, given as lists of closed rings of interleaved longitudes and latitudes.

    Relative to a disc's centre, an edge sweeps a triangle where it is inside the disc and a sector where it is outside;
    their signed areas sum to the overlap. Each tree node covers a run of edges. A node whose bounding box is fully
    inside or outside is evaluated from its endpoints, so only edges near the disc's boundary are visited.
    """

    def __init__(self, polygons: pa.ListArray):
        rings = polygons.flatten()
        points = rings.flatten().to_numpy().reshape(-1, 2).T
        ring_offsets = sizes_to_offsets(list_lengths(rings) // 2)
        counts, offsets = _split_ranges(
            ring_offsets[:-1], np.diff(ring_offsets) - 1, _EDGES_PER_RUN
        )
        vertex_idx = np.minimum(
            offsets + np.arange(_EDGES_PER_RUN + 1)[:, None],
            np.repeat(ring_offsets[1:] - 1, counts),
        )
        self._corners = points.take(vertex_idx, axis=1)
        start = self._corners[:, 0]
        end = self._corners[:, -1]
        low = self._corners.min(axis=1)
        high = self._corners.max(axis=1)
        vectors = self._corners - start[:, None]
        # Twice the signed area between a run of edges and the chord joining its endpoints.
        chord_area = _cross_product(vectors[:, :-1], vectors[:, 1:]).sum(axis=0)

        levels = [(low, high, start, end, chord_area, offsets, np.zeros_like(offsets))]
        base = 0
        root_offsets = sizes_to_offsets(counts)[:-1]
        root_counts = counts
        while (needs_parent := counts > _BRANCHING_FACTOR).any():
            counts, offsets = _split_ranges(
                sizes_to_offsets(counts)[:-1], counts, _BRANCHING_FACTOR
            )
            child_counts = np.diff(offsets, append=len(chord_area))
            first_child = base + offsets
            base = base + len(chord_area)
            origin = np.repeat(start[:, offsets], child_counts, axis=1)
            chord_area = np.add.reduceat(
                chord_area + _cross_product(start - origin, end - origin), offsets
            )
            low = np.minimum.reduceat(low, offsets, axis=1)
            high = np.maximum.reduceat(high, offsets, axis=1)
            start = start[:, offsets]
            end = end[:, offsets + child_counts - 1]
            levels.append(
                (low, high, start, end, chord_area, first_child, child_counts)
            )
            root_offsets = np.where(
                needs_parent, base + sizes_to_offsets(counts)[:-1], root_offsets
            )
            root_counts = np.where(needs_parent, counts, root_counts)
        columns = (
            np.ascontiguousarray(np.concatenate(column, axis=-1))
            for column in zip(*levels)
        )
        (
            self._low,
            self._high,
            self._start,
            self._end,
            self._bulge,
            self._inner,
            self._sizes,
        ) = columns
        self._tops = np.repeat(root_offsets, root_counts) + positions_within_runs(
            root_counts
        )
        polygon_offsets = sizes_to_offsets(root_counts)[
            sizes_to_offsets(list_lengths(polygons))
        ]
        self._first_top = polygon_offsets[:-1]
        self._top_count = np.diff(polygon_offsets)

        west = np.minimum.reduceat(self._low[0, self._tops], self._first_top)
        self._middle = (
            west + np.maximum.reduceat(self._high[0, self._tops], self._first_top)
        ) / 2
        origin = np.repeat(
            self._start[:, self._tops[self._first_top]], self._top_count, axis=1
        )
        swept_area = self._bulge[self._tops] + _cross_product(
            self._start[:, self._tops] - origin, self._end[:, self._tops] - origin
        )
        self.square_degrees = np.add.reduceat(swept_area, self._first_top) / 2

    def shares(
        self,
        polygon_idx: np.ndarray,
        lon: np.ndarray,
        lat: np.ndarray,
        radius: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fraction of each disc covered by its polygon, and whether any edge intersects the disc.

        Each disc is measured in a local projection that is true to scale at its centre; `radius` is in degrees of latitude.
        """
        centre = np.array(
            [
                lon
                + 360 * np.rint((self._middle[polygon_idx] - lon) / 360)
                + _PERTURBATION[0],
                lat + _PERTURBATION[1],
            ]
        )
        lon_scale = np.cos(np.radians(centre[1]))
        radius_sq = radius * radius
        swept_area = np.zeros(len(polygon_idx))
        intersects = np.zeros(len(polygon_idx), bool)

        def project(disc: np.ndarray, node: np.ndarray, *coord_arrays: np.ndarray):
            origin = centre.take(disc, axis=1)
            scale = lon_scale[disc]
            for coords in coord_arrays:
                x, y = coords.take(node, axis=-1)
                yield (x - origin[0]) * scale, y - origin[1]

        def traverse(disc: np.ndarray, node: np.ndarray) -> None:
            (west, south), (east, north) = project(disc, node, self._low, self._high)
            inside = (
                np.maximum(-west, east) ** 2 + np.maximum(-south, north) ** 2
                <= radius_sq[disc]
            )
            min_dist_sq = (
                np.maximum(np.maximum(west, -east), 0) ** 2
                + np.maximum(np.maximum(south, -north), 0) ** 2
            )
            on_boundary = ~inside & (min_dist_sq < radius_sq[disc])
            has_children = self._sizes[node] > 0

            pruned = np.flatnonzero(~on_boundary)
            disc_idx, node_idx = disc[pruned], node[pruned]
            start, end = project(disc_idx, node_idx, self._start, self._end)
            cross = _cross_product(start, end)
            sector = radius_sq[disc_idx] * np.arctan2(
                cross, start[0] * end[0] + start[1] * end[1]
            )
            np.add.at(
                swept_area,
                disc_idx,
                np.where(
                    inside[pruned],
                    cross + self._bulge[node_idx] * lon_scale[disc_idx],
                    sector,
                ),
            )
            intersects[disc[inside]] = True

            leaves = np.flatnonzero(on_boundary & ~has_children)
            for offset in range(0, len(leaves), _RUNS_PER_BATCH):
                batch = leaves[offset : offset + _RUNS_PER_BATCH]
                disc_idx = disc[batch]
                area, leaf_intersects = _swept_area_in_disc(
                    *next(project(disc_idx, node[batch], self._corners)),
                    radius_sq[disc_idx],
                )
                np.add.at(swept_area, disc_idx, area)
                intersects[disc_idx[leaf_intersects]] = True

            disc = disc[on_boundary & has_children]
            node = node[on_boundary & has_children]
            for parent_idx, child in iter_range_members(
                self._inner[node], self._sizes[node]
            ):
                traverse(disc[parent_idx], child)

        for disc, root_idx in iter_range_members(
            self._first_top[polygon_idx], self._top_count[polygon_idx]
        ):
            traverse(disc, self._tops[root_idx])
        fraction = swept_area / (2 * math.pi * np.maximum(radius_sq, 1e-300))
        fraction = np.where(intersects, fraction, np.rint(fraction))
        return np.where(fraction > _EPSILON, np.minimum(fraction, 1), 0), intersects


def trim_polygons(
    polygons: pa.ListArray, bbox_min: np.ndarray, bbox_max: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Simplify each polygon, preserving its shape within the given box, and return the polygons and their edge counts.

    A vertex is dropped if it lies outside the same sides of the box as both its neighbours.
    """
    rings = polygons.flatten()
    ring_counts = list_lengths(polygons)
    points = rings.flatten().to_numpy().reshape(-1, 2)
    sizes = list_lengths(rings) // 2
    polygon_idx = np.repeat(np.repeat(np.arange(len(polygons)), ring_counts), sizes)
    ring_offsets = sizes_to_offsets(sizes)
    x_side, y_side = (points.T > bbox_max.take(polygon_idx, axis=1)).astype(np.int8) - (
        points.T < bbox_min.take(polygon_idx, axis=1)
    )
    outcode = 3 * x_side + y_side
    keep_mask = (
        (outcode == 0)
        | (outcode != np.roll(outcode, 1))
        | (outcode != np.roll(outcode, -1))
    )
    keep_mask[ring_offsets[:-1]] = keep_mask[ring_offsets[1:] - 1] = True
    ring_offsets = sizes_to_offsets(keep_mask)[ring_offsets]
    edge_counts = np.diff(ring_offsets[sizes_to_offsets(ring_counts)]) - ring_counts
    return (
        as_lists(
            as_lists(points[keep_mask].ravel(), 2 * np.diff(ring_offsets)), ring_counts
        ),
        edge_counts,
    )


def _swept_area_in_disc(
    x: np.ndarray, y: np.ndarray, radius_sq: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return twice the signed area each column of vertices sweeps in a disc at the origin, and whether it intersects."""
    x0 = x[:-1]
    y0 = y[:-1]
    dx = x[1:] - x[:-1]
    dy = y[1:] - y[:-1]
    dist_sq = x * x + y * y
    length_sq = dx * dx + dy * dy + 1e-200
    cross = x0 * dy - y0 * dx
    start_dot = -(x0 * dx + y0 * dy)
    half_chord = np.sqrt(np.maximum(length_sq * radius_sq - cross * cross, 0))
    end_dot = length_sq - start_dot
    # Fractions of each edge before and after the disc; their two angles are summed by complex multiplication.
    before = ((start_dot - half_chord) / length_sq).clip(0, 1)
    after = ((end_dot - half_chord) / length_sq).clip(0, 1)
    entry_dot = dist_sq[:-1] - before * start_dot
    exit_dot = dist_sq[1:] - after * end_dot
    angle = np.arctan2(
        cross * (before * exit_dot + after * entry_dot),
        entry_dot * exit_dot - cross * cross * before * after,
    )
    inside_fraction = (1 - before - after) * (half_chord > 0)
    return (cross * inside_fraction).sum(axis=0) + radius_sq * angle.sum(axis=0), (
        inside_fraction > 0
    ).any(axis=0)


def _split_ranges(
    starts: np.ndarray, counts: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most `chunk_size`, returning the chunk count per range and each chunk's start."""
    chunk_counts = -(-counts // chunk_size)
    return chunk_counts, np.repeat(
        starts, chunk_counts
    ) + chunk_size * positions_within_runs(chunk_counts)


def _cross_product(a, b) -> np.ndarray:
    return a[0] * b[1] - a[1] * b[0]
