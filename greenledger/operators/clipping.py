"""NumPy routines for closed longitude/latitude paths within a task: grid clipping and spherical area calculation."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from greenledger.functions.geometry import EARTH_RADIUS_M
from greenledger.operators.arrays import (
    as_lists,
    sizes_to_offsets,
    positions_within_runs,
    list_lengths,
)


class Paths(NamedTuple):
    """Closed paths stored as concatenated `points` with vertex counts in `sizes`. The interior is on the left."""

    points: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, coordinates: pa.ListArray) -> Self:
        """Build paths from Arrow lists of interleaved longitudes and latitudes."""
        return cls(
            coordinates.flatten().to_numpy().reshape(-1, 2),
            list_lengths(coordinates) // 2,
        )

    def as_lists(self) -> pa.ListArray:
        """Convert to Arrow lists of interleaved coordinates; the inverse of `of`."""
        return as_lists(self.points.ravel(), 2 * self.sizes)

    def take(self, indices: np.ndarray) -> Self:
        """Return the paths at the given indices."""
        sizes = self.sizes[indices]
        return Paths(
            self.points[
                np.repeat(sizes_to_offsets(self.sizes)[indices], sizes)
                + positions_within_runs(sizes)
            ],
            sizes,
        )

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the paths. IDs are less than the path count and shared only by identical paths."""
        buffers = [
            None,
            pa.py_buffer(16 * sizes_to_offsets(self.sizes)),
            pa.py_buffer((self.points + 0.0).ravel()),
        ]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(self.sizes), buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def cells(self, cell_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's first grid cell and cell span per axis, given one square cell size per path."""
        starts = sizes_to_offsets(self.sizes)[:-1]
        first_cell = np.floor(
            np.minimum.reduceat(self.points, starts) / cell_sizes[:, None]
        ).astype(np.int64)
        return (
            first_cell,
            np.ceil(
                np.maximum.reduceat(self.points, starts) / cell_sizes[:, None]
            ).astype(np.int64)
            - first_cell,
        )

    def cut(self, cell_sizes: np.ndarray) -> tuple[Self, np.ndarray]:
        """Clip each path to its grid cells, returning the parts and the source path index of each part.

        Cell sizes must be powers of two so that grid line coordinates are exact in floating point.
        """
        parts, path_idx = self, np.arange(len(self.sizes))
        for axis in (0, 1):
            while True:
                first_cell, span = (
                    cells[:, axis] for cells in parts.cells(cell_sizes[path_idx])
                )
                if not (span > 1).any():
                    break
                lines = (first_cell + np.where(span > 1, span // 2, 2)) * cell_sizes[
                    path_idx
                ]
                points, sizes = map(
                    np.concatenate,
                    zip(*(parts._clip(axis, lines, side) for side in (-1, 1))),
                )
                parts, path_idx = (
                    Paths(points, sizes[sizes > 0]),
                    np.tile(path_idx, 2)[sizes > 0],
                )
        return parts, path_idx

    def areas(self) -> np.ndarray:
        """Return the area enclosed by each path, in square metres."""
        (x0, y0), (x1, y1) = self.points.T, self._ends().T
        starts = sizes_to_offsets(self.sizes)[:-1]
        return np.add.reduceat(
            _swept_area(
                (x0 + x1) / 2 - np.repeat(x0[starts], self.sizes), x1 - x0, y0, y1
            ),
            starts,
        )

    def covered_area(self) -> float:
        """Return the area of the union of the paths, in square metres. Intended for a small number of paths.

        Uses slab decomposition: between consecutive vertex or intersection latitudes, west-to-east edge order is fixed.
        """
        ends = self._ends()
        non_horizontal = self.points[:, 1] != ends[:, 1]
        (x0, y0), (x1, y1) = self.points[non_horizontal].T, ends[non_horizontal].T
        dx, dy = x1 - x0, y1 - y0
        with np.errstate(all="ignore"):
            fraction = ((x0 - x0[:, None]) * dy - (y0 - y0[:, None]) * dx) / (
                dx[:, None] * dy - dy[:, None] * dx
            )
        on_edge = (fraction > 0) & (fraction < 1)
        edge_i, edge_j = np.nonzero(np.triu(on_edge & on_edge.T))
        latitudes = np.unique(
            np.concatenate([y0, y1, y0[edge_i] + fraction[edge_i, edge_j] * dy[edge_i]])
        )

        start_slab, stop_slab = (
            np.searchsorted(latitudes, bound(y0, y1))
            for bound in (np.minimum, np.maximum)
        )
        edge = np.repeat(np.arange(len(dx)), stop_slab - start_slab)
        slab = start_slab[edge] + positions_within_runs(stop_slab - start_slab)
        south = latitudes[slab]
        north = latitudes[slab + 1]
        slope = (dx / dy)[edge]
        mid_x = (
            x0[edge]
            - self.points[0, 0]
            + slope * ((south - y0[edge]) + (north - south) / 2)
        )
        sweep_order = np.lexsort((mid_x, slab))
        inside = np.cumsum(-np.sign(dy[edge[sweep_order]])) > 0
        boundary_sign = -np.diff(inside.astype(int), prepend=0)
        return float(
            (
                boundary_sign
                * _swept_area(mid_x, slope * (north - south), south, north)[sweep_order]
            ).sum()
        )

    def _ends(self) -> np.ndarray:
        offsets = sizes_to_offsets(self.sizes)
        next_idx = np.arange(1, len(self.points) + 1)
        next_idx[offsets[1:] - 1] = offsets[:-1]
        return self.points[next_idx]

    def _clip(self, axis: int, lines: np.ndarray, side: int) -> Self:
        """Clip each path to one side of its line (Sutherland and Hodgman, 1974). Clipped paths may be empty."""
        starts = self.points
        ends = self._ends()
        line = np.repeat(lines, self.sizes)
        inside = side * (starts[:, axis] - line) > 0
        crossing = inside != (side * (ends[:, axis] - line) > 0)
        start = starts[crossing]
        end = ends[crossing]
        line = line[crossing]
        intersections = (
            start
            + (end - start)
            * ((line - start[:, axis]) / (end[:, axis] - start[:, axis]))[:, None]
        )
        intersections = np.clip(
            intersections, np.minimum(start, end), np.maximum(start, end)
        )
        intersections[:, axis] = line
        offsets = sizes_to_offsets(inside.astype(np.int64) + crossing)
        points = np.empty((offsets[-1], 2))
        points[offsets[:-1][inside]], points[offsets[1:][crossing] - 1] = (
            starts[inside],
            intersections,
        )
        return Paths(points, np.diff(offsets[sizes_to_offsets(self.sizes)]))


def _swept_area(
    mid_x: np.ndarray, dx: np.ndarray, start_lat: np.ndarray, end_lat: np.ndarray
) -> np.ndarray:
    """Return the signed area between each edge and the meridian `mid_x` degrees west of its midpoint."""
    mid_lat = np.radians(start_lat + end_lat) / 2
    half_dlat = np.radians(end_lat - start_lat) / 2
    slope_term = np.sin(mid_lat) * (np.sinc(half_dlat / np.pi) - np.cos(half_dlat))
    return EARTH_RADIUS_M**2 * np.radians(
        2 * mid_x * np.cos(mid_lat) * np.sin(half_dlat) - dx * slope_term
    )
