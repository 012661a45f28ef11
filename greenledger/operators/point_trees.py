"""Bounding-box tree over one `PointIndex` block, for vectorized spatial queries within a task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from greenledger.operators.arrays import iter_range_members

_LEAF_SIZE = 8
_BRANCHING_FACTOR = 4

# (level, query indices, box indices, distances to each box's farthest corner) -> mask of boxes not to descend into.
PrunePredicate = Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class PointTree:
    """Spatial tree whose boxes hold consecutive runs of `sizes[level]` sorted `points`; level 0 is single points."""

    def __init__(self, points: pa.RecordBatch, axes: Sequence[str]):
        self._axes = axes
        positions = self.positions_of(points)
        indices = np.arange(points.num_rows)
        order, box_size = indices, 1 << (len(indices) - 1).bit_length()
        while box_size > _LEAF_SIZE:
            low, high = _corners(positions[:, order], box_size)
            split_axis = (high - low).argmax(axis=0)[indices // box_size]
            order, box_size = (
                order[np.lexsort((positions[split_axis, order], indices // box_size))],
                box_size // 2,
            )
        self.points = points.take(order)
        self.positions = positions.take(order, axis=1)
        self.sizes = [1, _LEAF_SIZE]
        while self.sizes[-1] < len(indices):
            self.sizes.append(self.sizes[-1] * _BRANCHING_FACTOR)
        self.corners = [_corners(self.positions, box_size) for box_size in self.sizes]

    def positions_of(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the coordinates of a batch of points or queries, with one row per axis."""
        return np.array([batch[axis].to_numpy() for axis in self._axes], float)

    def totals(self, values: np.ndarray) -> list[np.ndarray]:
        """Sum the per-point `values` by box at each level."""
        return [
            np.add.reduceat(values, np.arange(0, len(values), box_size))
            for box_size in self.sizes
        ]

    def walk(
        self,
        queries: pa.RecordBatch,
        search_radius: np.ndarray,
        should_prune: PrunePredicate,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the tree, yielding the pruned boxes and single points within each query's `search_radius`.

        Each batch is a tuple of (level, query indices, box indices, minimum distances). The caller may shrink
        `search_radius` in place during the traversal.
        """
        origins = self.positions_of(queries)

        def visit(level: int, query_idx: np.ndarray, box_idx: np.ndarray):
            origin = origins.take(query_idx, axis=1)
            low = self.corners[level][0].take(box_idx, axis=1) - origin
            high = (
                self.corners[level][1].take(box_idx, axis=1) - origin if level else low
            )
            min_distance = vector_norms(
                np.maximum(np.maximum(low, -high), 0) if level else low
            )
            in_range = min_distance <= search_radius[query_idx]
            query_idx = query_idx[in_range]
            box_idx = box_idx[in_range]
            min_distance = min_distance[in_range]
            if not level:
                yield level, query_idx, box_idx, min_distance
                return
            pruned = should_prune(
                level,
                query_idx,
                box_idx,
                vector_norms(np.maximum(-low, high))[in_range],
            )
            if pruned.any():
                yield level, query_idx[pruned], box_idx[pruned], min_distance[pruned]
            fanout = self.sizes[level] // self.sizes[level - 1]
            query_idx = query_idx[~pruned]
            starts = box_idx[~pruned] * fanout
            for parent, child in iter_range_members(
                starts, np.minimum(fanout, self.corners[level - 1][0].shape[1] - starts)
            ):
                yield from visit(level - 1, query_idx[parent], child)

        return visit(
            len(self.sizes) - 1,
            np.arange(len(search_radius)),
            np.zeros(len(search_radius), np.int64),
        )


def sum_within(
    tree: PointTree, queries: pa.RecordBatch, sums: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the points within each query's `reach` into one row; points beyond `lump_within` get individual rows."""
    limits = [name for name in ("reach", "lump_within") if name in queries.schema.names]
    limits = np.array(
        [queries[name].to_numpy(zero_copy_only=False) for name in limits], float
    )
    search_radius = limits[0]
    agg_radius = np.fmin.reduce(limits)
    origins = tree.positions_of(queries)
    point_structs = tree.points.drop_columns(sums).to_struct_array()

    def build_batch(
        query_idx: np.ndarray,
        values: list[pa.Array],
        point_idx: np.ndarray,
        distance: np.ndarray,
    ) -> pa.RecordBatch:
        columns = [
            *queries.take(query_idx).columns,
            *values,
            point_structs.take(point_idx),
            distance,
        ]
        return pa.record_batch(
            columns, [*queries.schema.names, *sums, "point", "distance"]
        )

    values = [tree.points[name] for name in sums]
    terms = [
        term
        for value in values
        for term in (value.fill_null(0), value.is_valid().cast(pa.int64()))
    ]
    box_totals = [tree.totals(term.to_numpy(zero_copy_only=False)) for term in terms]
    totals = [np.zeros(len(agg_radius), by_level[0].dtype) for by_level in box_totals]
    sample_idx = np.full(len(agg_radius), -1)
    matches = tree.walk(
        queries,
        search_radius,
        lambda level, query_idx, box_idx, max_distance: max_distance
        <= agg_radius[query_idx],
    )
    for level, query_idx, box_idx, distance in matches:
        unaggregated = distance > agg_radius[query_idx]
        if unaggregated.any():
            point_idx = box_idx[unaggregated]
            yield build_batch(
                query_idx[unaggregated],
                [value.take(point_idx) for value in values],
                point_idx,
                distance[unaggregated],
            )
            query_idx, box_idx = query_idx[~unaggregated], box_idx[~unaggregated]
        sample_idx[query_idx] = box_idx * tree.sizes[level]
        for total, by_level in zip(totals, box_totals):
            np.add.at(total, query_idx, by_level[level][box_idx])
    matched = np.flatnonzero(sample_idx >= 0)
    column_totals = zip(values, totals[::2], totals[1::2])
    aggregates = [
        pa.array(total[matched], value.type, mask=num_valid[matched] == 0)
        for value, total, num_valid in column_totals
    ]
    yield build_batch(
        matched,
        aggregates,
        sample_idx[matched],
        vector_norms(tree.positions[:, sample_idx[matched]] - origins[:, matched]),
    )


def offer_nearest(
    tree: PointTree, queries: pa.RecordBatch, label: str, slack: float
) -> Iterator[pa.RecordBatch]:
    """Yield nearest-neighbour candidates within `_reach`, including all within `slack` of the minimum distance."""
    search_radius = queries["_reach"].to_numpy().copy()
    query_rows = queries.drop_columns("_reach")

    def shrink_radius(
        level: int, query_idx: np.ndarray, box_idx: np.ndarray, max_distance: np.ndarray
    ) -> np.ndarray:
        np.minimum.at(search_radius, query_idx, max_distance + slack)
        return np.zeros(len(query_idx), bool)

    for level, query_idx, point_idx, distance in tree.walk(
        queries, search_radius, shrink_radius
    ):
        shrink_radius(level, query_idx, point_idx, distance)
        in_range = distance <= search_radius[query_idx]
        candidates = query_rows.take(query_idx[in_range]).append_column(
            label, tree.points[label].take(point_idx[in_range])
        )
        yield candidates.append_column("distance", pa.array(distance[in_range]))


def vector_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norms of vectors stored with one row per axis."""
    return np.sqrt((vectors * vectors).sum(axis=0))


def _corners(positions: np.ndarray, box_size: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, positions.shape[1], box_size)
    return np.minimum.reduceat(positions, starts, axis=1), np.maximum.reduceat(
        positions, starts, axis=1
    )
