"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, batched in flat arrays.

A node's children are keyed by their Hamming distance to it, and every node in a child's subtree has that same distance.
By the triangle inequality, a query at distance `d` from a node only needs to follow the edges from `d - radius` to
`d + radius`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from greenledger.operators.arrays import sizes_to_offsets, positions_within_runs

# Edge key = parent index * this stride + distance. A search range never reaches the next parent's edges.
_EDGES_PER_NODE = 256


class Forest(NamedTuple):
    """BK-trees of the given `sizes`, stored contiguously with each tree's root first.

    For each node, `values` holds its fingerprint, `parents` its parent's index within the tree, and `distances` its
    distance to that parent.
    """

    sizes: np.ndarray
    values: np.ndarray
    parents: np.ndarray
    distances: np.ndarray

    @classmethod
    def plant(cls, sizes: np.ndarray, values: np.ndarray) -> "Forest":
        """Build one tree per run of distinct values, level by level. Runs must be non-empty."""
        roots = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
        parents = roots.copy()
        distances = np.zeros(len(values), np.int8)
        pending = np.flatnonzero(positions_within_runs(sizes))
        while len(pending):
            distances[pending] = hamming_distance(
                values[pending], values[parents[pending]]
            )
            edge_keys = parents[pending] * _EDGES_PER_NODE + distances[pending]
            _, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            # The first node with a given edge key becomes the child; the rest descend into its subtree.
            child = pending[first_idx][edge_idx]
            pending, child = pending[child != pending], child[child != pending]
            parents[pending] = child
        return cls(sizes, values, (parents - roots).astype(np.int32), distances)

    def walk(
        self, queries: np.ndarray, tree_idx: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Search each query's tree breadth-first, yielding query indices, node indices and distances for each level.

        The visited nodes are a superset of those within `radius`.
        """
        roots = sizes_to_offsets(self.sizes)[:-1]
        children = np.flatnonzero(positions_within_runs(self.sizes))
        edge_keys = (
            (self.parents + np.repeat(roots, self.sizes)) * _EDGES_PER_NODE
            + self.distances
        )[children]
        order = np.argsort(edge_keys)
        edge_keys = edge_keys[order]
        children = children[order]
        query = np.arange(len(queries))
        node = roots[tree_idx]
        while len(query):
            distance = hamming_distance(queries[query], self.values[node])
            yield query, node, distance
            search_key = node * _EDGES_PER_NODE + distance
            start = np.searchsorted(edge_keys, search_key - radius)
            fan_out = (
                np.searchsorted(edge_keys, search_key + radius, side="right") - start
            )
            query = np.repeat(query, fan_out)
            node = children[np.repeat(start, fan_out) + positions_within_runs(fan_out)]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64))
