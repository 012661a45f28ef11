"""BagMinHash signatures for multisets of word shingles (Ertl, 2018).

An element of weight `w` is modelled as unit levels 1 to `w`, each with its own Poisson process whose points are
assigned to random signature positions. Each position keeps its minimum arrival time, so the probability that two bags
match at a position is exactly their weighted Jaccard similarity.

Two optimizations make this fast. First, levels are hierarchical: one process covers each of the ranges (0, 1], (1, 2],
(2, 4], (4, 8] and so on, and random bits bisect the range to assign each point to a single level. Weight `w` therefore
needs about log2(w) processes. Second, a process stops early once it exceeds the signature's maximum, which for most
elements of a long text happens at the first point.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from greenledger.llm.batches import Words, splitmix64
from greenledger.operators.arrays import positions_within_runs

# Layout of each point's 64 random bits. Weights up to 2 ** (LEVEL_BITS + 1) are represented exactly;
# larger ones are discretised to one part in 2 ** LEVEL_BITS.
GAP_BITS, LEVEL_BITS, PLACE_BITS = 32, 18, 14
# The increment of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_AT_A_TIME = 1024


class Bag(NamedTuple):
    """A multiset, stored as the sorted hashes of its distinct elements and their counts."""

    elements: np.ndarray
    weights: np.ndarray

    def size(self) -> int:
        """Return the number of elements, including duplicates."""
        return int(self.weights.sum())

    def digest(self) -> bytes:
        """Return a 128-bit hash of the bag's contents."""
        return xxhash.xxh3_128_digest(self.elements.tobytes() + self.weights.tobytes())

    def units(self) -> np.ndarray:
        """Return one hash per element occurrence, which reduces multiset intersection to set intersection."""
        return (
            np.repeat(self.elements, self.weights)
            + positions_within_runs(self.weights).view(np.uint64) * _STEP
        )


def build_shingle_bags(texts: pa.Array, width: int) -> list[Bag]:
    """Build a bag of `width`-word shingles per text. A shorter text gives one shingle, or none if it has no words."""
    words = Words.of(texts)
    hashes = words.shingle_hashes(width)
    return [
        Bag(
            *np.unique(
                hashes[start : min(end, max(end - width, start) + 1)],
                return_counts=True,
            )
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def minhash_signatures(bags: Sequence[Bag], length: int) -> np.ndarray:
    """Compute one signature of `length` values per bag, independently of the other bags."""
    if not 0 < length <= 1 << PLACE_BITS:
        raise ValueError(f"A signature has between 1 and {1 << PLACE_BITS} values")
    bag_idx, seed, rate, coverage = _build_level_ranges(bags)
    min_times = np.full((len(bags), length), np.inf)
    last_time, num_drawn = np.zeros(len(bag_idx)), 0
    while len(bag_idx):
        # Grow the batch size geometrically, since the few processes of a short text must fill every position.
        batch_size = num_drawn // 2 + 1
        bits = splitmix64(
            seed[:, None]
            + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
            * _STEP
        )
        gap = -np.log(
            (_extract_bit_field(bits, LEVEL_BITS + PLACE_BITS, GAP_BITS) + 0.5)
            / (1 << GAP_BITS)
        )
        times = last_time[:, None] + np.cumsum(gap, axis=1) / rate[:, None]
        within_weight = _extract_bit_field(bits, PLACE_BITS, LEVEL_BITS) < coverage[
            :, None
        ] * (1 << LEVEL_BITS)
        flat_idx = bag_idx[:, None] * length + (
            _extract_bit_field(bits, 0, PLACE_BITS) * length >> PLACE_BITS
        )
        np.minimum.at(
            min_times.reshape(-1), flat_idx[within_weight], times[within_weight]
        )

        active = np.flatnonzero(times[:, -1] < min_times.max(axis=1)[bag_idx])
        bag_idx, seed, rate, coverage = (
            values[active] for values in (bag_idx, seed, rate, coverage)
        )
        last_time = times[active, -1]
        num_drawn = num_drawn + batch_size
    # Round to float32 so that signatures match across machines whose logarithms differ in the last digit.
    return min_times.astype(np.float32).view(np.uint32)


def intersection_sizes(bags: Sequence[Bag]) -> np.ndarray:
    """Compute exact pairwise multiset intersection sizes for non-empty bags; the diagonal holds the bag sizes.

    Units that occur in the same set of bags, such as those of a shared passage, are collapsed into one weighted column
    of a matrix product.
    """
    sizes = [bag.size() for bag in bags]
    bag_idx = np.repeat(np.arange(len(bags)), sizes)
    units, unit_idx = np.unique(
        np.concatenate([bag.units() for bag in bags]), return_inverse=True
    )
    membership_hash = np.zeros(len(units), np.uint64)
    np.add.at(membership_hash, unit_idx, splitmix64(bag_idx.view(np.uint64) + _STEP))
    _, column_idx, column_weights = np.unique(
        membership_hash, return_inverse=True, return_counts=True
    )
    column_idx = column_idx[unit_idx]
    intersections = np.zeros((len(bags), len(bags)))
    for start in range(0, len(column_weights), _COLUMNS_AT_A_TIME):
        chunk_weights = column_weights[start : start + _COLUMNS_AT_A_TIME]
        in_chunk = (column_idx >= start) & (column_idx < start + len(chunk_weights))
        membership = np.zeros((len(bags), len(chunk_weights)))
        membership[bag_idx[in_chunk], column_idx[in_chunk] - start] = 1
        intersections += (membership * chunk_weights) @ membership.T
    return intersections.astype(np.int64)


def _build_level_ranges(bags: Sequence[Bag]) -> tuple[np.ndarray, ...]:
    """Return the bag index, seed, width and fraction covered by the weight for each level range of each element."""
    elements, weights = (np.concatenate(part) for part in zip(*bags))
    bag_idx = np.repeat(np.arange(len(bags)), [len(bag.elements) for bag in bags])
    num_ranges = np.frexp(weights - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(elements)), num_ranges)
    range_idx = positions_within_runs(num_ranges)
    lower_bound = (1 << range_idx) >> 1
    width = np.maximum(lower_bound, 1)
    seed = splitmix64(elements[element_idx] + range_idx.view(np.uint64) * _STEP)
    return (
        bag_idx[element_idx],
        seed,
        width,
        (weights[element_idx] - lower_bound) / width,
    )


def _extract_bit_field(bits: np.ndarray, shift: int, width: int) -> np.ndarray:
    return (bits.view(np.int64) >> shift) & ((1 << width) - 1)
