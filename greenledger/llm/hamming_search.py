"""Hamming-distance similarity search over 64-bit fingerprints, using one BK-tree per shard.

A shard holds the fingerprints that share the same `bits` under a `mask`. A shard too large for one tree is split by
partitioning its remaining bits into `radius + 1` blocks and creating a shard for each value of each block. By the
pigeonhole principle, two fingerprints within the radius match on a whole block, so they still share a shard. Splitting
repeats until every shard fits, however skewed the data is. Each fingerprint then probes only the trees of its own
shards, with no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    lit,
    sort_array,
    struct,
    transform,
)

from greenledger.llm.bk_trees import Forest
from greenledger.llm.columns import evaluate_once
from greenledger.operators.arrays import (
    as_lists,
    map_batches,
    list_lengths,
    slice_batches_by_weight,
)
from greenledger.operators.sizing import fits_broadcast
from greenledger.sources.workspace import Scratch

BITS = 64
MAX_TREE_NODES = 1024

_SHARD_KEYS = ["mask", "bits"]
# Trees are batched so that their probes make at most this many node visits per batch.
_VISITS_PER_BATCH = 1 << 20


def hamming_links(
    fingerprints: DataFrame,
    radius: int,
    scratch: Scratch,
    max_nodes: int = MAX_TREE_NODES,
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components of fingerprints within Hamming distance `radius`.

    The `fingerprint` column must hold distinct longs. At most one edge is emitted per tree node, so a dense cluster is
    never expanded into all its pairs. The trees are broadcast if their stored size is within the session's broadcast
    threshold. Otherwise each is sent only to the task that has its probes. `max_nodes` does not affect the components.
    """
    if radius < 0 or max_nodes < 2**radius:
        raise ValueError(
            "The radius must not be negative, and a tree must hold 2 ** radius fingerprints"
        )
    members = shard_fingerprints(fingerprints, radius, max_nodes, scratch)
    shards = scratch.store(
        members.groupBy(*_SHARD_KEYS).agg(
            sort_array(collect_list("fingerprint")).alias("probes")
        )
    )
    trees = scratch.store(_build_trees(shards))
    return _search_trees(
        shards.join(broadcast(trees) if fits_broadcast(trees) else trees, _SHARD_KEYS),
        radius,
    )


def shard_fingerprints(
    fingerprints: DataFrame, radius: int, max_nodes: int, scratch: Scratch
) -> DataFrame:
    """Assign each `fingerprint` to its shards (`mask`, `bits`), each of which has two to `max_nodes` members."""
    value = col("fingerprint")
    # Avoid a literal, which the optimizer would remove from the join keys.
    zero = value.bitwiseAND(0)
    members = fingerprints.select(zero.alias("mask"), zero.alias("bits"), value)
    final_shards = []
    while True:
        sizes = scratch.store(
            members.groupBy(*_SHARD_KEYS).count().filter(col("count") > 1)
        )
        final_shards.append(
            members.join(
                sizes.filter(col("count") <= max_nodes), _SHARD_KEYS, "left_semi"
            )
        )
        if (oversized := sizes.filter(col("count") > max_nodes)).isEmpty():
            return reduce(DataFrame.unionByName, final_shards).distinct()
        splits = scratch.store(
            _compute_split_masks(
                members.join(scratch.store(oversized), _SHARD_KEYS, "left_semi"), radius
            )
        )
        exploded = members.join(splits, _SHARD_KEYS).select(
            explode("masks").alias("mask"), value
        )
        members = scratch.store(
            exploded.select(
                "mask", value.bitwiseAND(col("mask")).alias("bits"), value
            ).distinct()
        )


def _compute_split_masks(members: DataFrame, radius: int) -> DataFrame:
    """Compute each shard's split `masks`, assigning bits round-robin, most balanced first, so every block splits it."""
    bit_counts = array(*(F.sum(getbit("fingerprint", lit(bit))) for bit in range(BITS)))
    shards = members.groupBy(*_SHARD_KEYS).agg(
        count("*").alias("count"), bit_counts.alias("ones")
    )
    bit_skew = transform(
        "ones",
        lambda n_set, bit: struct(F.abs(2 * n_set - col("count")), bit.alias("bit")),
    )
    masks_sql = f"""transform(sequence(0, {radius}), block -> aggregate(
        filter(by_evenness, (bit, place) -> place % {radius + 1} = block), mask, (own, bit) -> own | shiftleft(1L, bit)
    ))"""
    with_bit_order = shards.withColumn(
        "by_evenness", evaluate_once(sort_array(bit_skew)["bit"])
    )
    return with_bit_order.select(*_SHARD_KEYS, expr(masks_sql).alias("masks"))


def _build_trees(shards: DataFrame) -> DataFrame:
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_weight(
            batches, lambda rows: list_lengths(rows["probes"]), _VISITS_PER_BATCH
        ):
            forest = Forest.plant(
                list_lengths(batch["probes"]), batch["probes"].flatten().to_numpy()
            )
            arrays = {
                name: as_lists(getattr(forest, name), forest.sizes)
                for name in Forest._fields[1:]
            }
            yield pa.record_batch(
                {"mask": batch["mask"], "bits": batch["bits"], **arrays}
            )

    schema = "mask long, bits long, values array<long>, parents array<int>, distances array<byte>"
    return map_batches(shards, build, schema)


def _search_trees(trees_with_probes: DataFrame, radius: int) -> DataFrame:
    def max_visits(batch: pa.RecordBatch) -> np.ndarray:
        return list_lengths(batch["probes"]) * list_lengths(batch["values"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_weight(batches, max_visits, _VISITS_PER_BATCH):
            probes, *node_arrays = (
                batch[name].flatten().to_numpy()
                for name in ("probes", *Forest._fields[1:])
            )
            forest = Forest(list_lengths(batch["values"]), *node_arrays)
            values, value_ids = np.unique(
                np.concatenate([probes, forest.values]), return_inverse=True
            )
            roots = np.arange(len(values))
            tree_ids = np.repeat(
                np.arange(batch.num_rows), list_lengths(batch["probes"])
            )
            for probe, node, distance in forest.walk(probes, tree_ids, radius):
                in_radius = distance <= radius
                roots = _merge_components(
                    roots,
                    value_ids[probe[in_radius]],
                    value_ids[len(probes) + node[in_radius]],
                )
            non_root = values != values[roots]
            yield pa.record_batch({"a": values[non_root], "b": values[roots][non_root]})

    return map_batches(trees_with_probes, search, "a long, b long")


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each element's union-find root: the smallest member of its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
