"""Connected components of an undirected graph.

The graph is shrunk by randomized contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each pass labels every node with the lowest-hash node among itself and its
neighbours, which removes a constant fraction of the nodes even on a long path. A pass is one aggregation
and two lookup joins, so neither a high-degree node nor a giant component ends up in a single task.
"""

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from greenledger.operators.joins import skew_join
from greenledger.sources.workspace import Scratch

# Contraction stops once the remaining edges fit comfortably in a single task.
REMAINDER_LINKS = 200_000


def shared_value_links(df: DataFrame, node: str, value: str) -> DataFrame:
    """Return edges (`a`, `b`) from each node to the smallest node with the same value: a star graph, not all pairs."""
    hubs = df.groupBy(value).agg(F.min(node).alias("b"), F.max(node).alias("last"))
    shared_values = hubs.filter(F.col("b") != F.col("last")).drop("last")
    return skew_join(df, shared_values, value).select(F.col(node).alias("a"), "b")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct `node` with the smallest node in its component (`group`) and the `group_size`.

    `links` holds undirected edges between `nodes` in columns `a` and `b`, and may contain duplicates.
    """
    return (
        nodes.select("node")
        .distinct()
        .join(components_from_links(links, Scratch()), "node", "left")
        .select("node", coalesce("group", "node").alias("group"), "group_size")
        .fillna({"group_size": 1})
    )


def components_from_links(links: DataFrame, output_scratch: Scratch) -> DataFrame:
    """Compute `connected_components` for non-isolated nodes. The result reads from a table in `output_scratch`."""
    with Scratch() as scratch:
        links = scratch.store(_deduplicate_links(links))
        leaders_by_pass = []
        for seed in itertools.count():
            leaders = scratch.store(_choose_leaders(links, seed))
            leaders_by_pass.append(leaders)
            links, stale_df = (
                scratch.store(
                    _deduplicate_links(
                        _relabel(_relabel(links, "a", leaders), "b", leaders)
                    )
                ),
                links,
            )
            scratch.free(stale_df)
            if links.count() <= REMAINDER_LINKS:
                break

        # Propagate labels back through the passes so that every linked node maps to its component's leader.
        leaders = _union_find_components(links)
        for pass_leaders in reversed(leaders_by_pass):
            leaders, stale_df = (
                output_scratch.store(_relabel(pass_leaders, "leader", leaders)),
                leaders,
            )
            output_scratch.free(stale_df)

    components = leaders.groupBy("leader").agg(
        F.min("node").alias("group"), count("*").alias("group_size")
    )
    return skew_join(leaders, components, "leader").drop("leader")


def _deduplicate_links(links: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    without_loops = links.filter(F.col("a") != F.col("b"))
    return without_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Map each linked `node` to its `leader` for this pass: the lowest-hash node among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), col).alias("hash"), F.col(col).alias("node"))
        for col in ("a", "b")
    ]
    candidates = links.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their leaders, leaving unmatched nodes unchanged."""
    lookup = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    return (
        skew_join(df, lookup, column, "left")
        .withColumn(column, coalesce("_leader", column))
        .drop("_leader")
    )


def _union_find_components(links: DataFrame) -> DataFrame:
    """Assign one `leader` per component using union-find. The caller must check that the graph fits in one task."""
    schema = links.select(F.col("a").alias("node"), F.col("b").alias("leader")).schema

    def run_union_find(batches):
        parent, node_type = {}, None

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch.schema.field("a").type
            for a, b in zip(
                batch.column("a").to_pylist(), batch.column("b").to_pylist()
            ):
                parent[find_root(a)] = find_root(b)
        if parent:
            columns = [list(parent), [find_root(node) for node in parent]]
            yield pa.record_batch(
                [pa.array(column, node_type) for column in columns],
                names=["node", "leader"],
            )

    return links.coalesce(1).mapInArrow(run_union_find, schema)
