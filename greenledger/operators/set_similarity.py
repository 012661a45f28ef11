"""An exact Jaccard self-join of sets over a small vocabulary.

Each set is sorted by ascending item frequency. If at most `spare` of a set's items may be missing
from a matching set, then the first `n` items the two share lie among its first `spare + n`. The
`n`-item subsets of that prefix therefore serve as signatures, and similar sets always share one
(the generalized prefix filter of Wang, Li and Feng, 2012). Classic single-item signatures would make
a constant fraction of all pairs candidates when there are only a few hundred distinct items.
"""

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from greenledger.operators.components import connected_components
from greenledger.operators.itemsets import rank_by_rarity
from greenledger.operators.joins import skew_join
from greenledger.operators.sizing import spread
from greenledger.sources.workspace import Scratch, materialize

# Larger sets use shorter signatures, to stay within roughly SIGNATURES_PER_SET signatures each.
# Both settings only trade signature count against candidate count; they do not affect the result.
LONGEST_SIGNATURE = 5
SIGNATURES_PER_SET = 256
# For limits up to 1,000, Spark applies the window group limit within each task before the shuffle.
_PIVOTS_BY_ROUND = (1, 16, 256, 1000)


def similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least `threshold`.

    `sets` has a unique `set_id` and a non-empty array of distinct `items`; deduplicate identical sets first.
    Each pair is returned once, as `set_a` and `set_b`, with its intersection size (`shared`) and `similarity`.
    """
    ordered = _sort_items_by_frequency(sets)
    size = col("size")
    # The smaller set of a pair determines the signature length and needs a shorter prefix.
    index_sets = ordered.withColumns(
        {
            "length": _signature_length(size, threshold),
            "spare": size - _min_overlap(size, 2 * threshold / (1 + threshold)),
        }
    )
    matches = skew_join(
        _probe_signatures(ordered, threshold).toDF("signature", "set_b", "size_b"),
        materialize(_signatures(index_sets).toDF("signature", "set_a", "size_a")),
        "signature",
        many_to_many=True,
    )
    return _verified(
        matches.filter(struct("size_a", "set_a") < struct("size_b", "set_b")),
        ordered,
        threshold,
    )


def similar_set_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the `connected_components` of the `similar_sets` graph without enumerating all of its pairs.

    Each round picks a few pivots per signature bucket, compares them with the bucket's members from other groups,
    and removes them. A bucket is done once all its sets are in one group. The first pivots thus resolve any number
    of near-duplicates, while later rounds use more pivots to process the remaining dissimilar sets.
    """
    ordered = _sort_items_by_frequency(sets)
    nodes = sets.select(col("set_id").alias("node"))
    groups = nodes.select(
        "node", col("node").alias("group"), lit(1).cast("long").alias("group_size")
    )
    # Pick pivots from the smallest groups, since members of a large group are not compared with each other.
    pivot_order = struct(
        "group_size", xxhash64("node").alias("draw"), "node", "group", "size"
    )
    rank = row_number().over(Window.partitionBy("signature").orderBy("turn"))

    with Scratch() as scratch:
        members, stale_dfs = (
            _probe_signatures(ordered, threshold).toDF("signature", "node", "size"),
            (),
        )
        for num_pivots in itertools.chain(
            _PIVOTS_BY_ROUND, itertools.repeat(_PIVOTS_BY_ROUND[-1])
        ):
            members = scratch.store(
                members.join(groups, "node").select(
                    "signature", pivot_order.alias("turn")
                )
            )
            buckets = members.groupBy("signature").agg(
                (F.min("turn.group") < F.max("turn.group")).alias("divided")
            )
            ranked = members.withColumn("rank", rank).filter(col("rank") <= num_pivots)
            pivots = ranked.groupBy("signature").agg(
                collect_list("turn").alias("pivots"), F.max("turn").alias("end")
            )
            pivots = scratch.store(
                pivots.join(buckets.filter("divided"), "signature", "left_semi")
            )
            scratch.free(*stale_dfs)
            if pivots.isEmpty():
                return groups

            joined, stale_dfs = skew_join(members, pivots, "signature"), (
                members,
                pivots,
            )
            pairs = joined.withColumn("pivot", explode("pivots")).filter(
                "pivot < turn AND pivot.group != turn.group"
            )
            pairs = pairs.select("pivot.node", "pivot.size", "turn.node", "turn.size")
            edges = scratch.store(
                _verified(
                    pairs.toDF("set_a", "size_a", "set_b", "size_b"), ordered, threshold
                )
            )
            if not edges.isEmpty():
                existing_edges = groups.select("node", "group").toDF("a", "b")
                groups = connected_components(
                    nodes, existing_edges.union(edges.select("set_a", "set_b"))
                )
            members = joined.filter(col("turn") > col("end")).select(
                "signature", "turn.node", "turn.size"
            )


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    _, ranks = rank_by_rarity(sets, "items")
    return materialize(
        sets.select("set_id", F.size("items").alias("size"), ranks.alias("items"))
    )


def _probe_signatures(ordered: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate signatures of every length that a matching set of equal or smaller size may require."""
    size = col("size")
    lengths = transform(
        sequence(_min_overlap(size, threshold), size),
        lambda other_size: _signature_length(other_size, threshold),
    )
    prefix_cols = {
        "length": explode(array_distinct(lengths)),
        "spare": size - _min_overlap(size, threshold),
    }
    return _signatures(spread(ordered, "set_id").withColumns(prefix_cols))


def _verified(
    candidates: DataFrame, ordered: DataFrame, threshold: Fraction
) -> DataFrame:
    """Deduplicate the candidate pairs and keep those that meet the Jaccard `threshold`."""
    size_filter = least("size_a", "size_b") >= _min_overlap(
        greatest("size_a", "size_b"), threshold
    )
    pairs = candidates.filter(size_filter).select("set_a", "set_b").distinct()
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            ordered.select("set_id", "items").toDF(f"set_{side}", f"items_{side}"),
            f"set_{side}",
        )
    overlap = F.size(array_intersect("items_a", "items_b")).cast("long")
    union_size = F.size("items_a") + F.size("items_b") - overlap
    return pairs.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    ).select(
        "set_a",
        "set_b",
        overlap.alias("shared"),
        (overlap / union_size).alias("similarity"),
    )


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    """Return the minimum number of items needed to cover `ratio` of a set."""
    return ceil(size * ratio.numerator / ratio.denominator).cast("int")


def _signature_length(size: Column, threshold: Fraction) -> Column:
    """Return the signature length for pairs whose smaller set has the given `size`."""
    min_overlap = _min_overlap(size, threshold)
    length = lit(1)
    for n in range(2, LONGEST_SIGNATURE + 1):
        skip_limit = next(
            skips
            for skips in itertools.count()
            if math.comb(skips + n, n) > SIGNATURES_PER_SET
        )
        length = when(size - min_overlap < skip_limit, n).otherwise(length)
    return least(length, min_overlap)


def _signatures(sets: DataFrame) -> DataFrame:
    """Hash every combination of `length` items from each set's prefix of `spare + length` items."""
    subsets = sets.withColumns({"at": lit(0), "signature": xxhash64("length")})
    pos = col("at")
    for step in range(1, LONGEST_SIGNATURE + 1):
        positions = when(
            col("length") >= step, sequence(pos + 1, col("spare") + step)
        ).otherwise(array(pos))
        subsets = subsets.withColumn("at", explode(positions))
        subsets = subsets.withColumn(
            "signature", xxhash64("signature", element_at("items", pos))
        )
    return subsets.select("signature", "set_id", "size")
