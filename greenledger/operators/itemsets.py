"""Level-wise frequent itemset mining over a small vocabulary.

FP-growth sends all baskets containing an item to one task. With a few hundred items that is a fixed
fraction of the data, so it runs out of memory as the data grows. Here baskets stay in their partitions:
each extends the frequent itemsets it contains by one of its later items, and only counts are shuffled
(count distribution; Agrawal and Shafer, 1996).
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    concat,
    count,
    element_at,
    explode,
    lit,
    posexplode,
    sort_array,
    transform,
)

from greenledger.operators.joins import skew_join
from greenledger.operators.sizing import spread
from greenledger.sources.workspace import Scratch, materialize

# Each pass recomputes the extensions of all earlier passes, so checkpoint after this many.
_CHECKPOINT_INTERVAL = 3


def rank_by_rarity(
    baskets: DataFrame, items_col: str, min_baskets: int = 1
) -> tuple[Column, Column]:
    """Return the vocabulary of items in at least `min_baskets` baskets, rarest first, and each basket's sorted ranks.

    A basket's items must be distinct and come from a fixed list small enough to embed in the query plan.
    """
    item_counts = (
        baskets.select(explode(items_col).alias("item")).groupBy("item").count()
    )
    ranked = sorted(
        item_counts.filter(col("count") >= min_baskets)
        .select("count", "item")
        .collect()
    )
    vocabulary = lit([item for _, item in ranked]).cast(
        baskets.schema[items_col].dataType
    )
    ranks = transform(
        items_col, lambda item: array_position(vocabulary, item).cast("int")
    )
    return vocabulary, sort_array(array_remove(ranks, 0))


def frequent_itemsets(
    baskets: DataFrame, items_col: str, min_baskets: int
) -> DataFrame:
    """Return every non-empty itemset in at least `min_baskets` baskets, as sorted `items` with its support count."""
    # Rank rarest first: most frequent itemsets then end in a common item, leaving few candidate extensions.
    vocabulary, ranks = rank_by_rarity(baskets, items_col, min_baskets)
    distinct_baskets = baskets.groupBy(ranks.alias("later")).agg(
        count("*").alias("baskets")
    )
    candidates = materialize(spread(distinct_baskets, "later")).withColumn(
        "itemset", array().cast("array<int>")
    )

    levels, last_checkpoint = [], None
    with Scratch() as scratch:
        for size in itertools.count(1):
            candidates = candidates.select(
                "*", posexplode("later").alias("place", "item")
            ).select(
                F.slice("later", col("place") + 2, F.size("later")).alias("later"),
                "baskets",
                concat("itemset", array("item")).alias("itemset"),
            )
            support_counts = candidates.groupBy("itemset").agg(
                F.sum("baskets").alias("baskets")
            )
            if size == 1:
                levels.append(support_counts)
                continue
            frequent = materialize(support_counts.filter(col("baskets") >= min_baskets))
            levels.append(frequent)
            # Apriori property: an itemset of the next size needs all `size + 1` subsets of this size to be frequent.
            if frequent.count() <= size:
                break
            candidates = skew_join(
                candidates.filter(F.size("later") > 0), frequent, "itemset", "left_semi"
            )
            if size % _CHECKPOINT_INTERVAL == 0:
                candidates = scratch.store(candidates)
                scratch.free(last_checkpoint)
                last_checkpoint = candidates

    item_names = transform("itemset", lambda rank: element_at(vocabulary, rank))
    return reduce(DataFrame.unionByName, levels).select(
        sort_array(item_names).alias("items"), "baskets"
    )
