"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Compute a BagMinHash signature for each text, and deduplicate texts with identical shingle bags.
2. Put texts that match on an LSH band in the same bucket. Bands cannot separate the texts in a hot bucket (flagged
   `crowded`), so those are matched with each other using the exact signatures from `crowds` instead.
3. Near duplicates share most of their buckets, so merge all buckets with the same best-connected member into one
   candidate set (`circle`) centered on that member.
4. Verify each candidate set exactly in one task. Large sets are split into blocks that each include the center, which
   resolves any number of mutual duplicates in linear time. Members left outside the set's largest cluster are then
   compared with the rest, one pair of blocks at a time.

Buckets are never capped, document pairs are never materialized as rows, and a task emits at most one edge per text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from greenledger.llm.bag_minhash import (
    intersection_sizes,
    build_shingle_bags,
    minhash_signatures,
)
from greenledger.llm.batches import band_keys, slice_batches_by_bytes
from greenledger.llm.crowds import hot_bucket_signatures
from greenledger.llm.sifting import split_by_key_bitmap
from greenledger.operators.arrays import map_batches
from greenledger.operators.components import components_from_links
from greenledger.operators.sizing import spread
from greenledger.sources.workspace import Scratch, materialize

# A candidate set is first split into up to this many blocks; blocks then grow to this multiple of their base size.
_BLOCK_GROWTH = 16
_BLOCK_SHINGLES = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    `miss_rate` is the probability that a pair exactly at `threshold` shares no band; it drops sharply for more similar
    pairs. A bucket with more than `crowd_docs` documents is hot, and a candidate set of up to `block_docs` documents is
    verified as a single block. Neither setting affects recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-4
    crowd_docs: int = 16
    block_docs: int = 64

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so rounding cannot exclude a pair right at the threshold."""
        return Fraction(str(self.threshold))

    @property
    def bands(self) -> int:
        """The minimum number of bands that satisfies `miss_rate`."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, its cluster's `class_id`, and a `kept` flag marking the cluster's representative.

    A cluster is a connected component of near duplicates, identified by its smallest ID. A text shorter than one
    shingle only matches texts with the same words, and all texts without words, including null, form one cluster.
    Keys are integers, and rows with the same key are treated as versions of one document. Rows with a null key are
    excluded from matching and kept with a null `class_id`. Texts are never truncated, empty input gives an empty
    result, and other columns are dropped.
    """
    rows = docs.select(
        col(key).cast("long").alias("node"), col(text).cast("string").alias("text")
    )
    # Materialize every lookup table below so Spark can use its size to choose a broadcast join or split a skewed key.
    signatures = materialize(_compute_signatures(rows, similarity))
    with Scratch() as scratch:
        deduplicated = (
            signatures.dropna()
            .groupBy("bag")
            .agg(F.min("node").alias("node"), first("size"), first("bands"))
        )
        distinct_bags = scratch.store(deduplicated.toDF("bag", "node", "size", "bands"))
        candidates = scratch.store(_find_candidates(distinct_bags, similarity, scratch))
        texts = scratch.store(
            split_by_key_bitmap(rows, candidates, "node")[0]
            .join(candidates, "node", "left_semi")
            .distinct()
        )
        candidate_sets = scratch.store(
            _build_candidate_sets(
                _bucket_entries(candidates, texts, similarity, scratch), scratch
            )
        )
        groups = _verified_groups(candidate_sets, texts, similarity, scratch)
        clusters = materialize(
            _with_group(distinct_bags, groups).select("bag", "group")
        )

    class_id = when(col("node").isNotNull(), col("group"))
    return signatures.join(clusters, "bag", "left").select(
        col("node").alias("doc_id"),
        class_id.alias("class_id"),
        class_id.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per cluster found by `near_duplicate_classes`, with its columns unchanged.

    If several rows share the representative's key, a hash of the text breaks the tie. Rows with a null key are
    deduplicated by text. Only rows that might be dropped are shuffled.
    """
    aggregates = F.max("kept").alias("kept"), F.count("*").alias("rows")
    key_stats = (
        near_duplicate_classes(docs, similarity, key, text)
        .groupBy("doc_id")
        .agg(*aggregates)
    )
    duplicate_keys = materialize(key_stats.filter("NOT kept OR rows > 1"))
    rows = docs.select(col(key).cast("long"), xxhash64(text), struct("*")).toDF(
        "doc_id", "version", "row"
    )
    possible_duplicates, unique_rows = split_by_key_bitmap(
        rows, duplicate_keys, "doc_id"
    )
    fallback_key = when(isnull("doc_id"), col("version"))
    deduplicated = possible_duplicates.groupBy("doc_id", fallback_key).agg(
        min_by("row", "version").alias("row")
    )
    retained = deduplicated.join(
        duplicate_keys.filter("NOT kept"), "doc_id", "left_anti"
    )
    return unique_rows.select("row").union(retained.select("row")).select("row.*")


def _compute_signatures(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text"):
            bags = build_shingle_bags(batch["text"], similarity.shingle_words)
            keys = band_keys(
                minhash_signatures(bags, similarity.bands * similarity.band_rows),
                similarity.band_rows,
            )
            columns = {
                "bag": [bag.digest() for bag in bags],
                "size": [bag.size() for bag in bags],
                "bands": list(keys),
            }
            yield pa.record_batch({"node": batch["node"], **columns})

    return map_batches(
        rows, hash_batches, "node long, bag binary, size long, bands array<long>"
    )


def _find_candidates(
    distinct_bags: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the `node`, `size` and shared `buckets` of each colliding text; `crowded` flags those in a hot bucket."""
    entries = distinct_bags.select("node", "size", explode("bands").alias("bucket"))
    shared_buckets = scratch.store(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    buckets = collect_list("bucket")
    in_hot_bucket = F.max("count") > similarity.crowd_docs
    collisions = split_by_key_bitmap(entries, shared_buckets, "bucket")[0].join(
        shared_buckets, "bucket"
    )
    return collisions.groupBy("node", "size").agg(
        buckets.alias("buckets"), in_hot_bucket.alias("crowded")
    )


def _bucket_entries(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Union the LSH band entries with the `hot_bucket_signatures`.

    Texts from hot buckets are inactive in their bands, so a band bucket is only used if it also has a non-hot text.
    """
    hot_texts = texts.join(candidates.filter("crowded"), "node", "left_semi")
    exact_entries = scratch.store(
        hot_bucket_signatures(
            hot_texts, similarity.exact_threshold, similarity.shingle_words
        )
    )
    return exact_entries.union(
        candidates.select("node", "size", explode("buckets"), ~col("crowded"))
    )


def _build_candidate_sets(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the `node` and `size` of the members of each candidate set (`circle`).

    Every shared bucket with an active member is fully contained in one candidate set.
    """
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("count"), F.max("active").alias("live")
    )
    active_buckets = scratch.store(buckets.filter("count > 1 AND live"))
    degree = F.sum("count").alias("company")
    node_buckets = collect_list("bucket").alias("buckets")
    members = scratch.store(
        entries.join(active_buckets, "bucket")
        .groupBy("node", "size")
        .agg(degree, node_buckets)
    )
    entries = members.withColumn("bucket", explode("buckets"))
    best_connected = max_by("node", struct("company", "node")).alias("circle")
    centers = scratch.store(entries.groupBy("bucket").agg(best_connected))
    return entries.join(centers, "bucket").select("circle", "node", "size").distinct()


def _verified_groups(
    candidate_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the `group` of each `node` that has a near duplicate in one of its candidate sets."""
    num_blocks = _block_count(F.count("*"), F.sum("size"), similarity).alias("blocks")
    members = candidate_sets.join(
        scratch.store(candidate_sets.groupBy("circle").agg(num_blocks)), "circle"
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(_block(col("blocks")))
    tiles = when(col("node") == col("circle"), all_blocks).otherwise(assigned_block)
    edges = _verify(members.withColumn("tile", explode(tiles)), texts, similarity)
    groups = scratch.store(components_from_links(edges, scratch))

    large_sets = scratch.store(_with_group(members.filter(col("blocks") > 1), groups))
    block_plan = scratch.store(_plan_blocks(large_sets, similarity))
    if block_plan.isEmpty():
        return groups
    edges = scratch.store(
        _verify(_cross_tiles(large_sets, block_plan), texts, similarity, label="group")
    )
    if edges.isEmpty():
        return groups
    return components_from_links(
        edges.unionByName(groups.select("node", "group").toDF("a", "b")), scratch
    )


def _plan_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each multi-group candidate set's largest group (`main`) and the block counts `inside` and `outside` it."""
    group_sizes = members.groupBy("circle", "group").agg(
        F.count("*").alias("docs"), F.sum("size").alias("size")
    )
    largest = F.max(struct("docs", "size", "group"))
    block_plan = group_sizes.groupBy("circle").agg(
        largest["group"].alias("main"),
        _block_count(largest["docs"], largest["size"], similarity).alias("inside"),
        _block_count(
            F.sum("docs") - largest["docs"], F.sum("size") - largest["size"], similarity
        ).alias("outside"),
    )
    return block_plan.filter(col("outside") > 0)


def _cross_tiles(members: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Assign tiles so that each member outside a candidate set's largest group is compared with every other member."""
    inside = col("inside")
    outside = col("outside")
    in_main = col("group") == col("main")
    block_id = when(in_main, outside + _block(inside)).otherwise(_block(outside))
    partner_blocks = sequence(
        lit(0), when(in_main, outside).otherwise(outside + inside) - 1
    )
    return (
        members.join(block_plan, "circle")
        .withColumn("partner", explode(partner_blocks))
        .withColumn(
            "tile",
            least(block_id, "partner") * (outside + inside)
            + greatest(block_id, "partner"),
        )
    )


def _verify(
    tiles: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    label: str = "node",
) -> DataFrame:
    """Return edges (`a`, `b`) between labels that connect all near duplicates within each `circle` and `tile`."""
    numerator, denominator = similarity.exact_threshold.as_integer_ratio()

    def find_edges(tile: pa.Table) -> pa.Table:
        intersections = intersection_sizes(
            build_shingle_bags(tile["text"].combine_chunks(), similarity.shingle_words)
        )
        sizes = intersections.diagonal()
        labels = tile["label"].to_numpy()
        roots = labels[
            _component_labels(
                intersections * (denominator + numerator)
                >= np.add.outer(sizes, sizes) * numerator
            )
        ]
        return pa.table({"a": labels[labels != roots], "b": roots[labels != roots]})

    # Collect tiles before the join so a text is joined once rather than once per tile.
    node_tiles = tiles.groupBy("node", col(label).alias("label"), "circle").agg(
        collect_set("tile").alias("tiles")
    )
    tile_texts = node_tiles.join(texts, "node").select(
        "circle", explode("tiles").alias("tile"), "label", "text"
    )
    return (
        spread(tile_texts, "circle", "tile")
        .groupBy("circle", "tile")
        .applyInArrow(find_edges, "a long, b long")
    )


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row with the smallest index in its connected component. `adjacency` is symmetric with a true diagonal."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def _block_count(
    docs: Column, shingles: Column, similarity: SimilarityConfig
) -> Column:
    base_blocks = ceil(docs / similarity.block_docs)
    blocks_by_docs = greatest(
        least(base_blocks, lit(_BLOCK_GROWTH)), ceil(base_blocks / _BLOCK_GROWTH)
    )
    return greatest(blocks_by_docs, ceil(shingles / _BLOCK_SHINGLES))


def _block(count: Column) -> Column:
    return pmod(xxhash64("node"), count)


def _with_group(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return nodes.join(groups.select("node", "group"), "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
