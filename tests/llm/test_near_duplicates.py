"""Test BagMinHash against exact weighted Jaccard similarity, and clustering against an all-pairs comparison."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from greenledger.llm import near_duplicates
from greenledger.llm.bag_minhash import (
    Bag,
    intersection_sizes,
    build_shingle_bags,
    minhash_signatures,
)
from greenledger.llm.crowds import hot_bucket_signatures
from greenledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    brute_force_components,
    create_df,
    collect_rows,
)


def count_shingles(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    pairs = itertools.combinations(bags.items(), 2)
    edges = [
        (a, b)
        for (a, bag_a), (b, bag_b) in pairs
        if 5 * (bag_a & bag_b).total() >= 4 * (bag_a | bag_b).total()
    ]
    return [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id, _ in brute_force_components(texts, edges)
    ]


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ([1], [3]),
        ([5], [7]),
        ([1, 1, 0], [0, 1, 1]),
        ([1000, 1, 2], [300, 9, 2]),
        ([1] * 300, [1, 2, 0] * 100),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(ours, theirs):
    rng = np.random.default_rng(6)
    weights = np.array([ours, theirs])
    trials = 300
    num_hashes = 120
    elements = rng.integers(0, 2**63, (trials, len(ours))).astype(np.uint64)
    left, right = (
        minhash_signatures([Bag(row[w > 0], w[w > 0]) for row in elements], num_hashes)
        for w in weights
    )
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    z_scores = ((left == right).mean(axis=1) - jaccard) / np.sqrt(
        jaccard * (1 - jaccard) / num_hashes
    )
    assert abs(z_scores.mean()) < 3.5 / np.sqrt(trials) and 0.85 < z_scores.std() < 1.15


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1, 400), "a", None, "a b " * 300, generate_text(2, 6)]
    batched = minhash_signatures(build_shingle_bags(pa.array(texts), 5), 64)
    individual = [
        minhash_signatures(build_shingle_bags(pa.array([text], pa.string()), 5), 64)[0]
        for text in texts
    ]
    assert np.array_equal(batched, individual)


def test_intersection_sizes_are_exact(monkeypatch):
    monkeypatch.setattr("greenledger.llm.bag_minhash._COLUMNS_AT_A_TIME", 7)
    texts = [
        "a",
        "a b",
        "a " * 9,
        "a " * 30,
        "a b " * 20,
        *(replace_random_words(generate_text(3, 60), seed, seed) for seed in range(12)),
    ]
    expected = [
        [(count_shingles(left) & count_shingles(right)).total() for right in texts]
        for left in texts
    ]
    assert (
        intersection_sizes(build_shingle_bags(pa.array(texts), 5)).tolist() == expected
    )


def generate_near_duplicate_texts() -> dict[int, str]:
    """Generate clusters near the similarity threshold, a sliding-window chain, shared boilerplate and boundary pairs."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [
        replace_random_words(
            generate_text(cluster_id, 120), f"{cluster_id}.{n}", rng.randint(0, 4)
        )
        for cluster_id in range(2)
        for n in range(50)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 240, 6)]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(suffix_len, suffix_len)}"
        for suffix_len in range(3, 60, 2)
    ]
    texts += [
        generate_text("exactly", 84),
        generate_text("exactly", 104),
        generate_text("below", 83),
        generate_text("below", 104),
    ]
    texts += ["ha " * 20, "ha " * 24, "ha " * 90]
    return dict(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("block_docs", [3, 500], ids=["in blocks", "in one piece"])
def test_clusters_match_brute_force(spark, cluster, block_docs):
    texts = generate_near_duplicate_texts()
    docs = documents(cluster if block_docs == 3 else spark, texts.items())
    assert_same_rows(
        near_duplicate_classes(docs, SimilarityConfig(block_docs=block_docs)),
        brute_force_clusters(texts),
    )


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of texts in each tile passed to `_verify`."""
    original_verify = near_duplicates._verify
    sizes = []

    def verify_spy(tiles, *args, **kwargs):
        sizes.extend(
            count for *_, count in collect_rows(tiles.groupBy("circle", "tile").count())
        )
        return original_verify(tiles, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    return sizes


def test_verification_scales_linearly_on_skewed_groups(spark, tile_sizes):
    duplicates = [
        replace_random_words(generate_text("hot", 200), seed, 1) for seed in range(1500)
    ] + [generate_text("same", 50)] * 1500
    boilerplate = [
        f"{generate_text('passage', 100)} {generate_text(seed, 40)}"
        for seed in range(1500)
    ]
    clusters = near_duplicate_classes(
        documents(spark, enumerate(duplicates + boilerplate))
    )
    assert Counter(Counter(row[1] for row in collect_rows(clusters)).values()) == {
        1500: 2,
        1: 1500,
    }
    assert sum(tile_sizes) < 3 * 3000 and max(tile_sizes) < 150


def generate_templated_texts(
    count: int, sentences: int = 60, each: int = 6
) -> list[str]:
    """Generate texts with a shared prefix followed by `each` sentences sampled from a small pool."""
    rng = random.Random(count)
    sentence_pool = [generate_text(f"stock {i}", 15) for i in range(sentences)]
    prefix = generate_text("passage", 120)
    return [" ".join([prefix, *rng.sample(sentence_pool, each)]) for _ in range(count)]


def test_verification_scales_linearly_on_templated_texts(spark, tile_sizes):
    pair_counts = {}
    for count in (1000, 4000):
        tile_sizes.clear()
        texts = generate_templated_texts(count)
        clusters = near_duplicate_classes(
            documents(spark, enumerate([*texts, replace_random_words(texts[7], 1, 3)]))
        )
        assert (count, 7, False) in collect_rows(clusters)
        pair_counts[count] = sum(size * (size - 1) // 2 for size in tile_sizes)
    assert pair_counts[4000] <= 6 * pair_counts[1000] and pair_counts[4000] < 50 * 4000


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_similar_texts_in_hot_bucket_always_share_an_active_signature(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr("greenledger.llm.crowds._BYTES_PER_PART", 50_000)
    texts = generate_templated_texts(300, sentences=40, each=7)
    texts += [text.rsplit(maxsplit=i)[0] for i, text in enumerate(texts[:70])] + [
        None,
        "a",
        "a",
    ]
    texts += [
        replace_random_words(text, seed, seed % 9)
        for seed, text in enumerate(texts[:70])
    ] + [*generate_near_duplicate_texts().values()]
    buckets = defaultdict(list)
    candidate_pairs = set()
    signatures = hot_bucket_signatures(
        create_df(spark, "node long, text string", enumerate(texts)), threshold, 5
    )
    for node, _, bucket, active in collect_rows(signatures):
        buckets[bucket].append((node, active))
    for members in buckets.values():
        candidate_pairs |= {
            (a, b)
            for (a, a_active), (b, b_active) in itertools.combinations(
                sorted(members), 2
            )
            if a_active or b_active
        }

    intersection = intersection_sizes(build_shingle_bags(pa.array(texts), 5))
    union = (
        np.add.outer(intersection.diagonal(), intersection.diagonal()) - intersection
    )
    similar_pairs = np.argwhere(
        np.triu(intersection * threshold.denominator >= union * threshold.numerator, 1)
    )
    assert (
        len(similar_pairs) > 300
        and set(map(tuple, similar_pairs.tolist())) <= candidate_pairs
    )
    assert not all(active for members in buckets.values() for _, active in members)


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "one"),
        (21, replace_random_words(LONG_TEXT, 1, 50)),
        (None, "one"),
    ]
    duplicate_of = {1: 0, 2: 0, 20: 3, 21: 5}
    docs = documents(spark, rows)
    assert_same_rows(
        near_duplicate_classes(docs),
        [
            (doc_id, duplicate_of.get(doc_id, doc_id), doc_id not in duplicate_of)
            for doc_id, *_ in rows
        ],
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        {row for row in collect_rows(docs) if row[0] not in duplicate_of},
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
