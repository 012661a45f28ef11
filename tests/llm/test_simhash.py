"""Test SimHash fingerprints against a per-bit majority vote, and components against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft

from greenledger.llm.bk_trees import Forest
from greenledger.llm.hamming_search import shard_fingerprints, hamming_links
from greenledger.llm.jobs import read_table, simhash_groups
from greenledger.llm.simhash import SimHashConfig, simhash_components
from greenledger.sources.workspace import Scratch
from tests.llm.corpus import (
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
    get_physical_plan,
    collect_rows,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def group_by_hamming_distance(fingerprints, radius: int = 4) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if distance(a, b) <= radius
    ]
    return {
        node: component
        for node, component, _ in brute_force_components(fingerprints, edges)
    }


def brute_force_simhash_groups(rows) -> list[tuple]:
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    components = group_by_hamming_distance([bits for _, bits in fingerprints])
    min_doc_ids = {}
    for doc_id, bits in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[bits], doc_id)
    return [
        (doc_id, bits, min_doc_ids.get(components[bits]))
        for doc_id, bits in fingerprints
    ]


def generate_clustered_hashes() -> list[int]:
    """Generate a dense cluster, a sparse cluster, chains with 4-bit and 5-bit steps, and unrelated hashes."""
    rng = random.Random(3)

    def sample_bitmask(num_bits: int, width: int = 64) -> int:
        return sum(1 << bit for bit in rng.sample(range(width), num_bits))

    dense_base, sparse_base, *hashes = (rng.getrandbits(64) for _ in range(300))
    hashes += [
        dense_base ^ sample_bitmask(rng.randint(0, 9), 11) for _ in range(300)
    ] + [sparse_base ^ sample_bitmask(4) for _ in range(300)]
    for step in (4, 5):
        for _ in range(100):
            hashes.append(hashes[-1] ^ sample_bitmask(step))
    return sorted({0, 15, -1, *map(signed, hashes)})


def test_components_match_brute_force(spark):
    base = generate_text("base", 900)
    texts = (
        [replace_random_words(base, seed, seed % 12) for seed in range(70)]
        + [base] * 40
        + [base.upper()]
    )
    texts += ["a b", "A\tb", "a b c d", "a b c d e", "É b", "é b", "a\xa0b", "la " * 50]
    rows = [*EDGE_CASE_DOCUMENTS, (3, base), *enumerate(texts, 100)]
    expected = [
        (doc_id, signed(bits), component)
        for doc_id, bits, component in brute_force_simhash_groups(rows)
    ]
    assert len({bits for _, bits, component in expected if component == 3}) > 10
    assert_same_rows(
        simhash_components(documents(spark, rows), SimHashConfig(tree_nodes=48)),
        expected,
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{bits:016x}", component)
        for doc_id, bits, component in brute_force_simhash_groups(rows)
    ]
    assert_same_rows(simhash_groups(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("broadcast", "tree_nodes"), [(True, 2000), (False, 64)])
def test_hamming_links_produce_same_components_as_brute_force(
    spark, cluster, broadcast, tree_nodes
):
    fingerprints = generate_clustered_hashes()
    df = create_df(
        spark if broadcast else cluster,
        "fingerprint long",
        [(value,) for value in fingerprints],
    )
    edges = hamming_links(df, 4, Scratch(), tree_nodes)
    assert ("BroadcastHashJoin" in get_physical_plan(edges)) == broadcast
    assert {
        node: component
        for node, component, _ in brute_force_components(
            fingerprints, collect_rows(edges)
        )
    } == group_by_hamming_distance(fingerprints)


def test_shards_respect_tree_size_limit_on_full_hypercube(spark):
    hypercube = spark.range(2**11).select(shiftleft("id", 53).alias("fingerprint"))
    shard_sizes = (
        shard_fingerprints(hypercube, 4, 256, Scratch()).groupBy("mask", "bits").count()
    )
    max_size, total_entries = shard_sizes.agg(F.max("count"), F.sum("count")).first()
    assert max_size <= 256 and total_entries <= 25 * 2**11


@given(
    st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=1, max_size=4),
    st.integers(0, 6),
)
def test_bk_tree_search_finds_all_nodes_within_radius(trees, radius):
    sizes = np.array([len(tree) for tree in trees])
    values = np.array([value for tree in trees for value in tree])
    tree_ids = np.repeat(np.arange(len(trees)), sizes)
    probes = values ^ 5
    visits = [
        visit
        for level in Forest.plant(sizes, values).walk(probes, tree_ids, radius)
        for visit in zip(*level)
    ]
    same_tree_pairs = np.argwhere(tree_ids[:, None] == tree_ids).tolist()
    expected = [
        (a, b)
        for a, b in same_tree_pairs
        if distance(int(probes[a]), int(values[b])) <= radius
    ]
    assert (
        sorted((probe, node) for probe, node, dist in visits if dist <= radius)
        == expected
    )


def test_bk_tree_search_prunes_most_nodes():
    values = np.random.default_rng(1).integers(-(2**63), 2**63, 1000)
    levels = Forest.plant(np.array([1000]), values).walk(values, np.zeros(1000, int), 4)
    assert sum(len(probes) for probes, _, _ in levels) < 0.3 * 1000**2
