"""Check connected components, set similarity, frequent itemsets and clustering against brute-force results."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from greenledger.catalog import JOBS
from greenledger.operators import components, set_similarity
from greenledger.operators.clustering import cluster_vectors, natural_breaks
from greenledger.operators.components import connected_components, shared_value_links
from greenledger.operators.itemsets import frequent_itemsets
from greenledger.operators.set_similarity import similar_set_groups, similar_sets
from tests.odd_rows import block, code, make_impact_row, tree
from tests.support import (
    assert_same_rows,
    brute_force_components,
    create_df,
    collect_rows,
    write_raw_tables,
)


@pytest.mark.parametrize("remainder_links", [0, 1000])
def test_connected_components_match_brute_force(spark, monkeypatch, remainder_links):
    monkeypatch.setattr(
        "greenledger.operators.components.REMAINDER_LINKS", remainder_links
    )
    nodes = [f"n{i:03d}" for i in range(300)]
    random.Random(1).shuffle(nodes)
    path = list(itertools.pairwise(nodes[:40]))
    star = [(nodes[40], leaf) for leaf in nodes[41:150]]
    edges = [
        *path,
        *path[::-1],
        *star,
        *itertools.combinations(nodes[150:155], 2),
        (nodes[160], nodes[160]),
    ]
    duplicated_nodes_df = create_df(
        spark, "node string", [(node,) for node in nodes * 2]
    )
    components_df = connected_components(
        duplicated_nodes_df, create_df(spark, "a string, b string", edges)
    )
    assert_same_rows(components_df, brute_force_components(nodes, edges))


def test_shared_value_produces_one_edge_per_node(spark):
    nodes_df = spark.range(1000).selectExpr(
        "id AS node", "if(id < 900, -1, id) AS place"
    )
    assert shared_value_links(nodes_df, "node", "place").count() == 900


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_sets_match_brute_force(spark, threshold):
    rng = random.Random(2)
    vocabulary = [f"c{i}" for i in range(160)]
    sets = set()
    for size in [1, 2, 4, 8, 8, 9, 10, 12, 20, 28, 30, 34, 36, 48, 52, 105, 120]:
        template = rng.sample(vocabulary, size)
        for _ in range(8):
            subset = rng.sample(template, size - rng.randint(0, size // 5))
            sets.add(
                frozenset(
                    subset + rng.sample(vocabulary, rng.randint(0, 1 + size // 8))
                )
            )
    indexed_sets = list(enumerate(sorted(sets, key=sorted)))
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in itertools.combinations(indexed_sets, 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]
    sets_df = create_df(
        spark,
        "set_id int, items array<string>",
        [(set_id, list(items)) for set_id, items in indexed_sets],
    )
    actual = [
        (min(a, b), max(a, b), *rest)
        for a, b, *rest in collect_rows(similar_sets(sets_df, threshold))
    ]
    assert len(expected) > 100
    assert_same_rows(actual, expected)
    expected_groups = brute_force_components(
        range(len(indexed_sets)), [pair[:2] for pair in expected]
    )
    assert_same_rows(similar_set_groups(sets_df, threshold), expected_groups)


def test_comparisons_scale_linearly_with_near_duplicates(spark, monkeypatch):
    original_verified = set_similarity._verified
    comparison_counts = Counter()

    def count_and_verify(candidates, *args):
        comparison_counts[num_sets] += (
            candidates.select("set_a", "set_b").distinct().count()
        )
        return original_verified(candidates, *args)

    monkeypatch.setattr(set_similarity, "_verified", count_and_verify)
    extra_item_pairs = list(itertools.combinations(range(20, 350), 2))
    for num_sets in (500, 2000):
        reports = [
            [f"c{item}" for item in (*range(20), *pair)]
            for pair in random.Random(4).sample(extra_item_pairs, num_sets)
        ]
        groups_df = similar_set_groups(
            create_df(spark, "set_id int, items array<string>", enumerate(reports)),
            Fraction(4, 5),
        )
        assert_same_rows(groups_df.drop("node").distinct(), [(0, num_sets)])
    assert (
        comparison_counts[2000] < 5 * comparison_counts[500]
        and comparison_counts[2000] < 4 * 2000
    )


def make_chained_tables(length: int) -> dict:
    """Build raw tables in which trees, facilities and threat reports each form a path graph of `length` nodes."""
    node_ids = [f"N{i:02d}" for i in range(length)]
    return {
        "tree_register": [
            tree(node_id, block(1_000_000 + 40 * i, 500_000))
            for i, node_id in enumerate(node_ids)
        ],
        "facilities": [
            (node_id, "Pec", str(i + offset), "1")
            for i, node_id in enumerate(node_ids)
            for offset in (1, 2)
        ],
        "site_impacts": [
            make_impact_row(node_id, f"C{i + offset}")
            for i, node_id in enumerate(node_ids)
            for offset in range(9)
        ],
        "impact_codes": [code(f"C{i}") for i in range(length + 9)],
    }


@pytest.mark.parametrize(
    "name", ["tree_groves", "facility_identity_groups", "copied_report_groups"]
)
def test_path_graph_converges_to_one_component_over_multiple_iterations(
    spark, tmp_path, monkeypatch, name
):
    original_choose_leaders = components._choose_leaders
    seeds = set()
    monkeypatch.setattr(components, "REMAINDER_LINKS", 2)
    monkeypatch.setattr(
        components,
        "_choose_leaders",
        lambda links, seed: seeds.add(seed) or original_choose_leaders(links, seed),
    )
    groups = collect_rows(
        JOBS[name](spark, write_raw_tables(tmp_path, **make_chained_tables(60)))
    )
    assert_same_rows(
        [row[:3] for row in groups], [(f"N{i:02d}", "N00", 60) for i in range(60)]
    )
    assert len(seeds) >= 3


def test_frequent_itemsets_of_every_size(spark):
    rng = random.Random(3)
    baskets = (
        [rng.sample("abcdefghij|", rng.randint(0, 6)) for _ in range(80)]
        + [list("stuvwxy")] * 4
        + [["z"]]
    )
    subsets = (
        itertools.combinations(sorted(basket), size)
        for basket in baskets
        for size in range(1, 8)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in Counter(itertools.chain(*subsets)).items()
        if count >= 4
    ]
    baskets_df = create_df(
        spark, "basket array<string>", [(basket,) for basket in baskets]
    )
    assert_same_rows(frequent_itemsets(baskets_df, "basket", 4), expected)


def squared_error(classes) -> float:
    return sum(((values - values.mean()) ** 2).sum() for values in classes)


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(4).normal(8, 3, 120),
        np.concatenate([np.random.default_rng(5).normal(0, 1e-6, 100), [-700.0]]),
        np.array([1.0] * 50 + [1.0 + 1e-12, 500.0]),
        np.concatenate(
            [np.random.default_rng(6).normal(centre, 1e-9, 30) for centre in (0, 5, 90)]
        ),
    ],
    ids=["spread", "one far outlier", "nearly equal", "three tight clumps"],
)
def test_natural_breaks_are_nearly_optimal(spark, values):
    values = np.sort(values)
    breaks = natural_breaks(
        create_df(spark, "v double", values[:, None].tolist()), "v", 3
    )
    min_error = min(
        squared_error(np.split(values, cuts))
        for cuts in itertools.combinations(range(1, len(values)), 2)
    )
    assert len(set(breaks)) == 2 and min(breaks) > values[0]
    assert (
        squared_error(np.split(values, np.searchsorted(values, breaks)))
        <= 1.03 * min_error
    )


@pytest.mark.parametrize(
    ("values", "breaks"), [([], []), ([2.0, 2.0], []), ([2.0, 3.0, 3.0], [3.0])]
)
def test_natural_breaks_with_fewer_distinct_values_than_classes(spark, values, breaks):
    assert (
        natural_breaks(
            create_df(spark, "v double", [(value,) for value in values]), "v", 3
        )
        == breaks
    )


@pytest.mark.parametrize("count", [0, 1, 3, 6])
def test_up_to_k_vectors_form_singleton_clusters(spark, count):
    vectors = [([i * 1e-3, 1.0], 10**i) for i in range(count)]
    clustered_df = cluster_vectors(
        create_df(spark, "v array<double>, w long", vectors),
        "v",
        "w",
        clusters=6,
        dimensions=2,
    )
    assert_same_rows(
        clustered_df.select("cluster", "distance"), [(i, 0.0) for i in range(count)]
    )


def test_empty_kmeans_cluster_is_repopulated(spark, monkeypatch):
    monkeypatch.setattr(
        "greenledger.operators.clustering.KMeans",
        lambda k, **kwargs: KMeans(k=k - 1, **kwargs),
    )
    vectors_df = create_df(
        spark,
        "v array<double>, w long",
        [([0.0], 1), ([1.0], 9), ([100.0], 1), ([100.5], 1)],
    )
    clustered_df = cluster_vectors(vectors_df, "v", "w", clusters=3, dimensions=1)
    assert_same_rows(clustered_df.select("cluster").distinct(), [(0,), (1,), (2,)])
    assert_same_rows(
        clustered_df.select("v", "distance"),
        [([0.0], 0.0), ([1.0], 0.0), ([100.0], 0.25), ([100.5], 0.25)],
    )
