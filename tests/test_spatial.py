"""Check neighbour searches, distance clustering and polygon overlaps against brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from greenledger.operators.chaining import cluster_points_by_distance
from greenledger.operators.proximity import PointIndex, nearest_broadcast_join
from tests.support import (
    assert_same_rows,
    brute_force_components,
    create_df,
    collect_rows,
)

SEARCH_RADIUS_M = 100.0


def generate_points(seed: int, count: int) -> np.ndarray:
    """Generate distinct points on a 0.25 m grid to produce distance ties, with about a third in a dense cluster."""
    rng = np.random.default_rng(seed)
    points = np.vstack(
        [
            rng.uniform(-400, 400, (2 * count // 3, 2)),
            rng.normal(30, 2, (count // 3, 2)),
        ]
    )
    return np.unique(np.round(points * 4) / 4, axis=0)


POINTS = generate_points(1, 900)
QUERIES = np.vstack([generate_points(2, 150), [[5000.0, 0.0]]])
DISTANCES = np.linalg.norm(QUERIES[:, None] - POINTS[None], axis=2)


def build_index_and_queries(spark, **options):
    points_df = create_df(
        spark,
        "label long, x double, y double",
        [(i, *point) for i, point in enumerate(POINTS.tolist())],
    )
    query_rows = [(i, *query) for i, query in enumerate(QUERIES.tolist())] + [
        (-1, None, 0.0)
    ]
    index = PointIndex(
        points_df.withColumn("one", lit(1)), "xy", SEARCH_RADIUS_M, **options
    )
    return index, create_df(spark, "query long, x double, y double", query_rows)


@pytest.mark.parametrize("cell_points", [1000, 8], ids=["one level", "refined"])
def test_nearest_matches_brute_force(spark, cell_points):
    index, queries_df = build_index_and_queries(spark, cell_points=cell_points)
    expected = [
        (
            (i, int(row.argmin()), float(row.min()))
            if row.min() <= SEARCH_RADIUS_M
            else (i, None, None)
        )
        for i, row in enumerate(DISTANCES)
    ]
    assert_same_rows(
        index.nearest(queries_df, "label").drop("x", "y"), [*expected, (-1, None, None)]
    )


@pytest.mark.parametrize("search", ["grid", "list"])
def test_nearest_in_three_dimensions(cluster, search):
    rng = np.random.default_rng(7)
    point_clouds = [
        np.vstack([rng.integers(-300, 300, (n, 3)), rng.integers(0, 6, (n // 2, 3))])
        for n in (400, 80)
    ]
    points, queries = (np.unique(cloud, axis=0).astype(float) for cloud in point_clouds)
    points_df, queries_df = (
        create_df(
            cluster,
            f"{id_col} long, x double, y double, z double",
            [(i, *coords) for i, coords in enumerate(rows.tolist())],
        )
        for id_col, rows in (("label", points), ("query", queries))
    )
    if search == "grid":
        radius, nearest_df = 60.0, PointIndex(
            points_df, "xyz", 60.0, cell_points=16
        ).nearest(queries_df, "label")
    else:
        radius, nearest_df = np.inf, nearest_broadcast_join(
            queries_df, points_df, "xyz", "label"
        )
    expected = [
        (
            (i, int(row.argmin()), float(row.min()))
            if row.min() <= radius
            else (i, None, None)
        )
        for i, row in enumerate(np.linalg.norm(queries[:, None] - points[None], axis=2))
    ]
    assert_same_rows(nearest_df.drop(*"xyz"), expected)


def test_only_dense_cells_are_split(spark):
    index, _ = build_index_and_queries(spark, cell_points=100)
    (_, sparse_df, dense_df), *_ = index._levels
    assert sparse_df.count() > len(
        POINTS
    ) / 2 and sparse_df.count() + dense_df.count() == len(POINTS)


@pytest.mark.parametrize("own_reach", [False, True])
def test_within_preaggregates_fully_covered_cells(spark, cluster, own_reach):
    index, queries_df = build_index_and_queries(
        spark if own_reach else cluster, cell_points=8
    )
    radii = np.full(len(QUERIES), SEARCH_RADIUS_M)
    if own_reach:
        radii = 3.0 ** (np.arange(len(QUERIES)) % 9)
        queries_df = queries_df.withColumn("reach", F.pow(3.0, col("query") % 9))
    matches_df = index.within(queries_df, ["one", "label"])
    totals = collect_rows(
        matches_df.groupBy("query").agg(F.sum("one"), F.sum("label"), F.count("*"))
    )

    within_radius = DISTANCES <= radii[:, None]
    expected = [
        (i, int(row.sum()), int(np.flatnonzero(row).sum()))
        for i, row in enumerate(within_radius)
        if row.any()
    ]
    assert_same_rows([row[:3] for row in totals], expected)
    assert sum(row[3] for row in totals) < within_radius.sum() / 3


def test_distance_clustering_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    line_points = [(3000 + 30 * step, 40 * step) for step in range(60)] + [
        (3000 - 50, -1)
    ]
    points = np.vstack(
        [rng.integers(-600, 600, (500, 2)), rng.integers(0, 40, (400, 2)), line_points]
    )
    nodes = [f"{i % 900 if i < 905 else i:04d}" for i in range(len(points))]
    neighbour_pairs = np.argwhere(
        ((points[:, None] - points[None]) ** 2).sum(axis=2) <= 50**2
    )
    points_df = create_df(
        spark,
        "node string, x long, y long",
        [(node, *point) for node, point in zip(nodes, points.tolist())],
    )
    assert_same_rows(
        cluster_points_by_distance(points_df, 50),
        brute_force_components(
            nodes, [(nodes[a], nodes[b]) for a, b in neighbour_pairs]
        ),
    )


def test_clusters_dense_points_without_enumerating_pairs(spark):
    """The input has over ten billion point pairs within the distance threshold."""
    dense_df = spark.range(160_000).selectExpr(
        "id AS node", "id % 400 * 10 AS x", "id div 400 * 10 AS y"
    )
    assert_same_rows(
        cluster_points_by_distance(dense_df, 5000).drop("node").distinct(),
        [(0, 160_000)],
    )
