"""k-means clustering for one-dimensional values (natural breaks) and weighted vectors."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    desc,
    lit,
    sqrt,
    transform,
    var_pop,
    when,
    zip_with,
)

from greenledger.sources.workspace import materialize

_BINS_PER_PASS = 1024
# If the within-bin sum of squares is below this fraction of the clustering cost on the bins, the binned
# solution is within (1 + 1e-4) / (1 - 1e-2) ** 2, about 2%, of the optimum for the raw values.
_TOLERATED_BIN_SPREAD = 1e-4


def natural_breaks(df: DataFrame, value_col: str, num_classes: int) -> list[float]:
    """Return the lower bound of each class after the first, approximately minimizing the within-class sum of squares.

    Spark aggregates the finite values into a histogram, on which dynamic programming finds the optimal
    breaks. Bins too coarse for the error tolerance are split in another pass. Returns fewer breaks
    if there are fewer distinct values than classes.
    """
    values = df.select(col(value_col).cast("double").alias("value"))
    edges = np.empty(0)
    while True:
        bins = _histogram(values, edges)
        if not len(bins):
            return []
        low, high, count, mean, variance = bins.T
        bin_sse = np.where(low < high, count * variance, 0.0)
        starts, cost = _find_optimal_breaks(mean, count, min(num_classes, len(bins)))
        if bin_sse.sum() <= _TOLERATED_BIN_SPREAD * cost:
            return low[starts].tolist()
        coarse_bins = np.flatnonzero(bin_sse >= bin_sse.max() / 8)
        new_edges = np.linspace(
            low[coarse_bins],
            high[coarse_bins],
            max(3, _BINS_PER_PASS // len(coarse_bins)),
        )
        edges = np.union1d(low, new_edges)


def _histogram(values: DataFrame, edges: np.ndarray) -> np.ndarray:
    """Return the min, max, count, mean and variance of each non-empty bin, in ascending order."""
    if len(edges):
        bucketizer = Bucketizer(
            splits=[-np.inf, *edges.tolist(), np.inf], inputCol="value", outputCol="bin"
        )
        binned = bucketizer.transform(values)
    else:
        binned = values.withColumn("bin", lit(0))
    aggregations = (agg_fn("value") for agg_fn in (F.min, F.max, F.count, avg, var_pop))
    return np.array(
        sorted(binned.groupBy("bin").agg(*aggregations).drop("bin").collect()),
        dtype=float,
    )


def _find_optimal_breaks(
    points: np.ndarray, weights: np.ndarray, num_classes: int
) -> tuple[list[int], float]:
    """Solve 1-D k-means exactly for sorted weighted points, returning the break indices and the sum of squares."""
    offsets = np.triu(points[None, :] - points[:, None])
    weight_matrix = np.triu(np.broadcast_to(weights, offsets.shape))
    total_weight, moment1, moment2 = (
        np.cumsum(weight_matrix * offsets**power, axis=1) for power in range(3)
    )
    # cost[i, j] is the sum of squares of a single class spanning points i through j.
    cost = np.where(
        total_weight > 0, moment2 - moment1**2 / np.maximum(total_weight, 1), np.inf
    )

    best_cost, backpointers = cost[0], []
    for _ in range(num_classes - 1):
        candidate_costs = best_cost[:-1, None] + cost[1:]
        backpointers.append(candidate_costs.argmin(axis=0) + 1)
        best_cost = candidate_costs.min(axis=0)

    starts, last = [], len(points) - 1
    for pointers in reversed(backpointers):
        starts.insert(0, int(pointers[last]))
        last = starts[0] - 1
    return starts, max(float(best_cost[-1]), 0.0)


def cluster_vectors(
    df: DataFrame, vector_col: str, weight_col: str, clusters: int, dimensions: int
) -> DataFrame:
    """Add each distinct vector's `cluster` and its `distance` to that cluster's weighted centroid.

    Empty clusters are reseeded as long as there are enough vectors.
    """
    vectors = materialize(df)
    k = min(clusters, vectors.count())
    if k < 2:
        return vectors.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    features = vectors.withColumn("features", array_to_vector(vector_col))
    model = KMeans(
        k=k,
        weightCol=weight_col,
        predictionCol="cluster",
        maxIter=200,
        tol=1e-3,
        seed=1,
    ).fit(features)
    assignments = materialize(model.transform(features).drop("features"))

    while True:
        centroids = _cluster_means(assignments, vector_col, weight_col, dimensions)
        squared_diffs = zip_with(
            vector_col, "mean", lambda x, mean: (x - mean) * (x - mean)
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        with_distance = assignments.join(broadcast(centroids), "cluster").select(
            *assignments.columns, distance.alias("distance")
        )
        empty_clusters = set(range(k)) - {
            row.cluster for row in centroids.select("cluster").collect()
        }
        if not empty_clusters:
            return with_distance
        # Reseed an empty cluster with the vector farthest from its centroid.
        outlier = with_distance.orderBy(desc("distance"), vector_col).first()[
            vector_col
        ]
        new_cluster = when(
            col(vector_col) == lit(outlier), min(empty_clusters)
        ).otherwise(col("cluster"))
        assignments = assignments.withColumn("cluster", new_cluster)


def _cluster_means(
    assignments: DataFrame, vector_col: str, weight_col: str, dimensions: int
) -> DataFrame:
    """Return one row per cluster with its weighted `mean` vector."""
    sums = array(
        *(F.sum(col(vector_col)[axis] * col(weight_col)) for axis in range(dimensions))
    )
    totals = assignments.groupBy("cluster").agg(
        sums.alias("sums"), F.sum(weight_col).alias("total")
    )
    return totals.select(
        "cluster", transform("sums", lambda x: x / col("total")).alias("mean")
    )
