"""k-means clustering of low-dimensional vectors in few passes over the data.

Most k-means iterations only position the centroids approximately. To make those cheap, one pass
aggregates all rows into a fixed number of micro-clusters (cells), and several initializations are
run on their weighted means. Full passes then refine the centroids until convergence. Sampling never
uses row position, so results are independent of row order and partitioning.

Unlike MLlib's k-means, this leaves no cluster empty given at least k distinct points, and also
handles inputs with fewer.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    expr,
    from_json,
    lit,
    xxhash64,
)

CELLS = 4096
NUM_INITIALIZATIONS = 8
MAX_ITERATIONS = 500

# k-means has converged when no centroid moves further than this. A point's distance to its own
# cluster's mean then exceeds its distance to any other mean by at most twice the tolerance.
TOLERANCE = 4e-4


def squared_distance_sql(point: str, other: str, dimensions: int) -> str:
    """Build a SQL expression for the squared Euclidean distance between two arrays."""
    terms = (
        f"pow({point}[{index}] - {other}[{index}], 2)" for index in range(dimensions)
    )
    return " + ".join(terms) or "0D"


def points_literal(points: np.ndarray) -> Column:
    """Convert a matrix to a literal array column with one inner array per row."""
    return from_json(lit(json.dumps(points.tolist())), "array<array<double>>")


def assign_clusters(
    df: DataFrame, point: str, k: int, name: str
) -> tuple[DataFrame, np.ndarray]:
    """Return `df` with a zero-based cluster ID in column `name`, and the cluster centroids.

    `df` is scanned several times, so it should be materialized.
    """
    if k < 1:
        raise ValueError("there must be at least one cluster")
    pivots = (
        df.orderBy(xxhash64(*df.columns)).limit(CELLS).select(point).toArrow()[point]
    )
    if not len(pivots):
        return df.withColumn(name, lit(0)), np.empty((0, 0))

    centroids = _init_centroids(
        *_aggregate_by_nearest_pivot(df, point, np.unique(pivots.to_pylist(), axis=0)),
        k,
    )
    for _ in range(MAX_ITERATIONS):
        clustered_df = _with_nearest_centroid(df, point, centroids, name)
        clusters = _collect_cluster_stats(clustered_df, name, point, centroids.shape[1])
        means = np.array([cluster.mean for cluster in clusters])
        splittable = [
            i for i, cluster in enumerate(clusters) if cluster.least != cluster.greatest
        ]
        if len(clusters) < k and splittable:
            cluster_to_split = clusters[splittable[0]]
            other_means = np.delete(means, splittable[0], axis=0)
            centroids = np.vstack(
                [other_means, cluster_to_split.least, cluster_to_split.greatest]
            )
        elif _has_converged(centroids, means):
            return clustered_df, means
        else:
            centroids = means
    raise RuntimeError(f"k-means didn't come to rest in {MAX_ITERATIONS} passes")


def _with_nearest_centroid(
    df: DataFrame, point: str, centroids: np.ndarray, name: str
) -> DataFrame:
    sq_distance = squared_distance_sql(point, "centre", centroids.shape[1])
    nearest_sql = f"array_min(transform(_centres, (centre, at) -> struct({sq_distance} AS gap, at))).at"
    return (
        df.withColumn("_centres", points_literal(centroids))
        .withColumn(name, expr(nearest_sql))
        .drop("_centres")
    )


def _mean_vector(point: str, dimensions: int) -> Column:
    return array(*(avg(col(point)[index]) for index in range(dimensions)))


def _collect_cluster_stats(
    df: DataFrame, name: str, point: str, dimensions: int
) -> list[Row]:
    """Collect the mean, min and max point of each non-empty cluster, sorted by cluster ID."""
    stats_df = df.groupBy(name).agg(
        _mean_vector(point, dimensions).alias("mean"),
        F.min(point).alias("least"),
        F.max(point).alias("greatest"),
    )
    return sorted(stats_df.collect())


def _has_converged(before: np.ndarray, after: np.ndarray) -> bool:
    return (
        len(before) == len(after)
        and np.linalg.norm(after - before, axis=1).max() <= TOLERANCE
    )


def _pairwise_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    differences = points[:, None] - centroids
    return np.einsum("pcd,pcd->pc", differences, differences)


def _aggregate_by_nearest_pivot(
    df: DataFrame, point: str, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group points by nearest pivot and return each group's mean and count."""

    def find_nearest_pivot(points: pa.Array) -> pa.Array:
        matrix = points.flatten().to_numpy().reshape(len(points), -1)
        chunks = np.array_split(matrix, 1 + len(matrix) // 512)
        # Round so that ties break deterministically, regardless of how rows are batched.
        scores = (
            ((pivots**2).sum(axis=1) - 2 * chunk @ pivots.T).round(9)
            for chunk in chunks
        )
        return pa.array(
            np.concatenate([chunk_scores.argmin(axis=1) for chunk_scores in scores])
        )

    cell_id = arrow_udf(find_nearest_pivot, "long")(point)
    by_cell = df.withColumn("_cell", cell_id).groupBy("_cell")
    cell_stats_df = by_cell.agg(_mean_vector(point, pivots.shape[1]), count("*"))
    _, means, sizes = zip(*sorted(cell_stats_df.collect()))
    return np.array(means), np.array(sizes)


def _init_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-cost centroids from several weighted k-means++ runs.

    See Arthur and Vassilvitskii, 2007.
    """
    rng = np.random.default_rng(0)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return weights * _pairwise_squared_distances(points, centroids).min(axis=1)

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(points, size=1, p=weights / weights.sum())
        while len(centroids) < k and (costs := compute_costs(centroids)).any():
            centroids = np.vstack(
                [centroids, rng.choice(points, p=costs / costs.sum())]
            )
        for _ in range(MAX_ITERATIONS):
            labels = (
                _pairwise_squared_distances(points, centroids).round(12).argmin(axis=1)
            )
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            means = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            if _has_converged(centroids, means):
                break
            centroids = means
        return centroids

    return min(
        (run_kmeans() for _ in range(NUM_INITIALIZATIONS)),
        key=lambda centroids: compute_costs(centroids).sum().round(9),
    )
