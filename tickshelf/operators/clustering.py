"""Deterministic k-means clustering.

Spark ML's initialization depends on partitioning, so the same input can give different results on
another Spark cluster. This implementation uses farthest-first initialization instead. Each
iteration is one aggregation, and only the centroids are collected to the driver.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    col,
    desc,
    from_json,
    get,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tickshelf.plans.sharing import checkpoint

Centre = tuple[float, ...]

# Round centroids to this many decimals to mask floating-point differences from summation order.
_DECIMALS = 12
# Points within this distance of a centroid are treated as equal to it and cannot seed a cluster.
_DISTANCE_TOLERANCE = 1e-10


def k_means(df: DataFrame, vector_column: str, k: int) -> DataFrame:
    """Add each point's ``cluster_no`` and its Euclidean ``distance`` from the cluster centroid.

    Iterates until the centroids converge. Produces ``k`` clusters given enough distinct points.

    Args:
        vector_column: Column of equal-length arrays of doubles.
    """
    if k < 1:
        raise ValueError("At least one cluster is needed")
    df = checkpoint(df)
    centroids = _seed_centres(df, vector_column, [], k)
    visited: set[tuple[Centre, ...]] = set()
    while centroids and tuple(centroids) not in visited:
        visited.add(tuple(centroids))
        centroids = _seed_centres(
            df, vector_column, _cluster_means(df, vector_column, centroids), k
        )
    return _assign_clusters(df, vector_column, centroids or [()])


def _seed_centres(
    df: DataFrame, vector_column: str, centroids: list[Centre], k: int
) -> list[Centre]:
    """Add centroids farthest-first up to ``k``, starting from the largest vector if none exist."""
    while len(centroids) < k:
        if centroids:
            candidates_df = _assign_clusters(df, vector_column, centroids).filter(
                col("distance") > _DISTANCE_TOLERANCE
            )
            farthest = (
                candidates_df.orderBy(desc("distance"), vector_column)
                .select(vector_column)
                .first()
            )
        else:
            farthest = df.orderBy(desc(vector_column)).select(vector_column).first()
        if farthest is None:
            break
        centroids = [*centroids, tuple(farthest[0])]
    return centroids


def _cluster_means(
    df: DataFrame, vector_column: str, centroids: list[Centre]
) -> list[Centre]:
    """Return the mean of the points assigned to each centroid, omitting empty clusters."""
    means = (avg(get(vector_column, dim)) for dim in range(len(centroids[0])))
    clusters = (
        _assign_clusters(df, vector_column, centroids)
        .groupBy("cluster_no")
        .agg(*means)
        .collect()
    )
    return [
        tuple(round(mean, _DECIMALS) for mean in cluster[1:])
        for cluster in sorted(clusters)
    ]


def _assign_clusters(
    df: DataFrame, vector_column: str, centroids: list[Centre]
) -> DataFrame:
    def distance_to(centroid: Column) -> Column:
        squared_diffs = zip_with(
            vector_column, centroid, lambda a, b: (a - b) * (a - b)
        )
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    min_distance = array_min("_distances")
    cluster_no = (array_position("_distances", min_distance) - 1).cast("int")
    return (
        df.withColumn("_distances", transform(centroid_array, distance_to))
        .withColumns({"cluster_no": cluster_no, "distance": min_distance})
        .drop("_distances")
    )
