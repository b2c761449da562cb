"""Weighted k-means with caller-supplied initial centroids.

MLlib's k-means doesn't accept initial centroids in Python, and its result depends on the
partitioning of its input. Here each iteration is one aggregation with exact decimal sums, so the
clusters are deterministic for any partitioning. Only the centroids are collected to the driver.

Points are rows with an array of doubles in `point` and a positive integer `weight`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = tuple[float, ...]

# Sums in this type hold 18 integer digits and don't depend on the order of addition.
_EXACT_DECIMAL_TYPE = "decimal(38, 20)"


def assign_clusters(points_df: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the 1-based `cluster_no` of the nearest centroid and the `distance` to it.

    Ties go to the lowest cluster number.
    """
    squared_distance_exprs = [
        " + ".join(
            f"pow(point[{axis}] - ({coordinate!r}D), 2)"
            for axis, coordinate in enumerate(centroid)
        )
        for centroid in centroids
    ]
    distances_df = points_df.withColumn(
        "_squares", F.array(*map(F.expr, squared_distance_exprs)).cast("array<double>")
    )
    min_squared = F.array_min("_squares")
    return distances_df.withColumns(
        {
            "cluster_no": F.array_position("_squares", min_squared).cast("int"),
            "distance": F.sqrt(min_squared),
        }
    ).drop("_squares")


def weighted_means(
    points_df: DataFrame, group_keys: Sequence[Column], dimensions: int
) -> dict[tuple, tuple[Centroid, int]]:
    """Collect each group's weighted mean and total weight. The number of groups must be bounded."""
    sums = [
        F.expr(f"sum(cast(point[{axis}] * weight as {_EXACT_DECIMAL_TYPE}))")
        for axis in range(dimensions)
    ]
    rows = (
        points_df.groupBy(F.struct(*group_keys)).agg(F.sum("weight"), *sums).collect()
    )
    return {
        tuple(group): (tuple(float(total / weight) for total in totals), weight)
        for group, weight, *totals in rows
    }


def cluster_means(
    points_df: DataFrame, centroids: Sequence[Centroid]
) -> list[Centroid | None]:
    """Return the weighted mean of the points nearest each centroid, or None for an empty cluster."""
    if not centroids:
        return []
    cluster_stats = weighted_means(
        assign_clusters(points_df, centroids), [F.col("cluster_no")], len(centroids[0])
    )
    means = {cluster_no: mean for (cluster_no,), (mean, _) in cluster_stats.items()}
    return [means.get(cluster_no) for cluster_no in range(1, len(centroids) + 1)]


def fit_fixed_iterations(
    points_df: DataFrame, centroids: Sequence[Centroid], iterations: int
) -> list[Centroid]:
    """Run up to `iterations` k-means updates. An empty cluster keeps its previous centroid."""
    centroids = list(centroids)
    for _ in range(iterations):
        new_centroids = [
            mean or centroid
            for mean, centroid in zip(cluster_means(points_df, centroids), centroids)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def fit_until_converged(
    points_df: DataFrame, centroids: Sequence[Centroid], tolerance: float
) -> list[Centroid]:
    """Run k-means until no cluster is empty and each centroid is within `tolerance` of its mean.

    An empty cluster is reinitialized at the point farthest from any centroid. It is dropped only if
    every point is already a centroid. Raises `ArithmeticError` if rounding makes the centroids cycle.
    """
    centroids, visited = list(centroids), set()
    while tuple(centroids) not in visited:
        visited.add(tuple(centroids))
        means = cluster_means(points_df, centroids)
        if None in means:
            farthest = (
                assign_clusters(points_df, centroids)
                .orderBy(F.desc("distance"), "point")
                .first()
            )
            if farthest is not None and farthest.distance > 0:
                centroids[means.index(None)] = tuple(farthest.point)
            else:
                centroids = [
                    centroid for centroid, mean in zip(centroids, means) if mean
                ]
        elif all(
            math.dist(mean, centroid) <= tolerance
            for mean, centroid in zip(means, centroids)
        ):
            return centroids
        else:
            centroids = means
    raise ArithmeticError(
        f"the centres repeat themselves without coming within {tolerance}"
    )
