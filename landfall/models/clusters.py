"""Cluster countries by seasonal profile, and visitor origins by coordinates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.analytics.geography import get_geolocated_records
from landfall.analytics.monthly import MONTH_COLUMNS, pivot_visitors_by_month
from landfall.analytics.names import filter_official_names
from landfall.operators import kmeans
from landfall.operators.ranking import ranking_order
from landfall.workspace import materialize

# Initial centroids are chosen on a grid, which has at most 61 x 121 cells for any amount of data.
_GRID_DEGREES = 3
_GRID_STARTS = 10
_GRID_ITERATIONS = 25
_TOLERANCE_DEGREES = 0.04


def cluster_by_seasonality(
    raw_df: DataFrame, country_codes: DataFrame, k: int = 5, iterations: int = 10
) -> DataFrame:
    """Cluster the countries in `country_codes` by the twelve monthly shares of their visitors.

    The `k` countries with the most visitors are the initial centroids, in that order, so cluster
    numbers are stable across runs.
    """
    visitors = sum(F.col(name) for name in MONTH_COLUMNS)
    profiles_df = materialize(
        filter_official_names(pivot_visitors_by_month(raw_df), country_codes)
        .filter(visitors > 0)
        .select(
            "nacionalidad",
            visitors.alias("visitors"),
            F.array(*[F.col(name) / visitors for name in MONTH_COLUMNS]).alias("point"),
            F.lit(1).alias("weight"),
        )
    )
    top_countries = profiles_df.orderBy(
        *ranking_order("visitors", "nacionalidad")
    ).take(k)
    centroids = kmeans.fit_fixed_iterations(
        profiles_df, [tuple(row.point) for row in top_countries], iterations
    )
    return kmeans.assign_clusters(profiles_df, centroids).select(
        "nacionalidad", "cluster_no", "distance"
    )


def cluster_origins(raw_df: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Cluster origin locations into `k` regions, weighting each location by its visitors.

    Centroids initialized from a coarse grid are already close to convergence, so few passes over
    all locations are needed. Distance is Euclidean, in degrees.
    """
    locations_df = materialize(
        get_geolocated_records(raw_df)
        .groupBy("latitud", "longitud")
        .agg(F.sum("total").alias("weight"))
        .filter(F.col("weight") > 0)
    ).withColumn("point", F.array("latitud", "longitud"))
    centroids = kmeans.fit_until_converged(
        locations_df, _init_centres_from_grid(locations_df, k, seed), _TOLERANCE_DEGREES
    )

    def centroid_coordinate(axis: int):
        values = F.lit([centroid[axis] for centroid in centroids]).cast("array<double>")
        return F.get(values, F.col("cluster_no") - 1)

    return kmeans.assign_clusters(locations_df, centroids).select(
        "latitud",
        "longitud",
        F.col("weight").alias("visitors"),
        "cluster_no",
        centroid_coordinate(0).alias("centre_lat"),
        centroid_coordinate(1).alias("centre_lon"),
    )


def _init_centres_from_grid(
    locations_df: DataFrame, k: int, seed: int
) -> list[kmeans.Centroid]:
    """Return the best centroids from several k-means++ runs on the grid cells' weighted means."""
    cell_keys = [
        F.floor(F.col(axis) / _GRID_DEGREES) for axis in ("latitud", "longitud")
    ]
    cells = sorted(
        kmeans.weighted_means(locations_df, cell_keys, dimensions=2).values()
    )
    if not cells:
        return []
    points = np.array([mean for mean, _ in cells])
    weights = np.array([weight for _, weight in cells], dtype=float)
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        for _ in range(k):
            sampling_weights = sampling_weights if sampling_weights.any() else weights
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            for label in np.unique(labels):
                centroids[label] = np.average(
                    points, axis=0, weights=weights * (labels == label)
                )
        return centroids

    runs = [run_kmeans() for _ in range(_GRID_STARTS)]
    best_centroids = min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
    return sorted(map(tuple, best_centroids.tolist()))
