"""Deterministic k-means clustering of 2D points.

A single k-means run can converge to a poor local optimum, and restarts over all points are costly.
Spark therefore aggregates the points into a grid of bounded size, the restarts run on that grid,
and only the best result is refined on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    greatest,
    hypot,
    lit,
    rint,
    struct,
)

from fevertrace.functions.moments import mean
from fevertrace.functions.parsing import finite_or_null
from fevertrace.sources.folders import materialise

GRID_SIZE = 64
# Refining the grid by a factor of 4 multiplies the occupied cells by at most 16, up to GRID_SIZE^2.
GRID_REFINEMENT_FACTOR = 4
MIN_OCCUPIED_CELLS = (GRID_SIZE // GRID_REFINEMENT_FACTOR) ** 2
# Coordinates are scaled down by this power of two so that sums and differences cannot overflow.
COORDINATE_SCALE = 2.0**-64
N_RESTARTS = 40
MAX_ITERATIONS_PER_RESTART = 100
# Coordinates are rounded to this many decimals so floating-point noise cannot create distinct points.
DECIMALS = 9


def cluster_points(
    points: DataFrame,
    x_col: str,
    y_col: str,
    k: int,
    tolerance: float = 0.002,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``cluster`` id and the cluster's centroid as ``centre_x, centre_y``.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer. Each point's
    distance to its own centroid is within ``tolerance`` of its distance to the nearest one.
    Supports any finite coordinates.
    """
    scaled_coords = {
        "_x": F.round(x_col, DECIMALS) * COORDINATE_SCALE,
        "_y": F.round(y_col, DECIMALS) * COORDINATE_SCALE,
    }
    scaled_df = materialise(points.withColumns(scaled_coords))
    cells, weights = _aggregate_to_grid(scaled_df)
    if len(cells) == 0:
        centroids = cluster_means = np.zeros((1, 2))
    else:
        initial_centroids = _best_start(
            cells, weights, min(k, len(cells)), np.random.default_rng(seed)
        )
        centroids, cluster_means = _run_lloyd_iterations(
            scaled_df, initial_centroids, tolerance * COORDINATE_SCALE
        )
    cluster = col("cluster")
    assigned_df = scaled_df.select(
        *points.columns, _nearest_centroid(centroids)["cluster"].alias("cluster")
    )
    return assigned_df.withColumns(
        {
            "centre_x": lit(cluster_means[:, 0].tolist())[cluster] / COORDINATE_SCALE,
            "centre_y": lit(cluster_means[:, 1].tolist())[cluster] / COORDINATE_SCALE,
        }
    )


def _aggregate_to_grid(scaled_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and point count of each occupied grid cell.

    An extreme outlier puts all other points into a few cells, so the grid is refined until enough
    cells are occupied or no cell contains more than one distinct point.
    """
    x, y = col("_x"), col("_y")
    extent = greatest(F.max(x) - F.min(x), F.max(y) - F.min(y))
    width = (scaled_df.agg(extent).first()[0] or 1.0) / GRID_SIZE
    if not np.isfinite(width):
        raise ValueError("the points are not finite")
    agg_exprs = (
        mean(x).alias("x"),
        mean(y).alias("y"),
        count("*").alias("n"),
        extent.alias("span"),
    )
    while True:
        # If dividing by the width overflows, group by the coordinate itself: no other value is near it.
        keys = [
            coalesce(finite_or_null(rint(coord / width) * width), coord)
            for coord in (x, y)
        ]
        cells = sorted(scaled_df.groupBy(*keys).agg(*agg_exprs).collect())
        max_span = max((cell.span for cell in cells), default=0)
        if len(cells) >= MIN_OCCUPIED_CELLS or max_span == 0:
            return np.array([(cell.x, cell.y) for cell in cells]), np.array(
                [c.n for c in cells]
            )
        width = min(width, max_span) / GRID_REFINEMENT_FACTOR


def _best_start(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of the best weighted k-means++ restart on the grid, sorted by x."""

    def distances_to(centroids: np.ndarray) -> np.ndarray:
        return np.hypot.reduce(cells[:, None, :] - centroids[None, :, :], axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            min_distances = distances_to(centroids).min(axis=1)
            sampling_weights = (
                weights * (min_distances / (min_distances.max() or 1)) ** 2
            )
        for _ in range(MAX_ITERATIONS_PER_RESTART):
            member_weights = weights * (
                distances_to(centroids).argmin(axis=1) == np.arange(k)[:, None]
            )
            sizes = member_weights.sum(axis=1, keepdims=True)
            updated = np.where(
                sizes > 0, member_weights @ cells / np.maximum(sizes, 1), centroids
            )
            if np.array_equal(updated, centroids):
                break
            centroids = updated
        return centroids

    runs = (run_kmeans() for _ in range(N_RESTARTS))
    best = min(
        runs,
        key=lambda centroids: np.hypot.reduce(
            np.sqrt(weights) * distances_to(centroids).min(axis=1)
        ),
    )
    return np.array(sorted(best.tolist()))


def _run_lloyd_iterations(
    scaled_df: DataFrame, centroids: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points. Return the last centroids used and their cluster means."""
    while True:
        clusters = (
            scaled_df.select("_x", "_y", _nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.cluster")
            .agg(
                array(mean(col("_x")), mean(col("_y"))).alias("centre"),
                F.max(array("nearest.distance", "_x", "_y")).alias("farthest"),
            )
            .collect()
        )
        updated = centroids.copy()
        for row in clusters:
            updated[row.cluster] = row.centre
        empty_clusters = set(range(len(centroids))) - {row.cluster for row in clusters}
        if empty_clusters:
            updated[min(empty_clusters)] = max(row.farthest for row in clusters)[1:]
        elif np.allclose(updated, centroids, rtol=1e-12, atol=tolerance / 3):
            return centroids, updated
        centroids = updated


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the ``distance`` to the nearest centroid and its ``cluster`` id."""
    candidates = [
        struct(
            hypot(col("_x") - x, col("_y") - y).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, (x, y) in enumerate(centroids.tolist())
    ]
    return array_min(array(*candidates))
