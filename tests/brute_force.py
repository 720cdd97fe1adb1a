"""Brute-force reference implementations of the iterative algorithms, for small inputs."""

import statistics
from collections.abc import Sequence

import numpy as np
import pytest
from pyspark.sql import Row


def compute_sigma_clip_stats(values: Sequence[float]) -> list[float]:
    """Return retained count, removed count, iterations, mean and stddev after 3-sigma clipping."""
    retained, iterations = list(values), 0
    while True:
        mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
        inliers = [
            value for value in retained if abs(value - mean) <= 3 * stddev + 1e-6
        ]
        if len(inliers) == len(retained):
            return [
                len(retained),
                len(values) - len(retained),
                iterations,
                mean,
                stddev,
            ]
        retained, iterations = inliers, iterations + 1


def assert_is_k_means_solution(vectors: np.ndarray, rows: Sequence[Row]) -> None:
    """Assert that each row is assigned to its nearest centroid and reports the distance to it."""
    labels = np.array([row.cluster_no for row in rows])
    centroids = {label: vectors[labels == label].mean(axis=0) for label in set(labels)}
    for vector, row in zip(vectors, rows, strict=True):
        distances = {
            label: np.linalg.norm(vector - centroid)
            for label, centroid in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.cluster_no], abs=1e-9)
        assert row.distance <= min(distances.values()) + 1e-9
