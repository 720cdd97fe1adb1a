"""Tests for sigma clipping, correlation and clustering against reference implementations."""

import statistics
from itertools import combinations, combinations_with_replacement
from random import Random

import numpy as np
import pytest

from tests.brute_force import assert_is_k_means_solution, compute_sigma_clip_stats
from tests.support import create_df
from tickshelf.operators.clipping import clip_outliers
from tickshelf.operators.clustering import k_means
from tickshelf.operators.correlation import _replicate_to_tiles, correlation_matrix


def test_clip_outliers_matches_reference(spark, any_slicing):
    rng = Random(1)
    series = {
        "spiky": [rng.gauss(20, 1) for _ in range(60)] + [80.0, 1e4, -1e12],
        "huge spike": [rng.uniform(20, 25) for _ in range(50)] + [1e200],
        "huge throughout": [1.7e308, 1.6e308, 1.5e308],
        "flat": [0.1] * 30,
        "flat but for one": [0.1] * 30 + [5.0],
        "single": [7.0],
        None: [1.0, 2.0],
    }
    rows = [(name, value) for name, values in series.items() for value in values]
    readings_df = create_df(spark, rows, "name STRING, value DOUBLE")

    actual = clip_outliers(readings_df, ["name"], "value").collect()
    assert len(actual) == len(series)
    for name, *stats in actual:
        assert stats == pytest.approx(
            compute_sigma_clip_stats(series[name]), rel=1e-12, abs=0
        )


@pytest.mark.parametrize("block_size", [2, 100])
def test_correlation_uses_pairwise_complete_observations(spark, block_size):
    rng = Random(2)
    names = ["a", "B", "", "é", "～", "\U0001f4b6", "z"]
    series = {
        name: {day: rng.gauss(0, 1) for day in rng.sample(range(15), 9)}
        for name in names
    }
    series["constant"] = {**dict.fromkeys(range(15), 0.1), 99: 5.0}
    series["short"] = {1: 1.0, 2: 3.0}
    rows = [
        (name, day, value) for name in series for day, value in series[name].items()
    ]

    expected = []
    for a, b in combinations(sorted(series, key=str.encode), 2):
        common_days = series[a].keys() & series[b].keys()
        if len(common_days) >= 6:
            xs, ys = ([series[name][day] for day in common_days] for name in (a, b))
            coefficient = (
                None if "constant" in (a, b) else statistics.correlation(xs, ys)
            )
            expected.append((a, b, len(common_days), pytest.approx(coefficient)))

    points_df = create_df(spark, rows, "name STRING, day INT, value DOUBLE")
    actual = correlation_matrix(
        points_df, "name", "day", "value", 6, block_size
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_tiling_skips_series_pairs_with_insufficient_overlap(spark):
    spans = [range(4 * i, 4 * i + 6) for i in range(20)] + [range(70, 200)]
    rows = [(f"s{i}", list(span), [0.0] * len(span)) for i, span in enumerate(spans)]
    series_df = create_df(
        spark, rows, "name STRING, at ARRAY<INT>, level ARRAY<DOUBLE>"
    )

    tiles = {
        (row.low, row.high)
        for row in _replicate_to_tiles(series_df, min_common=2, block_size=1).collect()
    }
    pairs = combinations_with_replacement(enumerate(spans), 2)
    assert tiles == {
        (a, b) for (a, span_a), (b, span_b) in pairs if len({*span_a} & {*span_b}) >= 2
    }


def test_k_means_converges_to_same_result_regardless_of_partitioning(spark):
    vectors = np.random.default_rng(3).random((60, 3))
    points_df = create_df(
        spark, enumerate(vectors.tolist()), "id INT, vector ARRAY<DOUBLE>"
    )

    first, second = (
        sorted(k_means(points_df.repartition(n), "vector", 3).collect()) for n in (1, 5)
    )
    assert first == second
    assert {row.cluster_no for row in first} == {0, 1, 2}
    assert_is_k_means_solution(vectors, first)


def test_k_means_caps_clusters_at_distinct_point_count(spark):
    vectors = [[1 / 3, 0.1]] * 7 + [[0.7, 0.9]] * 3
    points_df = create_df(spark, enumerate(vectors), "id INT, vector ARRAY<DOUBLE>")

    actual = sorted(k_means(points_df, "vector", 3).collect())
    assert [row.cluster_no for row in actual] == [1] * 7 + [0] * 3
