"""Test change point detection against exhaustive search and on injected mean shifts."""

from itertools import combinations, pairwise
from math import expm1, log1p

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.models.change_points import (
    find_optimal_segmentation,
    detect_latency_change_points,
)
from tests.support import NOON, at, rows

HOURLY_SAMPLES = st.lists(
    st.lists(st.floats(0, 9), min_size=1, max_size=4), min_size=1, max_size=8
)


@settings(max_examples=200, deadline=None)
@given(HOURLY_SAMPLES, st.floats(0, 12))
def test_segmentation_minimizes_cost(samples, penalty):
    def compute_cost(starts) -> float:
        segments = [
            np.concatenate(samples[start:end])
            for start, end in pairwise([*starts, len(samples)])
        ]
        return sum(len(values) * values.var() + penalty for values in segments)

    actual = find_optimal_segmentation(
        np.array([*map(len, samples)]), np.array([*map(sum, samples)]), penalty
    )
    splits = (
        cuts
        for n in range(len(samples))
        for cuts in combinations(range(1, len(samples)), n)
    )
    assert (
        actual[0] == 0
        and compute_cost(actual)
        <= min(compute_cost([0, *cuts]) for cuts in splits) + 1e-9
    )


def test_detects_small_shift_in_a_year_of_high_volume_traffic():
    counts = np.full(8_760, 10**9)
    noise = np.random.default_rng(1).normal(0, np.sqrt(counts))
    totals = counts * np.where(np.arange(8_760) < 5_000, 5.0, 5.001) + noise
    assert find_optimal_segmentation(
        counts, totals, 4 * np.log(counts.sum())
    ).tolist() == [0, 5_000]


def test_injected_shifts_start_new_segments(make):
    rng = np.random.default_rng(2)
    mean_by_hour = (
        dict.fromkeys(range(10), 4) | dict.fromkeys(range(12, 15), 6) | {15: 4, 40: 4}
    )
    latency_rows = [
        ("/a", at(hours=hour, minutes=minute), round(expm1(rng.normal(mean, 0.5))))
        for hour, mean in mean_by_hour.items()
        for minute in range(60)
    ]
    edge_case_rows = [
        (None, NOON, 7),
        ("/a", None, 5),
        ("/a", at(hours=11), -1),
        ("/a", at(hours=50), None),
    ]
    requests = make("requests", "path ts duration_ms", *latency_rows, *edge_case_rows)
    routes = make("routes", "kind pattern handler", ("exact", "/a", "a"))
    assert rows(detect_latency_change_points(requests.union(requests), routes)) == [
        ("a", NOON, at(hours=10), 600, pytest.approx(4, abs=0.15)),
        ("a", at(hours=12), at(hours=15), 180, pytest.approx(6, abs=0.15)),
        ("a", at(hours=15), at(hours=41), 120, pytest.approx(4, abs=0.15)),
        ("unmatched", NOON, at(hours=1), 1, pytest.approx(log1p(7))),
    ]
