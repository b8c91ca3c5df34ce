"""Test that the parity filter has no false negatives and prunes most dissimilar pairs."""

from itertools import permutations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.parity_filter import (
    BOTH,
    LEFT,
    RIGHT,
    parity_map,
    compute_candidate_mask,
)

HASHES = np.random.PCG64(1).random_raw(200_000)


def find_candidate_pairs(
    sets: list, percent: int, sides: list | None = None, labels: list | None = None
) -> list:
    parity_maps = [parity_map(HASHES[list(indices)]) for indices in sets]
    columns = (
        list(map(len, sets)),
        sides or [BOTH] * len(sets),
        labels or range(len(sets)),
    )
    return np.argwhere(
        compute_candidate_mask(parity_maps, *map(np.array, columns), percent)
    ).tolist()


@settings(max_examples=200, deadline=None)
@given(st.integers(), st.sampled_from([3, 34, 68, 140, 275]), st.integers(1, 100))
def test_filter_has_no_false_negatives(seed, pool_size, percent):
    rng = Random(seed)
    sizes = [
        rng.randint(rng.choice([1, pool_size * 9 // 10]), pool_size) for _ in range(8)
    ]
    sets = [set(rng.sample(range(pool_size), size)) for size in sizes]
    sides = rng.choices([LEFT, BOTH, RIGHT], k=8)
    labels = rng.choices(range(5), k=8)
    candidates = find_candidate_pairs(sets, percent, sides, labels)
    for a, b in permutations(range(8), 2):
        is_eligible = sides[a] != RIGHT and sides[b] != LEFT and labels[a] != labels[b]
        if is_eligible and 100 * len(sets[a] & sets[b]) >= percent * len(
            sets[a] | sets[b]
        ):
            assert [a, b] in candidates


@pytest.mark.parametrize("size", [5, 35, 300, 150_000])
def test_keeps_pair_at_threshold_across_parity_map_widths(size):
    assert find_candidate_pairs([range(size), range(size * 4 // 5)], 80) == [
        [0, 1],
        [1, 0],
    ]


def test_shared_template_and_small_set_produce_no_false_positives():
    pages = [[*range(300), *range(100 * n, 100 * n + 60)] for n in range(3, 60)]
    assert find_candidate_pairs([*pages, range(4), pages[7][5:]], 80) == [
        [7, 58],
        [58, 7],
    ]


def test_skips_duplicates_on_same_side_or_in_same_cluster():
    duplicates = [range(50)] * 2
    assert not find_candidate_pairs(duplicates, 80, sides=[LEFT, LEFT])
    assert not find_candidate_pairs(duplicates, 80, sides=[RIGHT, RIGHT])
    assert not find_candidate_pairs(duplicates, 80, labels=[4, 4])
    assert find_candidate_pairs(duplicates, 100, sides=[LEFT, RIGHT]) == [[0, 1]]
