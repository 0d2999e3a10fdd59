"""Tests that partitioning large groups of sets by rare elements keeps every similar pair together."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from chronowave.llm.common.crowds import find_candidate_links
from chronowave.sources.tables import create_local_df


def compute_cluster_roots(spark, sets, threshold, copies=1):
    rows = [
        (set_id, np.array(sorted(elements), np.int64).tobytes())
        for set_id, elements in enumerate(sets)
    ]
    sets_df = create_local_df(spark, rows * copies, "id long, payload binary")
    roots = [set() for _ in sets]
    for member, root in find_candidate_links(sets_df, threshold).collect():
        roots[member].add(root)
    return roots


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_always_share_a_root(spark, threshold):
    rng = random.Random(5)
    sets = [
        {
            100 * cluster + element
            for element in rng.sample(range(12), rng.randint(8, 12))
        }
        for cluster in range(150)
        for _ in range(rng.randint(2, 4))
    ]
    roots = compute_cluster_roots(spark, sets, threshold)
    similar_pairs = [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    ]
    assert similar_pairs
    assert all(roots[left] & roots[right] for left, right in similar_pairs)


@pytest.mark.parametrize("copies", [1, 2])
def test_shared_elements_link_only_sets_that_meet_threshold(spark, copies):
    sets = [
        {*range(100), *range(1_000 * n_unique, 1_001 * n_unique)}
        for n_unique in range(10, 60)
    ]
    roots = compute_cluster_roots(spark, sets, Fraction(4, 5), copies)
    links = {
        set_id: root_ids - {set_id}
        for set_id, root_ids in enumerate(roots)
        if root_ids - {set_id}
    }
    assert links == {set_id: {0} for set_id in range(1, 6)}


def test_handles_empty_sets_and_empty_table(spark):
    assert compute_cluster_roots(spark, [set(), set()], Fraction(4, 5)) == [
        set(),
        set(),
    ]
    assert compute_cluster_roots(spark, [], Fraction(4, 5)) == []
