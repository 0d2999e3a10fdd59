"""Tests for top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from chronowave.llm import search
from chronowave.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import to_multiset


def run_search(spark, queries, vectors, *search_args):
    dfs = (
        create_local_df(spark, rows, "vec_id long, vector array<long>")
        for rows in (queries, vectors)
    )
    dfs = (df.withColumns({"norm": lit("x"), "score": lit(1)}) for df in dfs)
    return to_multiset(search.top_inner_products(*dfs, *search_args))


@pytest.mark.parametrize("width, length_spread", [(3, 0.0), (4, 1.5), (24, 0.3)])
def test_pruned_search_matches_brute_force_over_many_shards(
    spark, width, length_spread
):
    rng = np.random.default_rng(width)
    directions = rng.normal(size=(2_500, width))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    values = (directions * 40 * rng.lognormal(0, length_spread, (2_500, 1))).astype(int)
    values[::3], values[50] = values[0], 0
    vectors = list(enumerate(values.tolist()))
    expected = brute_force.top_k_inner_products(vectors[::50], vectors, 10)
    assert run_search(spark, vectors[::50], vectors, 10, 600 * width) == to_multiset(
        expected
    )


def test_handles_negative_scores_and_multiple_query_blocks(spark):
    vectors = [(i, [i + 1, 2 * i]) for i in range(12)]
    queries = [(100 + i, [-1, i - 5]) for i in range(11)]
    assert run_search(spark, queries, vectors, 3, 8) == to_multiset(
        brute_force.top_k_inner_products(queries, vectors, 3)
    )


def test_inner_products_are_exact_beyond_double_precision(spark):
    vectors = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3]), (4, [2**62, 0])]
    expected = [(1, 1, 4, 2**63 - 1), (1, 2, 3, 2**60 + 3), (1, 3, 2, 2**60 + 2)]
    assert run_search(spark, vectors[:1], vectors) == to_multiset(expected)


def test_handles_null_ragged_and_duplicate_vectors(spark):
    vectors = [
        (1, [2, 1]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    vectors += [(6, [1, 1, 7]), (6, [1, 1, 7]), (6, [0, 50])]
    expected = [(1, 1, 2, 6), (1, 2, 6, 3), (1, 3, 3, 0)]
    assert run_search(
        spark, [vectors[0], vectors[0], vectors[3]], vectors
    ) == to_multiset(expected)


def test_handles_empty_tables(spark):
    assert not run_search(spark, [], [(1, [1])]) and not run_search(
        spark, [(1, [1])], []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = [([0.5, -0.0001, math.nan, -math.inf, None, 3e38],), (None,)]
    embeddings_df = create_local_df(spark, rows, "embedding array<float>")
    values = [
        row[0] for row in embeddings_df.select(search.quantize("embedding")).collect()
    ]
    assert values == [[512, -1, None, None, None, 2**63 - 1], None]


def test_high_threshold_prunes_by_coordinates_and_low_threshold_by_norm():
    def make_vectors(rows):
        return search._Vectors(
            np.arange(len(rows)), np.array(rows), np.linalg.norm(rows, axis=1)
        )

    bucket = make_vectors([[10, 0], [0, 10], [1, 0]])
    queries = make_vectors([[1, 0]] * 3)
    candidate_mask = search._candidate_mask(queries, np.array([11, 9, 2]), bucket)
    assert candidate_mask.astype(int).tolist() == [[0, 0, 0], [1, 0, 0], [1, 1, 0]]
