"""Tests for the utilities shared by the corpus operators."""

import random
from itertools import combinations, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, sqrt

from chronowave.llm.common import arrays
from chronowave.llm.common.bitmap import broadcast_bitmap, might_contain
from chronowave.llm.common.components import connected_components
from chronowave.llm.common.linking import find_spanning_links
from chronowave.llm.common.suffixes import SuffixArray
from chronowave.llm.common.tasks import map_groups
from chronowave.llm.common.training import sample_labelled_texts
from chronowave.llm.common.words import (
    split_lowercase_terms,
    split_on_whitespace,
    split_on_punctuation,
)
from chronowave.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, make_documents_from_texts, text

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\v\x00\x1c.é —中😀", max_size=40), max_size=6
)


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_words_are_split_on_ascii_whitespace_and_hashed_without_collisions(texts):
    words = split_on_whitespace(pa.array(texts, pa.string()))
    tokens = words.strings(np.arange(len(words.starts))).to_pylist()
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == list(
        map(brute_force.words_of, texts)
    )
    hashes = words.hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(split_on_whitespace(pa.array(variants)).hashes())) == 100


def test_term_spans_use_code_point_offsets():
    texts = ["İ—«Émile» said…OK", "😀 x"]
    starts, ends = split_lowercase_terms(pa.array(texts)).character_spans()
    expected_spans = [(0, 1), (3, 8), (10, 14), (15, 17), (0, 1), (2, 3)]
    assert list(zip(starts, ends, strict=True)) == expected_spans


def test_lowercasing_preserves_term_boundaries():
    characters = pa.array(
        [
            chr(code_point)
            for code_point in range(0x20000)
            if not 0xD800 <= code_point < 0xE000
        ]
    )
    assert np.array_equal(
        split_lowercase_terms(characters).bounds,
        split_on_punctuation(characters).bounds,
    )


@settings(max_examples=100)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=25), st.integers(1, 12))
def test_suffix_array_sorts_suffixes_and_computes_common_prefix_lengths(tokens, depth):
    suffix_array = SuffixArray(np.array(tokens), depth)
    prefixes = [tokens[start : start + depth] for start in suffix_array.order]
    assert prefixes == sorted(prefixes)
    pairs = np.array(list(combinations(range(len(tokens)), 2)), np.int64).reshape(-1, 2)
    expected = [
        min(len(commonprefix([tokens[a:], tokens[b:]])), depth) for a, b in pairs
    ]
    assert np.minimum(suffix_array.common_length(*pairs.T), depth).tolist() == expected


def test_bitmap_has_no_false_negatives_and_few_false_positives(spark):
    hashes = arrays.mix64(np.arange(2_000)).view(np.int64)
    hashes_df = create_local_df(
        spark, [(value,) for value in hashes[:1_000].tolist()], "hash long"
    )
    hits = might_contain(broadcast_bitmap(hashes_df, "hash"), hashes)
    assert hits[:1_000].all() and hits[1_000:].sum() <= 1


def test_map_groups_passes_complete_groups_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(200).select(floor(sqrt("id")).alias("key"))
    sizes_df = map_groups(
        df,
        ["key"],
        lambda group: {"key": group["key"][:1], "n": [len(group)]},
        "key long, n long",
    )
    assert to_multiset(sizes_df) == to_multiset(df.groupBy("key").count())


def test_connected_components_handles_shuffled_path_hubs_and_degenerate_edges(
    spark, as_if_huge
):
    as_if_huge()
    path = random.Random(1).sample(range(100, 140), 40)
    hub_edges = [(999, leaf) for leaf in range(200, 260)] + [
        (-5, leaf) for leaf in range(300, 360)
    ]
    edges = [*pairwise(path), *hub_edges, *hub_edges[:3], (2, 1), (1, 2)]
    edges_df = create_local_df(
        spark, [*edges, (7, 7), (None, 8)], "one long, other long"
    )
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected.items())


def test_long_chain_converges_to_one_component(spark):
    chain_df = spark.range(5_000).selectExpr("id", "id + 1 AS next")
    assert to_multiset(
        connected_components(chain_df).groupBy("component").count()
    ) == to_multiset([(0, 5_001)])


@pytest.mark.parametrize("spread", [3, 4_000])
def test_spanning_links_yield_same_components_as_all_similar_pairs(spark, spread):
    comparisons = spark.sparkContext.accumulator(0)

    def make_similarity_predicate(payloads):
        assert len(payloads) < 100
        values = np.array([int(payload) for payload in payloads])

        def is_similar(index, other_indices):
            comparisons.add(len(other_indices))
            return abs(values[other_indices] - values[index]) <= 10

        return is_similar

    values = random.Random(2).choices(range(spread), k=400)
    rows = [(i % 2, i, b"%d" % value) for i, value in enumerate(values)]
    members_df = create_local_df(spark, rows, "group long, id long, payload binary")
    links = find_spanning_links(
        members_df, make_similarity_predicate, block_size=25
    ).collect()
    pairs = [(a, b) for a, b in combinations(range(400), 2) if a % 2 == b % 2]
    similar_pairs = [(a, b) for a, b in pairs if abs(values[a] - values[b]) <= 10]
    assert brute_force.find_connected_components(
        range(400), links
    ) == brute_force.find_connected_components(range(400), similar_pairs)
    if len(similar_pairs) == len(pairs):
        assert comparisons.value < 2 * len(rows)


def test_training_sample_is_bounded_and_deduplicated(spark):
    texts = [text(seed, 50) for seed in range(300)] + ["copy"] * 50 + ["x" * 50_000]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(len(texts))] + [
        (0, None),
        (None, 1),
    ]
    labels_df = create_local_df(spark, labels, "doc_id long, label int")
    sample = sample_labelled_texts(
        make_documents_from_texts(spark, texts), labels_df, bytes_per_class=20_000
    )
    rows = sample.rows.collect()
    assert [row.text for row in rows if row.label == 1] == ["copy"]
    assert (
        10_000 < sum(len(row.text.encode()) for row in rows if row.label == 0) <= 20_000
    )
    assert sample.sizes == (len(rows) - 1, 1)
