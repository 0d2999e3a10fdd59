"""Tests for MinHash near-duplicate grouping against an exact all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chronowave.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_words,
    text,
    with_conflicting_columns,
)


def apply_random_edits(words, n_edits, seed):
    words, rng = list(words), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


@pytest.mark.parametrize("crowd_size", [20, 4_096])
def test_groups_match_brute_force_when_buckets_exceed_block_size(
    spark, as_if_huge, crowd_size
):
    as_if_huge()
    original_words = generate_words("original", 120)
    sliding_window_words = generate_words("drifting", 300)
    texts = [apply_random_edits(original_words, seed % 6, seed) for seed in range(150)]
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts += [f"{text(seed, 25)} {text('shared passage', 80)}" for seed in range(60)]
    random.Random(3).shuffle(texts)
    rows = list(enumerate(texts))
    config = MinHashConfig(block_size=16, crowd_size=crowd_size)
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), config)
    assert to_multiset(groups_df) == to_multiset(
        brute_force.find_near_duplicates(rows, 5)
    )


def test_handles_threshold_boundary_letter_case_and_short_texts(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    texts = [
        make_numbered_text("a", 103),
        make_numbered_text("a", 83),
        make_numbered_text("b", 103),
        make_numbered_text("b", 82),
    ]
    texts += [
        "Two Words",
        "two\t words\n",
        "two",
        "É",
        "é",
        "la " * 4,
        "la " * 90,
        "la " * 3,
    ]
    rows = list(enumerate(texts))
    groups = near_duplicate_groups(
        make_documents_df(spark, rows), MinHashConfig(shingle_words=4)
    ).collect()
    assert to_multiset(groups) == to_multiset(brute_force.find_near_duplicates(rows, 4))
    assert sorted(row.doc_id for row in groups if not row.kept) == [1, 5, 10]


def test_handles_edge_case_rows(spark):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    longest_per_id = [row for row in dict(EDGE_CASE_ROWS).items() if row[0] is not None]
    assert to_multiset(groups_df) == to_multiset(
        brute_force.find_near_duplicates(longest_per_id, 5)
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (9, text("twice", 61))])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    dropped_rows = to_multiset(docs_df.select("doc_id", "text")) - to_multiset(
        deduplicated_df.select("doc_id", "text")
    )
    assert dropped_rows == to_multiset(
        [EDGE_CASE_ROWS[4], EDGE_CASE_ROWS[6], (9, text("twice", 61))]
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_signature_agreement_estimates_jaccard_similarity():
    config = MinHashConfig(shingle_words=1)
    texts = [
        " ".join(f"p{pair}w{i}" for i in range(start, start + 90))
        for pair in range(300)
        for start in (0, 10)
    ]
    signatures = config.signatures(*config.shingle_sets(pa.array(texts)))
    agreement = (signatures[::2] == signatures[1::2]).mean(1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 200), rel=0.15)


def test_config_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinHashConfig(threshold=0)
