"""Tests for repeated-passage removal against a brute-force count of all word windows."""

import random

import pytest

from chronowave.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_documents_from_texts,
    generate_words,
    text,
    with_conflicting_columns,
)


def cut(spark, rows, *removal_args):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    return to_multiset(remove_repeated_passages(docs_df, *removal_args).drop("spans"))


@pytest.mark.parametrize("window, alphabet", [(1, 900), (4, 7), (13, 2)])
def test_removes_dense_random_repeats_across_factor_boundaries(spark, window, alphabet):
    rng = random.Random(window)
    rows = [
        (
            doc_id,
            " ".join(map(str, rng.choices(range(alphabet), k=rng.randint(0, 120)))),
        )
        for doc_id in range(30)
    ]
    assert cut(spark, rows, window, 64) == to_multiset(
        brute_force.remove_repeated_spans(rows, window)
    )


def test_handles_duplicates_periodic_text_and_passage_frequency_above_block_size(
    spark, as_if_huge
):
    as_if_huge()
    rng = random.Random(5)
    source_words = generate_words("source", 2_000)
    texts = [
        f"{text(seed, 30)} {text('common', 50)} {text(-seed, 30)}"
        for seed in range(1, 40)
    ]
    texts += [text("copied", 100)] * 20 + [
        "la " * 500,
        "li " * 35,
        "lo " * 36,
        "tic tac toe " * 13,
    ]
    for seed in range(60):
        start = rng.randrange(1_900)
        texts.append(
            " ".join(
                generate_words(seed + 99, 9)
                + source_words[start : start + rng.randint(30, 90)]
            )
        )
    rows = list(enumerate(texts))
    assert cut(spark, rows, 35, 8) == to_multiset(
        brute_force.remove_repeated_spans(rows, 35)
    )


def test_returns_removed_spans_and_remaining_text(spark):
    docs_df = make_documents_from_texts(
        spark, ["a b\tc d  X a b c d Y", "P b c d Q A b c", "b c"]
    )
    rows = remove_repeated_passages(docs_df, window_words=3).orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["X Y", "P Q A b c", "b c"]
    assert [list(map(tuple, row.spans)) for row in rows] == [
        [(0, 4), (5, 9)],
        [(1, 4)],
        [],
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_and_empty_table(spark, rows):
    assert cut(spark, rows, 35) == to_multiset(
        brute_force.remove_repeated_spans(rows, 35)
    )
