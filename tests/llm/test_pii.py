"""Tests for PII detection: entities against reference regexes, and terms by disclosure risk.

All names, addresses and numbers are synthetic.
"""

import random

import pytest

from chronowave.llm.pii import DisclosureConfig, find_personal_data, sanitise
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_documents_from_texts,
    text,
    with_conflicting_columns,
)


def test_entity_spans_match_reference_regexes(spark):
    fragments = [
        *"a@@..+- ()0019é😀\n",
        "x@y.z",
        "10.0.255.1",
        "256",
        "4111 1111 1111 1111",
        "+49 30 1",
    ]
    rng = random.Random(8)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3_000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000001.2.3.4",
        "4111111111111112",
    ]
    rows = (
        find_personal_data(make_documents_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [tuple(span) for span in row.spans if span.kind != "term"] for row in rows
    ]
    assert actual == list(map(brute_force.entity_spans, texts))


@pytest.fixture(scope="module")
def letters(spark):
    texts = [
        f"Ask the florist Émeline Quorn at eq@example.org {text(n, 5)}"
        for n in range(4)
    ]
    texts[0] += f" {text('far away', 60)} or ÉMELINE"
    texts += ["The florist Quorn retired.", "Zanzibar wrote once@example.org"]
    texts += ["Xylo copy@example.org"] * 5
    return make_documents_from_texts(
        spark, texts + [f"Ask the florist at {text(n, 30)}" for n in range(200)]
    )


def test_masks_entity_and_terms_that_disclose_it(letters, as_if_huge):
    as_if_huge()
    rows = find_personal_data(letters).orderBy("doc_id").collect()
    assert all(
        row.text.startswith("Ask the florist [NAME] [NAME] at [EMAIL] ")
        for row in rows[:4]
    )
    assert rows[0].text.endswith(" or [REMOVED]")
    assert list(map(tuple, rows[1].spans)) == [
        ("email", 33, 47),
        ("term", 16, 23),
        ("term", 24, 29),
    ]
    expected_texts = [
        "The florist Quorn retired.",
        "Zanzibar wrote [EMAIL]",
        "Xylo [EMAIL]",
    ]
    assert [row.text for row in rows[4:7]] == expected_texts
    assert not any(row.spans for row in rows[11:])


def test_alpha_of_one_does_not_mask_term_that_also_occurs_elsewhere(letters):
    row = (
        find_personal_data(letters, DisclosureConfig(alpha=1))
        .filter("doc_id = 1")
        .first()
    )
    assert row.text.startswith("Ask the florist [NAME] Quorn at [EMAIL] ")


@pytest.mark.parametrize("n_near", [0, 3])
def test_masks_name_regardless_of_distance_from_entity(spark, n_near):
    bodies = [text(f"letter {n}", 2 if n < n_near else 300) for n in range(10)]
    texts = [f"Dear Ysolde, {body} write to yq@example.org" for body in bodies]
    texts += [f"Dear reader, write to {text(n, 30)}" for n in range(200)]
    rows = (
        find_personal_data(make_documents_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.text.startswith("Dear [NAME], ") for row in rows[:10])
    assert all(row.text.endswith(" write to [EMAIL]") for row in rows[:10])
    assert not any(row.spans for row in rows[10:])


def test_co_occurrence_counts_include_duplicates_and_terms_within_entities(spark):
    texts = [f"Ysolde has ysolde@example.org {text(n, 5)}" for n in range(3)]
    texts += ["ask ysolde@example.org"] * 7 + [f"has {text(n, 30)}" for n in range(200)]
    rows = (
        find_personal_data(make_documents_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.text.startswith("[NAME] has [EMAIL] ") for row in rows[:3])
    assert {row.text for row in rows[3:10]} == {"ask [EMAIL]"}


@pytest.mark.parametrize("present", [True, False])
def test_handles_edge_case_rows_long_character_runs_and_empty_table(spark, present):
    clean_rows = [
        *EDGE_CASE_ROWS,
        (8, "a" * 200_000 + "@"),
        (8, "7" * 200_000 + ".1.2.3"),
        (8, "+1" * 50_000),
    ]
    pii_rows = [
        (None, "+4111111111111111@example.org!"),
        *[(9, "at 10.0.0.1 or +1 (555) 010-9999")] * 2,
    ]
    masked_rows = [(None, "[EMAIL]!"), *[(9, "at [IP] or [PHONE]")] * 2]
    docs_df, expected_df = (
        make_documents_df(spark, (clean_rows + rows) * present)
        for rows in (pii_rows, masked_rows)
    )
    assert to_multiset(sanitise(with_conflicting_columns(docs_df))) == to_multiset(
        with_conflicting_columns(expected_df)
    )
