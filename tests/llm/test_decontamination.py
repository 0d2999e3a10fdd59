"""Tests for benchmark contamination: verbatim copies, re-parameterised copies and near misses.

All questions are synthetic.
"""

import pytest

from chronowave.llm.decontamination import drop_contaminated, find_contamination
from chronowave.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_documents_from_texts,
    text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = "{} rides {} to meet {}, and then {} walks home with {}. How far did {} travel in all?"
QUESTION = QUESTION_TEMPLATE.format("Tom", "12 miles", "Ann", "Tom", "Ann", "Tom")
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (20, text("long item", 60)),
    (30, "name the largest desert planet"),
    (40, "17 23 5 91 44 8 60 72 13 39"),
    (50, "the end"),
    (60, ""),
    (70, None),
    (None, text("no id", 50)),
]
CASES = {
    QUESTION: ([10], False),
    QUESTION.upper().replace(" ", "!! "): ([10], False),
    QUESTION_TEMPLATE.format(
        "Éva Roth", "1,250.5 km", "Li", "Éva Roth", "Li", "Éva Roth"
    ): ([10], True),
    QUESTION_TEMPLATE.format("Ann", "twenty-one meters", "Tom", "Ann", "Tom", "Ann"): (
        [10],
        True,
    ),
    QUESTION_TEMPLATE.format("Bo", "3 km", "Cy", "Di", "Ed", "Flo"): ([], False),
    QUESTION_TEMPLATE.format("Bo", "3 km", "Bo", "Bo", "Bo", "Bo"): ([], False),
    text("long item", 13): ([20], False),
    text("long item", 12): ([], False),
    f"Name the largest desert planet! {QUESTION}": ([10, 30], False),
    "name the largest desert": ([], False),
    "17, 23, 5, 91, 44, 8, 60, 72, 13, 39": ([40], False),
    "1 2 3 4 5 6 7 8 9 10 the end": ([], False),
}


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("huge", [False, True])
def test_detects_verbatim_and_consistently_reparameterised_items(
    spark, as_if_huge, huge
):
    if huge:
        as_if_huge()
    docs_df = make_documents_from_texts(
        spark, [f"{text(1, 20)}. {case} {text(2, 20)}" for case in CASES]
    )
    rows = (
        find_contamination(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
        .orderBy("doc_id")
        .collect()
    )
    actual = [(row.item_ids, row.reparameterised) for row in rows]
    assert dict(zip(CASES, actual, strict=True)) == CASES
    assert all(
        row.contaminated == bool(row.item_ids) == (row.coverage > 0) for row in rows
    )
    assert [rows[0].coverage, rows[2].coverage, rows[6].coverage] == [1, 1, 13 / 60]


def test_drops_only_contaminated_rows(spark):
    contaminated_rows = [
        (None, QUESTION),
        (6, QUESTION),
        *[(9, text("long", 30_000) + f" {QUESTION}" * 40)] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert to_multiset(clean_df) == to_multiset(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_from_texts(spark, [QUESTION]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_detects_question_with_substituted_name_and_pronouns(spark):
    # Synthetic question.
    template = (
        "{} has {} pears in {} bag. If {} sells {} to {} aunt, how many does {} keep?"
    )
    item = template.format("Tom", 12, "his", "he", 5, "his", "he")
    variant = template.format("Mary Ann", 40, "her", "she", "nine", "her", "she")
    items_df = make_documents_from_texts(spark, [item]).withColumnRenamed(
        "doc_id", "item_id"
    )
    result = find_contamination(
        make_documents_from_texts(spark, [variant]), items_df
    ).first()
    assert (result.item_ids, result.coverage, result.reparameterised) == ([0], 1, True)


def test_detects_slot_heavy_question_using_literal_words_of_full_match(spark):
    # Synthetic questions.
    race_template = (
        "{} drives {} in {} hours and {} drives {} in {} hours. Who is faster?"
    )
    laps_question = (
        "Tom 1 mile 9 min, Ann 2 miles 17 min, Li 3 miles 25 min. Who ran the fastest?"
    )
    lap_times = "Bo 4 km 20 sec, Cy 5 m 30 sec, Di 6 m 40 sec."
    race_question = race_template.format("Tom", "60 miles", 2, "Ann", "90 miles", 3)
    items_df = make_benchmark_df(spark, [(1, race_question), (2, laps_question)])
    cases = {
        race_template.format("Bob", "80 km", 4, "Eve", "50 km", 5): ([1], 1, True),
        race_template.format("Bob", "4 km", 4, "Bob", "4 km", 4): ([], 0, False),
        f"{lap_times} Who ran the fastest?": ([2], 1, True),
        lap_times: ([], 0, False),
    }
    rows = (
        find_contamination(make_documents_from_texts(spark, cases), items_df)
        .orderBy("doc_id")
        .collect()
    )
    actual = [(row.item_ids, row.coverage, row.reparameterised) for row in rows]
    assert dict(zip(cases, actual, strict=True)) == cases
