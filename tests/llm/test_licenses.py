"""Tests for license scanning: base phrases against brute force, prioritized rules against examples."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chronowave.llm.license_rules import BASE_RULES, RULES, Rule
from chronowave.llm.licenses import find_licenses, scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_documents_from_texts,
    get_physical_plan,
    with_conflicting_columns,
)

EXAMPLES = {
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
    "the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "See https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
    "Dual: Mozilla Public License 2.0 or the 3-clause BSD license": "bsd-3-clause,mpl-2.0",
    "Permission is hereby granted,\n * free of charge, to any person obtaining a copy": "mit",
    "TOUS DROITS RÉSERVÉS": "all-rights-reserved",
    "This is not licensed under the Eclipse Public License.": "",
    "This is not licensed under the MIT License.": "mit",
    "Er kam mit dem Apache; his driving license was reserved.": "",
}


def test_rules_resolve_overlapping_detections(spark):
    rows = (
        scan_licenses(make_documents_from_texts(spark, EXAMPLES))
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(EXAMPLES, (row.labels for row in rows), strict=True)) == EXAMPLES
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows)


@pytest.mark.parametrize("present", [True, False])
def test_base_phrases_match_brute_force_on_edge_case_rows_and_empty_table(
    spark, present
):
    texts = ["CC-BY,cc_by;cc cc by", "mit licenses émit license MİT license", "cc by"]
    texts += ["x Apache\n\nLICENSE gnu General-Public/license", "cc by " * 5_000]
    rows = [
        *EDGE_CASE_ROWS,
        *((8, text) for text in texts),
        *[(None, "mit license")] * 2,
    ] * present
    result_df = scan_licenses(with_conflicting_columns(make_documents_df(spark, rows)))
    expected = [
        (doc_id, *brute_force.detect_base_licenses(text)) for doc_id, text in rows
    ]
    assert to_multiset(result_df.drop("labels", "score")) == to_multiset(expected)


def test_match_is_suppressed_only_by_equal_or_higher_priority_match(spark):
    rules = [Rule("wide", "b", "a b c d", 1, 0.1), Rule("strong", "b", "b c", 2, 0.2)]
    rules += [Rule("later", "b", "b c", 2, 0.3), Rule("inner", "d", "d", 1, 0.4)]
    matches_df = find_licenses(
        make_documents_from_texts(spark, ["z a b c d d"]), rules
    ).select("label", "start", "end")
    assert to_multiset(matches_df) == to_multiset(
        [("wide", 1, 5), ("strong", 2, 4), ("inner", 5, 6)]
    )


@given(st.data())
def test_every_rule_match_contains_its_keyword(data):
    for rule in (*BASE_RULES, *RULES):
        pattern = re.compile(rule.pattern, re.ASCII)
        assert rule.keyword in data.draw(st.from_regex(pattern, fullmatch=True)).split(
            " "
        ), rule


def test_scan_uses_no_python_udfs_and_shuffles_once(spark):
    plan = get_physical_plan(
        scan_licenses(spark.range(9).selectExpr("id doc_id", "string(id) text"))
    )
    assert (
        not re.search("EvalPython|InPandas|InArrow", plan)
        and plan.count("Exchange") == 1
    )
