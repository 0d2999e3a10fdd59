"""Test the capping operators against brute-force reference implementations."""

from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from chronowave.operators.capping import (
    build_balance_report,
    cap_per_age,
    cap_per_recording,
    share_age_quota,
)
from chronowave.sources.tables import create_local_df
from tests.support import get_physical_plan

SCHEMA = "recording_id bigint, sample_idx bigint, split string, age double"

sample_indices = st.one_of(st.integers(-70, 140), st.integers(-(2**63), 2**63 - 1))
splits = st.sampled_from(["train", "eval"])
ages = st.sampled_from([20, 20.5])
sample_lists = st.lists(
    st.tuples(st.integers(-2, 5), sample_indices, splits, ages),
    min_size=20,
    max_size=200,
    unique_by=lambda sample: sample[:2],
)
caps = st.integers(1, 15)

# One long recording and many short ones of the same age, plus sample indices at the int64 limits.
SKEWED_ROWS = [(900, 3 * idx, "train", 43) for idx in range(3_000)]
SKEWED_ROWS += [
    (key, idx, "train", 43) for key in range(1_000, 2_500) for idx in range(1 + key % 3)
]
SKEWED_ROWS += [
    (1, idx, "train", 20) for idx in (-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1)
]


def take_first_per_group(sorted_samples, group_key, cap):
    counts = Counter()
    selected = []
    for sample in sorted_samples:
        counts[group_key(sample)] += 1
        if counts[group_key(sample)] <= cap:
            selected.append(sample)
    return sorted(selected)


def first_per_recording(samples, cap):
    return take_first_per_group(sorted(samples), lambda sample: sample[0], cap)


def first_per_age(samples, cap):
    return take_first_per_group(sorted(samples), lambda sample: sample[3], cap)


def in_turns(samples, cap):
    row_numbers, numbered = Counter(), []
    for sample in sorted(samples):
        row_numbers[sample[0], sample[3]] += 1
        numbered.append((*sample, row_numbers[sample[0], sample[3]]))
    round_robin_order = sorted(numbered, key=lambda sample: (sample[4], sample[0]))
    return take_first_per_group(round_robin_order, lambda sample: sample[3], cap)


CAPPING_CASES = [
    (cap_per_recording, first_per_recording),
    (cap_per_age, first_per_age),
    (share_age_quota, in_turns),
]


@pytest.mark.parametrize(("operator", "brute_force"), CAPPING_CASES)
@given(samples=sample_lists, cap=caps)
@example(samples=SKEWED_ROWS, cap=2)
@example(samples=SKEWED_ROWS, cap=2_600)
@example(samples=SKEWED_ROWS, cap=5_000)
def test_cap_matches_brute_force(spark, operator, brute_force, samples, cap):
    capped_df = operator(create_local_df(spark, samples, SCHEMA), cap)
    assert sorted(capped_df.collect()) == brute_force(samples, cap)


@pytest.mark.parametrize(("operator", "brute_force"), CAPPING_CASES)
def test_cap_matches_brute_force_without_broadcast(
    spark, as_if_huge, operator, brute_force
):
    as_if_huge()
    capped_df = operator(create_local_df(spark, SKEWED_ROWS[::-1], SCHEMA), 7)
    assert sorted(capped_df.collect()) == brute_force(SKEWED_ROWS, 7)


@pytest.mark.parametrize("operator", [cap_per_recording, cap_per_age])
def test_cap_avoids_shuffle_and_is_idempotent(spark, operator):
    capped_df = operator(create_local_df(spark, SKEWED_ROWS, SCHEMA), 100)
    assert "Exchange hashpartitioning" not in get_physical_plan(capped_df)
    assert sorted(operator(capped_df, 100).collect()) == sorted(capped_df.collect())


def test_cap_selects_string_recording_ids_in_byte_order(spark):
    paths = ["b.csv", "B.csv", "\N{FULLWIDTH DIGIT ONE}.csv", "\N{BRAIN}.csv"]
    rows = [(path, 0, 20.0) for path in paths]
    samples = create_local_df(
        spark, rows, "recording_id string, sample_idx bigint, age double"
    )
    selected_ids = {row.recording_id for row in cap_per_age(samples, 3).collect()}
    assert selected_ids == set(sorted(paths, key=str.encode)[:3])


@given(samples=sample_lists, recording_cap=caps, age_cap=caps)
@example(samples=SKEWED_ROWS, recording_cap=2, age_cap=1_000)
def test_balance_report_counts_samples_before_and_after_caps(
    spark, samples, recording_cap, age_cap
):
    capped = first_per_recording(samples, recording_cap)
    expected = []
    for split, age in {sample[2:] for sample in samples}:
        input_ids = [sample[0] for sample in samples if sample[2:] == (split, age)]
        capped_ids = [sample[0] for sample in capped if sample[2:] == (split, age)]
        final_ids = capped_ids[:age_cap] if split == "train" else capped_ids
        counts = (
            len(input_ids),
            len(set(input_ids)),
            len(capped_ids),
            len(final_ids),
            len(set(final_ids)),
        )
        expected.append((split, age, *counts))
    report_df = build_balance_report(
        create_local_df(spark, samples, SCHEMA), recording_cap, age_cap
    )
    assert sorted(report_df.collect()) == sorted(expected)


def test_cap_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        cap_per_age(create_local_df(spark, [], SCHEMA), 0)
