"""Tests for scoring run evaluation: results with no SQL equivalent and large-data code paths."""

from itertools import product

import numpy as np
import pytest

from chronowave.operators.runs import (
    sample_per_run,
    estimate_recording_ages,
    compute_run_metrics,
)
from chronowave.operators.uncertainty import (
    estimate_error_quantiles,
    bootstrap_rmse_intervals,
)
from chronowave.queries import evaluation
from chronowave.queries.fragments import PREDICTION_ERRORS_CTE
from chronowave.sources.tables import read_table
from tests import awkward
from tests.support import (
    assert_same_rows,
    to_pandas_utc,
    get_physical_plan,
    rmse,
    make_table_df,
)


@pytest.fixture(scope="module")
def judged(database):
    return database.sql(f"WITH {PREDICTION_ERRORS_CTE} SELECT * FROM judged").df()


def make_scored_samples(spark, errors_by_recording):
    rows = [
        (1, recording_id, idx, 0.0, float(error), None)
        for recording_id, errors in enumerate(errors_by_recording)
        for idx, error in enumerate(errors)
    ]
    return make_table_df(spark, "scored_samples", rows)


def compute_bootstrap_rmse(errors_by_recording, resample_indices):
    squared_error_sums = np.array(
        [np.square(errors).sum() for errors in errors_by_recording]
    )
    sample_counts = np.array([len(errors) for errors in errors_by_recording])
    return np.sqrt(
        squared_error_sums[resample_indices].sum(axis=1)
        / sample_counts[resample_indices].sum(axis=1)
    )


def assert_interval_matches_bootstrap(interval, bootstrap_rmses):
    lower_min, lower_max, upper_min, upper_max = np.percentile(
        bootstrap_rmses, [0.5, 6, 94, 99.5]
    )
    assert lower_min <= interval.rmse_low <= lower_max
    assert upper_min <= interval.rmse_high <= upper_max


def test_sampled_predictions_are_distinct_uniform_subset_of_input(
    spark, data_dir, judged
):
    sampled = to_pandas_utc(evaluation.sample_predictions(spark, data_dir))
    assert not sampled.duplicated(["run_id", "recording_id", "sample_idx"]).any()
    for run_id, run_samples in judged.groupby("run_id"):
        matched = sampled[sampled.run_id == run_id].merge(run_samples)
        assert sorted(matched.draw) == list(range(1, 101))
        for column in ("recording_id", "sample_idx", "label"):
            median = run_samples[column].median()
            assert (
                abs(
                    (matched[column] <= median).mean()
                    - (run_samples[column] <= median).mean()
                )
                < 0.2
            )


def test_small_runs_are_sampled_in_full(spark):
    sampled_df = sample_per_run(
        make_table_df(spark, "scored_samples", awkward.SCORED_SAMPLES)
    )
    assert dict(sampled_df.groupBy("run_id").count().collect()) == {1: 4, 2: 3, -9: 1}


def test_sampling_applies_partial_window_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(evaluation.sample_predictions(spark, data_dir))
    assert "row_number(), 100, Partial" in plan


def test_error_quantiles_are_within_rank_tolerance(spark, data_dir, judged):
    estimates = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4 * judged.run_id.nunique()
    for row in estimates:
        abs_errors = judged.error[judged.run_id == row.run_id].abs().to_numpy()
        assert row.n == len(abs_errors)
        assert row.abs_error in abs_errors
        assert (abs_errors < row.abs_error).mean() <= row.percent / 100 + 0.002
        assert (abs_errors <= row.abs_error).mean() >= row.percent / 100 - 0.002


def test_error_quantiles_ignore_duplicates_and_missing_values(spark):
    estimates_df = estimate_error_quantiles(
        make_table_df(spark, "scored_samples", awkward.SCORED_SAMPLES), [50, 99]
    )
    assert sorted(estimates_df.where("run_id = 1").collect()) == [
        (1, 50, 4, 0.0),
        (1, 99, 4, 4.0),
    ]


def test_age_estimates_match_sql_when_recordings_span_partitions(
    spark, data_dir, database, as_if_huge
):
    as_if_huge()
    scored_df, runs_df = (
        read_table(spark, data_dir, name) for name in ("scored_samples", "model_runs")
    )
    expected = (
        database.sql(evaluation.RECORDING_AGE_ESTIMATES_SQL)
        .to_arrow_table()
        .to_pandas()
    )
    assert_same_rows(
        estimate_recording_ages(scored_df, runs_df, task_rows=20), expected
    )


@pytest.mark.parametrize("stratum_size", [1, 2, 4, 4_096])
def test_interval_matches_exhaustive_bootstrap(spark, stratum_size):
    errors = [[1, 2], [9], [3, 3, 4], [0.5] * 20, [6, -7], [2]]
    interval = bootstrap_rmse_intervals(
        make_scored_samples(spark, errors), stratum_size=stratum_size
    ).first()
    assert (interval.recordings, interval.rmse) == (
        6,
        pytest.approx(rmse(np.concatenate(errors))),
    )
    all_resamples = np.array(list(product(range(6), repeat=6)))
    assert_interval_matches_bootstrap(
        interval, compute_bootstrap_rmse(errors, all_resamples)
    )


def test_stratified_interval_matches_plain_bootstrap_with_skewed_recording_sizes(spark):
    rng = np.random.default_rng(3)
    errors = [rng.normal(rng.normal(0, 5), 1, 3) for _ in range(2_000)] + [[8] * 3_000]
    interval = bootstrap_rmse_intervals(
        make_scored_samples(spark, errors), stratum_size=256
    ).first()
    assert interval.recordings == 2_001
    resample_indices = rng.integers(2_001, size=(4_000, 2_001))
    assert_interval_matches_bootstrap(
        interval, compute_bootstrap_rmse(errors, resample_indices)
    )


def test_interval_bounds_equal_rmse_for_single_recording(spark):
    intervals_df = bootstrap_rmse_intervals(
        make_table_df(spark, "scored_samples", awkward.SCORED_SAMPLES)
    )
    assert intervals_df.where("run_id = -9").collect() == [(-9, 1, 3.0, 3.0, 3.0)]


def test_intervals_match_bootstrap_on_scoring_log(spark, data_dir, judged):
    intervals = evaluation.rmse_confidence_interval(spark, data_dir).collect()
    assert len(intervals) == judged.run_id.nunique()
    for interval in intervals:
        run_samples = judged[judged.run_id == interval.run_id]
        errors = [
            group.to_numpy() for _, group in run_samples.groupby("recording_id").error
        ]
        resample_indices = np.random.default_rng(4).integers(
            len(errors), size=(20_000, len(errors))
        )
        assert (interval.recordings, interval.rmse) == (
            len(errors),
            pytest.approx(rmse(run_samples.error)),
        )
        assert_interval_matches_bootstrap(
            interval, compute_bootstrap_rmse(errors, resample_indices)
        )
