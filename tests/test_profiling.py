"""Tests comparing moments with NumPy and approximate statistics with exact counts."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, sqrt, when

from chronowave.operators.moments import compute_moments_by_fold
from chronowave.operators.profiling import (
    estimate_bin_thresholds,
    estimate_cardinalities,
)
from chronowave.operators.samples import filter_usable
from chronowave.queries.channels import approx_channel_bins, approx_channel_cardinality
from chronowave.sources.tables import create_local_df
from tests import awkward
from tests.support import to_pandas_utc, make_table_df, query_usable_samples


def assert_threshold_ranks(thresholds, values):
    assert len(thresholds) == 31 * values.shape[1]
    for row in thresholds.itertuples():
        channel = values[:, row.channel_idx]
        assert row.n == len(channel)
        assert row.threshold in channel
        assert (channel < row.threshold).mean() <= row.cut / 32 + 0.002
        assert (channel <= row.threshold).mean() >= row.cut / 32 - 0.002


@pytest.mark.parametrize("fan_in", [2, 1_000])
def test_moments_are_stable_for_large_offsets_and_exact_for_constants(spark, fan_in):
    values = np.random.default_rng(2).normal(size=(9_000, 4)) + [1e9, 0, 0, 40]
    values[:, 2] = 0.1
    rows = [(idx, row[:3], row[3]) for idx, row in enumerate(values.tolist())]
    samples_df = create_local_df(
        spark, rows, "idx long, channels array<double>, age double"
    )
    moments_by_fold = compute_moments_by_fold(
        samples_df, "age", col("idx") % 2, fan_in=fan_in
    )
    assert set(moments_by_fold) == {0, 1}
    for fold, moments in moments_by_fold.items():
        fold_values = values[fold::2]
        assert moments.n == len(fold_values)
        np.testing.assert_allclose(moments.mean, fold_values.mean(axis=0), rtol=1e-11)
        np.testing.assert_allclose(
            moments.covariance, np.cov(fold_values.T, bias=True), atol=1e-6
        )
        assert moments.deviation[2] == 0


def test_bin_thresholds_on_sample_table(spark, data_dir, database):
    values = np.stack(query_usable_samples(database, "train").channels)
    assert_threshold_ranks(to_pandas_utc(approx_channel_bins(spark, data_dir)), values)


def test_bin_thresholds_on_large_sorted_and_tied_input(spark):
    ascending = col("id").cast("double")
    samples_df = spark.range(300_000).select(
        array(ascending, ascending % 3).alias("channels")
    )
    values = np.column_stack([np.arange(300_000), np.arange(300_000) % 3])
    assert_threshold_ranks(to_pandas_utc(estimate_bin_thresholds(samples_df)), values)


def test_cardinality_estimates_on_sample_table(spark, data_dir, database):
    values_by_scope = {
        split: np.stack(query_usable_samples(database, split).channels)
        for split in ("train", "eval")
    }
    values_by_scope["all"] = np.vstack(list(values_by_scope.values()))
    estimates = approx_channel_cardinality(spark, data_dir).collect()
    assert len(estimates) == 3 * 24
    for row in estimates:
        exact_count = len(np.unique(values_by_scope[row.scope][:, row.channel_idx]))
        assert row.n == len(values_by_scope[row.scope])
        assert row.distinct_values == pytest.approx(exact_count, rel=0.05, abs=1)


def test_cardinality_is_capped_at_row_count_and_counts_signed_zeros_once(spark):
    signed_zero = when(col("id") % 2 == 0, 0.0).otherwise(lit("-0.0").cast("double"))
    samples_df = spark.range(200_000).select(
        lit("eval").alias("split"), array(sqrt("id"), signed_zero).alias("channels")
    )
    estimates = {
        row[:2]: row.distinct_values
        for row in estimate_cardinalities(samples_df).collect()
    }
    assert set(estimates) == {("eval", 0), ("eval", 1), ("all", 0), ("all", 1)}
    assert 190_000 <= estimates["all", 0] <= 200_000
    assert estimates["all", 1] == 1


def test_sketches_handle_edge_cases_and_empty_input(spark):
    samples_df = filter_usable(make_table_df(spark, "eeg_samples", awkward.EEG_SAMPLES))
    assert_threshold_ranks(
        to_pandas_utc(estimate_bin_thresholds(samples_df)),
        np.stack(to_pandas_utc(samples_df).channels),
    )
    assert estimate_bin_thresholds(samples_df.where("age < 0")).isEmpty()
    assert estimate_cardinalities(samples_df.where("age < 0")).isEmpty()
