"""Tests for sample filtering, class labels and random sampling."""

from pyspark.sql.functions import expr, lit

from chronowave.operators.samples import (
    count_out_of_class_ages,
    draw,
    count_unusable,
    filter_usable,
)
from chronowave.queries.inputs import read_usable
from tests import awkward
from tests.support import get_physical_plan, make_table_df


def test_every_sample_is_usable_or_has_one_rejection_reason(spark):
    samples_df = make_table_df(spark, "eeg_samples", awkward.EEG_SAMPLES)
    counts = dict(count_unusable(samples_df).collect())
    assert counts == {
        "no_split": 2,
        "bad_age": 3,
        "too_few_channels": 3,
        "bad_channel_value": 3,
    }
    assert filter_usable(samples_df).count() + sum(counts.values()) == len(
        awkward.EEG_SAMPLES
    )


def test_only_integer_ages_from_11_to_110_are_valid_classes(spark):
    ages = [10.0, 11.0, 20.5, 20.5, 110.0, 111.0, 1e300]
    samples_df = spark.createDataFrame([(age,) for age in ages], "age double")
    assert dict(count_out_of_class_ages(samples_df).collect()) == {
        10.0: 1,
        20.5: 2,
        111.0: 1,
        1e300: 1,
    }


def test_split_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = get_physical_plan(read_usable(spark, data_dir, ["train"]))
    assert "EqualTo(split,train)" in plan
    assert "Exchange" not in plan


def test_sampling_is_exact_size_uniform_and_independent_of_partitioning(spark):
    samples_df = spark.range(50_000).select(
        lit(1).alias("recording_id"), expr("id AS sample_idx")
    )
    sampled_rows = draw(samples_df, 100, 50_000).collect()
    assert len(set(sampled_rows)) == 100
    assert 30 < sum(row.sample_idx < 25_000 for row in sampled_rows) < 70
    assert draw(samples_df.repartition(5), 100, 50_000).collect() == sampled_rows
    assert draw(samples_df.filter("sample_idx < 7"), 100, 7).count() == 7
