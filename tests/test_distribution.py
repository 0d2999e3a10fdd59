"""Test skew-resistant joins, row numbering and partitioning."""

import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, greatest, lit, spark_partition_id

from chronowave.models.candidates import Candidate
from chronowave.operators import distribution
from chronowave.operators.distribution import (
    BROADCAST_SETTING,
    join_lookup,
    repartition_evenly,
    partition_for_training,
    median_by_position,
    partitions,
    with_position,
)
from chronowave.operators.samples import SampleSets
from chronowave.sources.tables import create_local_df
from tests.support import get_physical_plan


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure):
    configure(BROADCAST_SETTING, "1000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for text, is_broadcast in [("x", True), ("x" * 1_000, False)]:
        lookup_df = create_local_df(spark, [(1, text)], "id long, text string")
        joined_df = join_lookup(spark.range(3), lookup_df, ["id"])
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert dict(joined_df.collect()) == {0: None, 1: text, 2: None}


def test_positions_are_consecutive_across_range_partitions(spark, as_if_huge):
    as_if_huge()
    df = spark.range(6_000).withColumn("team", greatest(col("id") - 5_997, lit(0)))
    actual = with_position(df, ["team"], [col("id").desc()]).collect()
    expected = [(key, 0, 5_997 - key, 5_998) for key in range(5_998)]
    assert sorted(actual) == [*expected, (5_998, 1, 0, 1), (5_999, 2, 0, 1)]


def test_weighted_medians_are_exact(spark, as_if_huge):
    as_if_huge()
    rng = np.random.default_rng(1)
    rows = [
        (team, rng.normal(), int(rng.integers(1, 4)))
        for team in range(1, 30)
        for _ in range(team)
    ]
    weight = col("weight")
    df = create_local_df(spark, rows, "team int, value double, weight long")
    ranked_df = with_position(df, ["team"], ["value"], weight)
    for team, median in (
        ranked_df.groupBy("team").agg(median_by_position("value", weight)).collect()
    ):
        repeated_values = [
            value for key, value, count in rows if key == team for _ in range(count)
        ]
        assert median == pytest.approx(statistics.median(repeated_values))


def test_partition_for_training_clamps_partition_count(spark, monkeypatch):
    monkeypatch.setattr(distribution, "_MOST_TRAINING_PARTITIONS", 10)
    for input_partitions, expected_partitions in [
        (1, spark.sparkContext.defaultParallelism),
        (7, 7),
        (30, 10),
    ]:
        keys_df = spark.range(300, numPartitions=input_partitions)
        samples = partition_for_training(
            keys_df.selectExpr("1 AS recording_id", "id AS sample_idx")
        )
        assert (partitions(samples), samples.count()) == (expected_partitions, 300)
        assert "Exchange" not in get_physical_plan(samples)


class PartitionSpyLearner:
    """Stub learner whose ``fit`` returns the row count of each non-empty input partition."""

    def fit(self, train_df):
        return [
            row_count
            for _, row_count in train_df.groupBy(spark_partition_id()).count().collect()
        ]


def make_train_keys(spark, num_rows, num_partitions):
    columns = "1 AS recording_id", "id AS sample_idx", "'train' AS split", "20D AS age"
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(*columns)


def test_training_partition_size_stays_bounded_with_many_files(spark, tmp_path):
    samples_dir = str(tmp_path / "samples")
    conf_key = "spark.sql.files.maxPartitionBytes"
    make_train_keys(spark, 400, 1).write.option("maxRecordsPerFile", 10).parquet(
        samples_dir
    )
    original_value = spark.conf.get(conf_key)
    sizes = (
        Candidate("probe", PartitionSpyLearner)
        .fit(SampleSets.of(spark.read.parquet(samples_dir)))
        .model
    )
    assert (sum(sizes), max(sizes), spark.conf.get(conf_key)) == (
        400,
        40,
        original_value,
    )


def test_oversized_unsplittable_partitions_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(distribution, "_MOST_PARTITION_ROWS", 500)
    sizes = (
        Candidate("probe", PartitionSpyLearner)
        .fit(SampleSets.of(make_train_keys(spark, 4_000, 4)))
        .model
    )
    assert sum(sizes) == 4_000 and max(sizes) <= 500


def test_repartition_evenly_is_balanced_and_depends_only_on_keys(spark):
    samples = spark.range(4_000).select(
        lit(1).alias("recording_id"), expr("id AS sample_idx")
    )

    def collect_assignments(df):
        return (
            repartition_evenly(df, 4)
            .select(spark_partition_id(), "sample_idx")
            .collect()
        )

    assert collect_assignments(samples) == collect_assignments(samples.repartition(3))
    assert (
        np.bincount(
            [partition_id for partition_id, _ in collect_assignments(samples)]
        ).min()
        > 900
    )
