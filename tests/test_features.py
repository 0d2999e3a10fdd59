"""Test channel transforms against hand-computed values and their MLlib equivalents."""

import numpy as np
import pytest
from pyspark.ml.feature import MinMaxScaler, Normalizer, StandardScaler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.pipeline import Pipeline

from chronowave.operators.features import (
    get_category_counts,
    fit_category_indexer,
    fit_min_max,
    fit_standard,
    normalize_l1,
)
from chronowave.sources.tables import create_local_df

ROWS = [[-1, 7, 5], [0, 7, 6], [3, 7, 9]]


def make_samples_df(spark, rows):
    return create_local_df(spark, [(row,) for row in rows], "channels array<double>")


def values(samples):
    return np.array([row.channels for row in samples.collect()])


def test_min_max_scaling(spark):
    samples = make_samples_df(spark, ROWS)
    expected = [[0, 0.5, 0], [0.25, 0.5, 0.25], [1, 0.5, 1]]
    assert values(samples.transform(fit_min_max(samples))).tolist() == expected


def test_standard_scaler_uses_fitted_statistics(spark):
    scaler = fit_standard(make_samples_df(spark, ROWS))
    scaled = values(scaler(make_samples_df(spark, [[3, 100, 5]])))
    np.testing.assert_allclose(scaled, [[1.1209, 0, -0.8006]], atol=1e-4)


def test_constant_channel_scales_to_zero_despite_rounding_error(spark):
    samples = make_samples_df(spark, [[0.1]] * 1_001).repartition(7)
    assert not values(samples.transform(fit_standard(samples))).any()


def test_l1_normalization(spark):
    normalized_df = normalize_l1(make_samples_df(spark, [[-1, 3], [0, 0]]))
    assert values(normalized_df).tolist() == [[-0.25, 0.75], [0, 0]]


def test_category_indexer_orders_zero_first_then_ascending(spark):
    samples = make_samples_df(spark, [*ROWS, [-0.0, 7, 9]])
    assert fit_category_indexer(samples, 3).categories == {
        0: [0, -1, 3],
        1: [7],
        2: [5, 6, 9],
    }
    indexed_df = samples.transform(fit_category_indexer(samples, 2))
    assert values(indexed_df).tolist() == [[-1, 0, 5], [0, 0, 6], [3, 0, 9], [0, 0, 9]]
    assert get_category_counts(indexed_df) == [0, 1, 0]


def test_unseen_category_gets_next_available_index(spark):
    indexer = fit_category_indexer(make_samples_df(spark, ROWS), 3)
    assert values(indexer(make_samples_df(spark, [[-0.0, 8, 7]]))).tolist() == [
        [0, 1, 3]
    ]


@pytest.mark.parametrize(
    ("fit", "stage", "settings"),
    [
        (fit_min_max, MinMaxScaler, {}),
        (fit_standard, StandardScaler, {"withMean": True}),
        (fit_category_indexer, VectorIndexer, {"maxCategories": 24}),
        (lambda samples: normalize_l1, Normalizer, {"p": 1.0}),
    ],
)
def test_transform_matches_mllib(learnable, fit, stage, settings):
    vectors_df = learnable.both.withColumn("input", array_to_vector("channels"))
    pipeline = Pipeline(
        stages=[stage(inputCol="input", outputCol="output", **settings)]
    )
    mllib_df = pipeline.fit(vectors_df).transform(vectors_df)
    expected = values(mllib_df.select(vector_to_array("output").alias("channels")))
    np.testing.assert_allclose(
        values(fit(learnable.both)(learnable.both)), expected, atol=1e-12
    )
