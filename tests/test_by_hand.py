"""Test queries on small synthetic inputs against hand-computed results, and check model params."""

from math import exp, inf, log, nan, sqrt

import pytest
from chronowave.queries.catalog import QUERIES
from tests.awkward import make_timestamp
from tests.support import channels, write_tables

SAMPLES = [
    (1, 0, "train", 20.0, channels(1.0, 6.0)),
    (1, 1, "train", 20.0, channels(2.0, 4.0)),
    (2, 0, "train", 50.0, channels(3.0, 2.0)),
    (3, 0, "eval", 24.0, channels(0.0, 4.0)),
    (3, 1, "eval", 38.0, channels(5.0, 0.0)),
    (4, 0, "eval", 30.0, [nan]),
    (4, 1, "eval", 30.0, None),
]
SCORES = [
    (1, 7, 0, 9, 9),
    (1, 7, 1, 9, 9),
    (1, 7, 2, 9, 15),
    (1, 8, 0, 17, 9),
    (1, 8, 0, 17, 9),
]
SCORES += [(2, 7, 0, 20, 26), (2, 7, 2, 20, 26), (2, 8, 0, 28, 26), (2, 8, 1, 28, 26)]
# Maps each query name to (filter predicate, expected rows).
EXPECTED = {
    "category_maps": (
        "max_categories = 4 AND channel_idx < 2",
        [
            (4, 1, 0, 0, 0, 1),
            (4, 1, 1, 2, 1, 0),
            (4, 1, 2, 4, 1, 1),
            (4, 1, 3, 6, 1, 0),
        ],
    ),
    "channel_profile": (
        "channel_idx = 0",
        [
            ("eval", 0, 1, 1, 2, 0, 5, 2.5, sqrt(12.5)),
            ("train", 0, 0, 0, 3, 1, 3, 2, 1),
        ],
    ),
    "channel_correlations": (
        "var_a = 0 AND var_b IN (1, 2, 24)",
        [(0, 1, 3, -1), (0, 2, 3, None), (0, 24, 3, sqrt(3) / 2)],
    ),
    "train_only_fit_coverage": (
        "channel_idx < 2",
        [(0, 1, 3, 2, 1, 1, True, 2), (1, 2, 6, 2, 1, 0, True, 1)],
    ),
    "stream_scaler_statistics": (
        "channel_idx < 2",
        [(0, 5, 0, 5, 3, 2, 1), (1, 5, 0, 6, 3, 4, 2)],
    ),
    "mean_baseline": (
        "true",
        [
            ("mean", 30, 3, 2, sqrt(50), 7),
            ("median", 20, 3, 2, sqrt(170), 11),
            ("mode", 20, 3, 2, sqrt(170), 11),
        ],
    ),
    "compare_runs": (
        "true",
        [
            (1, "classes", 4, 5, sqrt(12), sqrt(6.75), 0.75, 20, 26, 2),
            (2, "constant", 4, sqrt(20), 4, 0, 0, 26, 26, 1),
        ],
    ),
    "error_by_age": ("run_id = 1", [(1, 20, 3, 22, sqrt(12), 2), (1, 28, 1, 20, 8, 8)]),
    "class_confusion": (
        "true",
        [
            (1, 20, 20, 2, 2 / 3, 2 / 3),
            (1, 20, 26, 1, 1 / 3, 1),
            (1, 28, 20, 1, 1, 1 / 3),
        ],
    ),
    "recording_age_estimates": (
        "run_id = 1",
        [(1, 7, 3, 20, 22, 20, 2), (1, 8, 1, 28, 20, 20, 1)],
    ),
    "recording_level_metrics": (
        "true",
        [(1, 4, 2, 5, sqrt(34), 5), (2, 4, 2, sqrt(20), sqrt(20), 4)],
    ),
    "bias_corrected_ages": (
        "recording_id = 7",
        [(1, 7, 3, 20, 22, 1.25, 20), (2, 7, 2, 20, 26, 1, 20)],
    ),
    "paired_run_comparison": ("true", [(1, 2, 3, 14 / 3, 14 / 3, 1, 1, 1)]),
    "score_saved_softmax": (
        "recording_id = 3",
        [
            (3, 0, 24, 11, 0.75, 13),
            (3, 1, 38, 19, exp(5) / (3 + exp(5)), 11 + 8 * exp(5) / (3 + exp(5))),
        ],
    ),
    "estimate_file_ages": ("true", [("eval/a.csv", None, 2, 35, 13, 15, 21)]),
    "stream_score_uploads": ("true", [("eval/a.csv", 2, 4, 17)]),
}
TREE_PARAMS = {"maxDepth": 5, "maxBins": 32, "minInstancesPerNode": 1}
FOREST_PARAMS = {
    **TREE_PARAMS,
    "numTrees": 20,
    "featureSubsetStrategy": "auto",
    "bootstrap": True,
}
ELASTIC_NET_PARAMS = {
    "maxIter": 60,
    "regParam": 0.01,
    "elasticNetParam": 0.08,
    "standardization": True,
}


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("scale_min_max", "ch0", [1, 0, 0.5]),
        ("normalize_l1", "ch0", [0.5, -0.5, 0]),
        ("score_saved_softmax", "expected_age", [19, 11, 15]),
    ],
)
def test_values_near_double_max_do_not_overflow(
    spark, tmp_path, name, column, expected
):
    samples = [
        (1, idx, "train", 20.0, channels(x, x))
        for idx, x in enumerate([1e308, -1e308, 0.0])
    ]
    weights = [(0, 0.0, [-2.0, -2.0]), (8, 0.0, [2.0, 2.0])]
    result_df = QUERIES[name](
        spark, write_tables(tmp_path, eeg_samples=samples, softmax_weights=weights)
    )
    assert [
        row[column] for row in result_df.orderBy("sample_idx").collect()
    ] == expected
