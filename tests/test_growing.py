"""Test distributed tree training against exhaustive search and MLlib."""

import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql.functions import array, col, lit

from chronowave.models.learners import MllibLearner
from chronowave.models.trees import branches, growing, regression
from chronowave.models.trees.binned import BinnedSamples, Frontier
from chronowave.models.trees.edges import fit_binnings
from chronowave.models.trees.growing import TreeRegressor, fit_trees
from chronowave.models.trees.regression import RegressionTree, TreeSet
from chronowave.models.trees.splitting import NODE_SCHEMA, Binning
from chronowave.operators.features import fit_category_indexer
from chronowave.sources.tables import create_local_df
from tests.support import assert_same_rows, to_pandas_utc, simulate_executor_loss, rmse

SCHEMA = "recording_id bigint, sample_idx bigint, label double, channels array<double>"

# Low cardinality gives each value its own bin, so all learners consider the same candidate splits.
RNG = np.random.default_rng(5)
VALUES = RNG.integers(0, [12, 20, 5, 1], (1_500, 4)).astype(float)
LABELS = RNG.normal(VALUES[:, 0] * np.sqrt(VALUES[:, 1]) + 9 * (VALUES[:, 2] % 2))


def make_samples_df(spark, values, labels):
    rows = [
        (idx % 7, idx, *sample)
        for idx, sample in enumerate(zip(labels, values.tolist()))
    ]
    return create_local_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def samples(spark):
    """Return ``VALUES`` as a DataFrame with the last two channels marked as categorical."""
    raw_df = make_samples_df(spark, VALUES, LABELS)
    return raw_df.transform(fit_category_indexer(raw_df, 5))


def predictions(model, samples):
    return (
        to_pandas_utc(model.transform(samples))
        .sort_values("sample_idx")
        .prediction.to_numpy()
    )


def predict_with_brute_force_tree(values, labels, depth, min_rows, min_gain):
    """Return per-sample predictions from a tree that tries every threshold and category subset."""
    subsets = [
        subset for size in range(1, 5) for subset in combinations(range(5), size)
    ]
    left_masks = [
        values[:, channel] <= edge for channel in (0, 1) for edge in range(20)
    ]
    left_masks += [np.isin(values[:, 2], subset) for subset in subsets]
    valid_masks = [
        left
        for left in left_masks
        if depth and min(left.sum(), (~left).sum()) >= min_rows
    ]

    def compute_gain(left):
        child_variance = (
            left.mean() * labels[left].var() + (~left).mean() * labels[~left].var()
        )
        return labels.var() - child_variance

    predicted = np.full(len(labels), labels.mean())
    if (
        valid_masks
        and compute_gain(best_mask := max(valid_masks, key=compute_gain)) >= min_gain
    ):
        for mask in (best_mask, ~best_mask):
            limits = depth - 1, min_rows, min_gain
            predicted[mask] = predict_with_brute_force_tree(
                values[mask], labels[mask], *limits
            )
    return predicted


@pytest.mark.parametrize("subtree_rows", [1, 200, 10_000])
def test_trees_match_exhaustive_search_for_any_subtree_size(samples, subtree_rows):
    learners = [
        TreeRegressor(),
        TreeRegressor(max_depth=0),
        TreeRegressor(max_depth=3, min_leaf_rows=1),
        TreeRegressor(min_gain=8.0),
        TreeRegressor(min_leaf_share=0.12),
    ]
    trees = fit_trees(
        samples, lit(0), [(learner, [0]) for learner in learners], subtree_rows
    )
    for idx, learner in enumerate(learners):
        min_rows = max(learner.min_leaf_rows, learner.min_leaf_share * len(LABELS))
        expected = predict_with_brute_force_tree(
            VALUES, LABELS, learner.max_depth, min_rows, learner.min_gain
        )
        np.testing.assert_allclose(predictions(trees.tree(idx), samples), expected)


def test_deep_tree_matches_mllib(samples):
    mllib_model = MllibLearner(
        DecisionTreeRegressor, maxDepth=30, minInstancesPerNode=16
    ).fit(samples)
    tree = TreeRegressor().fit(samples)
    np.testing.assert_allclose(
        predictions(tree, samples), predictions(mllib_model, samples)
    )
    assert tree.nodes.count() == mllib_model.fitted.numNodes


def test_single_tree_matches_single_iteration_mllib_gbt(samples):
    mllib_model = MllibLearner(
        GBTRegressor, maxIter=1, minWeightFractionPerNode=0.12
    ).fit(samples)
    tree = TreeRegressor(max_depth=5, min_leaf_rows=1, min_leaf_share=0.12).fit(samples)
    np.testing.assert_allclose(
        predictions(tree, samples), predictions(mllib_model, samples)
    )


@pytest.mark.parametrize("huge", [False, True])
def test_batch_fit_matches_individual_fits(samples, monkeypatch, as_if_huge, huge):
    part = col("recording_id")
    learner = TreeRegressor(max_depth=4)
    train_parts = [{0, 1, 2, 3}, {99}, {2, 3, 4, 5}]
    individual_trees = {
        idx: learner.fit(samples.where(part.isin(train_parts[idx]))) for idx in (0, 2)
    }
    scored = {
        idx: to_pandas_utc(tree.transform(samples))
        for idx, tree in individual_trees.items()
    }
    if huge:
        as_if_huge()
        monkeypatch.setattr(growing, "_MAX_NODES_PER_PARTITION", 2)

    batch_trees = fit_trees(
        samples, part, [(learner, parts) for parts in train_parts], 150
    )
    errors = {
        row.tree_idx: row
        for row in batch_trees.errors(samples, part, [{6}] * 3).collect()
    }
    assert set(errors) == {0, 2}
    for idx, tree in individual_trees.items():
        held_out = scored[idx][scored[idx].recording_id == 6]
        train_labels = scored[idx].label[
            scored[idx].recording_id.isin(train_parts[idx])
        ]
        columns = ["position", "channel_idx", "n", "prediction"]
        assert_same_rows(
            batch_trees.tree(idx).nodes.select(columns), tree.nodes.select(columns)
        )
        assert (errors[idx].train_rows, errors[idx].eval_rows) == (
            len(train_labels),
            len(held_out),
        )
        assert errors[idx].rmse == pytest.approx(
            rmse(held_out.prediction - held_out.label)
        )
        assert errors[idx].mae == pytest.approx(
            (held_out.prediction - held_out.label).abs().mean()
        )
        baseline_rmse = rmse(held_out.label - train_labels.mean())
        assert errors[idx].baseline_rmse == pytest.approx(baseline_rmse)


def test_fit_recovers_from_executor_loss_after_each_step(spark, samples, monkeypatch):
    original_split_level = growing._split_level

    def split_level_with_executor_loss(*args):
        level = original_split_level(*args)
        simulate_executor_loss(spark)
        return level

    monkeypatch.setattr(growing, "_split_level", split_level_with_executor_loss)
    trees = fit_trees(
        samples.repartition(3), lit(0), [(TreeRegressor(), [0])], subtree_rows=400
    )
    simulate_executor_loss(spark)
    expected = predict_with_brute_force_tree(
        VALUES, LABELS, depth=30, min_rows=16, min_gain=0
    )
    np.testing.assert_allclose(predictions(trees.tree(0), samples), expected)


def test_tree_splits_on_rare_feature_value(spark):
    rare_indicator = (col("id") % 50_000 == 7).cast("double")
    samples = spark.range(1_000_000).select(
        (20 + 70 * rare_indicator).alias("label"),
        array(rare_indicator).alias("channels"),
    )
    leaves_df = (
        TreeRegressor()
        .fit(samples)
        .nodes.where("left_id IS NULL")
        .select("n", "prediction")
    )
    assert sorted(leaves_df.collect()) == [(20, 90), (999_980, 20)]


def test_bin_edges_use_only_each_trees_training_samples(spark):
    values = (
        np.random.default_rng(8).normal(size=(2_100, 3))
        + (np.arange(2_100) % 7)[:, None]
    )
    samples = make_samples_df(
        spark, values + [0, 0, 1e6], np.round(10 * values.sum(axis=1))
    )
    part = col("recording_id")
    learner = TreeRegressor()
    columns = ["position", "threshold", "n"]
    train_parts = [{0}, {0, 1, 2}, {2, 5, 6}]
    batch_trees = fit_trees(samples, part, [(learner, parts) for parts in train_parts])
    for idx, parts in enumerate(train_parts):
        individual_tree = learner.fit(samples.where(part.isin(parts)))
        assert_same_rows(
            batch_trees.tree(idx).nodes.select(columns),
            individual_tree.nodes.select(columns),
        )


def test_bin_edges_separate_close_values_and_balance_bins(spark):
    rng = np.random.default_rng(9)
    values = np.column_stack(
        [1 + np.arange(3_200) % 32 * 1e-12, rng.normal(1e9, 1, 3_200)]
    )
    samples = make_samples_df(spark, values, np.zeros(3_200)).withColumn("part", lit(0))
    discrete_counts, continuous_counts = map(
        np.bincount, fit_binnings(samples, [{0}], 32)[0].apply(values).T
    )
    assert discrete_counts.tolist() == [100] * 32
    assert (
        len(continuous_counts) == 32
        and 50 <= continuous_counts.min() <= continuous_counts.max() <= 150
    )


def test_wide_level_is_processed_in_batches_within_subtree_row_limit(
    samples, monkeypatch
):
    original_grow_crowns = growing._grow_crowns
    subtree_root_ids = []

    def spy_grow_crowns(binned, frontier, *args):
        subtree_root_ids.extend(frontier.shared.value[1]["node_id"].to_pylist())
        return original_grow_crowns(binned, frontier, *args)

    monkeypatch.setattr(growing, "_grow_crowns", spy_grow_crowns)
    monkeypatch.setattr(growing, "_MAX_TRUNK_WIDTH", 2)
    tree = fit_trees(samples, lit(0), [(TreeRegressor(), [0])], subtree_rows=150).tree(
        0
    )
    assert (
        0
        < to_pandas_utc(tree.nodes).set_index("position").n[subtree_root_ids].max()
        <= 150
    )
    expected = predict_with_brute_force_tree(
        VALUES, LABELS, depth=30, min_rows=16, min_gain=0
    )
    np.testing.assert_allclose(predictions(tree, samples), expected)


def test_tree_is_independent_of_partitioning(spark):
    values = np.random.default_rng(6).normal(size=(20_000, 3))
    samples = make_samples_df(spark, values, np.round(10 * values.sum(axis=1)))
    first, second = (
        TreeRegressor().fit(samples.repartition(num_partitions))
        for num_partitions in (2, 5)
    )
    assert_same_rows(first.nodes, second.nodes)
    assert (
        to_pandas_utc(first.nodes).groupby("channel_idx").threshold.nunique().max()
        == 31
    )


@pytest.mark.parametrize("subtree_rows", [10, 10_000])
def test_constant_labels_or_channels_produce_no_splits(spark, subtree_rows):
    for values, labels in [
        (VALUES, np.full(1_500, 20.1)),
        (np.ones_like(VALUES), LABELS),
    ]:
        samples = make_samples_df(spark, values, labels)
        trees = fit_trees(samples, lit(0), [(TreeRegressor(), [0])], subtree_rows)
        assert trees.shapes().collect() == [(0, 1_500, 1, 0)]


def test_save_load_round_trip_preserves_predictions(spark, samples, tmp_path):
    TreeRegressor(max_depth=1).fit(samples).save(str(tmp_path))
    tree = TreeRegressor().fit(samples)
    tree.save(str(tmp_path))
    loaded_tree = RegressionTree.load(spark, str(tmp_path))
    np.testing.assert_array_equal(
        predictions(loaded_tree, samples), predictions(tree, samples)
    )


def test_rejects_invalid_params_and_empty_input(samples):
    with pytest.raises(ValueError, match="max_depth"):
        TreeRegressor(max_depth=31)
    with pytest.raises(ValueError, match="5 categories"):
        TreeRegressor(max_bins=4).fit(samples)
    with pytest.raises(ValueError, match="no training samples"):
        TreeRegressor().fit(samples.where("label > 1000"))


def test_frontier_locate_does_not_copy_entire_batch(spark):
    record_dtype = np.dtype(
        [("label", float), ("bins", np.uint8, (24,)), ("in_tree", np.uint8, (1,))]
    )
    block = np.zeros(4_000, record_dtype)
    block["in_tree"] = np.packbits([True])
    batch = pa.record_batch({"block": [block.tobytes()] * 400})
    root = pa.Table.from_pylist([{"tree_idx": 0, "node_id": 1}], NODE_SCHEMA)
    frontier = Frontier.of(spark, NODE_SCHEMA.empty_table(), root)
    tracemalloc.start()
    located_count = sum(
        len(samples) for _, samples, _ in frontier.locate([batch], record_dtype)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert located_count == 1_600_000 and peak_bytes < batch.nbytes / 2


def test_samples_are_stored_once_across_different_binnings(spark):
    values = np.random.default_rng(10).normal(size=(1_200, 2))
    samples = make_samples_df(spark, values, np.arange(1_200.0))
    samples = samples.withColumn("part", col("sample_idx") % 12)
    parts = set(range(12))
    train_parts = [parts - {part} for part in parts]
    edges = np.random.default_rng(11).normal(size=(12, 2, 32))
    edges[..., -1] = np.inf
    binnings = {idx: Binning(np.sort(edges[idx]), np.zeros(2, bool)) for idx in parts}
    binned = BinnedSamples.of(samples, binnings, train_parts)
    records = np.frombuffer(
        b"".join(row.block for row in binned.blocks.collect()), binned.record
    )
    assert len(records) == 1_200
    stored_bins = records["bins"][records["label"].argsort()]
    for idx, binning in binnings.items():
        expected = (values[..., None] > binning.edges).sum(axis=2)
        np.testing.assert_array_equal(
            binned.own_bins[idx][[0, 1], stored_bins], expected
        )


def test_subtree_computes_histograms_only_for_smaller_child(monkeypatch):
    edges = np.where(
        np.arange(32) < np.array([[11], [19], [4], [0]]), np.arange(32), np.inf
    )
    binning = Binning(edges, np.array([False, False, True, True]))
    labels = np.round(LABELS * 8) / 8
    original_histograms = Binning.histograms
    row_counts = []

    def spy_histograms(self, bins, *args):
        row_counts.append(len(bins))
        return original_histograms(self, bins, *args)

    monkeypatch.setattr(Binning, "histograms", spy_histograms)
    rule = TreeRegressor().rule(0, binning, len(labels))
    nodes = rule.grow(1, binning.apply(VALUES), labels).to_pandas()
    assert (
        sum(row_counts)
        <= len(labels) + np.minimum(nodes.left_n, nodes.n - nodes.left_n).sum()
    )
    leaves = nodes[nodes.channel_idx.isna()]
    expected = predict_with_brute_force_tree(
        VALUES, labels, depth=30, min_rows=16, min_gain=0
    )
    np.testing.assert_allclose(
        np.sort((leaves.total / leaves.n).repeat(leaves.n)), np.sort(expected)
    )


@pytest.mark.parametrize("kept", [0, 2, 1_024])
def test_tree_is_independent_of_histogram_cache_size(samples, monkeypatch, kept):
    original_histograms = BinnedSamples.histograms
    frontier_sizes = []

    def spy_histograms(self, frontier):
        frontier_sizes.append(frontier.size)
        return original_histograms(self, frontier)

    monkeypatch.setattr(BinnedSamples, "histograms", spy_histograms)
    monkeypatch.setattr(growing, "_MOST_KEPT_HISTOGRAMS", kept)
    monkeypatch.setattr(growing, "_MAX_NODES_PER_PARTITION", 2)
    tree = fit_trees(
        samples, lit(0), [(TreeRegressor(max_depth=4), [0])], subtree_rows=1
    ).tree(0)
    assert (
        frontier_sizes == {0: [1, 2, 4, 8], 2: [1, 1, 2, 8], 1_024: [1, 1, 2, 4]}[kept]
    )
    expected = predict_with_brute_force_tree(
        VALUES, LABELS, depth=4, min_rows=16, min_gain=0
    )
    np.testing.assert_allclose(predictions(tree, samples), expected)


@pytest.mark.parametrize("branch_rows", [1, 200, 10_000])
def test_large_trees_are_evaluated_in_one_pass(
    spark, samples, monkeypatch, as_if_huge, branch_rows
):
    part = col("recording_id")
    eval_parts = [{4, 5, 6}, {0}, {0, 6}, {99}]
    deep = TreeRegressor()
    shallow = TreeRegressor(max_depth=1)
    tree_specs = [(deep, {0, 1, 2, 3}), (deep, {99}), (shallow, {2, 3, 4}), (deep, {1})]
    trees = fit_trees(samples, part, tree_specs)
    # Cover values exactly on thresholds, values outside all bin edges, and unseen categories.
    eval_df = make_samples_df(spark, VALUES + [0.5, -3, 2, 1], LABELS).repartition(3)
    expected_df = trees.errors(eval_df, part, eval_parts).localCheckpoint()
    as_if_huge()
    monkeypatch.setattr(branches, "BRANCH_ROWS", branch_rows)
    monkeypatch.setattr(branches, "_SAMPLES_PER_LANE", 50)
    monkeypatch.setattr(TreeSet, "_sum_tree_by_tree", None)
    assert_same_rows(trees.errors(eval_df, part, eval_parts), expected_df)


def test_falls_back_to_per_tree_evaluation_above_branch_limit(
    samples, monkeypatch, as_if_huge
):
    trees = fit_trees(samples, lit(0), [(TreeRegressor(), [0])])
    expected_df = trees.errors(samples).localCheckpoint()
    as_if_huge()
    monkeypatch.setattr(regression, "_MOST_BRANCHES", 0)
    assert_same_rows(trees.errors(samples), expected_df)
