"""Distributed training of regression trees whose nodes are also stored distributed.

With 16 samples per leaf, a tree has about one node per eleven samples. MLlib keeps all nodes on
the driver and rescans the samples for every few thousand nodes, and again for each tree of a
cross-validation. Here trees are stored as a table, and any number of them share the same passes:

1. Upper levels ("trunks"). Nodes with too many samples for one task are split level by level,
   using histograms that are pre-aggregated within each partition before the shuffle. Only the
   smaller of two siblings is aggregated; the other is derived by histogram subtraction.
2. Subtrees ("crowns"). A single shuffle co-locates the samples of each remaining node, encoded as
   one byte per channel, and one task grows the whole subtree below it.

Both phases use the same split rule, so a tree does not depend on where the second phase starts.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from chronowave.defaults import TREE_BINS
from chronowave.functions.batches import as_records
from chronowave.models.trees.binned import BinnedSamples, Frontier
from chronowave.models.trees.edges import fit_binnings
from chronowave.models.trees.regression import RegressionTree, TreeSet
from chronowave.models.trees.splitting import (
    NODE_SCHEMA,
    Binning,
    SplitRule,
    build_child_nodes,
    filter_inner_nodes,
)
from chronowave.models.trees.walking import IDS_PER_TREE, MAX_DEPTH
from chronowave.operators.distribution import get_parallelism
from chronowave.sources.workspace import cached, checkpoint

SUBTREE_SETTING = "spark.chronowave.subtreeRows"

_NODES = from_arrow_schema(NODE_SCHEMA)
_SEARCHED = from_arrow_schema(NODE_SCHEMA.append(pa.field("histogram", pa.binary())))
# A bitmask of bins must fit in a signed 64-bit integer.
_MAX_BINS = 62
_FEWEST_SUBTREE_ROWS = 32_768
_MOST_SUBTREE_ROWS = 1_000_000
# Wider levels are processed in batches, which bounds collect and broadcast sizes for any input.
_MAX_TRUNK_WIDTH = 262_144
_MAX_NODES_PER_PARTITION = 512
# Histograms of wider levels are not collected, so their children cannot use histogram subtraction.
_MOST_KEPT_HISTOGRAMS = 1_024

# (tree_idx, node_id)
_NodeKey = tuple[int, int]


@dataclass(frozen=True)
class TreeRegressor:
    """A least-squares regression tree on binned channels; indexed channels are categorical.

    Each leaf holds at least ``min_leaf_rows`` samples and a ``min_leaf_share`` fraction of the
    training set. Each split reduces its node's variance by at least ``min_gain``.
    """

    max_depth: int = MAX_DEPTH
    max_bins: int = TREE_BINS
    min_leaf_rows: int = 16
    min_leaf_share: float = 0.0
    min_gain: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must be from 0 to {MAX_DEPTH}")
        if not 2 <= self.max_bins <= _MAX_BINS:
            raise ValueError(f"max_bins must be from 2 to {_MAX_BINS}")

    def fit(self, train: DataFrame) -> RegressionTree:
        """Fit a tree that predicts ``label`` from ``channels``, using every sample."""
        return fit_trees(train, lit(0), [(self, [0])]).tree(0)

    def rule(self, tree_idx: int, binning: Binning, rows: int) -> SplitRule:
        """Build the split rule for a tree trained on ``rows`` samples."""
        min_leaf_rows = max(self.min_leaf_rows, self.min_leaf_share * rows, 1)
        return SplitRule(
            tree_idx, binning, self.max_depth, min_leaf_rows, self.min_gain
        )


def fit_trees(
    train: DataFrame,
    part: Column,
    trees: Sequence[tuple[TreeRegressor, Collection[int]]],
    subtree_rows: int | None = None,
) -> TreeSet:
    """Fit each tree on the parts listed with it, with the same result as fitting it separately.

    ``part`` divides the samples into a few numbered parts, such as folds. A tree whose parts are
    empty gets no nodes. ``subtree_rows`` is the maximum sample count of a single-task subtree. It
    defaults to ``spark.chronowave.subtreeRows`` or, if that is unset, to a value derived from the
    data and cluster size, capped at one million.
    """
    learners, train_parts = zip(*trees)
    if len({learner.max_bins for learner in learners}) > 1:
        raise ValueError("trees that are fitted together must have the same max_bins")
    samples = train.withColumn("part", part)
    totals = samples.groupBy("part").agg(
        count("*").alias("n"), F.sum("label").alias("total")
    )
    part_totals = sorted(totals.collect())
    roots = _build_root_nodes(part_totals, train_parts)
    if not len(roots):
        raise ValueError("there are no training samples")

    row_counts = dict(zip(roots["tree_idx"].to_pylist(), roots["n"].to_pylist()))
    training_sets = list(dict.fromkeys(map(frozenset, train_parts)))
    binnings_by_set = fit_binnings(samples, training_sets, learners[0].max_bins)
    binnings = {
        idx: binnings_by_set[training_sets.index(frozenset(train_parts[idx]))]
        for idx in row_counts
    }
    rules = {
        idx: learners[idx].rule(idx, binnings[idx], rows)
        for idx, rows in row_counts.items()
    }
    subtree_rows = subtree_rows or _default_subtree_rows(
        train, max(row_counts.values())
    )
    binned = BinnedSamples.of(samples, binnings, train_parts)
    with cached(binned.blocks):
        node_dfs = _grow_levels(
            binned, NODE_SCHEMA.empty_table(), roots, rules, subtree_rows
        )
        return TreeSet(
            checkpoint(_to_node_table(reduce(DataFrame.union, node_dfs))), binnings
        )


def _default_subtree_rows(train: DataFrame, max_tree_rows: int) -> int:
    rows_per_core = min(
        max(max_tree_rows // get_parallelism(train), _FEWEST_SUBTREE_ROWS),
        _MOST_SUBTREE_ROWS,
    )
    return int(train.sparkSession.conf.get(SUBTREE_SETTING, str(rows_per_core)))


def _build_root_nodes(
    part_totals: Sequence[Row], train_parts: Sequence[Collection[int]]
) -> pa.Table:
    """Build a root node for each tree that has samples, from the per-part counts and label sums."""
    roots = []
    for tree_idx, parts in enumerate(train_parts):
        if tree_totals := [row for row in part_totals if row.part in parts]:
            n = sum(row.n for row in tree_totals)
            total = sum(row.total for row in tree_totals)
            roots.append({"tree_idx": tree_idx, "node_id": 1, "n": n, "total": total})
    return pa.Table.from_pylist(roots, NODE_SCHEMA)


def _grow_levels(
    binned: BinnedSamples,
    ancestors: pa.Table,
    level: pa.Table,
    rules: dict[int, SplitRule],
    subtree_rows: int,
) -> Iterator[DataFrame]:
    """Yield DataFrames of the nodes in ``level`` and all their descendants.

    ``ancestors`` holds the splits that lead to ``level``. Each level is divided into leaves,
    subtree roots small enough for one task, and large nodes. The large nodes are split in one pass
    over the samples, and their children form the next level.
    """
    spark = binned.blocks.sparkSession
    upper_nodes = subtree_roots = NODE_SCHEMA.empty_table()
    num_clustered_nodes = 1
    parents: dict[_NodeKey, bytes] = {}
    while True:
        tree_idx, node_ids, n = (
            level[name].to_numpy() for name in ("tree_idx", "node_id", "n")
        )
        can_split = np.zeros(len(level), dtype=bool)
        for rule in rules.values():
            can_split |= (tree_idx == rule.tree_idx) & rule.may_split(node_ids, n)
        upper_nodes = pa.concat_tables([upper_nodes, level.filter(~can_split)])
        subtree_roots = pa.concat_tables(
            [subtree_roots, level.filter(can_split & (n <= subtree_rows))]
        )
        large_nodes = level.filter(can_split & (n > subtree_rows))
        splits = pa.concat_tables([ancestors, upper_nodes])
        if not 0 < len(large_nodes) <= _MAX_TRUNK_WIDTH:
            break
        histogram_nodes = _select_histogram_nodes(
            large_nodes, level.filter(can_split), parents
        )
        if len(histogram_nodes) > num_clustered_nodes * _MAX_NODES_PER_PARTITION:
            pending_nodes = pa.concat_tables([subtree_roots, large_nodes])
            binned = binned.clustered(Frontier.of(spark, splits, pending_nodes))
            num_clustered_nodes = len(histogram_nodes)
        frontier = Frontier.of(spark, splits, histogram_nodes)
        evaluated_nodes, parents = _split_level(
            binned, frontier, rules, set(_get_node_keys(large_nodes)), parents
        )
        upper_nodes = pa.concat_tables([upper_nodes, evaluated_nodes])
        level = build_child_nodes(filter_inner_nodes(evaluated_nodes))

    yield spark.createDataFrame(upper_nodes.combine_chunks(), _NODES).coalesce(1)
    if len(subtree_roots):
        rows = int(subtree_roots["n"].to_numpy().sum())
        yield _grow_crowns(
            binned, Frontier.of(spark, splits, subtree_roots), rules, rows
        )
    for start in range(0, len(large_nodes), _MAX_TRUNK_WIDTH):
        yield from _grow_levels(
            binned,
            splits,
            large_nodes.slice(start, _MAX_TRUNK_WIDTH),
            rules,
            subtree_rows,
        )


def _get_node_keys(nodes: pa.Table) -> list[_NodeKey]:
    return list(zip(nodes["tree_idx"].to_pylist(), nodes["node_id"].to_pylist()))


def _select_histogram_nodes(
    large_nodes: pa.Table, splittable_nodes: pa.Table, parents: Collection[_NodeKey]
) -> pa.Table:
    """Select each large node, or its smaller sibling if the parent's histogram is available."""
    sizes = dict(
        zip(_get_node_keys(splittable_nodes), splittable_nodes["n"].to_pylist())
    )
    selected = set()
    for tree_idx, node_id in _get_node_keys(large_nodes):
        node, sibling = (tree_idx, node_id), (tree_idx, node_id ^ 1)
        if (tree_idx, node_id // 2) in parents and sibling in sizes:
            _, node = min((sizes[node], node), (sizes[sibling], sibling))
        selected.add(node)
    return splittable_nodes.filter([node in selected for node in sizes])


def _split_level(
    binned: BinnedSamples,
    frontier: Frontier,
    rules: dict[int, SplitRule],
    target_keys: set[_NodeKey],
    parents: dict[_NodeKey, bytes],
) -> tuple[pa.Table, dict[_NodeKey, bytes]]:
    """Return the target nodes with their best splits and, unless too many, their histograms.

    Histograms of frontier nodes are aggregated over all their samples. Those of their siblings are
    derived by subtraction from the histograms in ``parents``.
    """
    shape = binned.shape
    keep_histograms = len(target_keys) <= _MOST_KEPT_HISTOGRAMS
    level_bc = binned.blocks.sparkSession.sparkContext.broadcast((target_keys, parents))

    def choose_splits(cells: pa.Table) -> pa.Table:
        (tree_idx, node_id), (target_keys, parents) = (
            frontier.node_of(cells),
            level_bc.value,
        )
        histogram = np.zeros(shape, complex)
        histogram.put(
            cells["cell"].to_numpy(),
            cells["total"].to_numpy() + 1j * cells["n"].to_numpy(),
        )
        histograms_by_id = {node_id: histogram}
        if parent := parents.get((tree_idx, node_id // 2)):
            sibling_histogram = (
                np.frombuffer(parent, complex).reshape(shape) - histogram
            )
            # Zero out empty bins, where rounding error could leave a nonzero label sum.
            histograms_by_id[node_id ^ 1] = np.where(
                sibling_histogram.imag > 0, sibling_histogram, 0
            )
        node_ids = [nid for nid in histograms_by_id if (tree_idx, nid) in target_keys]
        histograms = np.array([histograms_by_id[nid] for nid in node_ids])
        serialized = pa.array(
            [hist.tobytes() if keep_histograms else None for hist in histograms],
            pa.binary(),
        )
        nodes = rules[tree_idx].best_splits(np.array(node_ids), histograms)
        return nodes.append_column("histogram", serialized)

    cells_by_node = binned.histograms(frontier).groupBy("node_idx")
    evaluated_nodes = cells_by_node.applyInArrow(choose_splits, _SEARCHED).toArrow()
    level_bc.destroy()
    histograms = (
        dict(
            zip(
                _get_node_keys(evaluated_nodes),
                evaluated_nodes["histogram"].to_pylist(),
            )
        )
        if keep_histograms
        else {}
    )
    return evaluated_nodes.drop_columns("histogram"), histograms


def _grow_crowns(
    binned: BinnedSamples, frontier: Frontier, rules: dict[int, SplitRule], rows: int
) -> DataFrame:
    """Return the frontier nodes and their descendants, growing each subtree in a single task."""
    record_dtype = binned.node_record

    def grow_subtree(blocks: pa.Table) -> pa.Table:
        tree_idx, node_id = frontier.node_of(blocks)
        samples = as_records(blocks["block"], record_dtype)
        # A fixed summation order keeps rounding, and thus tie-breaking, deterministic on retries.
        samples = samples.take(samples["label"].argsort())
        return rules[tree_idx].grow(
            node_id, samples["bins"].copy(), samples["label"].copy()
        )

    num_partitions = min(
        frontier.size,
        max(4 * get_parallelism(binned.blocks), rows // _MOST_SUBTREE_ROWS),
    )
    repartitioned = binned.by_node(frontier).repartitionById(num_partitions, "node_idx")
    return repartitioned.groupBy("node_idx").applyInArrow(grow_subtree, _NODES)


def _to_node_table(nodes: DataFrame) -> DataFrame:
    """Give each tree its own id range, keeping a node's id within its tree as ``position``."""
    position = col("position")
    is_inner = col("channel_idx").isNotNull()
    id_offset = col("tree_idx") * IDS_PER_TREE
    return nodes.withColumnRenamed("node_id", "position").select(
        "tree_idx",
        (id_offset + position).alias("node_id"),
        (position == 1).alias("is_root"),
        "channel_idx",
        "threshold",
        when(col("threshold").isNull(), col("left_bins")).alias("left_categories"),
        when(is_inner, id_offset + 2 * position).alias("left_id"),
        when(is_inner, id_offset + 2 * position + 1).alias("right_id"),
        position,
        "n",
        (col("total") / col("n")).alias("prediction"),
    )
