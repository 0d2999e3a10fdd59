"""Scoring many fitted trees in one pass, when together they are too large to broadcast.

Only the tops of the trees are broadcast. They lead each sample to a branch, and one shuffle brings
it, at a byte per channel, to the nodes of that branch.
"""

from collections.abc import Callable, Collection, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chronowave.functions.batches import as_records
from chronowave.functions.hashing import random_bucket
from chronowave.models.trees.binned import BinnedSamples, Frontier
from chronowave.models.trees.splitting import NODE_SCHEMA, Binning
from chronowave.models.trees.walking import (
    IDS_PER_TREE,
    MAX_DEPTH,
    build_tree_arrays,
    find_leaf_indices,
)
from chronowave.sources.workspace import checkpoint

# A branch has at most so many training samples, which bounds its nodes.
BRANCH_ROWS = 1_000_000

_SAMPLES_PER_LANE = 250_000
_CATEGORY_BITS = 63
_WALKED = (
    "node_id",
    "channel_idx",
    "threshold",
    "left_categories",
    "left_id",
    "right_id",
)


def evaluate_by_subtree(
    nodes: DataFrame,
    binnings: Mapping[int, Binning],
    samples: DataFrame,
    parts_judged: Mapping[int, Collection[int]],
    summarise: Callable[[int, np.ndarray, np.ndarray], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Have each tree predict the samples of its parts, and ``summarise`` them group by group.

    ``summarise`` gets a tree and some labels with their predictions, and gives rows of ``schema``.
    """
    # Categories that training never saw stay apart, because a split may send them either way.
    binnings = {
        idx: each.with_categories(_CATEGORY_BITS) for idx, each in binnings.items()
    }
    parts = [parts_judged.get(idx, []) for idx in range(max(binnings) + 1)]
    binned = BinnedSamples.of(samples, binnings, parts)
    frontier = _find_subtree_roots(nodes, binnings)
    record = binned.node_record

    def finish_walk(blocks: pa.Table, branch: pa.Table) -> pa.Table:
        if not len(blocks):
            return schema.empty_table()
        tree_idx, _ = frontier.node_of(blocks)
        arrived = as_records(blocks["block"], record)
        edges = binnings[tree_idx].edges
        # Every threshold is an edge, so the upper edge of a value's bin goes the way of the value.
        values = edges[np.arange(len(edges)), arrived["bins"]]
        leaves = find_leaf_indices(
            build_tree_arrays(branch), branch["node_id"].to_numpy().argmin(), values
        )
        return summarise(
            tree_idx, arrived["label"], branch["prediction"].to_numpy()[leaves]
        )

    routed = checkpoint(
        binned.by_node(frontier).withColumn("id", monotonically_increasing_id())
    )
    # A popular branch is copied to as many lanes as its samples need.
    needed = ceil(F.sum(octet_length("block")) / (_SAMPLES_PER_LANE * record.itemsize))
    lanes = broadcast(checkpoint(routed.groupBy("node_idx").agg(needed.alias("lane"))))
    walkers = routed.join(lanes, "node_idx").withColumn(
        "lane", random_bucket(col("lane"), "id")
    )
    every_lane = explode(sequence(lit(0), col("lane") - 1))
    copies = (
        _assign_subtrees(nodes, frontier)
        .join(lanes, "node_idx")
        .withColumn("lane", every_lane)
    )
    paired = walkers.groupBy("node_idx", "lane").cogroup(
        copies.groupBy("node_idx", "lane")
    )
    return paired.applyInArrow(finish_walk, from_arrow_schema(schema))


def _find_subtree_roots(nodes: DataFrame, binnings: Mapping[int, Binning]) -> Frontier:
    """The highest nodes that are leaves or small enough to be a branch."""
    top = nodes.where((col("n") > BRANCH_ROWS) & col("left_id").isNotNull())
    splits, reached = {}, {(tree_idx, 1) for tree_idx in binnings}
    for node in top.toArrow().to_pylist():
        tree_idx, position, left_bins = (
            node["tree_idx"],
            node["position"],
            node["left_categories"],
        )
        if left_bins is None:
            edges = binnings[tree_idx].edges[node["channel_idx"]]
            left_bins = (1 << int((edges <= node["threshold"]).sum())) - 1
        splits[tree_idx, position] = node | {
            "node_id": position,
            "left_bins": left_bins,
        }
        reached |= {(tree_idx, 2 * position), (tree_idx, 2 * position + 1)}
    roots = [
        {"tree_idx": idx, "node_id": position}
        for idx, position in reached - splits.keys()
    ]
    tables = (
        pa.Table.from_pylist(rows, NODE_SCHEMA)
        for rows in (list(splits.values()), roots)
    )
    return Frontier.of(nodes.sparkSession, *tables)


def _assign_subtrees(nodes: DataFrame, frontier: Frontier) -> DataFrame:
    """The nodes below the tops, each with the ``node_idx`` of its branch."""

    def find(tree_idx: pa.Array, position: pa.Array) -> pa.Array:
        starts = _leftmost_descendant_id(*frontier.shared.value[1].columns)
        order = starts.argsort()
        place = (
            starts[order].searchsorted(
                _leftmost_descendant_id(tree_idx, position), "right"
            )
            - 1
        )
        return pa.array(order[place], pa.int32())

    below = nodes.where((col("n") <= BRANCH_ROWS) | col("left_id").isNull())
    branch = arrow_udf(find, "int")("tree_idx", "position")
    # A join on a column that may be null would add a filter that finds every branch a second time.
    return below.select(
        *_WALKED, "prediction", coalesce(branch, lit(-1)).alias("node_idx")
    )


def _leftmost_descendant_id(tree_idx: pa.Array, position: pa.Array) -> np.ndarray:
    """The id at which going left from a node would end at the greatest depth."""
    position = position.to_numpy()
    depth = np.frexp(position)[1] - 1
    return tree_idx.to_numpy().astype(np.int64) * IDS_PER_TREE + (
        position << MAX_DEPTH - depth
    )
