"""The least-squares split search that tasks run on binned samples.

Node 1 is the root and node k has the children 2k and 2k + 1. A split sends a set of one
channel's bins to the left, written as a bit mask.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A node with the count and summed labels of its samples. The other columns are null in a leaf.
NODE_SCHEMA = pa.schema(
    {
        "tree_idx": pa.int32(),
        "node_id": pa.int64(),
        "n": pa.int64(),
        "total": pa.float64(),
        "channel_idx": pa.int32(),
        "threshold": pa.float64(),
        "left_bins": pa.int64(),
        "left_n": pa.int64(),
        "left_total": pa.float64(),
    }
)

_ROUNDING_TOLERANCE = 1e-12
# The histograms of so many nodes, and the cells of so many samples, fit the processor's cache.
_NODES_PER_BATCH = 48
_SAMPLES_PER_BATCH = 1_024


class _BestSplits(NamedTuple):
    """Nodes and the best split of each, which counts only where ``is_inner``."""

    node_id: np.ndarray
    n: np.ndarray
    total: np.ndarray
    is_inner: np.ndarray
    channel: np.ndarray
    last_bin: np.ndarray
    left_bins: np.ndarray
    left_n: np.ndarray
    left_total: np.ndarray


class _PendingNodes(NamedTuple):
    """Nodes that are yet to be searched, and the ``rows`` of their samples, node after node."""

    node_id: np.ndarray
    histograms: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class Binning:
    """The inclusive upper edge of every bin, a row per channel, and the categorical channels."""

    edges: np.ndarray
    is_categorical: np.ndarray

    def apply(self, channels: np.ndarray) -> np.ndarray:
        """Replace every value by the number of its bin."""
        found = [
            edges[:-1].searchsorted(values)
            for values, edges in zip(channels.T, self.edges)
        ]
        return np.array(found, self.bin_type).T

    @property
    def bin_type(self) -> np.dtype:
        """The smallest type that holds the number of a bin."""
        return np.min_scalar_type(self.edges.shape[1] - 1)

    @classmethod
    def finest(cls, binnings: Sequence["Binning"]) -> "Binning":
        """The edges of all ``binnings`` together, so that a bin lies within one bin of each."""
        distinct = [
            np.unique(edges) for edges in np.hstack([each.edges for each in binnings])
        ]
        edges = np.full((len(distinct), max(map(len, distinct))), np.inf)
        for row, own in zip(edges, distinct):
            row[: len(own)] = own
        return cls(edges, binnings[0].is_categorical)

    def with_categories(self, count: int) -> "Binning":
        """The same bins, and one for every further category index below ``count``."""
        edges = np.full((len(self.edges), count), np.inf)
        edges[:, : self.edges.shape[1]] = self.edges
        edges[self.is_categorical, :-1] = np.nextafter(np.arange(1, count), 0)
        return Binning(edges, self.is_categorical)

    def histograms(
        self, bins: np.ndarray, labels: np.ndarray, sizes: Sequence[int]
    ) -> np.ndarray:
        """Sums by node, channel and bin, for samples that come node after node, ``sizes`` of each.

        The real part sums the labels and the imaginary part counts them, so one addition does both.
        """
        channels, width = self.edges.shape
        sums = np.zeros(len(sizes) * self.edges.size, complex)
        first_cells = np.arange(0, len(sums), width).reshape(-1, channels)
        node_idx = np.arange(len(sizes)).repeat(sizes)
        for start in range(0, len(labels), _SAMPLES_PER_BATCH):
            some = slice(start, start + _SAMPLES_PER_BATCH)
            cells = first_cells.take(node_idx[some], axis=0)
            cells += bins[some]
            np.add.at(sums, cells.ravel(), (labels[some] + 1j).repeat(channels))
        return sums.reshape(-1, channels, width)


@dataclass(frozen=True)
class SplitRule:
    """The bins that one tree may split on and the limits on its splits."""

    tree_idx: int
    binning: Binning
    max_depth: int
    min_leaf_rows: float
    min_gain: float

    def may_split(self, node_ids: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether nodes are shallow and large enough to be worth a search."""
        return (node_ids < 1 << self.max_depth) & (n >= 2 * self.min_leaf_rows)

    def best_splits(self, node_ids: np.ndarray, histograms: np.ndarray) -> pa.Table:
        """The nodes, each with the split that lowers its variance most, if any is allowed."""
        return self._as_nodes(self._best_cuts(node_ids, histograms))

    def grow(self, root_id: int, bins: np.ndarray, labels: np.ndarray) -> pa.Table:
        """Grow a node that may split, and all below it, from its samples, a few nodes at a time.

        Where no sum is rounded, a node's larger child has the histogram that the smaller leaves
        over. Otherwise both are counted, since the rounding of a difference could decide a tie.
        """

        def counted(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return self.binning.histograms(
                bins.take(rows, axis=0), labels.take(rows), sizes
            )

        is_exact = _is_sum_exact(labels)
        flat = bins.ravel()
        searched = []
        whole = self.binning.histograms(bins, labels, [len(labels)])
        stack = [_PendingNodes(np.array([root_id]), whole, np.arange(len(labels)))]
        while stack:
            node_ids, histograms, rows = _pop_batch(stack)
            cuts = self._best_cuts(node_ids, histograms)
            searched.append(cuts)

            is_right = 2 * cuts.left_n > cuts.n
            small_id = 2 * node_ids + is_right
            small_n = np.minimum(cuts.left_n, cuts.n - cuts.left_n)
            goes_on = cuts.is_inner & self.may_split(small_id, cuts.n - small_n)
            if not goes_on.any():
                continue
            small_bins = np.where(is_right, ~cuts.left_bins, cuts.left_bins)[goes_on]
            small_id = small_id[goes_on]
            small_n = small_n[goes_on]
            n = cuts.n[goes_on]
            rows = rows[goes_on.repeat(cuts.n)]
            tested = flat.take(rows * bins.shape[1] + cuts.channel[goes_on].repeat(n))
            in_small = (small_bins.repeat(n) >> tested & 1).astype(bool)
            small_rows = rows.compress(in_small)
            large_rows = rows.compress(~in_small)

            small = counted(small_rows, small_n)
            large = (
                histograms[goes_on] - small
                if is_exact
                else counted(large_rows, n - small_n)
            )
            stack.append(_PendingNodes(small_id ^ 1, large, large_rows))
            if (is_open := self.may_split(small_id, small_n)).any():
                open_rows = small_rows[is_open.repeat(small_n)]
                stack.append(
                    _PendingNodes(small_id[is_open], small[is_open], open_rows)
                )

        nodes = self._as_nodes(_BestSplits(*map(np.concatenate, zip(*searched))))
        below = build_child_nodes(filter_inner_nodes(nodes))
        is_open = self.may_split(below["node_id"].to_numpy(), below["n"].to_numpy())
        return pa.concat_tables([nodes, below.filter(~is_open)]).combine_chunks()

    def _best_cuts(self, node_ids: np.ndarray, histograms: np.ndarray) -> _BestSplits:
        n = histograms[:, :1].imag.sum(axis=2, keepdims=True)
        total = histograms.real.sum(axis=2, keepdims=True)
        mean = total / n
        is_categorical = self.binning.is_categorical
        left = histograms.cumsum(axis=2)
        if is_categorical.any():
            # The best subset of categories is a prefix of them in order of mean label.
            own = histograms[:, is_categorical]
            excess = (own.real - own.imag * mean[:, is_categorical]) / np.maximum(
                own.imag, 1
            )
            order = excess.argsort(kind="stable")
            left[:, is_categorical] = np.take_along_axis(own, order, axis=2).cumsum(
                axis=2
            )

        # The variance that a cut removes follows from the count and total on one side of it.
        left_n = left.imag.copy()
        right_n = n - left_n
        gain = left_n * mean
        np.square(np.subtract(left.real, gain, out=gain), out=gain)
        gain *= (left_n >= self.min_leaf_rows) & (right_n >= self.min_leaf_rows)
        right_n *= left_n
        gain /= np.maximum(right_n, 1, out=right_n)

        channel, last_bin = np.divmod(
            gain.reshape(len(n), -1).argmax(axis=1), gain.shape[2]
        )
        best = np.arange(len(n)), channel, last_bin
        left_bins = (2 << last_bin) - 1
        if len(nodes := np.flatnonzero(is_categorical[channel])):
            chosen = order[nodes, is_categorical.cumsum()[channel[nodes]] - 1]
            left_bins[nodes] = (1 << chosen).cumsum(axis=1)[
                np.arange(len(nodes)), last_bin[nodes]
            ]
        is_inner = gain[best] >= max(self.min_gain, _ROUNDING_TOLERANCE)
        split = (
            channel,
            last_bin,
            left_bins,
            left_n[best].astype(np.int64),
            left.real[best],
        )
        return _BestSplits(
            node_ids,
            n.ravel().astype(np.int64),
            total[:, -1, 0].copy(),
            is_inner,
            *split,
        )

    def _as_nodes(self, cuts: _BestSplits) -> pa.Table:
        is_leaf = ~cuts.is_inner
        threshold = self.binning.edges[cuts.channel, cuts.last_bin]
        left = cuts.left_bins, cuts.left_n, cuts.left_total
        split = [
            pa.array(cuts.channel, mask=is_leaf),
            pa.array(
                threshold, mask=is_leaf | self.binning.is_categorical[cuts.channel]
            ),
            *(pa.array(field, mask=is_leaf) for field in left),
        ]
        tree_idx = np.full(len(cuts.n), self.tree_idx)
        return pa.table(
            [tree_idx, cuts.node_id, cuts.n, cuts.total, *split], schema=NODE_SCHEMA
        )


def filter_inner_nodes(nodes: pa.Table) -> pa.Table:
    """The nodes that have a split."""
    return nodes.filter(nodes["channel_idx"].is_valid())


def build_child_nodes(inner: pa.Table) -> pa.Table:
    """The children of inner nodes, as leaves for now, each left one before its right."""
    parent = {name: inner[name].to_numpy() for name in inner.column_names}
    sides = [
        (parent["tree_idx"], parent["tree_idx"]),
        (2 * parent["node_id"], 2 * parent["node_id"] + 1),
        (parent["left_n"], parent["n"] - parent["left_n"]),
        (parent["left_total"], parent["total"] - parent["left_total"]),
    ]
    known = [np.column_stack(pair).ravel() for pair in sides]
    no_split = [
        pa.nulls(2 * len(inner), kind) for kind in NODE_SCHEMA.types[len(known) :]
    ]
    return pa.table(known + no_split, schema=NODE_SCHEMA)


def _is_sum_exact(labels: np.ndarray) -> bool:
    """Whether all labels are multiples of a unit in which their sum fits a double's 53 bits."""
    units = np.ldexp(labels, 52 - np.frexp(np.abs(labels).sum())[1])
    return bool((units == np.rint(units)).all())


def _pop_batch(stack: list[_PendingNodes]) -> _PendingNodes:
    """Take enough of the latest nodes for a search to be worth its calls."""
    taken = [stack.pop()]
    while stack and sum(len(each.node_id) for each in taken) < _NODES_PER_BATCH:
        taken.append(stack.pop())
    return (
        _PendingNodes(*map(np.concatenate, zip(*taken))) if len(taken) > 1 else taken[0]
    )
