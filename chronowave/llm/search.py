"""Exact top-k maximum inner product search with norm-based pruning.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). Vectors are partitioned into shards by
descending norm. Each query first searches the shard with the largest norms. Its k-th score there
is a lower bound (``floor``) that determines the minimum norm of a better match, so the query is
routed only to shards that may contain one. Within a shard, each bucket of similar norms converts
this bound into a local cosine threshold: above 1 the bucket is skipped, a high threshold enables
coordinate pruning, and a low one prunes by norm alone. The remaining candidates are verified by
computing exact inner products.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from chronowave.functions.hashing import random_bucket
from chronowave.llm.common.tasks import Columns, map_groups
from chronowave.sources.workspace import checkpoint

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Norms within a length class differ by at most this factor, giving ~600 classes for int64 vectors.
_LENGTH_CLASS_RATIO = 1.1
_BUCKET_VECTORS = 512
_QUERY_BATCH_SIZE = 512
_FOCUS_COORDINATES = 3
# Below this cosine the feasible range of a coordinate is too wide to be worth testing.
_COORDINATE_PRUNING_THRESHOLD = 0.7
# Relax bounds by this tolerance so that floating-point rounding never prunes a tie.
_PRUNING_TOLERANCE = 1e-6


def quantize(embedding: Column | str, scale: int = 1_024) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, shard_values: int = 2**20
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, e.g. from :func:`quantize`. A query
    never matches its own ID, and ties go to the smaller ID. Rows with a null ID, vector or
    component are dropped, and duplicate IDs keep the lexicographically greatest vector. Vectors
    with fewer dimensions are zero-padded, and scores are clamped to the int64 range. Each task
    holds about ``shard_values`` components from each input.
    """
    if min(k, shard_values) < 1:
        raise ValueError("sizes must be positive")
    queries = checkpoint(_prepare_vectors(queries))
    vectors = checkpoint(_prepare_vectors(vectors))
    layout = _Layout.of(vectors, shard_values)
    n_blocks = queries.count() // layout.shard_rows + 1
    queries = queries.withColumn("block", random_bucket(n_blocks, "vec_id"))
    vectors = vectors.withColumn("shard", layout.shard())
    vectors = vectors.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))

    initial_queries = queries.withColumns({"shard": lit(0), "floor": lit(_LOWEST)})
    initial_matches = checkpoint(
        _search_shards(initial_queries, vectors.filter("shard = 0"), k)
    )
    min_scores = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    last_shard = layout.last_shard(
        try_divide("floor", "norm") * (1 - _PRUNING_TOLERANCE)
    )
    routed_queries = (
        queries.join(min_scores, "vec_id", "left")
        .withColumn("floor", coalesce("floor", lit(_LOWEST)))
        .withColumn(
            "shard", explode(when(last_shard > 0, sequence(lit(1), last_shard)))
        )
    )
    matches = initial_matches.unionByName(
        _search_shards(routed_queries, vectors.filter("shard > 0"), k)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_df = df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduplicated_df.withColumn("norm", sqrt(squared_norm))


def _length_class(norm: Column) -> Column:
    return floor(log(_LENGTH_CLASS_RATIO, greatest(norm, lit(1.0)))).cast("int")


@dataclass(frozen=True)
class _Layout:
    """Shard layout by descending norm. ``at_least[c]`` counts vectors with length class >= ``c``."""

    at_least: list[int]
    shard_rows: int

    @staticmethod
    def of(vectors: DataFrame, shard_values: int) -> "_Layout":
        class_stats = vectors.groupBy(_length_class(col("norm")))
        class_stats = class_stats.agg(F.count("*"), F.max(size("vector"))).collect()
        max_class = max((class_id for class_id, _, _ in class_stats), default=0)
        max_dim = max([1, *(dim for _, _, dim in class_stats)])
        cumulative_counts = [
            sum(count for class_id, count, _ in class_stats if class_id >= min_class)
            for min_class in range(max_class + 2)
        ]
        return _Layout(cumulative_counts, max(shard_values // max_dim, 1))

    def shard(self) -> Column:
        """Return each vector's shard. Large length classes are spread across shards by ID hash."""
        length_class = _length_class(col("norm"))
        class_offset = self._count_from(length_class + 1)
        position = class_offset + random_bucket(
            self._count_from(length_class) - class_offset, "vec_id"
        )
        return floor(position / self.shard_rows)

    def last_shard(self, min_norm: Column) -> Column:
        """Return the last shard that may contain a vector with a norm of at least ``min_norm``."""
        return floor((self._count_from(_length_class(min_norm)) - 1) / self.shard_rows)

    def _count_from(self, length_class: Column) -> Column:
        return get(lit(self.at_least), least(length_class, lit(len(self.at_least) - 1)))


def _search_shards(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches scoring at least ``floor``, per assigned shard."""

    def search_tile(tile: pa.RecordBatch) -> Columns:
        dim = max(pc.max(pc.list_value_length(tile["vector"])).as_py(), 1)
        query_rows = tile.filter(tile["floor"].is_valid())
        vector_rows = tile.filter(tile["floor"].is_null()).sort_by(
            [("norm", "descending")]
        )
        shard = _Vectors.of(vector_rows, dim)
        matches = [np.empty((0, 3), np.int64)]
        for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
            batch = query_rows[start : start + _QUERY_BATCH_SIZE]
            matches.append(
                _top_k_in_shard(
                    _Vectors.of(batch, dim), batch["floor"].to_numpy().copy(), shard, k
                )
            )
        return dict(
            zip(("query_id", "vec_id", "score"), np.concatenate(matches).T, strict=True)
        )

    tiles = queries.unionByName(vectors, allowMissingColumns=True)
    return map_groups(
        tiles, ["shard", "block"], search_tile, "query_id long, vec_id long, score long"
    )


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch, dim: int) -> "_Vectors":
        values = np.zeros((len(batch), dim), np.int64)
        sizes = pc.list_value_length(batch["vector"]).to_numpy()
        values[np.arange(dim) < sizes[:, None]] = batch["vector"].flatten().to_numpy()
        return _Vectors(batch["vec_id"].to_numpy(), values, batch["norm"].to_numpy())

    def __getitem__(self, index: slice | np.ndarray) -> "_Vectors":
        return _Vectors(self.ids[index], self.values[index], self.norms[index])

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.norms, 1)[:, None]


def _top_k_in_shard(
    queries: _Vectors, min_scores: np.ndarray, shard: _Vectors, k: int
) -> np.ndarray:
    """Return top-k (query ID, vector ID, score) rows, tightening ``min_scores`` in place."""
    top_k = np.empty((0, 3), np.int64)
    for start in range(0, len(shard.ids), _BUCKET_VECTORS):
        bucket = shard[start : start + _BUCKET_VECTORS]
        is_candidate = _candidate_mask(queries, min_scores, bucket) & (
            queries.ids[:, None] != bucket.ids
        )
        rows = np.flatnonzero(is_candidate.any(1))
        columns = np.flatnonzero(is_candidate.any(0))
        if len(rows) == 0:
            continue
        scores = _exact_products(queries[rows], bucket[columns])
        row_idx, col_idx = np.nonzero(
            is_candidate[rows][:, columns] & (scores >= min_scores[rows, None])
        )
        new_matches = np.column_stack(
            (rows[row_idx], bucket.ids[columns[col_idx]], scores[row_idx, col_idx])
        )

        top_k = np.concatenate((top_k, new_matches))
        top_k = top_k[np.lexsort((top_k[:, 1], ~top_k[:, 2], top_k[:, 0]))]
        rank = np.arange(len(top_k)) - np.searchsorted(top_k[:, 0], top_k[:, 0]) + 1
        min_scores[top_k[rank == k, 0]] = top_k[rank == k, 2]
        top_k = top_k[rank <= k]
    return np.column_stack((queries.ids[top_k[:, 0]], top_k[:, 1:]))


def _candidate_mask(
    queries: _Vectors, min_scores: np.ndarray, bucket: _Vectors
) -> np.ndarray:
    """Return a mask of the (query, bucket vector) pairs that could reach the minimum score."""
    upper_bounds = np.outer(queries.norms * (1 + _PRUNING_TOLERANCE), bucket.norms)
    mask = upper_bounds >= min_scores[:, None]
    min_cosine = min_scores / np.maximum(upper_bounds[:, 0], 1)
    prunable_rows = np.flatnonzero(
        (min_cosine >= _COORDINATE_PRUNING_THRESHOLD) & (min_cosine <= 1)
    )
    if len(prunable_rows):
        # Triangle inequality: two vectors' angles to an axis differ by at most the angle between them.
        query_directions = np.clip(queries[prunable_rows].directions(), -1, 1)
        bucket_angles = np.arccos(np.clip(bucket.directions().T, -1, 1))
        max_angle = np.arccos(min_cosine[prunable_rows, None]) + _PRUNING_TOLERANCE
        for axis in np.argsort(-np.abs(query_directions))[:, :_FOCUS_COORDINATES].T:
            query_angles = np.arccos(
                np.take_along_axis(query_directions, axis[:, None], 1)
            )
            mask[prunable_rows] &= (
                np.abs(bucket_angles[axis] - query_angles) <= max_angle
            )
    return mask


def _exact_products(queries: _Vectors, vectors: _Vectors) -> np.ndarray:
    """Compute inner products in float64 (exact below 2^53), or Python ints for larger values."""
    if queries.norms.max() * vectors.norms.max() < 2**52:
        return (queries.values.astype(float) @ vectors.values.astype(float).T).astype(
            np.int64
        )
    products = queries.values.astype(object) @ vectors.values.astype(object).T
    return np.clip(products, _LOWEST, _HIGHEST).astype(np.int64)
