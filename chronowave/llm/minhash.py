"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a signature per document: the minima of many universal hash functions over its shingles.
   Documents with identical shingle sets are deduplicated to a single representative.
2. Bucket signatures by LSH band. Compare full signatures within each bucket and link sufficiently
   similar ones into candidate clusters.
3. Recompute shingles for candidates only, and verify links within each cluster on the full sets.
4. Take the connected components of the verified links as the near-duplicate groups.

Step 3 removes all false positives. With the default settings, the false negative rate is about one
in five million for a pair exactly at the threshold, and far lower for more similar pairs.

A long passage shared by many otherwise dissimilar documents can produce an oversized bucket. Such a
bucket is passed whole to step 3, where oversized clusters are first split by their members' rarest
shingles (see :mod:`chronowave.llm.common.crowds`). Splitting preserves every link and requires no
pairwise comparisons.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from chronowave.llm.common import arrays
from chronowave.llm.common.components import connected_components
from chronowave.llm.common.crowds import find_candidate_links
from chronowave.llm.common.documents import select_id_and_text, clean_text
from chronowave.llm.common.linking import SimilarityPredicate, find_spanning_links
from chronowave.llm.common.tasks import Columns, map_texts
from chronowave.llm.common.words import split_on_whitespace
from chronowave.operators.distribution import join_lookup, broadcast_if_small
from chronowave.sources.workspace import checkpoint

# Probability that the signature comparison rejects a pair exactly at the threshold.
_VERIFICATION_MISS_PROBABILITY = 1e-7
_BYTES_PER_MINHASH = 2


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for near-duplicate similarity and candidate generation.

    Two documents are linked if their sets of shingles (``shingle_words`` consecutive words) have a
    Jaccard similarity of at least ``threshold``. Text is ASCII-lowercased and split on ASCII
    whitespace. A text shorter than ``shingle_words`` forms a single shingle. ``block_size`` limits
    how many documents a task compares at a time. Buckets or clusters with at least ``crowd_size``
    members are split by their rare shingles, which at that size is cheaper than pairwise comparison.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 5
    block_size: int = 1_024
    crowd_size: int = 4_096

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (
            min(
                self.shingle_words,
                self.bands,
                self.band_rows,
                self.block_size,
                self.crowd_size,
            )
            < 1
        ):
            raise ValueError("sizes must be positive")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so rounding errors cannot reject a pair exactly at it."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text and their segment bounds."""
        words = split_on_whitespace(pc.ascii_lower(texts))
        counts = np.diff(words.bounds)
        bounds = arrays.sizes_to_bounds(
            np.where(counts > 0, np.maximum(counts, self.shingle_words), 0)
        )
        padded = np.zeros(bounds[-1], np.uint64)
        padded[arrays.concat_ranges(bounds[:-1], counts)] = words.hashes()
        starts, bounds = arrays.window_starts(bounds, self.shingle_words)
        shingles = arrays.sliding_reduce(padded, self.shingle_words)[starts]
        return arrays.distinct_by_segment(shingles, bounds)

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one signature per set, with a 16-bit MinHash per multiply-shift hash function."""
        multipliers = arrays.mix64(np.arange(self.bands * self.band_rows)) | 1
        non_empty = np.flatnonzero(np.diff(bounds))
        starts = bounds[non_empty]
        minima = [
            np.minimum.reduceat(shingles * factor, starts) for factor in multipliers
        ]
        signatures = np.zeros((len(bounds) - 1, len(multipliers)), np.uint16)
        signatures[non_empty] = arrays.mix64(np.column_stack(minima))
        return signatures

    def compare_signatures(self, payloads: list[bytes]) -> SimilarityPredicate:
        """Build a predicate that rejects signatures with too few matches for a pair at the threshold."""
        size = self.bands * self.band_rows
        p = self.threshold
        binomial_pmf = (
            comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size + 1)
        )
        min_matches = next(
            n
            for n, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > _VERIFICATION_MISS_PROBABILITY
        )
        signatures = np.frombuffer(b"".join(payloads), np.uint16).reshape(
            len(payloads), size
        )
        return (
            lambda idx, others: (signatures[others] == signatures[idx]).sum(
                1, np.uint16
            )
            >= min_matches
        )

    def compare_sets(self, payloads: list[bytes]) -> SimilarityPredicate:
        """Build a predicate that accepts sets whose exact Jaccard similarity meets the threshold."""
        sizes = np.array([len(payload) // 8 for payload in payloads])
        shingles = np.frombuffer(b"".join(payloads), np.uint64)
        _, shingle_ids, doc_freq = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        # Only shingles that occur in multiple sets can be in an intersection; assign each one bit.
        is_shared = (doc_freq > 1)[shingle_ids]
        set_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
        bit_idx = np.cumsum(doc_freq > 1, dtype=np.uint64)[shingle_ids[is_shared]]
        bitsets = np.zeros(
            (len(sizes), int(bit_idx.max(initial=0)) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            bitsets, (set_idx, bit_idx // 64), np.uint64(1) << bit_idx % 64
        )
        threshold = self.exact_threshold

        def is_similar(idx: int, others: np.ndarray) -> np.ndarray:
            intersection_size = np.bitwise_count(bitsets[others] & bitsets[idx]).sum(
                1, np.int64
            )
            union_size = sizes[idx] + sizes[others] - intersection_size
            return (
                intersection_size * threshold.denominator
                >= union_size * threshold.numerator
            )

        return is_similar


def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ID in the document's connected component, and ``kept`` is true
    for the document with that ID. Texts with no words are never linked. Rows with a null ID are
    dropped. Rows that share an ID count as one document, using the text with the most shingles.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, plus all rows with a null ID."""
    groups = _assign_components(docs, config)
    duplicates = checkpoint(groups.filter(~col("kept") | (col("n_rows") > 1)))
    rows = docs.select(
        col("doc_id").cast("long"),
        xxhash64(clean_text()).alias("version"),
        struct("*").alias("document"),
    )
    deduplicated = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id", "version")
    if repeated_ids.count() > 0:
        dedup_window = Window.partitionBy("doc_id").orderBy(
            col("document").cast("string")
        )
        repeated_rows = rows.join(
            broadcast_if_small(repeated_ids), ["doc_id", "version"]
        )
        first_rows = repeated_rows.withColumn(
            "turn", row_number().over(dedup_window)
        ).filter("turn = 1")
        deduplicated = deduplicated.unionByName(first_rows.drop("turn"))
    return deduplicated.select("document.*")


def _assign_components(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    texts = (
        select_id_and_text(docs)
        .dropna(subset="doc_id")
        .withColumn("version", xxhash64("text"))
    )
    signatures = checkpoint(_compute_signatures(texts, config))
    representatives = checkpoint(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("set_hash")
        .agg(F.min(struct("doc_id", "version", "signature")).alias("first"))
        .select(
            "set_hash",
            col("first.doc_id").alias("id"),
            "first.version",
            "first.signature",
        )
    )
    clusters = _cluster_links(_find_lsh_links(representatives, config))
    clusters = _split_oversized_clusters(texts, representatives, clusters, config)
    members = _cluster_members(texts, representatives, clusters, config)
    verified_links = find_spanning_links(
        members, config.compare_sets, config.block_size
    )
    components = broadcast_if_small(
        connected_components(verified_links).toDF("id", "component")
    )

    components_by_set = representatives.select("set_hash", "id").join(
        components, "id", "left"
    )
    component_id = coalesce("component", "id", "doc_id")
    return signatures.join(components_by_set, "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
        "version",
        "n_rows",
    )


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return one row per ID with the size, 128-bit hash and MinHash signature of its shingle set."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingles, bounds = config.shingle_sets(batch["text"])
        sums = [
            arrays.segment_sums(hashes, bounds)
            for hashes in (shingles, arrays.mix64(shingles))
        ]
        return {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "n_shingles": np.diff(bounds),
            "set_hash": [row.tobytes() for row in np.column_stack(sums)],
            "signature": [row.tobytes() for row in config.signatures(shingles, bounds)],
        }

    schema = (
        "doc_id long, version long, n_shingles long, set_hash binary, signature binary"
    )
    largest_set = F.max(struct("n_shingles", "version", "set_hash", "signature"))
    return (
        map_texts(texts, hash_batch, schema)
        .groupBy("doc_id")
        .agg(largest_set.alias("fullest"), count("*").alias("n_rows"))
        .select("doc_id", "fullest.*", "n_rows")
    )


def _find_lsh_links(representatives: DataFrame, config: MinHashConfig) -> DataFrame:
    """Link bucket members with similar signatures, and all members of oversized buckets."""
    members = checkpoint(_bucket_members(representatives, config))
    to_compare = broadcast_if_small(members.filter(col("crowd").isNull()).drop("crowd"))
    signatures = representatives.select("id", col("signature").alias("payload")).join(
        to_compare, "id"
    )
    signature_links = find_spanning_links(
        signatures, config.compare_signatures, config.block_size
    )
    return signature_links.union(members.select("id", "crowd").dropna())


def _bucket_members(representatives: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the IDs in each LSH bucket that has more than one member.

    ``crowd`` is the bucket's smallest ID if the bucket is oversized, and null otherwise. Buckets
    with identical members are deduplicated.
    """
    band_bytes = config.band_rows * _BYTES_PER_MINHASH
    band = explode(sequence(lit(0), lit(config.bands - 1)))
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    bucketed = representatives.withColumn("band", band).select(
        bucket.alias("group"), "id"
    )
    shared_buckets = (
        bucketed.groupBy("group")
        .agg(F.min("id"), count("*"), bit_xor(xxhash64("id")))
        .toDF("group", "first", "size", "members")
        .filter(col("size") > 1)
        .groupBy("first", "size", "members")
        .agg(F.min("group").alias("group"))
    )
    anchor_id = when(col("size") >= config.crowd_size, col("first"))
    return join_lookup(
        bucketed,
        shared_buckets.select("group", anchor_id.alias("crowd")),
        ["group"],
        "inner",
    )


def _cluster_links(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("id", "group")


def _split_oversized_clusters(
    texts: DataFrame,
    representatives: DataFrame,
    clusters: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Split oversized clusters into subclusters based on their members' rare shingles."""
    sizes = clusters.groupBy("group").agg(count("*").alias("size"))
    oversized = checkpoint(
        sizes.filter(col("size") >= config.crowd_size).select("group")
    )
    if oversized.count() == 0:
        return clusters
    oversized = broadcast_if_small(oversized)
    members = _cluster_members(
        texts, representatives, clusters.join(oversized, "group", "left_semi"), config
    )
    subclusters = _cluster_links(find_candidate_links(members, config.exact_threshold))
    return clusters.join(oversized, "group", "left_anti").unionByName(subclusters)


def _cluster_members(
    texts: DataFrame,
    representatives: DataFrame,
    clusters: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Return the full shingle set of each member of each candidate cluster."""

    def compute_shingle_sets(batch: pa.RecordBatch) -> Columns:
        payload = arrays.to_binary_array(*config.shingle_sets(batch["text"]))
        return {"group": batch["group"], "id": batch["doc_id"], "payload": payload}

    candidate_keys = representatives.join(broadcast_if_small(clusters), "id")
    candidate_keys = candidate_keys.select(
        col("id").alias("doc_id"), "version", "group"
    )
    candidates = join_lookup(texts, candidate_keys, ["doc_id", "version"], "inner")
    return map_texts(
        candidates, compute_shingle_sets, "group long, id long, payload binary"
    )
