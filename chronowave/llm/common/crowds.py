"""Candidate generation for heavily overlapping sets, without pairwise comparison.

The method is the positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008). Elements are ordered globally by ascending frequency. The overlap of two sets is
bounded by the length of either set's suffix starting at their first shared element. Similar sets
must therefore share a rare element, and sets that share only frequent elements are pruned by this
bound.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, struct

from chronowave.operators.distribution import join_lookup
from chronowave.sources.workspace import checkpoint


def find_candidate_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(id, root)`` edges connecting any two sets with Jaccard similarity >= ``threshold``.

    ``sets`` has an ``id`` and a binary ``payload`` of distinct 64-bit elements, and is scanned
    twice. Duplicate rows are allowed. The edges may include false positives, but there is at most
    one per element of each set.
    """
    elements = sets.select("id", "payload").mapInArrow(
        _explode_elements, "id long, size long, element long"
    )
    shared_elements = (
        elements.groupBy("element")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("holders"), "element")
    suffix_length, size = col("left"), col("size")
    prefix_elements = checkpoint(
        join_lookup(elements, shared_elements, ["element"], "inner")
        .withColumn("left", dense_rank().over(frequency_window).cast("long"))
        .filter(suffix_length * threshold.denominator >= size * threshold.numerator)
        .drop("holders")
    )
    # The smallest set containing an element gives a lower bound on the union size for any match.
    smallest_sets = prefix_elements.groupBy("element").agg(
        F.min(struct("size", "id")).alias("holder")
    )
    smallest_sets = smallest_sets.select("element", "holder.*").toDF(
        "element", "root_size", "root"
    )
    min_union_size = size + col("root_size") - suffix_length
    return (
        join_lookup(prefix_elements, smallest_sets, ["element"], "inner")
        .filter(
            suffix_length * threshold.denominator
            >= min_union_size * threshold.numerator
        )
        .select("id", "root")
    )


def _explode_elements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        elements = np.frombuffer(b"".join(batch["payload"].to_pylist()), np.int64)
        sizes = (
            pc.binary_length(batch["payload"]).to_numpy().astype(np.int64)
            // elements.itemsize
        )
        ids = np.repeat(batch["id"].to_numpy(), sizes)
        yield pa.record_batch(
            {"id": ids, "size": np.repeat(sizes, sizes), "element": elements}
        )
