"""Shared text classifier helpers for preparing training data and converting margins to scores."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    log2,
    octet_length,
    xxhash64,
)

from chronowave.llm.common.documents import select_id_and_text
from chronowave.operators.distribution import join_lookup
from chronowave.sources.workspace import checkpoint

# Fixed overhead added to each text's length, so the byte budget also caps the number of texts.
_BYTES_PER_TEXT = 200
_LEVELS_PER_DOUBLING = 64


@dataclass(frozen=True)
class LabelledSample:
    """Sampled ``label`` and ``text`` rows, with the row counts for labels 0 and 1."""

    rows: DataFrame
    sizes: tuple[int, int]


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``label`` and ``text`` for every document labelled 0 or 1 in ``labels``."""
    labels = labels.select(col("doc_id").cast("long"), col("label").cast("int"))
    valid_labels = labels.filter(col("label").isin(0, 1))
    return join_lookup(
        select_id_and_text(docs), valid_labels, ["doc_id"], "inner"
    ).select("label", "text")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, bytes_per_class: int
) -> LabelledSample:
    """Sample up to ``bytes_per_class`` bytes of distinct, untruncated texts for each label.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1; other rows are ignored. Texts are
    deduplicated within each label. Sampling is deterministic and depends only on text content.
    """
    texts = select_id_and_text(docs).withColumn("version", xxhash64("text"))
    labels = labels.select(col("doc_id").cast("long"), col("label").cast("int"))
    # Levels are log-scale hash buckets, so a few thousand of them are enough to fit any budget.
    level = floor(log2(F.abs(col("version").cast("double")) + 1) * _LEVELS_PER_DOUBLING)
    candidates = checkpoint(
        texts.select(
            "doc_id", "version", (octet_length("text") + _BYTES_PER_TEXT).alias("cost")
        )
        .join(labels.filter(col("label").isin(0, 1)), "doc_id")
        .groupBy("label", "version")
        .agg(F.min("doc_id").alias("doc_id"), F.max("cost").alias("cost"))
        .withColumn("level", level * 2 + col("label"))
    )
    level_stats = (
        candidates.groupBy("level", "label").agg(F.sum("cost"), count("*")).collect()
    )
    bytes_used = Counter()
    class_counts = Counter()
    selected_levels = []
    for level_id, label, cost, num_texts in sorted(level_stats):
        if bytes_used[label] + cost <= bytes_per_class:
            bytes_used[label] += cost
            class_counts[label] += num_texts
            selected_levels.append(level_id)

    sampled_keys = broadcast(candidates.filter(col("level").isin(selected_levels)))
    sample = (
        texts.join(sampled_keys, ["doc_id", "version"])
        .select("label", "text")
        .distinct()
    )
    return LabelledSample(checkpoint(sample), (class_counts[0], class_counts[1]))


def logistic(margins: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function to map margins to scores in [0, 1]. A margin of 0 scores 0.5."""
    return (1 + np.tanh(margins / 2)) / 2
