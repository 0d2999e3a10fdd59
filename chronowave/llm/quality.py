"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary n-gram features, scaled by the log-count ratio of the two
classes. A linear hinge-loss model is fitted to the scaled vectors by dual coordinate descent
(Hsieh et al., 2008). Word n-grams are supplemented with word-shape n-grams, which generalise
capitalisation, symbol and repetition patterns to words and languages not seen in training.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, ln, xxhash64

from chronowave.defaults import SEED
from chronowave.llm.common import arrays
from chronowave.llm.common.documents import clean_text
from chronowave.llm.common.parameters import load_parts, scalars_to_part, save_parts
from chronowave.llm.common.tasks import Columns, map_texts, score_texts
from chronowave.llm.common.training import sample_labelled_texts, logistic
from chronowave.llm.common.words import Words, split_on_whitespace
from chronowave.sources.workspace import cached

_FEATURE_BITS = 21
_WORD_ORDERS = (1, 2)
_SHAPE_ORDERS = (1, 2, 3)
_SMOOTHING = 1.0
# The log-count ratio of a rarer n-gram would only leak the labels of the texts containing it.
_MIN_DOCUMENT_FREQUENCY = 3
_MAX_EPOCHS = 200
_TOLERANCE = 0.05
_MAX_SHAPE_RUN = 8


def _byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.int64)


@dataclass(frozen=True)
class _NgramContributions:
    """Contribution of each ``used`` n-gram to a text's dot product with the weights and squared norm."""

    used: np.ndarray
    values: np.ndarray

    @cached_property
    def by_feature(self) -> np.ndarray:
        """Dense lookup table indexed by n-gram hash. Mostly zeros, so only built on executors."""
        table = np.zeros((2**_FEATURE_BITS, 2), self.values.dtype)
        table[self.used] = self.values
        return table


@dataclass(frozen=True)
class QualityModel:
    """Fitted NBSVM model: a log-count ratio and a weight per hashed n-gram, plus the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id`` and ``score`` in [0, 1]; 0.5 or higher means good.

        A text without words scores 0. IDs may be null or duplicated.
        """
        return docs.select("doc_id", self._score(docs).alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self._score(docs) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that it can be reused on unlabelled corpora."""
        indices = np.flatnonzero(self.ratios)
        parts = {
            "ratios": (indices, self.ratios[indices]),
            "weights": (indices, self.weights[indices]),
        }
        save_parts(spark, path, {**parts, "bias": scalars_to_part(self.bias)})

    @staticmethod
    def load(spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        *sparse, (_, bias) = load_parts(spark, path, ["ratios", "weights", "bias"])
        dense = np.zeros((len(sparse), 2**_FEATURE_BITS), np.float32)
        for row, (indices, values) in zip(dense, sparse, strict=True):
            row[indices] = values
        return QualityModel(*dense, bias.item())

    def _score(self, docs: DataFrame) -> Column:
        indices = np.flatnonzero(self.ratios)
        ratios = self.ratios[indices]
        contributions = _NgramContributions(
            indices, np.column_stack((ratios * self.weights[indices], ratios**2))
        )
        broadcast_table = docs.sparkSession.sparkContext.broadcast(contributions)
        bias = self.bias

        def score_batch(texts: pa.Array) -> np.ndarray:
            features, bounds = _extract_ngram_features(texts)
            values = broadcast_table.value.by_feature.take(features, axis=0).astype(
                np.float64
            )
            dot_products, squared_norms = (
                arrays.segment_sums(column, bounds) for column in values.T
            )
            margins = dot_products / np.sqrt(np.maximum(squared_norms, 1)) + bias
            return np.where(np.diff(bounds) > 0, logistic(margins), 0)

        return score_texts(clean_text(), score_batch)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 4.0,
    bytes_per_class: int = 8 * 2**20,
) -> QualityModel:
    """Train the classifier on ``labels`` (``doc_id``, and ``label`` 1 for good or 0 for bad).

    Training uses a sample of whole texts, up to ``bytes_per_class`` bytes per label. ``cost`` is the
    SVM parameter C, which trades off hinge loss against regularisation. With no bad examples, every
    text with words is classified as good; with only bad examples, every text is classified as bad.
    """
    sample = sample_labelled_texts(docs, labels, bytes_per_class)
    if min(sample.sizes) == 0:
        zeros = np.zeros(2**_FEATURE_BITS, np.float32)
        return QualityModel(zeros, zeros, -1.0 if sample.sizes[0] else 1.0)

    def featurize(batch: pa.RecordBatch) -> Columns:
        return {
            "label": batch["label"],
            "features": arrays.to_list_array(*_extract_ngram_features(batch["text"])),
        }

    with cached(
        map_texts(sample.rows, featurize, "label int, features array<int>")
    ) as vectors:
        ratios = _log_count_ratios(vectors, sample.sizes)
        features, targets = _build_training_examples(vectors, ratios)
    # Arrow would otherwise retain the memory of the collected batches for the rest of the session.
    pa.default_memory_pool().release_unused()
    return QualityModel(
        ratios, *_dual_coordinate_descent(features, targets, ratios, cost)
    )


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text, with segment bounds."""
    words = split_on_whitespace(texts)
    hashes = words.hashes()
    first_word_indices = words.bounds[:-1][np.diff(words.bounds) > 0]
    columns = []
    for tokens, orders in (
        (hashes, _WORD_ORDERS),
        (_word_shapes(words, hashes), _SHAPE_ORDERS),
    ):
        ngrams = np.zeros_like(tokens)
        for _ in orders:
            prefixes = np.roll(ngrams, 1)
            prefixes[first_word_indices] = 0
            ngrams = arrays.chain(prefixes, tokens)
            columns.append((ngrams >> 64 - _FEATURE_BITS).astype(np.int32))
    return arrays.distinct_by_segment(
        np.column_stack(columns).ravel(), words.bounds * len(columns)
    )


def _word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte classes, short-word flag and consecutive repeat count."""
    position = np.arange(len(hashes))
    run_start = np.maximum.accumulate(
        position * arrays.run_start_mask(hashes, words.bounds)
    )
    repeats = np.minimum(position - run_start, _MAX_SHAPE_RUN)
    first_shape = _BYTE_SHAPES[words.data[words.starts]]
    last_shape = _BYTE_SHAPES[words.data[words.ends - 1]]
    is_short = words.ends - words.starts <= 4
    return arrays.mix64(
        ((repeats * 2 + is_short) * 256 + first_shape) * 256 + last_shape
    )


def _log_count_ratios(vectors: DataFrame, class_sizes: tuple[int, int]) -> np.ndarray:
    """Compute each n-gram's smoothed log ratio of relative frequency in good versus bad texts."""
    counts = (
        vectors.select("label", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(count_if(col("label") == 0).alias("bad"), F.sum("label").alias("good"))
        .filter(col("bad") + col("good") >= _MIN_DOCUMENT_FREQUENCY)
    )
    smoothing = _SMOOTHING / min(class_sizes)
    ratio = ln(
        (col("good") / class_sizes[1] + smoothing)
        / (col("bad") / class_sizes[0] + smoothing)
    )
    ratio_table = counts.select("feature", ratio.alias("ratio")).toArrow()
    ratios = np.zeros(2**_FEATURE_BITS, np.float32)
    ratios[ratio_table["feature"].to_numpy()] = ratio_table["ratio"].to_numpy()
    return ratios


def _build_training_examples(
    vectors: DataFrame, ratios: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each text's nonzero-ratio n-grams and -1/+1 target, in deterministic hash order."""
    examples = vectors.withColumn("turn", xxhash64("*")).toArrow()
    features = (row.values.to_numpy() for row in examples["features"])
    features = [row[ratios[row] != 0] for row in features]
    order = np.argsort(examples["turn"].to_numpy(), kind="stable")
    return [features[i] for i in order], examples["label"].to_numpy()[order] * 2.0 - 1


def _dual_coordinate_descent(
    features: list[np.ndarray], targets: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit SVM weights and a bias to the examples' ratio vectors, clipped to an L2 norm of 1."""
    values = [ratios[row] / max(np.linalg.norm(ratios[row]), 1) for row in features]
    hessian_diag = [value @ value + 1 for value in values]
    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = np.zeros(len(features))
    rng = np.random.default_rng(SEED)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(features)):
            gradient = targets[i] * (weights[features[i]] @ values[i] + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features[i]] += step * targets[i] * values[i]
                bias += step * targets[i]
                max_step = max(max_step, abs(step) * hessian_diag[i])
        if max_step < _TOLERANCE:
            break
    return weights, float(bias)
