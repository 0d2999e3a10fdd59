"""Toxicity scoring with two class-conditional Kneser-Ney language models.

One interpolated bigram model is fitted to toxic text and one to ordinary text. A text's *evidence*
is its per-word log-likelihood ratio, which a logistic curve calibrates into a score.

Toxic text consists mostly of ordinary words, so two independently estimated models would differ
mainly by sampling noise. An n-gram therefore keeps per-class counts only if it is discriminative.
Other bigrams pass their probability mass to the unigram level; other words use the same pooled
count in both models, and both models back off to one shared distribution. Bigrams use continuation
counts (one per distinct preceding word), as in the lower orders of any Kneser-Ney model, so
duplicated and repetitive text does not inflate the counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    exp,
    lit,
    ln,
    nanvl,
    shiftleft,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from chronowave.llm.common import arrays
from chronowave.llm.common.documents import clean_text
from chronowave.llm.common.ngrams import count_bigrams, tokenize_words
from chronowave.llm.common.parameters import (
    ModelPart,
    load_parts,
    scalars_to_part,
    save_parts,
)
from chronowave.llm.common.tasks import score_texts
from chronowave.llm.common.training import join_labels, logistic
from chronowave.operators.distribution import join_lookup, broadcast_if_small
from chronowave.sources.workspace import cached, checkpoint

_CLASSES = ("ordinary", "toxic")
_TABLES = ("bigrams", "backoffs", "unigrams")
_DISCOUNT = 0.75
# An n-gram is discriminative if a G-test shows it to be more than twice as frequent in one class.
_MIN_DISCRIMINATIVE_RATIO = 2
_MIN_G_STATISTIC = 9.0
_NEWTON_STEPS = 50
_RIDGE = 0.01
_CURVE_DECIMALS = 4

# Sorted unsigned keys, their values, and the index of the first key for each bit prefix.
_LookupTable = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models in backoff form, stored as toxic-to-ordinary log ratios.

    A bigram missing from ``bigrams`` gets its first word's ``backoffs`` entry plus its second
    word's ``unigrams`` entry, which defaults to ``unknown`` for out-of-vocabulary words.
    """

    bigrams: _LookupTable
    backoffs: _LookupTable
    unigrams: _LookupTable
    unknown: float
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id`` and ``score`` in [0, 1]; 0.5 or more is toxic.

        A text without words scores 0. IDs may be null or duplicated.
        """
        margin = self.evidence(docs) * self.slope + self.intercept
        return docs.select(
            "doc_id", nanvl(1 / (1 + exp(-margin)), lit(0.0)).alias("score")
        )

    def evidence(self, docs: DataFrame) -> Column:
        """Return toxic minus ordinary log-likelihood per word, or NaN for a text without words."""
        sc = docs.sparkSession.sparkContext
        broadcast_tables = sc.broadcast((self.bigrams, self.backoffs, self.unigrams))
        unknown_log_ratio = self.unknown

        def compute_mean_log_ratio(texts: pa.Array) -> np.ndarray:
            bigrams, backoffs, unigrams = broadcast_tables.value
            tokens, bounds = tokenize_words(texts)
            prev_tokens = np.roll(tokens, 1)
            log_ratios = _look_up(bigrams, prev_tokens << 32 | tokens, np.nan)
            unseen_idx = np.flatnonzero(np.isnan(log_ratios))
            log_ratios[unseen_idx] = _look_up(backoffs, prev_tokens[unseen_idx], 0.0)
            log_ratios[unseen_idx] += _look_up(
                unigrams, tokens[unseen_idx], unknown_log_ratio
            )
            sizes = np.diff(bounds)
            return np.where(
                sizes > 1, arrays.segment_sums(log_ratios, bounds) / sizes, np.nan
            )

        return score_texts(clean_text(), compute_mean_log_ratio)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so that other corpora can be scored without labels."""
        parts = {name: _table_to_part(getattr(self, name)) for name in _TABLES}
        parts["constants"] = scalars_to_part(self.unknown, self.slope, self.intercept)
        save_parts(spark, path, parts)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        *table_parts, (_, constants) = load_parts(spark, path, [*_TABLES, "constants"])
        tables = (
            _index_hashed_keys(keys.view(np.uint64), values)
            for keys, values in table_parts
        )
        return ToxicityModel(*tables, *constants.tolist())


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, and ``label`` 1 for toxic or 0 for ordinary).

    The n-gram counts and the calibration curve use every labelled text. Without toxic examples the
    model classifies no text as toxic; with only toxic examples it classifies every text as toxic.
    """
    labelled = join_labels(docs, labels)
    distinct_labels = labelled.agg(collect_set("label")).first()[0]
    empty_table = _build_lookup_table(np.empty(0, np.int64), np.empty(0))
    if len(distinct_labels) < len(_CLASSES):
        return ToxicityModel(
            empty_table,
            empty_table,
            empty_table,
            0.0,
            intercept=1.0 if 1 in distinct_labels else -1.0,
        )
    with cached(count_bigrams(labelled).toDF("context", "word", *_CLASSES)) as counts:
        *tables, unknown_log_ratio = _fit_kneser_ney(counts, pooled_bigrams=False)
    # The bigrams were selected on these same texts. To avoid overfitting, fit the calibration curve
    # to the unigram evidence only.
    evidence = ToxicityModel(
        empty_table, empty_table, tables[-1], unknown_log_ratio
    ).evidence(labelled)
    rounded_evidence = F.round(nanvl(evidence, lit(0.0)), _CURVE_DECIMALS).alias(
        "evidence"
    )
    distinct_examples = labelled.select(
        rounded_evidence, "label", xxhash64("text")
    ).distinct()
    histogram = distinct_examples.groupBy("evidence", "label").count().collect()
    return ToxicityModel(
        *tables, unknown_log_ratio, *_fit_logistic_curve(*np.array(sorted(histogram)).T)
    )


def _fit_kneser_ney(
    bigrams: DataFrame, pooled_bigrams: bool = True
) -> tuple[_LookupTable, _LookupTable, _LookupTable, float]:
    """Estimate both models from the bigram counts and return their log ratios.

    If ``pooled_bigrams`` is false, a non-discriminative bigram passes its entire count to the lower
    order. Backing off then gives its exact probability, so it needs no table entry.
    """
    unigrams, unknown_log_ratio = _fit_unigram_model(bigrams)
    discriminative_words = broadcast_if_small(
        unigrams.filter("telling").select("word", "telling")
    )
    class_shares = _class_shares(bigrams)
    bigrams = bigrams.withColumn("telling_pair", _is_discriminative(class_shares))
    is_discriminative = col("telling").isNotNull() | col("telling_pair")
    masses = _discount_counts(
        bigrams.join(discriminative_words, "word", "left"),
        is_discriminative,
        class_shares,
    )
    has_entry = lit(pooled_bigrams) | col("telling_pair")
    for name in _CLASSES:
        retained_mass = col(f"{name}_kept")
        backoff_mass = col(f"{name}_freed")
        pruned_mass = when(has_entry, 0).otherwise(retained_mass)
        masses = masses.withColumns(
            {
                f"{name}_kept": retained_mass - pruned_mass,
                f"{name}_freed": backoff_mass + pruned_mass,
            }
        )
    entries = checkpoint(masses.filter(has_entry))

    # Contexts without entries can be skipped: both models back off entirely, so their ratio is 1.
    contexts = join_lookup(
        masses, entries.select("context").distinct(), ["context"], "inner"
    )
    contexts = contexts.groupBy("context").agg(*_mass_totals())
    contexts = checkpoint(
        contexts.withColumns({f"{c}_backoff": _backoff(c) for c in _CLASSES})
    )
    joined = entries.join(contexts, "context").join(unigrams.drop("telling"), "word")
    for name in _CLASSES:
        discounted_prob = zeroifnull(try_divide(f"{name}_kept", f"{name}_total"))
        backoff_prob = col(f"{name}_backoff") * col(f"{name}_unigram")
        joined = joined.withColumn(f"{name}_bigram", discounted_prob + backoff_prob)
    bigram_key = shiftleft(col("context").cast("long"), 32) + col("word")
    return (
        _collect_log_ratios(joined, bigram_key, "bigram"),
        _collect_log_ratios(contexts, col("context"), "backoff"),
        _collect_log_ratios(unigrams, col("word"), "unigram"),
        unknown_log_ratio,
    )


def _fit_unigram_model(bigrams: DataFrame) -> tuple[DataFrame, float]:
    """Return each word's continuation probability per class and the log ratio for unknown words."""
    continuation_counts = (count_if(col(name) > 0).alias(name) for name in _CLASSES)
    counts = checkpoint(bigrams.groupBy("word").agg(*continuation_counts))
    class_shares = _class_shares(counts)
    masses = _discount_counts(
        counts.withColumn("telling", _is_discriminative(class_shares)),
        col("telling"),
        class_shares,
    )
    pooled_count = col("ordinary") + col("toxic")
    totals = masses.agg(*_mass_totals(), F.sum(pooled_count).alias("pooled")).first()
    backoff_weights = {
        name: totals[f"{name}_spare"] / totals[f"{name}_total"] for name in _CLASSES
    }
    # The shared distribution is also discounted; the leftover mass goes to unknown words.
    shared_prob = (pooled_count - _DISCOUNT) / totals["pooled"]
    prob_columns = {
        f"{name}_unigram": col(f"{name}_kept") / totals[f"{name}_total"]
        + backoff_weights[name] * shared_prob
        for name in _CLASSES
    }
    unigrams = masses.withColumns(prob_columns).select("word", "telling", *prob_columns)
    return unigrams, float(
        np.log(backoff_weights["toxic"] / backoff_weights["ordinary"])
    )


def _class_shares(counts: DataFrame) -> dict[str, float]:
    totals = counts.agg(*map(F.sum, _CLASSES)).first()
    return {
        name: total / sum(totals) for name, total in zip(_CLASSES, totals, strict=True)
    }


def _is_discriminative(class_shares: dict[str, float]) -> Column:
    pooled_count = col("ordinary") + col("toxic")

    def g_test_term(count: Column, null_prob: float) -> Column:
        return when(
            count > 0, count * ln(count / (pooled_count * null_prob))
        ).otherwise(0)

    def is_overrepresented(name: str) -> Column:
        weight = _MIN_DISCRIMINATIVE_RATIO * class_shares[name]
        null_prob = weight / (weight + 1 - class_shares[name])
        count = col(name)
        g_statistic = 2 * (
            g_test_term(count, null_prob)
            + g_test_term(pooled_count - count, 1 - null_prob)
        )
        return (count > pooled_count * null_prob) & (g_statistic >= _MIN_G_STATISTIC)

    return is_overrepresented("ordinary") | is_overrepresented("toxic")


def _discount_counts(
    counts: DataFrame, is_discriminative: Column, class_shares: dict[str, float]
) -> DataFrame:
    """Split each count into retained mass (``kept``) and mass for the next lower order (``freed``).

    Per-class counts are reweighted to the same scale as the pooled counts.
    """
    columns = {}
    for name in _CLASSES:
        count = when(is_discriminative, col(name)).otherwise(
            col("ordinary") + col("toxic")
        )
        weight = (
            when(count == 0, 0)
            .when(is_discriminative, 1 / class_shares[name])
            .otherwise(1)
        )
        columns[f"{name}_kept"] = weight * (count - _DISCOUNT)
        columns[f"{name}_freed"] = weight * _DISCOUNT
    return counts.withColumns(columns)


def _mass_totals() -> list[Column]:
    totals = []
    for name in _CLASSES:
        retained_mass = col(f"{name}_kept")
        backoff_mass = col(f"{name}_freed")
        totals += [
            F.sum(retained_mass + backoff_mass).alias(f"{name}_total"),
            F.sum(backoff_mass).alias(f"{name}_spare"),
        ]
    return totals


def _backoff(name: str) -> Column:
    return coalesce(try_divide(f"{name}_spare", f"{name}_total"), lit(1.0))


def _collect_log_ratios(df: DataFrame, key: Column, column_suffix: str) -> _LookupTable:
    log_ratio = ln(col(f"toxic_{column_suffix}") / col(f"ordinary_{column_suffix}"))
    arrow_table = df.select(
        key.cast("long").alias("key"), log_ratio.cast("float").alias("ratio")
    ).toArrow()
    return _build_lookup_table(
        arrow_table["key"].to_numpy(), arrow_table["ratio"].to_numpy()
    )


def _build_lookup_table(keys: np.ndarray, values: np.ndarray) -> _LookupTable:
    return _index_hashed_keys(arrays.mix64(keys), values)


def _index_hashed_keys(hashed_keys: np.ndarray, values: np.ndarray) -> _LookupTable:
    """Sort hashed keys and index them by bit prefix.

    The keys are uniformly distributed, so a prefix points at or just before the matching key.
    """
    keys = np.append(hashed_keys, np.uint64(2**64 - 1))
    order = np.argsort(keys)
    keys, prefix_bits = keys[order], len(keys).bit_length()
    prefix_index = np.searchsorted(
        keys, np.arange(2**prefix_bits, dtype=np.uint64) << 64 - prefix_bits
    )
    return (
        keys,
        np.pad(values.astype(np.float32), (0, 1))[order],
        prefix_index.astype(np.int32),
    )


def _table_to_part(table: _LookupTable) -> ModelPart:
    """Return the hashed keys and their values, excluding the trailing sentinel."""
    keys, values, _ = table
    return keys[:-1].view(np.int64), values[:-1]


def _look_up(table: _LookupTable, query_keys: np.ndarray, default: float) -> np.ndarray:
    keys, values, prefix_index = table
    query_keys = arrays.mix64(query_keys)
    positions = prefix_index[
        (query_keys >> 64 - len(keys).bit_length()).view(np.int64)
    ].astype(np.int64)
    pending_idx = np.flatnonzero(keys[positions] < query_keys)
    while len(pending_idx):
        positions[pending_idx] += 1
        pending_idx = pending_idx[
            keys[positions[pending_idx]] < query_keys[pending_idx]
        ]
    return np.where(
        keys[positions] == query_keys, values[positions], np.float64(default)
    )


def _fit_logistic_curve(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a lightly regularized logistic regression by Newton's method; return slope and intercept.

    ``counts`` holds the number of texts for each ``evidence`` and label pair, and ``evidence`` must
    be sorted ascending. Very short texts have extreme evidence, so it is scaled by the distance
    between the class medians and clipped to [-1, 1].
    """

    def weighted_median(label: int) -> float:
        cumulative_counts = np.cumsum(counts * (labels == label))
        median_idx = [
            np.searchsorted(cumulative_counts, cumulative_counts[-1] / 2, side)
            for side in ("left", "right")
        ]
        return evidence[median_idx].mean()

    scale = abs(weighted_median(1) - weighted_median(0)) or 1.0
    features = np.column_stack(
        (np.clip(evidence / scale, -1, 1), np.ones(len(evidence)))
    )
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        scores = logistic(features @ coefficients)
        hessian = features.T * (
            counts * scores * (1 - scores)
        ) @ features + _RIDGE * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (counts * (scores - labels)) + _RIDGE * coefficients
        )
    return float(coefficients[0] / scale), float(coefficients[1])
