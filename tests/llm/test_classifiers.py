"""Tests for the quality and toxicity classifiers: held-out accuracy and model invariants."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, format_string, lit, repeat

from chronowave.llm import quality, toxicity
from chronowave.llm.common import ngrams
from chronowave.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_documents_from_texts,
    generate_words,
    with_conflicting_columns,
)

# Synthetic insults and low-quality text transforms for these tests.
INSULTS = ["grubworm", "muckbrain", "sludgeface", "dimwick"]
JUNK_TRANSFORMS = [
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word} ~~" for word in words],
    lambda words: words[:1] * len(words),
]


def insert_insults(words, seed):
    rng = random.Random(seed)
    for i in rng.sample(range(len(words)), 2 + len(words) // 50):
        words[i] = rng.choice(INSULTS)
    return words


CASES = {
    "quality": (
        quality.fit_quality_model,
        lambda words, seed: (
            (JUNK_TRANSFORMS[seed % 3](words), 0) if seed % 5 == 0 else (words, 1)
        ),
    ),
    "toxicity": (
        toxicity.fit_toxicity_model,
        lambda words, seed: (
            (insert_insults(words, seed), 1) if seed % 5 == 0 else (words, 0)
        ),
    ),
}


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module", params=CASES)
def fitted(request, spark):
    """Return ``(model, docs, labels)``, with the model fit on the first 250 of 400 labels."""
    fit, make_example = CASES[request.param]
    examples = [
        make_example(generate_words(seed, 30 + seed % 7 * 40), seed)
        for seed in range(400)
    ]
    docs = make_documents_from_texts(spark, [" ".join(words) for words, _ in examples])
    labels = [y for _, y in examples]
    return fit(docs, make_labels_df(spark, enumerate(labels[:250]))), docs, labels


def test_classifies_held_out_documents_correctly(fitted):
    model, docs, labels = fitted
    held_out = model.score(docs).filter("doc_id >= 250").collect()
    assert sum((row.score >= 0.5) != labels[row.doc_id] for row in held_out) <= 1


def test_edge_case_scores_depend_only_on_text(spark, fitted):
    model = fitted[0]
    scores = model.score(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= row.score <= 1 for row in scores) and {
        row.score for row in scores[:3]
    } == {0}
    reversed_df = make_documents_from_texts(
        spark, [text for _, text in reversed(EDGE_CASE_ROWS)]
    ).coalesce(1)
    assert [row.score for row in model.score(reversed_df).collect()][::-1] == [
        s for _, s in scores
    ]
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_save_and_load_preserves_scores(spark, fitted, tmp_path):
    (model, docs, _), folder = fitted, str(tmp_path / "model")
    model.save(spark, folder)
    assert to_multiset(model.load(spark, folder).score(docs)) == to_multiset(
        model.score(docs)
    )
    (other_model_class,) = {quality.QualityModel, toxicity.ToxicityModel} - {
        type(model)
    }
    with pytest.raises(ValueError, match="another kind of model"):
        other_model_class.load(spark, folder)


@pytest.mark.parametrize("name", CASES)
def test_saves_and_loads_model_fit_without_labels(spark, tmp_path, name):
    docs = make_documents_from_texts(spark, ["some words", None])
    folder = str(tmp_path / "model")
    model = CASES[name][0](docs, make_labels_df(spark, []))
    model.save(spark, folder)
    assert to_multiset(model.load(spark, folder).score(docs)) == to_multiset(
        model.score(docs)
    )


@pytest.mark.parametrize("name, unlabelled", [("quality", True), ("toxicity", False)])
def test_fit_handles_edge_cases_single_class_and_empty_input(spark, name, unlabelled):
    fit = CASES[name][0]
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))

    def fit_and_predict(train_df, labels):
        scores_df = fit(train_df, make_labels_df(spark, labels)).score(docs)
        return scores_df.filter("doc_id = 4").first().score >= 0.5

    assert fit_and_predict(make_documents_df(spark, []), []) == unlabelled
    assert fit_and_predict(docs, [(5, 1)]) and not fit_and_predict(docs, [(5, 0)])
    assert not fit_and_predict(
        docs, [(1, 1), (4, 0), (5, 0), (5, 0), (6, 0), (7, None), (None, 1)]
    )


def test_quality_filter_preserves_input_columns(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    filtered_df = quality.fit_quality_model(docs, make_labels_df(spark, [])).keep_good(
        docs
    )
    assert to_multiset(filtered_df) == to_multiset(
        docs.filter("text rlike '[^ \\t\\n]'")
    )


def test_dual_coordinate_descent_finds_maximum_margin():
    rows = [np.array([0]), np.array([0]), np.array([1])]
    signs = np.array([1.0, 1.0, -1.0])
    weights, bias = quality._dual_coordinate_descent(rows, signs, np.ones(2), cost=100)
    assert [*weights, bias] == pytest.approx([1, -1, 0], abs=0.05)


def test_toxicity_model_trains_on_all_labelled_documents(spark):
    # Over 10 MB of non-toxic text, with one unique word per document.
    text = concat(
        format_string("own%d ", "id"), repeat(lit("filler" * 20 + " "), 1_000)
    )
    docs = spark.range(100).select(col("id").alias("doc_id"), text.alias("text"))
    labels_df = make_labels_df(spark, [(n, int(n < 5)) for n in range(100)])
    model = toxicity.fit_toxicity_model(docs, labels_df)
    unique_tokens, _ = ngrams.tokenize_words(pa.array([f"own{n}" for n in range(100)]))
    assert not np.isnan(toxicity._look_up(model.unigrams, unique_tokens, np.nan)).any()


def test_bigram_counts_are_exact_across_tasks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_TEXT_BYTES_PER_BUCKET", 200)
    rng = random.Random(1)
    rows = [(n % 2, " ".join(rng.choices("abcdefg", k=n % 25))) for n in range(60)]
    trigrams = set()
    for label, text in rows:
        tokens = [0, 0, *ngrams.tokenize_words(pa.array([text]))[0].tolist()]
        trigrams |= {
            (*trigram, label) for trigram in zip(tokens, tokens[1:], tokens[2:])
        }
    counts = Counter(trigram[1:] for trigram in trigrams)
    expected = {(a, b, counts[a, b, 0], counts[a, b, 1]) for a, b, _ in counts}
    labelled_df = create_local_df(spark, rows, "label int, text string").repartition(3)
    assert to_multiset(ngrams.count_bigrams(labelled_df)) == to_multiset(expected)


def test_uninformative_bigram_is_pruned_and_its_count_added_to_backoff(spark):
    counts = [(10, 1, 40, 0), (10, 2, 3, 3), (11, 1, 0, 40), (12, 2, 1, 1)]
    counts_df = create_local_df(
        spark, counts, "context int, word int, ordinary long, toxic long"
    )
    bigrams, backoffs, _, _ = toxicity._fit_kneser_ney(counts_df, pooled_bigrams=False)
    backoff_log_ratios = toxicity._look_up(backoffs, np.array([10, 11, 12]), 0.0)
    assert backoff_log_ratios == pytest.approx(
        np.log([86 / (1.5 + 6), 1.5 / 80, 1]), abs=1e-5
    )
    assert len(toxicity._table_to_part(bigrams)[0]) == 2


def test_kneser_ney_ratios_match_manual_calculation(spark):
    # Words 1 and 2 each follow twenty contexts in one class only; word 3 follows them in both.
    per_context = [(1, 2, 0), (2, 0, 2), (3, 1, 1)]
    counts = [(context, *row) for context in range(10, 30) for row in per_context]
    counts_df = create_local_df(
        spark, counts, "context int, word int, ordinary long, toxic long"
    )
    bigrams, _, unigrams, oov_log_ratio = toxicity._fit_kneser_ney(counts_df)

    unigram_backoff = (2 * 0.75 + 0.75) / 80
    bigram_backoff = (2 * 0.75 + 0.75) / 6
    out_of_class_prob = unigram_backoff * (20 - 0.75) / 80
    in_class_prob = 2 * (20 - 0.75) / 80 + out_of_class_prob
    bigram_ratio = (2 * (2 - 0.75) / 6 + bigram_backoff * in_class_prob) / (
        bigram_backoff * out_of_class_prob
    )
    words = np.array([1, 2, 3])
    unigram_log_ratios = toxicity._look_up(unigrams, words, np.nan)
    bigram_log_ratios = toxicity._look_up(bigrams, (10 << 32) + words, np.nan)
    assert unigram_log_ratios == pytest.approx(
        np.log(
            [out_of_class_prob / in_class_prob, in_class_prob / out_of_class_prob, 1]
        ),
        abs=1e-5,
    )
    assert bigram_log_ratios == pytest.approx(
        np.log([1 / bigram_ratio, bigram_ratio, 1]), abs=1e-5
    )
    assert oov_log_ratio == 0


def test_quality_model_serialization_allocates_memory_only_for_used_ngrams(spark):
    ratios = np.zeros(2**quality._FEATURE_BITS, np.float32)
    ratios[::100] = 1
    model = quality.QualityModel(ratios, ratios, 0.0)
    docs = make_documents_from_texts(spark, ["some words"])
    assert model.score(docs).first().score >= 0.5
    tracemalloc.start()
    model.score(docs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < ratios.nbytes / 2
