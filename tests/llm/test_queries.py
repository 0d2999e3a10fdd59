"""End-to-end tests for the predefined corpus queries and the pipeline on full tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chronowave.llm import queries
from chronowave.llm.tables import read_documents
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
)


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def run_duckdb_query(data_dir, table_name, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    return to_multiset(connection.sql(sql).fetchall())


@pytest.fixture(scope="module")
def docs(data_dir):
    return read_rows(data_dir, "documents", "doc_id", "text")


def test_near_duplicates(spark, data_dir, docs):
    actual = to_multiset(queries.near_duplicates(spark, data_dir))
    assert actual == to_multiset(brute_force.find_near_duplicates(docs, 4))
    assert actual == run_duckdb_query(
        data_dir, "documents", queries.NEAR_DUPLICATES_SQL
    )


def test_nearest_vectors(spark, data_dir):
    vectors = brute_force.quantize_vectors(
        read_rows(data_dir, "embeddings", "vec_id", "embedding")
    )
    expected = brute_force.top_k_inner_products(
        [row for row in vectors if row[0] % 100 == 0], vectors, 10
    )
    actual = to_multiset(queries.nearest_vectors(spark, data_dir))
    assert (
        actual
        == to_multiset(expected)
        == run_duckdb_query(data_dir, "embeddings", queries.NEAREST_VECTORS_SQL)
    )


def test_license_labels(spark, data_dir, docs):
    expected = [
        (doc_id, *brute_force.detect_base_licenses(text)) for doc_id, text in docs
    ]
    assert to_multiset(
        queries.license_labels(spark, data_dir).drop("labels", "score")
    ) == to_multiset(expected)


def test_personal_data(spark, data_dir, docs):
    def build_expected_row(doc_id, text):
        spans = brute_force.entity_spans(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        return (
            doc_id,
            *counts,
            brute_force.sha256(",".join("%s:%d:%d" % span for span in spans)),
        )

    result_df = queries.personal_data(spark, data_dir).drop("spans")
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*row) for row in docs
    )


def test_repeated_passages(spark, data_dir, docs):
    reference_rows = brute_force.remove_repeated_spans(docs, 35)
    expected = [
        (*fields, brute_force.sha256(remaining_text))
        for *fields, remaining_text in reference_rows
    ]
    actual = to_multiset(queries.repeated_passages(spark, data_dir))
    assert (
        actual
        == to_multiset(expected)
        == run_duckdb_query(data_dir, "documents", queries.REPEATED_PASSAGES_SQL)
    )


def test_page_texts(spark, data_dir):
    rows = queries.page_texts(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        read_rows(data_dir, "pages", "page_id", "url")
    )
    assert all(row.n_chars == len(row.text) > 0 and "©" not in row.text for row in rows)


@pytest.mark.parametrize(
    "query, label, share, accuracy",
    [
        (queries.quality_scores, "quality", 1 / 3, 0.98),
        (queries.toxicity_scores, "toxic", 1 / 5, 0.93),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, label, share, accuracy):
    labels = dict(read_rows(data_dir, "labels", "doc_id", label))
    rows = query(spark, data_dir).collect()
    assert sum(row.held_out for row in rows) / len(rows) == pytest.approx(
        share, abs=0.05
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(
        row.predicted == labels[row.doc_id] for row in eval_rows
    ) >= accuracy * len(eval_rows)


def test_each_pipeline_stage_produces_expected_output(spark, data_dir, docs):
    df = read_documents(spark, data_dir)
    snapshots = [dict(docs)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, df, data_dir)
        assert result_df.dtypes == df.dtypes
        df = spark.createDataFrame(result_df.toArrow())
        snapshots.append(dict(df.select("doc_id", "text").collect()))
    raw, quality_filtered, deduplicated, decontaminated, masked = snapshots

    labels = read_rows(data_dir, "labels", "doc_id", "quality")
    assert quality_filtered.items() < raw.items()
    assert sum(
        (doc_id in quality_filtered) == label for doc_id, label in labels
    ) >= 0.98 * len(labels)
    assert set(deduplicated) == {
        row[2] for row in brute_force.find_near_duplicates(quality_filtered.items(), 5)
    }
    benchmark_texts = [text for (text,) in read_rows(data_dir, "benchmark", "text")]
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if not any(item in text for item in benchmark_texts)
    }
    changed_ids = {
        doc_id for doc_id, text in decontaminated.items() if masked[doc_id] != text
    }
    assert changed_ids == {
        doc_id
        for doc_id, text in decontaminated.items()
        if brute_force.entity_spans(text)
    }
    assert not any(map(brute_force.entity_spans, masked.values()))
    assert df.filter("n_chars != length(text)").count() == 0

    digests_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded_sha256")
    assert to_multiset(digests_df) == to_multiset(
        (doc_id, brute_force.sha256(text)) for doc_id, text in masked.items()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_stages_handle_edge_case_rows_and_empty_table(spark, data_dir, rows):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    for stage in (corpus_pipeline.filter_quality, corpus_pipeline.mask_personal_data):
        assert to_multiset(stage(spark, docs_df, data_dir)) <= to_multiset(docs_df)
    assert corpus_pipeline.tokenize(spark, docs_df, data_dir).count() == len(rows)
