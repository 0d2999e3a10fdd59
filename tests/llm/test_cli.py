"""End-to-end tests for the corpus CLI commands, with inputs and outputs on disk.

The documents and the email address they contain are synthetic.
"""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from chronowave.llm import cli
from tests.llm.corpora import text

BENCHMARK_ITEM = text("item", 20)
TEXTS = [
    text("copied", 60),
    text("copied", 60),
    BENCHMARK_ITEM,
    "MIT License, ask x@example.org",
    None,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    columns_by_table = {
        "documents": {"doc_id": range(len(TEXTS)), "text": TEXTS},
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
        "labels": {"doc_id": [0], "quality": [1]},
    }
    for name, columns in columns_by_table.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_command_writes_output_and_does_not_overwrite(tables, tmp_path, capsys):
    argv = ["licenses", "--data", tables, "--output", str(tmp_path / "found")]
    cli.main(argv)
    assert capsys.readouterr().out.startswith("1 rows in ")
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
    actual = pq.read_table(
        tmp_path / "found", columns=["doc_id", "label", "start", "end"]
    )
    assert actual.to_pylist() == [{"doc_id": 3, "label": "mit", "start": 0, "end": 2}]


def test_pipeline_reports_document_count_per_stage(tables, tmp_path, capsys):
    corpus_pipeline.main(["--data", tables, "--output", str(tmp_path)])
    stage_counts = [
        int(line.split()[1]) for line in capsys.readouterr().out.splitlines()
    ]
    assert stage_counts == [4, 3, 2, 2, 2]
    masked_texts = pq.read_table(tmp_path / "pii").sort_by("doc_id")["text"].to_pylist()
    assert masked_texts == [TEXTS[0], "MIT License, ask [EMAIL]"]


def test_resumed_pipeline_runs_only_unfinished_stages(
    spark, tables, tmp_path, monkeypatch
):
    input_counts = []

    def drop_first_row(spark, docs, sf_dir):
        input_counts.append(docs.count())
        return docs.orderBy("doc_id").offset(1)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("a", drop_first_row)])
    corpus_pipeline.run_into(spark, tables, str(tmp_path))
    (tmp_path / "b" / "_temporary").mkdir(parents=True)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_first_row) for name in "abc"]
    )
    for _ in range(2):
        output_paths = corpus_pipeline.run_into(
            spark, tables, str(tmp_path), resume=True
        )
        assert output_paths == [str(tmp_path / name) for name in ("a", "b-2", "c")]
        assert input_counts == [5, 4, 3] and (tmp_path / "b" / "_temporary").exists()
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run_into(spark, tables, str(tmp_path))
