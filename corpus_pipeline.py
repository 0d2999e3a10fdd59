"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output
and ``sf_dir`` is the folder of the corpus tables. All stages but the last preserve their input
columns. Each stage's output is checkpointed to shared storage as Parquet, so completed stages are
not recomputed after an executor failure or when an interrupted run is resumed.
"""

import argparse
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from chronowave.llm.decontamination import drop_contaminated
from chronowave.llm.minhash import drop_near_duplicates
from chronowave.llm.pii import sanitise
from chronowave.llm.queries import encode_with_digests, quality_model
from chronowave.llm.tables import read_documents, read_table
from chronowave.session import build_session
from chronowave.sources.filesystem import exists
from chronowave.sources.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_model(spark, docs, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute ``n_chars`` if present."""
    masked_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    text_length = coalesce(
        length("text").cast(docs.schema["n_chars"].dataType), "n_chars"
    )
    return masked_df.withColumn("n_chars", text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document to token ids, with digests of the ids and of the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    output_paths = run_into(spark, sf_dir, new_scratch_path(spark, "corpus"))
    return spark.read.parquet(output_paths[-1])


def run_into(
    spark: SparkSession, sf_dir: str, folder: str, resume: bool = False
) -> list[str]:
    """Write each stage's output to a new subfolder of ``folder`` and return the paths in order.

    With ``resume``, skip the stages that a previous run on the same tables completed in ``folder``.
    Partial output is left untouched, and that stage is rerun into a sibling folder.
    """
    docs = read_documents(spark, sf_dir)
    output_paths = []
    for name, stage in STAGES:
        path = (
            _resolve_stage_path(spark, f"{folder}/{name}")
            if resume
            else f"{folder}/{name}"
        )
        # Once a stage runs, existing downstream output is stale. It is not reused, and the write
        # fails as it would for any existing path.
        resume = resume and _is_finished(spark, path)
        if not resume:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        output_paths.append(path)
    return output_paths


def _is_finished(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def _resolve_stage_path(spark: SparkSession, path: str) -> str:
    candidates = (path if attempt == 1 else f"{path}-{attempt}" for attempt in count(1))
    return next(
        candidate
        for candidate in candidates
        if _is_finished(spark, candidate) or not exists(spark, candidate)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print how many documents each stage left."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the stages' results"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on with a stopped run's output"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    output_paths = run_into(spark, args.data, args.output, args.resume)
    for (name, _), folder in zip(STAGES, output_paths, strict=True):
        print(f"{name}: {spark.read.parquet(folder).count()} documents in {folder}")


if __name__ == "__main__":
    main()
