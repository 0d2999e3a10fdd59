"""Apply one corpus operator to a folder of tables and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronowave.llm import bpe, queries
from chronowave.llm.decontamination import drop_contaminated
from chronowave.llm.licenses import find_licenses
from chronowave.llm.minhash import drop_near_duplicates
from chronowave.llm.pii import find_personal_data
from chronowave.llm.substrings import remove_repeated_passages
from chronowave.llm.tables import read_documents, read_table
from chronowave.session import build_session


def distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one from each cluster of near duplicates."""
    return drop_near_duplicates(read_documents(spark, data_dir))


def license_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans that name or quote a license, deduplicated across matching rules."""
    grouped_spans = find_licenses(read_documents(spark, data_dir)).groupBy(
        "doc_id", "label", "start", "end"
    )
    return grouped_spans.agg(F.max("confidence").alias("confidence"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids using the vocabulary in TOKENIZER_DIR."""
    return bpe.encode(read_documents(spark, data_dir), bpe.Vocabulary.load())


def sanitised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact PII from each text and report the replaced spans."""
    return find_personal_data(read_documents(spark, data_dir))


def uncontaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = read_documents(spark, data_dir)
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear elsewhere in the corpus."""
    return remove_repeated_passages(read_documents(spark, data_dir))


COMMANDS = {
    "extract": queries.page_texts,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "licenses": license_spans,
    "deduplicate": distinct_documents,
    "cut-repeats": unrepeated_texts,
    "decontaminate": uncontaminated_documents,
    "sanitise": sanitised_texts,
    "encode": token_ids,
    "search": queries.nearest_vectors,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An output folder that already exists is refused and left as it is."""
    parser = argparse.ArgumentParser(prog="chronowave.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    args.job(spark, args.data).write.parquet(args.output)
    print(f"{spark.read.parquet(args.output).count()} rows in {args.output}")
