"""Streaming queries over uploaded recording files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if

from chronowave.defaults import LABEL_OFFSET
from chronowave.models.learners import Model
from chronowave.operators.parsing import LINE_PARTITION_COLUMNS, SAMPLE
from chronowave.operators.uploads import (
    UPLOADED_LINES_SCHEMA,
    latest_per_path,
    parse_uploads,
    deduplicate_new_uploads,
)
from chronowave.sources.recordings import select_recordings
from chronowave.sources.stored import StoredTable
from chronowave.streaming.runner import RunningStream, start, get_table_folder

_ESTIMATES_SCHEMA = "path string, upload_id bigint, uploaded_at timestamp, samples bigint, estimated_age double"


def ingest_uploads(
    uploads_df: DataFrame, output: str, every: str | None = None
) -> RunningStream:
    """Append the parsed lines of each upload exactly once, partitioned by status and split.

    Uploads may be redelivered at any time. They are deduplicated against the output table, so there
    is no separate state to keep in sync. Malformed files and lines go to ``status=quarantine``.
    """
    spark = uploads_df.sparkSession
    table = _open_lines_table(spark, output)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            parse_uploads(
                deduplicate_new_uploads(batch_df, table.read(before=batch_id))
            ),
            batch_id,
        )

    query = start(
        spark,
        select_recordings(uploads_df).writeStream.foreachBatch(append_batch),
        output,
        every,
    )
    return RunningStream(query, partial(read_uploaded_lines, spark, output))


def read_uploaded_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines written so far by ``ingest_uploads``."""
    return _open_lines_table(spark, output).read()


def estimate_upload_ages(
    uploads_df: DataFrame,
    model: Model,
    output: str,
    every: str | None = None,
    label_offset: float = LABEL_OFFSET,
) -> RunningStream:
    """Maintain the model's mean predicted age for the latest upload of each path.

    Each micro-batch upserts or deletes the estimates for its paths. A deleted or empty file is
    stored as a tombstone (a row with zero samples, hidden on read), so that a late-arriving older
    upload cannot overwrite or restore its path.
    """
    spark = uploads_df.sparkSession
    table = _open_estimates_table(spark, output)

    def upsert_estimates(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.transform(
            parse_uploads(latest_per_path(batch_df), require_age=False)
        )
        estimates_df = scored_df.groupBy("path", "upload_id", "uploaded_at").agg(
            count_if(col("status") == SAMPLE).alias("samples"),
            (avg("prediction") + label_offset).alias("estimated_age"),
        )
        table.append(estimates_df, batch_id)

    query = start(
        spark,
        select_recordings(uploads_df).writeStream.foreachBatch(upsert_estimates),
        output,
        every,
    )
    return RunningStream(query, partial(read_upload_ages, spark, output))


def read_upload_ages(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest estimates written by ``estimate_upload_ages``, excluding tombstones."""
    return (
        _open_estimates_table(spark, output)
        .read()
        .filter("samples > 0")
        .drop("uploaded_at")
    )


def _open_lines_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, get_table_folder(output), UPLOADED_LINES_SCHEMA, LINE_PARTITION_COLUMNS
    )


def _open_estimates_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, get_table_folder(output), _ESTIMATES_SCHEMA, resolve=latest_per_path
    )
