"""Schemas and readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Times are stored as timezone-naive UTC; declaring them as timestamp reads them as UTC instants.
SCHEMAS = {
    "recording_files": "path string, content string",
    "file_uploads": "upload_id bigint, path string, content string, uploaded_at timestamp",
    "eeg_samples": (
        "recording_id bigint, sample_idx bigint, split string, age double, channels array<double>"
    ),
    "scored_samples": (
        "run_id bigint, recording_id bigint, sample_idx bigint, label double, prediction double, "
        "scored_at timestamp"
    ),
    "model_runs": "run_id bigint, model string, is_classifier boolean, label_offset double",
    "tree_nodes": (
        "node_id bigint, model string, tree_idx int, is_root boolean, channel_idx int, "
        "threshold double, left_id bigint, right_id bigint, leaf_age double, "
        "class_counts array<bigint>"
    ),
    "softmax_weights": "class_idx bigint, intercept double, weights array<double>",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the named table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the named table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows on the driver without running Spark tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
