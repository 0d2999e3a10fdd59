"""Queries that list, parse, validate and update recording files."""

from pyspark.sql import DataFrame, SparkSession

from chronowave.operators.parsing import (
    select_defects,
    describe_files,
    parse_files,
    raise_on_defects,
    select_samples,
)
from chronowave.operators.samples import expand_channel_columns
from chronowave.plans import ingest
from chronowave.plans.report import write_and_show_report
from chronowave.plans.training import materialize_sets
from chronowave.queries.fragments import (
    CHANNEL_COLUMNS_SQL,
    LATEST_UPLOADS_CTE,
    build_parsing_ctes,
)
from chronowave.sources.recordings import read_recordings
from chronowave.sources.tables import read_table
from chronowave.sources.workspace import new_scratch_path


def scan_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recording files in both splits with their age, size and data line count."""
    return describe_files(read_recordings(spark, data_dir))


SCAN_RECORDINGS_SQL = f"""
WITH {build_parsing_ctes("recording_files")}
SELECT path, split, age, coalesce(strlen(content), 0) AS bytes,
       greatest(len(lines) - 3, 0) AS data_lines
FROM files
"""


def parse_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files by split, quarantine malformed input and return the parsed samples."""
    lines_df = ingest.ingest_recordings(
        spark, data_dir, new_scratch_path(spark, "samples")
    )
    return expand_channel_columns(
        select_samples(lines_df), "path", "sample_idx", "split", "age"
    )


PARSE_RECORDINGS_SQL = f"""
WITH {build_parsing_ctes("recording_files")}
SELECT path, sample_idx, split, age, {CHANNEL_COLUMNS_SQL} FROM samples
"""


def validate_recordings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each malformed file and line with its reason. If ``strict``, raise on the first."""
    defects_df = select_defects(parse_files(read_recordings(spark, data_dir)))
    if strict:
        raise_on_defects(defects_df)
    return defects_df


VALIDATE_RECORDINGS_SQL = f"""
WITH {build_parsing_ctes("recording_files")}
SELECT path, 1::BIGINT AS line_no, if(lines = [''], 'no_content', 'bad_age') AS reason
FROM files WHERE age IS NULL
UNION ALL
SELECT path, sample_idx + 4, if(len(channels) < 24, 'short_row', 'bad_number')
FROM data_lines WHERE age IS NOT NULL AND list_count(channels) < 24
"""


def materialize_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the capped, balanced, labelled train set and the capped eval set."""
    output_dir = new_scratch_path(spark, "training-sets")
    materialized_df, report = materialize_sets(spark, data_dir, output_dir)
    write_and_show_report(report, output_dir)
    return expand_channel_columns(
        materialized_df, "recording_id AS path", "sample_idx", "split", "label"
    )


MATERIALIZE_TRAINING_SQL = f"""
WITH {build_parsing_ctes("recording_files")}
SELECT path, sample_idx, split, age - 11 AS label, {CHANNEL_COLUMNS_SQL}
FROM samples WHERE sample_idx < 2000
QUALIFY split = 'eval'
     OR row_number() OVER (PARTITION BY split, age ORDER BY path, sample_idx) <= 2000
"""


def merge_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, updated and deleted files into the stored samples and return the result."""
    uploads_df = read_table(spark, data_dir, "file_uploads")
    lines_df = ingest.merge_uploads(
        spark, data_dir, uploads_df, new_scratch_path(spark, "merged-samples")
    )
    return expand_channel_columns(
        select_samples(lines_df), "path", "sample_idx", "upload_id", "split", "age"
    )


MERGE_UPLOADS_SQL = f"""
WITH {LATEST_UPLOADS_CTE},
current_files AS (
    SELECT path, content, upload_id FROM latest_uploads
    UNION ALL
    SELECT path, content, NULL FROM recording_files ANTI JOIN latest_uploads USING (path)
),
{build_parsing_ctes("current_files")}
SELECT path, sample_idx, upload_id, split, age, {CHANNEL_COLUMNS_SQL} FROM samples
"""
