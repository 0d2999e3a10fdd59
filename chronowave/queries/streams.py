"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from chronowave.defaults import SAMPLE_KEY, TRIAL_CAP
from chronowave.models.softmax import SoftmaxModel
from chronowave.operators.parsing import select_samples
from chronowave.operators.samples import expand_channel_columns
from chronowave.queries.fragments import (
    CHANNEL_COLUMNS_SQL,
    PREDICTION_ERRORS_CTE,
    LATEST_UPLOADS_CTE,
    SOFTMAX_OUTCOMES_CTE,
    USABLE_CTE,
    build_parsing_ctes,
)
from chronowave.sources.tables import read_table, stream_table
from chronowave.sources.workspace import new_scratch_path
from chronowave.streaming.monitoring import monitor_hourly_errors
from chronowave.streaming.samples import fill_age_quotas, track_scaler_statistics
from chronowave.streaming.uploads import estimate_upload_ages, ingest_uploads


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads as they arrive, appending each upload's samples exactly once."""
    uploads_df = stream_table(spark, data_dir, "file_uploads")
    lines_df = ingest_uploads(
        uploads_df, new_scratch_path(spark, "uploaded-samples")
    ).result()
    leading_cols = ("upload_id", "sample_idx", "path", "uploaded_at", "split", "age")
    return expand_channel_columns(select_samples(lines_df), *leading_cols)


STREAM_INGEST_UPLOADS_SQL = f"""
WITH {build_parsing_ctes("(SELECT DISTINCT * FROM file_uploads)")}
SELECT upload_id, sample_idx, path, uploaded_at, split, age, {CHANNEL_COLUMNS_SQL} FROM samples
"""


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest age estimate per file as files are added, updated or deleted."""
    softmax = SoftmaxModel.from_table(read_table(spark, data_dir, "softmax_weights"))
    uploads_df = stream_table(spark, data_dir, "file_uploads")
    return estimate_upload_ages(
        uploads_df, softmax, new_scratch_path(spark, "upload-ages")
    ).result()


STREAM_SCORE_UPLOADS_SQL = f"""
WITH {LATEST_UPLOADS_CTE}, {build_parsing_ctes("latest_uploads")},
inputs AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM sound_lines),
{SOFTMAX_OUTCOMES_CTE}
SELECT path, upload_id, count(*) AS samples, avg(predicted_age) AS estimated_age
FROM inputs LEFT JOIN softmax_outcomes USING (id) GROUP BY path, upload_id
"""


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly error metrics per run, assigning late rows to their event-time hour."""
    scored_df = stream_table(spark, data_dir, "scored_samples")
    return monitor_hourly_errors(
        scored_df, new_scratch_path(spark, "hourly-errors")
    ).result()


STREAM_HOURLY_METRICS_SQL = f"""
WITH {PREDICTION_ERRORS_CTE}
SELECT run_id, date_trunc('hour', scored_at) AS hour_start, count(*) AS n,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM judged WHERE scored_at IS NOT NULL GROUP BY ALL
"""


def stream_age_quota(
    spark: SparkSession, data_dir: str, cap: int = TRIAL_CAP
) -> DataFrame:
    """Build a balanced training table by accepting up to ``cap`` samples per age."""
    samples_df = stream_table(spark, data_dir, "eeg_samples")
    accepted_df = fill_age_quotas(
        samples_df, new_scratch_path(spark, "age-quotas"), cap=cap
    ).result()
    return expand_channel_columns(accepted_df, "age", "slot", *SAMPLE_KEY)


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-channel statistics for the min-max and standard scalers."""
    samples_df = stream_table(spark, data_dir, "eeg_samples")
    return track_scaler_statistics(
        samples_df, new_scratch_path(spark, "scaler-statistics")
    ).result()


STREAM_SCALER_STATISTICS_SQL = f"""
WITH {USABLE_CTE}
SELECT channel_idx, count(*) AS all_rows, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (split = 'train') AS train_rows,
       avg(value) FILTER (split = 'train') AS train_mean,
       stddev_samp(value) FILTER (split = 'train') AS train_sd
FROM channel_values GROUP BY channel_idx
"""
