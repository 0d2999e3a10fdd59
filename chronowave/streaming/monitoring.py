"""Streaming error metrics over the scored samples log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, window

from chronowave.functions.errors import mae, rmse
from chronowave.operators.runs import SCORE_KEY, with_error
from chronowave.sources.stored import StoredTable
from chronowave.streaming.repeats import deduplicate_by_key
from chronowave.streaming.runner import (
    LARGE_STATE_CONF,
    RunningStream,
    start,
    get_table_folder,
)

_HOURLY_METRICS_SCHEMA = (
    "run_id bigint, hour_start timestamp, n bigint, rmse double, mae double"
)


def monitor_hourly_errors(
    scored_df: DataFrame,
    output: str,
    every: str | None = None,
    max_delay: str | None = None,
) -> RunningStream:
    """Track RMSE and MAE per run and UTC hour. Each micro-batch writes only the updated windows.

    By default, each row is counted exactly once however late it arrives, which requires one state
    entry per sample. Setting ``max_delay`` (e.g. "7 days") adds a watermark that bounds the state
    and drops rows that arrive later.
    """
    dedup_key = [*SCORE_KEY, "scored_at"]
    errors_df = (
        with_error(scored_df)
        .filter(col("scored_at").isNotNull())
        .select(*dedup_key, "error")
    )
    deduplicated_df = deduplicate_by_key(
        errors_df, dedup_key, ("scored_at", max_delay) if max_delay else None
    )
    error = col("error")
    hourly_metrics_df = (
        deduplicated_df.groupBy("run_id", window("scored_at", "1 hour"))
        .agg(count("*").alias("n"), rmse(error).alias("rmse"), mae(error).alias("mae"))
        .withColumn("hour_start", col("window.start"))
    )

    spark = scored_df.sparkSession
    writer = hourly_metrics_df.writeStream.outputMode("update").foreachBatch(
        _open_hourly_metrics_table(spark, output).append
    )
    query = start(spark, writer, output, every, LARGE_STATE_CONF)
    return RunningStream(query, partial(read_hourly_errors, spark, output))


def read_hourly_errors(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest metrics written by ``monitor_hourly_errors``."""
    return _open_hourly_metrics_table(spark, output).read()


def _open_hourly_metrics_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark,
        get_table_folder(output),
        _HOURLY_METRICS_SCHEMA,
        resolve=_deduplicate_hourly_metrics,
    )


def _deduplicate_hourly_metrics(metrics_df: DataFrame) -> DataFrame:
    # A window's sample count only increases, so the row with the highest count is the latest.
    latest_metrics = max_by(struct("n", "rmse", "mae"), "n").alias("fullest")
    latest_df = metrics_df.groupBy("run_id", "hour_start").agg(latest_metrics)
    return latest_df.select("run_id", "hour_start", "fullest.*")
