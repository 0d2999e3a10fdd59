"""Streaming queries over incoming samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from chronowave.defaults import SAMPLE_KEY, TRAIN, TRIAL_CAP
from chronowave.operators.capping import validate_cap, cap_per_group
from chronowave.operators.distribution import join_lookup
from chronowave.operators.profiling import scaler_statistics
from chronowave.operators.samples import filter_usable
from chronowave.sources.stored import StoredTable
from chronowave.streaming.runner import (
    SMALL_STATE_CONF,
    RunningStream,
    start,
    get_table_folder,
)

_ADMITTED_SCHEMA = "age double, slot int, recording_id bigint, sample_idx bigint, channels array<double>"
_STATISTICS_SCHEMA = (
    "channel_idx int, all_rows bigint, min_value double, max_value double, train_rows bigint, "
    "train_mean double, train_sd double"
)


def fill_age_quotas(
    samples: DataFrame, output: str, every: str | None = None, cap: int = TRIAL_CAP
) -> RunningStream:
    """Admit up to ``cap`` usable training samples per age, numbered from 1 in ``slot``.

    Per-age counts are derived from the output table, so there is no separate state to keep in sync.
    Samples for ages at the cap are filtered out in the scan; only admitted samples are shuffled.
    """
    spark = samples.sparkSession
    quota = validate_cap(cap)
    table = StoredTable(spark, get_table_folder(output), _ADMITTED_SCHEMA)

    def admit_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_counts_df = (
            table.read(before=batch_id)
            .groupBy("age")
            .agg(F.max("slot").alias("filled"))
        )
        filled_slots = zeroifnull("filled")
        candidates_df = join_lookup(batch_df, prior_counts_df, ["age"]).filter(
            filled_slots < quota
        )
        admitted_df = cap_per_group(candidates_df, ["age"], quota - filled_slots)
        row_number = F.row_number().over(Window.partitionBy("age").orderBy(*SAMPLE_KEY))
        table.append(
            admitted_df.withColumn("slot", filled_slots + row_number), batch_id
        )

    query = start(
        spark,
        filter_usable(samples, [TRAIN]).writeStream.foreachBatch(admit_batch),
        output,
        every,
    )
    return RunningStream(query, partial(read_admitted_samples, spark, output))


def read_admitted_samples(spark: SparkSession, output: str) -> DataFrame:
    """Read the samples admitted so far by ``fill_age_quotas``."""
    return StoredTable(spark, get_table_folder(output), _ADMITTED_SCHEMA).read()


def track_scaler_statistics(
    samples: DataFrame, output: str, every: str | None = None
) -> RunningStream:
    """Maintain running statistics for both scalers. The state is one aggregate row per channel."""
    spark = samples.sparkSession
    table = StoredTable(spark, get_table_folder(output), _STATISTICS_SCHEMA)
    writer = scaler_statistics(filter_usable(samples)).writeStream.outputMode(
        "complete"
    )
    query = start(
        spark, writer.foreachBatch(table.replace), output, every, SMALL_STATE_CONF
    )
    return RunningStream(query, partial(read_scaler_statistics, spark, output))


def read_scaler_statistics(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest statistics written by ``track_scaler_statistics``."""
    return StoredTable(spark, get_table_folder(output), _STATISTICS_SCHEMA).read()
