"""Join, ranking and partitioning utilities that are robust to data skew."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    spark_partition_id,
    when,
    zeroifnull,
)

from chronowave.defaults import SAMPLE_KEY, TRAINING_PARTITIONS
from chronowave.sources.workspace import checkpoint

BROADCAST_SETTING = "spark.chronowave.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Building a broadcast table needs several times its size in heap memory.
_HEAP_PER_BROADCAST_BYTE = 24
_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 8
_MOST_TRAINING_PARTITIONS = 65_536
_MOST_PARTITION_ROWS = 1_000_000
# A learner's in-memory representation of a sample can be up to 20 times its size in Parquet.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_TRAINING_SPLIT_BYTES = 16 * 2**20


def get_parallelism(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def partitions(df: DataFrame) -> int:
    """Return the partition count. This runs any shuffle in the plan, so ``df`` should have none."""
    return df.rdd.getNumPartitions()


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within ``spark.chronowave.broadcastBytes``.

    The estimate supports scalar and flat array columns.
    """
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_VALUE * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(name))
        elif dtype.startswith("array"):
            row_bytes += zeroifnull(array_size(name)) * _BYTES_PER_VALUE
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. It should be cheap to evaluate twice."""
    return broadcast(df) if can_broadcast(df) else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a derived lookup table, using a broadcast join where possible.

    Spark cannot estimate the size of a derived table and would shuffle both sides, so the lookup
    is materialised and measured first. If it is too large to broadcast, both sides are shuffled
    and adaptive query execution splits the skewed partitions.
    """
    return df.join(broadcast_if_small(checkpoint(lookup_df)), list(on), how)


def repartition_evenly(samples: DataFrame, pieces: int | None = None) -> DataFrame:
    """Hash-partition samples evenly into ``pieces`` partitions (default: one per core, up to 50).

    Partition contents and row order depend only on the sample keys, so seeded learners produce the
    same model on every run, even if a partition is lost and recomputed.
    """
    repartitioned_df = samples.repartition(
        pieces or _default_num_partitions(samples), *SAMPLE_KEY
    )
    return repartitioned_df.sortWithinPartitions(*SAMPLE_KEY)


def partition_for_training(samples: DataFrame) -> DataFrame:
    """Partition a scan for iterative training, shuffling it only if it is small.

    A scan with too few partitions to use all cores is repartitioned and checkpointed. One with too
    many is coalesced, because each training pass has to merge a partial result per partition.
    """
    num_partitions = partitions(samples)
    if num_partitions < _default_num_partitions(samples):
        return checkpoint(repartition_evenly(samples))
    if num_partitions > _MOST_TRAINING_PARTITIONS:
        return samples.coalesce(_MOST_TRAINING_PARTITIONS)
    return samples


@contextmanager
def bounded_for_training(samples: DataFrame) -> Iterator[DataFrame]:
    """Yield samples as in :func:`partition_for_training`, with up to about 1M rows per partition.

    Learners cache each partition as a single block and reread it on every pass. Small input splits
    bound the block size without a shuffle; samples are repartitioned to enforce the bound only if
    their row groups exceed it.
    """
    with small_splits(samples.sparkSession):
        partition_sizes = samples.groupBy(spark_partition_id()).count()
        total_rows, max_partition_rows = partition_sizes.agg(
            F.sum("count"), F.max("count")
        ).first()
        if not total_rows or max_partition_rows <= _MOST_PARTITION_ROWS:
            yield partition_for_training(samples)
        else:
            num_partitions = math.ceil(2 * total_rows / _MOST_PARTITION_ROWS)
            yield checkpoint(
                repartition_evenly(
                    samples, max(num_partitions, _default_num_partitions(samples))
                )
            )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the session's file scan split size to 16 MB."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if (
        parse_bytes(original_split_size := spark.conf.get(_SPLIT_SETTING))
        <= _TRAINING_SPLIT_BYTES
    ):
        yield
        return
    spark.conf.set(_SPLIT_SETTING, _TRAINING_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_split_size)


def exclusive_running_sum(
    weight: Column, group: Sequence[Column | str], order_cols: Sequence[Column | str]
) -> Column:
    """Sum ``weight`` over the preceding rows of each group. Each group runs in a single task."""
    window = (
        Window.partitionBy(*group)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight


def with_position(
    df: DataFrame,
    group: Sequence[str],
    order_cols: Sequence[Column | str],
    weight: Column | int = 1,
) -> DataFrame:
    """Add ``group_size`` and each row's zero-based ``position`` in its group, for any group size.

    Range partitioning on the sort order spreads large groups across tasks. A row's position is its
    offset within its range plus the sizes of the group's preceding ranges. Each row counts
    ``weight`` times, and ``order_cols`` must have no ties.
    """
    weight = lit(weight)
    range_keys = [*group, "range_idx"]
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group, *order_cols).withColumn(
            "range_idx", spark_partition_id()
        )
    )
    range_sizes = partitioned_df.groupBy(*range_keys).agg(
        F.sum(weight).alias("range_size")
    )
    range_offsets = range_sizes.select(
        *range_keys,
        exclusive_running_sum(col("range_size"), group, ["range_idx"]).alias(
            "range_start"
        ),
        F.sum("range_size").over(Window.partitionBy(*group)).alias("group_size"),
    )
    position = col("range_start") + exclusive_running_sum(
        weight, range_keys, order_cols
    )
    joined_df = partitioned_df.join(range_offsets, range_keys)
    return joined_df.select(*df.columns, position.alias("position"), "group_size")


def median_by_position(value: str, weight: Column | int = 1) -> Column:
    """Return an exact median aggregate, given ``group_size`` and ``position`` in value order."""
    position = col("position")
    group_size = col("group_size")
    is_median_row = (2 * position <= group_size) & (
        2 * (position + weight) >= group_size
    )
    return avg(when(is_median_row, col(value)))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    default_threshold = min(
        _DEFAULT_BROADCAST_BYTES, max_heap_bytes // _HEAP_PER_BROADCAST_BYTE
    )
    return int(spark.conf.get(BROADCAST_SETTING, str(default_threshold)))


def _default_num_partitions(samples: DataFrame) -> int:
    return min(get_parallelism(samples), TRAINING_PARTITIONS)
