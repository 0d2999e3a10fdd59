"""Exact caps on the number of samples per recording and per age.

Ranking a group's samples with a window would shuffle them all to one task. Instead, the last
sample to keep in each group (the cutoff) is computed from compact bitmaps of the keys, and the
samples are filtered within their existing partitions. The key (``recording_id``, ``sample_idx``)
must be unique.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    floor,
    getbit,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from chronowave.defaults import TRAIN, TRIAL_CAP
from chronowave.functions.hashing import random_bucket
from chronowave.operators.distribution import (
    join_lookup,
    can_broadcast,
    exclusive_running_sum,
)
from chronowave.sources.workspace import checkpoint

_NUM_SALTS = 1_024


def cap_per_recording(samples: DataFrame, cap: int = TRIAL_CAP) -> DataFrame:
    """Keep the ``cap`` samples with the lowest ``sample_idx`` in each recording."""
    return cap_per_group(samples, ["recording_id"], validate_cap(cap))


def cap_per_age(samples: DataFrame, cap: int = TRIAL_CAP) -> DataFrame:
    """Keep the first ``cap`` samples for each distinct age; smaller groups are kept in full."""
    return cap_per_group(samples, ["age"], validate_cap(cap))


def cap_per_group(
    samples: DataFrame, group_cols: Sequence[str], quota: Column
) -> DataFrame:
    """Keep the first ``quota`` samples per group, ordered by ``recording_id`` and ``sample_idx``.

    ``quota`` must be positive and constant within each group.
    """
    return (
        _flag_within_quota(samples, group_cols, quota).filter("is_kept").drop("is_kept")
    )


def share_age_quota(samples: DataFrame, cap: int = TRIAL_CAP) -> DataFrame:
    """Fill each age's ``cap`` round-robin from its recordings, so no single recording dominates.

    Adds ``turn``, the sample's 1-based row number within its age and recording.
    """
    group_cols = ["age", "recording_id"]
    bitmaps = checkpoint(_build_presence_bitmaps(samples, group_cols))
    recordings = bitmaps.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"), validate_cap(cap).alias("quota")
    )
    # At most ``cap`` recordings per age can contribute a sample.
    eligible_recordings = _filter_within_quota(
        recordings, ["age"], ["recording_id"], size=lit(1)
    )
    cutoffs = checkpoint(
        _compute_cutoffs(
            bitmaps.join(_allocate_fair_shares(eligible_recordings), group_cols),
            group_cols,
        )
    )
    if can_broadcast(cutoffs):
        joined_df = samples.join(broadcast(cutoffs), group_cols)
    else:
        joined_df = _prefilter_by_cutoffs(samples, cutoffs).join(cutoffs, group_cols)
    capped_df = joined_df.filter(_is_within_cutoff())
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("sample_idx")
    )
    return capped_df.select(*samples.columns, row_number.cast("long").alias("turn"))


def build_balance_report(
    samples: DataFrame, recording_cap: int = TRIAL_CAP, age_cap: int = TRIAL_CAP
) -> DataFrame:
    """Count samples and recordings per split and age, before and after the two caps."""
    group_cols = ["split", "age"]
    flagged_df = _flag_within_quota(
        samples, ["recording_id"], validate_cap(recording_cap)
    )
    recordings = checkpoint(
        flagged_df.groupBy(*group_cols, "recording_id").agg(
            count("*").alias("samples"), count_if("is_kept").alias("rows")
        )
    )
    is_train = col("split") == TRAIN
    has_rows = col("rows") > 0
    totals = recordings.groupBy(*group_cols).agg(
        F.sum("samples").alias("samples"),
        count("*").alias("recordings"),
        F.sum("rows").alias("after_recording_cap"),
        count_if(has_rows).alias("recordings_left"),
    )
    eligible_recordings = recordings.filter(is_train & has_rows).withColumn(
        "quota", validate_cap(age_cap)
    )
    retained_counts = (
        _filter_within_quota(
            eligible_recordings, group_cols, ["recording_id"], col("rows")
        )
        .groupBy(*group_cols)
        .count()
    )
    return totals.join(retained_counts, group_cols, "left").select(
        *group_cols,
        "samples",
        "recordings",
        "after_recording_cap",
        least("after_recording_cap", when(is_train, age_cap)).alias("after_age_cap"),
        coalesce("count", "recordings_left").alias("recordings_kept"),
    )


def validate_cap(cap: int) -> Column:
    """Return ``cap`` as a literal column, raising ``ValueError`` if it is not positive."""
    if cap < 1:
        raise ValueError(f"a cap must be at least 1, not {cap}")
    return lit(cap).cast("long")


def _flag_within_quota(
    samples: DataFrame, group_cols: Sequence[str], quota: Column
) -> DataFrame:
    bitmaps = _build_presence_bitmaps(
        samples.withColumn("quota", quota), [*group_cols, "quota"]
    )
    joined_df = join_lookup(samples, _compute_cutoffs(bitmaps, group_cols), group_cols)
    is_kept = col("last_sample").isNull() | _is_within_cutoff()
    return joined_df.select(*samples.columns, is_kept.alias("is_kept"))


def _is_within_cutoff() -> Column:
    recording_id = col("recording_id")
    last_id = col("last_recording")
    return (recording_id < last_id) | (recording_id == last_id) & (
        col("sample_idx") <= col("last_sample")
    )


def _prefilter_by_cutoffs(samples: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Drop samples beyond the maximum cutoffs for their age, to reduce the shuffle size."""
    max_cutoffs = cutoffs.groupBy("age").agg(
        F.max("last_recording").alias("last_recording"),
        F.max("last_sample").alias("last_sample"),
    )
    within_bounds = "recording_id <= last_recording AND sample_idx <= last_sample"
    return (
        join_lookup(samples, max_cutoffs, ["age"], "inner")
        .filter(within_bounds)
        .select(samples.columns)
    )


def _build_presence_bitmaps(samples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Encode each block of 64 sample indices in a recording as a bitmap, one bit per sample."""
    keys = dict.fromkeys([*group_cols, "recording_id"])
    bit = expr("shiftleft(1L, int(sample_idx & 63))")
    grouped = samples.groupBy(*keys, shiftright("sample_idx", 6).alias("word_idx"))
    return grouped.agg(bit_or(bit).alias("word")).withColumn("rows", bit_count("word"))


def _filter_within_quota(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], size: Column
) -> DataFrame:
    """Keep rows whose exclusive running sum of ``size`` is below their group's ``quota``.

    The first pass filters within salted groups, which is safe because a row over the quota in a
    subset is also over it in the full group. This bounds the second pass to ``_NUM_SALTS`` quotas
    per group, regardless of group size.
    """
    for partition_cols in (
        [*group_cols, random_bucket(_NUM_SALTS, *order_cols)],
        group_cols,
    ):
        df = df.withColumn(
            "rows_before", exclusive_running_sum(size, partition_cols, order_cols)
        )
        df = df.filter(col("rows_before") < col("quota"))
    return df


def _compute_cutoffs(bitmaps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the key of the last sample to keep for each group that reaches its quota."""
    row_count = col("rows")
    remaining_quota = col("quota") - col("rows_before")
    cutoff_bitmaps = _filter_within_quota(
        bitmaps, group_cols, ["recording_id", "word_idx"], row_count
    ).filter(row_count >= remaining_quota)
    set_bits = F.filter(sequence(lit(0), lit(63)), lambda bit: getbit("word", bit) == 1)
    return cutoff_bitmaps.select(
        *group_cols,
        col("recording_id").alias("last_recording"),
        (
            col("word_idx") * 64 + element_at(set_bits, remaining_quota.cast("int"))
        ).alias("last_sample"),
    )


def _allocate_fair_shares(recordings: DataFrame) -> DataFrame:
    """Divide each age's ``quota`` among its recordings using max-min fair allocation.

    Expects at most ``quota`` recordings per age. A recording is kept in full if the quota allows
    every longer one to contribute as many rows. The others share the remaining quota equally, with
    the remainder going to the lowest ids.
    """
    age_window = Window.partitionBy("age")
    row_count = col("rows")
    order_cols = ["rows", "recording_id"]
    num_remaining = count("*").over(age_window) - exclusive_running_sum(
        lit(1), ["age"], order_cols
    )
    required_quota = (
        exclusive_running_sum(row_count, ["age"], order_cols)
        + row_count * num_remaining
    )
    flagged_df = recordings.withColumn("is_cut", required_quota > col("quota"))

    is_truncated = col("is_cut")
    remaining_quota = col("quota") - F.sum(
        when(is_truncated, 0).otherwise(row_count)
    ).over(age_window)
    num_truncated = count_if(is_truncated).over(age_window)
    num_truncated_after = num_truncated - count_if(is_truncated).over(
        age_window.orderBy("recording_id")
    )
    share = when(
        is_truncated, floor((remaining_quota + num_truncated_after) / num_truncated)
    ).otherwise(row_count)
    return flagged_df.select("age", "recording_id", share.alias("quota"))
