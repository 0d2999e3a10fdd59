"""Queries that label, cap and balance the sample table."""

from pyspark.sql import DataFrame, SparkSession

from chronowave.defaults import SAMPLE_KEY, TRAIN, TRIAL_CAP
from chronowave.operators import capping
from chronowave.operators.samples import (
    expand_channel_columns,
    is_class_age,
    count_unusable,
    filter_usable,
    with_label,
)
from chronowave.plans.report import show_report
from chronowave.queries.fragments import CHANNEL_COLUMNS_SQL, USABLE_CTE
from chronowave.queries.inputs import read_usable
from chronowave.sources.tables import read_table


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label usable samples, flag valid class labels and print dropped-row counts by reason."""
    samples_df = read_table(spark, data_dir, "eeg_samples")
    show_report({"unusable_samples": count_unusable(samples_df).orderBy("reason")})
    labelled_df = with_label(filter_usable(samples_df)).withColumn(
        "is_class", is_class_age()
    )
    return expand_channel_columns(
        labelled_df, *SAMPLE_KEY, "split", "label", "is_class"
    )


ENCODE_LABELS_SQL = f"""
WITH {USABLE_CTE}
SELECT recording_id, sample_idx, split, age - 11 AS label,
       label = floor(label) AND label BETWEEN 0 AND 99 AS is_class, {CHANNEL_COLUMNS_SQL}
FROM usable
"""


def cap_per_recording(
    spark: SparkSession, data_dir: str, cap: int = TRIAL_CAP
) -> DataFrame:
    """Keep the first ``cap`` usable samples per recording so long recordings do not dominate."""
    capped_df = capping.cap_per_recording(read_usable(spark, data_dir), cap)
    return expand_channel_columns(capped_df, *SAMPLE_KEY, "split", "age")


CAP_PER_RECORDING_SQL = f"""
WITH {USABLE_CTE}
SELECT recording_id, sample_idx, split, age, {CHANNEL_COLUMNS_SQL} FROM usable
QUALIFY row_number() OVER (PARTITION BY recording_id ORDER BY sample_idx) <= 2000
"""


def balance_by_label(
    spark: SparkSession, data_dir: str, cap: int = TRIAL_CAP
) -> DataFrame:
    """Keep the first ``cap`` training samples per age so common ages do not dominate."""
    balanced_df = capping.cap_per_age(read_usable(spark, data_dir, [TRAIN]), cap)
    return expand_channel_columns(balanced_df, *SAMPLE_KEY, "age")


BALANCE_BY_LABEL_SQL = f"""
WITH {USABLE_CTE}
SELECT recording_id, sample_idx, age, {CHANNEL_COLUMNS_SQL} FROM usable WHERE split = 'train'
QUALIFY row_number() OVER (PARTITION BY age ORDER BY recording_id, sample_idx) <= 2000
"""


def balance_across_recordings(
    spark: SparkSession, data_dir: str, cap: int = TRIAL_CAP
) -> DataFrame:
    """Select up to ``cap`` training samples per age, round-robin across recordings."""
    balanced_df = capping.share_age_quota(read_usable(spark, data_dir, [TRAIN]), cap)
    return expand_channel_columns(balanced_df, *SAMPLE_KEY, "age", "turn")


BALANCE_ACROSS_RECORDINGS_SQL = f"""
WITH {USABLE_CTE},
turns AS (
    SELECT *, row_number() OVER (PARTITION BY age, recording_id ORDER BY sample_idx) AS turn
    FROM usable WHERE split = 'train'
)
SELECT recording_id, sample_idx, age, turn, {CHANNEL_COLUMNS_SQL} FROM turns
QUALIFY row_number() OVER (PARTITION BY age ORDER BY turn, recording_id) <= 2000
"""


def age_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples and recordings per split and age, before and after recording and age caps."""
    return capping.build_balance_report(read_usable(spark, data_dir))


AGE_BALANCE_REPORT_SQL = f"""
WITH {USABLE_CTE},
capped AS (
    SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY sample_idx) <= 2000 AS in_cap
    FROM usable
),
balanced AS (
    SELECT *, in_cap AND (split = 'eval' OR 2000 >= row_number() OVER (
        PARTITION BY split, age, in_cap ORDER BY recording_id, sample_idx)) AS kept
    FROM capped
)
SELECT split, age, count(*) AS samples, count(DISTINCT recording_id) AS recordings,
       count(*) FILTER (in_cap) AS after_recording_cap, count(*) FILTER (kept) AS after_age_cap,
       count(DISTINCT recording_id) FILTER (kept) AS recordings_kept
FROM balanced GROUP BY split, age
"""
