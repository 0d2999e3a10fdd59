"""Audit job that reconciles every input file and line to detect silent data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from chronowave.defaults import TRAIN
from chronowave.operators.capping import cap_per_age
from chronowave.operators.parsing import (
    LINE_PARTITION_COLUMNS,
    select_defects,
    parse_files,
    select_samples,
)
from chronowave.plans.report import Report
from chronowave.plans.training import FULL_PREPARATION, Preparation
from chronowave.sources.recordings import read_recordings
from chronowave.sources.stored import overwrite_table


def audit_recordings(
    spark: SparkSession,
    source: str,
    output: str,
    config: Preparation = FULL_PREPARATION,
) -> Report:
    """Report line counts per file at ``source`` (``account``) and ``defects`` by path and line.

    Each data line is counted once, in the first matching category: ``malformed`` (including all
    lines of a file whose ``status`` is not ok), ``over_file_cap``, ``over_age_cap`` or ``used``.
    Unlike training, the audit also validates lines beyond the file cap. The files are read once.
    """
    file_size = zeroifnull(octet_length("content")).cast("long")
    parsed = parse_files(
        read_recordings(spark, source).withColumn("bytes", file_size), config.layout
    )
    lines = overwrite_table(
        parsed.drop("channels"), f"{output}/lines", LINE_PARTITION_COLUMNS
    )

    within_cap = col("sample_idx") < config.file_cap
    is_train = col("split") == TRAIN
    valid_samples = select_samples(lines).withColumn("recording_id", col("path"))
    counts = valid_samples.groupBy("path").agg(
        count("*").alias("sound"), count_if(within_cap).alias("within_cap")
    )
    retained = cap_per_age(valid_samples.filter(is_train & within_cap), config.age_cap)
    retained = retained.groupBy("path").agg(count("*").alias("admitted"))

    files = (
        lines.filter("line_no = 1")
        .join(counts, "path", "left")
        .join(retained, "path", "left")
    )
    used_count = when(is_train, col("admitted")).otherwise(col("within_cap"))
    file_summary = files.fillna(0, ["sound", "within_cap", "admitted"]).select(
        "path",
        coalesce("reason", lit("ok")).alias("status"),
        "bytes",
        "data_lines",
        (col("data_lines") - col("sound")).alias("malformed"),
        (col("sound") - col("within_cap")).alias("over_file_cap"),
        (col("within_cap") - used_count).alias("over_age_cap"),
        used_count.alias("used"),
    )
    return {"account": file_summary, "defects": select_defects(lines).drop("bytes")}
