"""Incremental uploads of recording files: new files, corrections and withdrawals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from chronowave.operators.distribution import join_lookup
from chronowave.operators.parsing import HEADER, SAMPLE, parse_files

UPLOADED_LINES_SCHEMA = (
    "upload_id bigint, uploaded_at timestamp, path string, split string, age double, "
    "line_no bigint, sample_idx bigint, channels array<double>, reason string, status string"
)


def latest_per_path(rows: DataFrame) -> DataFrame:
    """Return the latest row per path by ``uploaded_at``, breaking ties by highest ``upload_id``.

    Map-side aggregation keeps one row per path in each task, so a frequently corrected path does
    not cause data skew.
    """
    payload = struct(*(name for name in rows.columns if name != "path"))
    latest = rows.groupBy("path").agg(
        max_by(payload, _upload_version()).alias("latest")
    )
    return latest.select("path", "latest.*")


def parse_uploads(uploads: DataFrame, *, require_age: bool = True) -> DataFrame:
    """Parse uploads like files. A withdrawal yields one header row as a tombstone, not a defect."""
    flagged = uploads.withColumn("withdrawn", col("content").isNull())
    lines = parse_files(flagged, require_age=require_age, deal_lines=True)
    has_content = ~col("withdrawn")
    return lines.withColumns(
        {
            "reason": when(has_content, col("reason")),
            "status": when(has_content, col("status")).otherwise(HEADER),
        }
    ).drop("withdrawn")


def filter_unapplied_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each path's latest upload, unless ``lines`` already contains it or a later version."""
    joined = join_lookup(uploads, _get_latest_versions(lines), ["path"])
    newer = joined.filter(col("newest").isNull() | (_upload_version() > col("newest")))
    return latest_per_path(newer.drop("newest"))


def deduplicate_new_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate uploads by ``upload_id`` and drop those already stored in ``lines``.

    Each task drops its own duplicates before the shuffle, so a heavily duplicated upload does not
    cause data skew.
    """
    stored_ids = lines.filter((col("status") != SAMPLE) & (col("line_no") == 1)).select(
        "upload_id"
    )
    seen_ids = join_lookup(
        stored_ids, uploads.select("upload_id").distinct(), ["upload_id"], "left_semi"
    )
    return join_lookup(uploads, seen_ids, ["upload_id"], "left_anti").dropDuplicates(
        ["upload_id"]
    )


def current_lines(lines: DataFrame) -> DataFrame:
    """Drop the lines of every file that a later upload has replaced or withdrawn.

    The lookup table holds only paths with multiple stored versions, and compaction keeps it small.
    """
    versions = lines.filter(col("status") != SAMPLE).groupBy("path")
    versions = versions.agg(
        F.min(_upload_version()).alias("oldest"),
        F.max(_upload_version()).alias("newest"),
    )
    updated_paths = versions.filter("oldest != newest").select("path", "newest")
    is_current = col("newest").isNull() | (col("upload_id") == col("newest.upload_id"))
    return join_lookup(lines, updated_paths, ["path"]).filter(is_current).drop("newest")


def _upload_version() -> Column:
    return struct("uploaded_at", "upload_id")


def _get_latest_versions(lines: DataFrame) -> DataFrame:
    # Every upload writes a row for line 1, so the sample partitions do not need to be scanned.
    uploaded = lines.filter((col("status") != SAMPLE) & col("upload_id").isNotNull())
    return uploaded.groupBy("path").agg(F.max(_upload_version()).alias("newest"))
