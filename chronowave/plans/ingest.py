"""Jobs that ingest recording files into a sample table and update it incrementally.

The table holds parsed lines, partitioned by ``status`` and ``split``: samples under
``status=sample``, malformed files and lines under ``status=quarantine``, and one row per remaining
file under ``status=header``. All partitions are written in one pass and committed atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from chronowave.operators.parsing import (
    LINE_PARTITION_COLUMNS,
    STANDARD_LAYOUT,
    FileLayout,
    parse_files,
)
from chronowave.operators.uploads import (
    UPLOADED_LINES_SCHEMA,
    current_lines,
    parse_uploads,
    filter_unapplied_uploads,
)
from chronowave.sources.recordings import read_recordings, select_recordings
from chronowave.sources.stored import StoredTable, overwrite_table
from chronowave.sources.workspace import checkpoint


def ingest_recordings(
    spark: SparkSession,
    source: str,
    output: str,
    file_cap: int | None = None,
    layout: FileLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Parse the recordings at ``source`` into the table at ``output`` and return its lines."""
    lines = parse_files(read_recordings(spark, source), layout, cap=file_cap)
    return overwrite_table(lines, output, LINE_PARTITION_COLUMNS)


def merge_uploads(
    spark: SparkSession, source: str, uploads: DataFrame, output: str
) -> DataFrame:
    """Merge uploads into the table at ``output`` and return its current lines.

    The first call initializes the table from the recordings at ``source``. Each upload then upserts
    or deletes all lines for its path. Only uploads newer than the stored ones are parsed and
    written, so the merge is idempotent and tolerates duplicate or out-of-order uploads.
    """
    table = open_merged_table(spark, output)
    if not table.exists():
        null_upload_columns = {
            "upload_id": lit(None).cast("bigint"),
            "uploaded_at": lit(None).cast("timestamp"),
        }
        table.replace(
            parse_files(read_recordings(spark, source)).withColumns(null_upload_columns)
        )
    new_uploads = checkpoint(
        filter_unapplied_uploads(select_recordings(uploads), table.history())
    )
    if not new_uploads.isEmpty():
        table.append(parse_uploads(new_uploads))
    return table.read()


def open_merged_table(spark: SparkSession, output: str) -> StoredTable:
    """Open the table maintained by ``merge_uploads``. Reads return only current file versions."""
    return StoredTable(
        spark,
        output,
        UPLOADED_LINES_SCHEMA,
        LINE_PARTITION_COLUMNS,
        resolve=current_lines,
    )


def summarize_defects_by_file(defects: DataFrame) -> DataFrame:
    """Return the defect count and first affected line number for each file and reason."""
    defect_counts = defects.groupBy("path", "reason").agg(
        count("*").alias("defects"), F.min("line_no").alias("first_line_no")
    )
    return defect_counts.orderBy("path", "reason")


def count_unread_lines(lines: DataFrame, file_cap: int) -> DataFrame:
    """Return the number of unvalidated lines in each file that exceeds ``file_cap``."""
    unread_count = (col("data_lines") - file_cap).alias("unread_lines")
    return (
        lines.filter(col("data_lines") > file_cap)
        .select("path", unread_count)
        .orderBy("path")
    )
