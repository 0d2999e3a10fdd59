"""Parse recording files into samples and defects in a single pass, entirely in the JVM.

Line 1 of a file is a fixed-length prefix followed by the age, the other header lines are free
text, and each later line is one sample of comma-separated numbers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    floor,
    greatest,
    least,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    substr,
    substring_index,
    when,
    zeroifnull,
)

from chronowave.defaults import NUM_CHANNELS
from chronowave.functions.barrier import evaluate_once
from chronowave.functions.numbers import all_finite, parse_number, parse_numbers
from chronowave.operators.distribution import get_parallelism, partitions

# Status values of a parsed line. Stored lines are partitioned by status and split.
HEADER = "header"
SAMPLE = "sample"
QUARANTINE = "quarantine"
LINE_PARTITION_COLUMNS = ("status", "split")

_LINES_PER_BLOCK = 1_024
_MIN_PARSE_TASKS = 64


@dataclass(frozen=True)
class FileLayout:
    """Recording file format: age prefix length, header line count and fields read per line."""

    age_prefix: int = 8
    header_lines: int = 3
    channels: int = NUM_CHANNELS


STANDARD_LAYOUT = FileLayout()


class MalformedRecordingError(ValueError):
    """Raised when strict validation finds a malformed file or line."""


def describe_files(files: DataFrame, layout: FileLayout = STANDARD_LAYOUT) -> DataFrame:
    """Return each file's age, size in bytes and number of data lines, including malformed ones."""
    return files.select(
        "path",
        "split",
        _parse_age(layout).alias("age"),
        zeroifnull(octet_length("content")).cast("long").alias("bytes"),
        _count_data_lines(_count_lines(_split_lines()), layout).alias("data_lines"),
    )


def parse_files(
    files: DataFrame,
    layout: FileLayout = STANDARD_LAYOUT,
    *,
    cap: int | None = None,
    require_age: bool = True,
    deal_lines: bool | None = None,
) -> DataFrame:
    """Parse each file into one row for its first line and one row per data line.

    ``content`` is replaced by ``age``, ``line_no``, ``sample_idx``, ``channels``, ``reason``,
    ``status`` and, on line 1, the file's number of ``data_lines``; other columns pass through.
    Defect reasons are ``no_content`` and ``bad_age`` on line 1, and ``short_row`` and
    ``bad_number`` on data lines. The data lines of a file without an age are dropped unless
    ``require_age`` is false. ``cap`` limits the number of data lines parsed per file.

    ``deal_lines`` repartitions lines in blocks before their numbers are parsed, so that one large
    file can use all cores. It is enabled by default for streams and for scans with few partitions.
    A file is at most 2 GiB, so it cannot dominate a larger scan, which is parsed without a shuffle.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    files_with_age = files.withColumn("age", evaluate_once(_parse_age(layout)))
    is_first_line = col("line_idx") == 0
    is_data_line = col("line_idx").between(layout.header_lines, col("line_count") - 1)
    if require_age:
        is_data_line &= col("age").isNotNull()
    line_array = col("lines")
    if cap is not None:
        line_array = F.slice(
            line_array, 1, least(size(line_array), lit(layout.header_lines + cap))
        )
    # With an inner explode, Spark would infer a filter that splits every file a second time.
    exploded_line = posexplode_outer(line_array).alias("line_idx", "line")
    lines = (
        files_with_age.withColumn("lines", _split_lines())
        .withColumn("line_count", _count_lines(col("lines")))
        .select(*passthrough_cols, "age", "line_count", exploded_line)
        .filter(is_first_line | is_data_line)
    )

    if deal_lines is None:
        deal_lines = files.isStreaming or partitions(files) <= max(
            _MIN_PARSE_TASKS, 2 * get_parallelism(files)
        )
    if deal_lines:
        block_idx = floor(col("line_idx") / _LINES_PER_BLOCK)
        lines = lines.repartition(*passthrough_cols, block_idx)

    numbers = parse_numbers(substring_index("line", ",", layout.channels))
    parsed = lines.withColumn("channels", evaluate_once(when(~is_first_line, numbers)))
    reason = when(is_first_line, _file_defect_reason()).otherwise(
        _line_defect_reason(layout)
    )
    is_valid = col("reason").isNull()
    line_idx = col("line_idx").cast("long")
    return parsed.withColumn("reason", reason).select(
        *passthrough_cols,
        "age",
        (line_idx + 1).alias("line_no"),
        when(~is_first_line, line_idx - layout.header_lines).alias("sample_idx"),
        when(is_valid, col("channels")).alias("channels"),
        "reason",
        when(~is_valid, QUARANTINE)
        .when(is_first_line, HEADER)
        .otherwise(SAMPLE)
        .alias("status"),
        when(is_first_line, _count_data_lines(col("line_count"), layout)).alias(
            "data_lines"
        ),
    )


def select_samples(lines: DataFrame) -> DataFrame:
    """Return the valid data lines from the parsed lines."""
    return lines.filter(col("status") == SAMPLE).drop(
        "line_no", "reason", "status", "data_lines"
    )


def select_defects(lines: DataFrame) -> DataFrame:
    """Return the quarantined files and lines, each with its location and reason."""
    defects = lines.filter(col("status") == QUARANTINE)
    return defects.drop(
        "split", "age", "sample_idx", "channels", "status", "data_lines"
    )


def raise_on_defects(defects: DataFrame) -> None:
    """Raise ``MalformedRecordingError`` with the file and line of the first defect, if any."""
    first_defect = defects.orderBy("path", "line_no").first()
    if first_defect:
        raise MalformedRecordingError(
            f"{first_defect.path}, line {first_defect.line_no}: {first_defect.reason}"
        )


def _split_lines() -> Column:
    return split(coalesce("content", lit("")), "\n")


def _count_lines(lines: Column) -> Column:
    """Count the lines of a file, excluding trailing empty lines."""
    content = coalesce("content", lit(""))
    suffix_len = length(regexp_extract(content, r"(?<!\n)\n++\z", 0))
    trailing_newlines = (
        when(content.endswith("\n\n"), suffix_len)
        .when(content.endswith("\n"), 1)
        .otherwise(0)
    )
    return when(
        octet_length(content) > trailing_newlines, size(lines) - trailing_newlines
    ).otherwise(0)


def _count_data_lines(line_count: Column, layout: FileLayout) -> Column:
    return greatest(line_count.cast("long") - layout.header_lines, lit(0))


def _parse_age(layout: FileLayout) -> Column:
    first_line = substring_index("content", "\n", 1)
    return parse_number(substr(first_line, lit(layout.age_prefix + 1)))


def _file_defect_reason() -> Column:
    return when(col("line_count") == 0, "no_content").when(
        col("age").isNull(), "bad_age"
    )


def _line_defect_reason(layout: FileLayout) -> Column:
    is_valid = (array_size("channels") == layout.channels) & all_finite("channels")
    is_short_row = array_size(split("line", ",", layout.channels)) < layout.channels
    return when(is_valid, None).when(is_short_row, "short_row").otherwise("bad_number")
