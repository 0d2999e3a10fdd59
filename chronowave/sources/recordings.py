"""Read whole recording files from ``train`` and ``eval`` directories or from a Parquet table."""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    get,
    lit,
    make_valid_utf8,
    substring_index,
    when,
)

from chronowave.defaults import SPLITS
from chronowave.sources import filesystem
from chronowave.sources.tables import SCHEMAS, get_table_path

_RECORDING_PATH_PATTERN = rf"\A({'|'.join(SPLITS)})/[^/]*\.csv\z"
_GLOB_CHARACTERS = re.compile(r"[][{}*?\\]")
_HIDDEN_FILES_PER_SCAN = 1_000
# Spark's default 4 MB file open cost would limit each task to 32 files, however small they are.
_BYTES_PER_TASK = 64 * 2**20
_OPENING_BYTES = 32 * 2**10


def read_recordings(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per recording file, with ``path``, ``content`` and ``split`` columns.

    ``source`` can be on any file system or object store that Spark can read. It is either a root
    directory containing ``train`` and ``eval`` directories or a ``recording_files`` table, or the
    ``*.parquet`` path of such a table. Directories and tables produce the same rows, regardless
    of file name or size.
    """
    root = filesystem.qualify_path(spark, source).rstrip("/")
    splits = [split for split in SPLITS if filesystem.exists(spark, f"{root}/{split}")]
    if splits:
        dfs = (df for split in splits for df in _read_folder(spark, root, split))
        return select_recordings(reduce(DataFrame.union, dfs))
    table_path = (
        root if root.endswith(".parquet") else get_table_path(root, "recording_files")
    )
    return select_recordings(
        spark.read.schema(SCHEMAS["recording_files"]).parquet(table_path)
    )


def select_recordings(files_df: DataFrame) -> DataFrame:
    """Filter to ``train/*.csv`` and ``eval/*.csv`` paths and add the directory as ``split``."""
    recordings_df = files_df.filter(col("path").rlike(_RECORDING_PATH_PATTERN))
    return recordings_df.withColumn("split", substring_index("path", "/", 1))


def _read_folder(spark: SparkSession, root: str, split: str) -> Iterator[DataFrame]:
    """Yield DataFrames of the empty, regular and hidden CSV files in a split directory.

    Spark's readers skip empty files and names starting with ``_`` or ``.``, so those are handled
    separately.
    """
    split_dir = f"{root}/{split}"
    name = col("name")
    is_dir = col("is_folder")
    entries_df = filesystem.list_entries(spark, split_dir)
    is_csv = ~is_dir & name.endswith(".csv")
    is_empty = col("bytes") == 0
    is_hidden = is_csv & ~is_empty & name.rlike(r"\A[_.]")
    is_regular = is_csv & ~is_empty & ~is_hidden
    num_subdirs, num_regular, num_hidden, scan_cost_bytes = entries_df.agg(
        *map(count_if, (is_dir, is_regular, is_hidden)),
        F.sum(when(is_regular, col("bytes") + _OPENING_BYTES)),
    ).first()

    def select_file_columns(
        df: DataFrame, file_name: Column, content: Column
    ) -> DataFrame:
        text = make_valid_utf8(content.cast("string")).alias("content")
        return df.select(concat(lit(f"{split}/"), file_name).alias("path"), text)

    yield select_file_columns(entries_df.filter(is_csv & is_empty), name, lit(""))
    scanned_name = substring_index("path", "/", -1)
    content = col("content")
    if num_regular:
        # A glob stops Spark from reading subdirectories, but costs one status request per file.
        path_glob = _GLOB_CHARACTERS.sub(r"\\\g<0>", split_dir) + (
            "/[^_.]*.csv" if num_subdirs else ""
        )
        reader = spark.read.format("binaryFile")
        regular_df = reader.load(
            path_glob, pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        num_partitions = max(
            scan_cost_bytes // _BYTES_PER_TASK + 1,
            spark.sparkContext.defaultParallelism,
        )
        yield select_file_columns(
            regular_df.coalesce(num_partitions), scanned_name, content
        )
    if num_hidden:
        hidden_names = (
            row.name for row in entries_df.filter(is_hidden).toLocalIterator()
        )
        while batch := list(islice(hidden_names, _HIDDEN_FILES_PER_SCAN)):
            original_name = get(
                F.split(lit("/".join(batch)), "/"), scanned_name.cast("int")
            )
            yield select_file_columns(
                _read_via_mount_table(spark, split_dir, batch), original_name, content
            )


def _read_via_mount_table(
    spark: SparkSession, directory: str, names: Sequence[str]
) -> DataFrame:
    """Read files through a ViewFs mount table that aliases each to its index in ``names``."""
    mount_table = f"m{uuid.uuid4().hex}"
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./files/{idx}": quote(
            f"{directory}/{name}", safe="/:@"
        )
        for idx, name in enumerate(names)
    }
    reader = spark.read.format("binaryFile").options(**links)
    return reader.load(
        [f"viewfs://{mount_table}/files/{idx}" for idx in range(len(names))]
    )
