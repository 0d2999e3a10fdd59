"""Read-only helpers for any Hadoop-compatible file system: local, HDFS or object storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

# Matches the string representation of a Hadoop FileStatus.
_FILE_STATUS_PATTERN = r"(?s)\A.*/([^/]*); isDirectory=(true|false)(?:; length=(\d+))?"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark's readers report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the direct children of ``directory``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_entries(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``name``, ``is_folder`` and ``bytes`` for each direct child of ``directory``.

    The listing is converted to a DataFrame inside the JVM, so it scales to very large directories.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    # ViewFs entries omit their status when converted to strings, so list the mount target instead.
    fs, hadoop_path = _resolve_hadoop_path(
        spark, fs.resolvePath(hadoop_path).toString()
    )
    commons = spark._jvm.org.apache.commons.collections4
    statuses = commons.IteratorUtils.getIterator(fs.listStatus(hadoop_path))
    to_string = commons.TransformerUtils.stringValueTransformer()
    status_dataset = spark._jsparkSession.createDataset(
        commons.CollectionUtils.collect(statuses, to_string),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    name, is_dir, size = (
        regexp_extract("value", _FILE_STATUS_PATTERN, group) for group in (1, 2, 3)
    )
    return DataFrame(status_dataset.toDF(), spark).select(
        name.alias("name"),
        is_dir.cast("boolean").alias("is_folder"),
        size.try_cast("long").alias("bytes"),
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
