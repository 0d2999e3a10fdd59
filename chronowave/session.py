"""SparkSession factory and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Outputs have few partitions, so tasks can write them concurrently and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Entries in ``conf`` extend and override the defaults."""
    merged_conf = {**DEFAULT_SPARK_CONF, **(conf or {})}
    return (
        SparkSession.builder.appName("chronowave").config(map=merged_conf).getOrCreate()
    )
