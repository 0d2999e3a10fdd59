"""Helpers for starting checkpointed streaming queries.

Each stream writes its table to ``output/table`` and its checkpoint to ``output/progress``.
Restarting with the same ``output`` resumes from the checkpoint without data loss or duplicates.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State that grows with the input is stored off-heap in RocksDB; small state needs few partitions.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def get_table_folder(output: str) -> str:
    """Return the path of a stream's output table."""
    return f"{output}/table"


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_interval: str | None,
    default_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``trigger_interval`` (e.g. "1 minute").

    Without an interval, the query processes all available data and stops. ``default_conf`` applies
    only to this query and does not override keys already set on the session.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    unset_keys = [
        key for key in default_conf or {} if spark.conf.get(key, None) is None
    ]
    # A query copies the session config when it starts, so these keys can be unset afterwards.
    for key in unset_keys:
        spark.conf.set(key, default_conf[key])
    try:
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
