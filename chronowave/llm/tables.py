"""Readers for the corpus tables.

Each table is stored at ``<data_dir>/<name>.parquet`` and has at least these columns:

- ``documents``: ``doc_id``, ``text``
- ``labels``: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents
- ``benchmark``: ``item_id``, ``text``
- ``pages``: ``page_id``, ``url``, ``html``
- ``embeddings``: ``vec_id``, ``embedding``
"""

from pyspark.sql import DataFrame, SparkSession

from chronowave.operators.distribution import get_parallelism
from chronowave.sources.filesystem import get_total_bytes
from chronowave.sources.tables import get_table_path

# Spark does not split a file scan into partitions smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its stored schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning it if it is too small to yield one split per core."""
    docs = read_table(spark, data_dir, "documents")
    if (
        get_total_bytes(spark, get_table_path(data_dir, "documents"))
        < get_parallelism(docs) * _MIN_SPLIT_BYTES
    ):
        return docs.repartition(get_parallelism(docs), "doc_id")
    return docs
