"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step
finds every node's minimum neighbour with a partial aggregate and joins it back to the edges, so the
neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, greatest, least, when

from chronowave.operators.distribution import join_lookup, broadcast_if_small
from chronowave.sources.workspace import checkpoint, new_scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with the smallest reachable node id as its ``component``.

    ``links`` has two id columns. Edge direction, duplicates, self-loops and nulls are ignored.
    """
    id_cols = links.columns
    edges = _materialize_edges(
        links.select(greatest(*id_cols).alias("child"), least(*id_cols).alias("parent"))
    )
    while True:
        nodes = checkpoint(_summarize_neighbourhoods(edges))
        if not nodes.agg(bool_or("unsettled")).first()[0]:
            return nodes.select("node", col("lowest").alias("component"))
        edges = _materialize_edges(_small_star(_large_star(edges, nodes)))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Write distinct edges to Parquet so the next iteration has accurate size statistics.

    A checkpoint would preserve Spark's size estimate. Joins multiply estimates, so after a few
    iterations query planning would be dominated by arithmetic on numbers with millions of digits.
    """
    spark = edges.sparkSession
    path = new_scratch_path(spark, "edges")
    edges.filter(col("child") > col("parent")).distinct().write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Find each node's minimum neighbour (or itself) and flag nodes not yet converged to a star."""
    endpoints = edges.select(explode(array("child", "parent")).alias("node"), "parent")
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"),
        (F.min("parent") != F.max("parent")).alias("unsettled"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = broadcast_if_small(
        nodes.select(col("node").alias("parent"), "lowest")
    )
    return edges.join(min_neighbours, "parent").select(
        "child", col("lowest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    joined = join_lookup(edges, min_parents, ["child"], "inner")
    return joined.select(new_child.alias("child"), col("lowest").alias("parent"))
