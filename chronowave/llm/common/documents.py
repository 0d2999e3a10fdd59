"""Helpers to select text from a documents DataFrame and join results back to its rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from chronowave.operators.distribution import join_lookup

# Identifies rows even when ids are null or duplicated. Rows with the same id and text share a key.
ROW_KEY = ["row_id", "row_tag"]
ROW_KEY_SCHEMA = "row_id long, row_tag int"


def clean_text(column: Column | str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the cleaned ``text``."""
    return docs.select(col("doc_id").cast("long"), clean_text().alias("text"))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the row key columns and the cleaned ``text``."""
    return docs.select(*_row_key_columns(), clean_text().alias("text"))


def take_row_keys(batch: pa.RecordBatch, indices: np.ndarray) -> dict[str, pa.Array]:
    """Return the row key columns of a batch at the given row indices."""
    return {name: batch[name].take(indices) for name in ROW_KEY}


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results``, which must have at most one row per row key, to the documents.

    The original columns are nested in a ``document`` struct to avoid column name collisions.
    """
    nested_docs = docs.select(*_row_key_columns(), struct("*").alias("document"))
    return join_lookup(nested_docs, results, ROW_KEY, how).drop(*ROW_KEY)


def _row_key_columns() -> list[Column]:
    doc_id = col("doc_id").cast("long")
    row_tag = F.hash(doc_id.isNull(), col("text").cast("string"))
    return [coalesce(doc_id, lit(0)).alias("row_id"), row_tag.alias("row_tag")]
