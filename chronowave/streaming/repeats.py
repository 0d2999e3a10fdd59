"""Streaming deduplication of redelivered and late-arriving rows."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Keep one row per key, tracking previously seen keys in the state store.

    ``watermark`` is an optional (event-time column, delay) pair that lets old keys expire. The
    column must be part of the key.

    Streaming deduplication shuffles all rows with the same key to one task. Each Arrow batch is
    therefore deduplicated before the shuffle, so that a hot key cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = batch.select(list(key_columns)).to_pandas().duplicated()
            yield batch.filter(~is_duplicate.to_numpy())

    prefiltered_df = df.mapInArrow(deduplicate_batches, df.schema)
    if watermark:
        prefiltered_df = prefiltered_df.withWatermark(*watermark)
    return prefiltered_df.dropDuplicates(list(key_columns))
