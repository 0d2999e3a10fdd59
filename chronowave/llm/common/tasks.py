"""Run vectorised functions inside Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronowave.functions.batches import limit_batch_bytes
from chronowave.llm.common.arrays import run_start_mask

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
_SLICE_BYTES = 2**19
_ROW_BYTES = 64
_RESULTS_PER_BATCH = 1_024


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about 512 KiB, or of one oversized text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    slice_starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes) // _SLICE_BYTES)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of rows with a ``text`` column. It may return any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )
        return _to_record_batches(map(func, chunks), arrow_schema)

    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def score_texts(text: Column, score_func: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a column with the score that ``score_func`` assigns to each text."""

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [score_func(texts[row_slice]) for row_slice in text_slices(texts)]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return arrow_udf(score_batch, "double")(text)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group rows by the integer columns ``keys`` and apply ``func`` to each group.

    The caller must bound the group size. Unlike ``applyInArrow``, this packs small groups into
    shared batches for transfer between the JVM and Python.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_key_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            run_starts = np.flatnonzero(
                np.any([run_start_mask(column) for column in key_columns], axis=0)
            )
            for start, end in pairwise([*run_starts.tolist(), len(batch)]):
                yield [column[start] for column in key_columns], batch[start:end]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs_by_key = groupby(iter_key_runs(batches), itemgetter(0))
        groups = (
            pa.concat_batches([run for _, run in group]) for _, group in runs_by_key
        )
        return _to_record_batches(map(func, groups), arrow_schema)

    limit_batch_bytes(df.sparkSession)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _to_record_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for columns in results:
        buffer.append(
            pa.record_batch([columns[name] for name in schema.names], schema=schema)
        )
        buffered_bytes += buffer[-1].get_total_buffer_size()
        if buffered_bytes >= _SLICE_BYTES or len(buffer) == _RESULTS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
