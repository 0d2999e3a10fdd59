"""Conversions between Arrow batches and numpy arrays, for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Batches of large rows reach the 64 MB default, and both the JVM and Python hold several copies.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View one or more equal-length lists as a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows, except the last."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        if (row_count := row_count + len(batch)) >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def as_records(blocks: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize binary blocks of packed numpy records into a single array."""
    return np.frombuffer(b"".join(blocks.to_pylist()), dtype)


def iter_record_slices(
    blocks: Iterator[pa.Scalar], dtype: np.dtype, slice_size: int
) -> Iterator[np.ndarray]:
    """Yield numpy records from binary blocks, ``slice_size`` at a time, with minimal buffering."""
    buffer = bytearray()
    slice_bytes = slice_size * dtype.itemsize
    for block in blocks:
        buffer += block.as_buffer()
        while len(buffer) >= slice_bytes:
            yield np.frombuffer(buffer[:slice_bytes], dtype)
            del buffer[:slice_bytes]
    if buffer:
        yield np.frombuffer(buffer, dtype)


def map_channels(
    func: Callable[[np.ndarray], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the ``channels`` column as an Arrow UDF, propagating nulls."""

    def score_batch(channels: pa.Array) -> pa.Array:
        if channels.null_count == len(channels):
            return pa.nulls(len(channels), return_type)
        if channels.null_count == 0:
            return func(as_matrix(channels))
        is_valid = channels.is_valid().to_numpy(zero_copy_only=False)
        results = func(as_matrix(channels.drop_null()))
        return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return arrow_udf(score_batch, from_arrow_type(return_type))("channels")
