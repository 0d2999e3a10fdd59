"""A single-hash Bloom filter for prefiltering values that an exact join would drop anyway."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright

# Fixed at 8 MB regardless of input size. More hashes only raise the false positive rate.
_CELLS = 2**20


def broadcast_bitmap(df: DataFrame, column: str) -> Broadcast:
    """Set a bit for each 64-bit hash in ``column`` and broadcast the bitmap."""
    cell_index = shiftright(column, 6).bitwiseAND(_CELLS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(column, 64).cast("int")
    )
    nonzero_cells = (
        df.groupBy(cell_index.alias("cell"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_CELLS, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitmap)


def might_contain(bitmap: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible, but false negatives are not."""
    hashes = hashes.view(np.int64)
    return (bitmap.value[(hashes >> 6) & (_CELLS - 1)] >> (hashes & 63)) & 1 == 1
