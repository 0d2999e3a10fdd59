"""Approximate aggregates backed by fixed-size sketches that can be merged in any order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

# At this KLL sketch size, 99% of quantiles have a normalized rank error below 0.0004.
_QUANTILE_SKETCH_SIZE = 8_000
# 2^14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def quantiles(value: Column | str, probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles of a non-empty group, each an observed value."""
    sketch = kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE)
    return kll_sketch_get_quantile_double(sketch, lit(list(probabilities)))


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of a group's distinct numbers, treating -0 as 0."""
    return hll_sketch_agg(xxhash64(value + 0.0), _DISTINCT_SKETCH_BITS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the distinct count from the union of a group's sketches."""
    return hll_sketch_estimate(hll_union_agg(sketch))
