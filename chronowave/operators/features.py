"""Channel transforms: category indexing, min-max and standard scaling, and L1 normalisation.

A transform is a callable that replaces a DataFrame's ``channels`` column, for use with
``DataFrame.transform``. Fitting takes a single pass and stores a few statistics per channel.

Transforms deliberately operate on the whole array. One expression per channel makes the generated
methods too large for the JVM to JIT-compile, which is many times slower.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    pmod,
    transform,
    try_divide,
    when,
)

from chronowave.defaults import DEEP_TREE_MAX_CATEGORIES
from chronowave.functions.errors import sample_sd
from chronowave.operators.samples import explode_channels

Transform = Callable[[DataFrame], DataFrame]

_CATEGORY_COUNTS_KEY = "category_counts"
_OVERFLOW_THRESHOLD = 2.0**500


@dataclass(frozen=True)
class CategoryIndexer:
    """Replaces each categorical channel's value with its category index.

    ``width`` is the total number of channels. Values not seen during fitting map to the next
    unused index.
    """

    categories: Mapping[int, Sequence[float]]
    width: int

    def __call__(self, samples: DataFrame) -> DataFrame:
        counts = [len(self.categories.get(idx, ())) for idx in range(self.width)]
        segments = []
        for is_categorical, group in groupby(
            range(self.width), self.categories.__contains__
        ):
            indices = list(group)
            numeric = F.slice("channels", indices[0] + 1, len(indices))
            segments.append(
                array(*map(self._index, indices)) if is_categorical else numeric
            )
        indexed = (
            samples.withColumn("channels", concat(*segments))
            if any(counts)
            else samples
        )
        return indexed.withMetadata("channels", {_CATEGORY_COUNTS_KEY: counts})

    def _index(self, channel_idx: int) -> Column:
        known_values = self.categories[channel_idx]
        position = array_position(
            _double_array_literal(known_values), get("channels", channel_idx)
        )
        return pmod(position - 1, len(known_values) + 1).cast("double")


@dataclass(frozen=True)
class Scaler:
    """Scales each channel to ``(value - origin) / unit``, or ``constant`` if the unit is 0 or null.

    Operands are halved first, because the difference of two finite doubles can overflow.
    """

    origins: Sequence[float]
    half_units: Sequence[float | None]
    constant: float

    def __call__(self, samples: DataFrame) -> DataFrame:
        half_origins = _double_array_literal([origin / 2 for origin in self.origins])
        half_units = _double_array_literal(self.half_units)

        def scale(value: Column, idx: Column) -> Column:
            scaled = try_divide(
                value * 0.5 - get(half_origins, idx), get(half_units, idx)
            )
            return coalesce(scaled, lit(self.constant))

        return samples.withColumn("channels", transform("channels", scale))


def fit_category_indexer(
    samples: DataFrame, max_categories: int = DEEP_TREE_MAX_CATEGORIES
) -> CategoryIndexer:
    """Fit an indexer for the channels with at most ``max_categories`` distinct values.

    Zero, if present, is indexed first, followed by the other values in ascending order.
    """
    first_row = samples.select(array_size("channels").alias("width")).first()
    if first_row is None:
        return CategoryIndexer({}, 0)
    # Adding 0.0 normalises -0.0 to 0.0; the indexer would otherwise treat them as distinct values.
    channels = array_to_vector(transform("channels", lambda value: value + 0.0))
    metadata = {"ml_attr": {"num_attrs": first_row.width}}
    indexer = VectorIndexer(
        maxCategories=max_categories, inputCol="features", outputCol="indexed"
    )
    category_maps = indexer.fit(
        samples.select(channels.alias("features", metadata=metadata))
    ).categoryMaps
    categories = {
        idx: sorted(mapping, key=mapping.get)
        for idx, mapping in sorted(category_maps.items())
    }
    return CategoryIndexer(categories, first_row.width)


def get_category_counts(samples: DataFrame) -> list[int]:
    """Return the category count per channel (0 if numeric), or ``[]`` if no indexer was applied."""
    return samples.schema["channels"].metadata.get(_CATEGORY_COUNTS_KEY, [])


def fit_min_max(samples: DataFrame) -> Scaler:
    """Fit a scaler that maps each channel's range to [0, 1]; constant channels map to 0.5."""
    half_range = F.max("value") / 2 - F.min("value") / 2
    return _fit_scaler(samples, F.min("value"), half_range, constant=0.5)


def fit_standard(samples: DataFrame) -> Scaler:
    """Fit a scaler to zero mean and unit sample standard deviation; constant channels map to 0."""
    return _fit_scaler(samples, avg("value"), sample_sd("value") / 2, constant=0.0)


def normalize_l1(samples: DataFrame) -> DataFrame:
    """Divide each sample by its L1 norm, leaving all-zero samples unchanged."""
    amplitude = col("amplitude")
    l1_norm = aggregate("channels", lit(0.0), lambda acc, value: acc + F.abs(value))
    # Scale very large samples down by a power of two first, so that their sum does not overflow.
    may_overflow = (
        greatest(array_max("channels"), -array_min("channels")) > _OVERFLOW_THRESHOLD
    )
    downscaled = transform("channels", lambda value: value / _OVERFLOW_THRESHOLD)
    normalized = transform("channels", lambda value: value / amplitude)
    return (
        samples.withColumn(
            "channels", when(may_overflow, downscaled).otherwise(col("channels"))
        )
        .withColumn("amplitude", l1_norm)
        .withColumn(
            "channels", when(amplitude > 0, normalized).otherwise(col("channels"))
        )
        .drop("amplitude")
    )


def unchanged(samples: DataFrame) -> DataFrame:
    """Identity transform for models that use the raw channels."""
    return samples


def _double_array_literal(values: Sequence[float | None]) -> Column:
    return lit(list(values)).cast("array<double>")


def _fit_scaler(
    samples: DataFrame, origin: Column, half_unit: Column, constant: float
) -> Scaler:
    per_channel = explode_channels(samples).groupBy("channel_idx")
    rows = sorted(
        per_channel.agg(origin.alias("origin"), half_unit.alias("half")).collect()
    )
    return Scaler([row.origin for row in rows], [row.half for row in rows], constant)
