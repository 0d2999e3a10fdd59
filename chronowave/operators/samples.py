"""Filtering, labelling and reshaping of samples."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    posexplode,
    rint,
    when,
)

from chronowave.defaults import (
    NUM_CHANNELS,
    NUM_CLASSES,
    EVAL,
    LABEL_OFFSET,
    SAMPLE_KEY,
    SEED,
    SPLITS,
    TRAIN,
)
from chronowave.functions.barrier import evaluate_once
from chronowave.functions.hashing import random_bucket, random_order
from chronowave.functions.numbers import all_finite, is_finite


@dataclass(frozen=True)
class SampleSets:
    """The train set, the eval set and their union (``both``)."""

    train: DataFrame
    eval: DataFrame
    both: DataFrame

    @classmethod
    def of(cls, samples: DataFrame) -> "SampleSets":
        """Build the train and eval sets from the ``split`` column."""
        split = col("split")
        return cls(
            *map(samples.where, [split == TRAIN, split == EVAL, split.isin(*SPLITS)])
        )

    def with_train(self, train: DataFrame) -> "SampleSets":
        """Return a copy with the given train set and the same eval set."""
        return SampleSets(train, self.eval, train.unionByName(self.eval))


def filter_scorable(samples: DataFrame, width: int = NUM_CHANNELS) -> DataFrame:
    """Truncate samples to ``width`` channels and keep those with all of them present and finite."""
    truncated = samples.withColumn(
        "channels", evaluate_once(F.slice("channels", 1, width))
    )
    return truncated.filter((array_size("channels") == width) & all_finite("channels"))


def filter_usable(
    samples: DataFrame, splits: Sequence[str] = SPLITS, width: int = NUM_CHANNELS
) -> DataFrame:
    """Keep scorable samples that belong to one of ``splits`` and have a finite age."""
    return filter_scorable(
        samples.filter(col("split").isin(*splits) & is_finite("age")), width
    )


def count_unusable(samples: DataFrame, width: int = NUM_CHANNELS) -> DataFrame:
    """Count the samples that ``filter_usable`` drops, grouped by the first failed check."""
    checks = {
        "no_split": col("split").isin(*SPLITS),
        "bad_age": is_finite("age"),
        "too_few_channels": array_size("channels") >= width,
        "bad_channel_value": all_finite(F.slice("channels", 1, width)),
    }
    failures = [
        when(condition, None).otherwise(reason) for reason, condition in checks.items()
    ]
    reasons = samples.select(coalesce(*failures).alias("reason")).dropna()
    return reasons.groupBy("reason").agg(count("*").alias("samples"))


def is_class_age(offset: float = LABEL_OFFSET) -> Column:
    """Check whether ``age`` minus the offset is a valid integer class label."""
    label = col("age") - offset
    return label.between(0, NUM_CLASSES - 1) & (label == rint(label))


def with_label(samples: DataFrame, offset: float = LABEL_OFFSET) -> DataFrame:
    """Add ``label``, the age minus the offset."""
    return samples.withColumn("label", col("age") - offset)


def count_out_of_class_ages(
    train: DataFrame, offset: float = LABEL_OFFSET
) -> DataFrame:
    """Count the samples for each age that does not map to a valid class label."""
    return (
        train.filter(~is_class_age(offset))
        .groupBy("age")
        .agg(count("*").alias("samples"))
    )


def draw(samples: DataFrame, size: int, population: int, seed: int = SEED) -> DataFrame:
    """Deterministically draw ``size`` of the ``population`` rows, uniformly without replacement."""
    # Only rows in the lowest buckets can be selected, so filter out the rest before the final sort.
    # The margin keeps the probability of too few candidates below 10^-40.
    bucket = random_bucket(max(population, 1), *SAMPLE_KEY, seed=seed)
    candidates = samples.filter(bucket < 4 * size + 100)
    return candidates.orderBy(bucket, random_order(*SAMPLE_KEY, seed=seed)).limit(size)


def expand_channel_columns(
    samples: DataFrame, *leading_cols: str, width: int = NUM_CHANNELS
) -> DataFrame:
    """Select ``leading_cols`` followed by one column per channel: ``ch0``, ``ch1`` and so on."""
    return samples.selectExpr(
        *leading_cols, *(f"channels[{idx}] AS ch{idx}" for idx in range(width))
    )


def explode_channels(samples: DataFrame, *leading_cols: str) -> DataFrame:
    """Explode to one row per channel, with ``leading_cols``, ``channel_idx`` and ``value``."""
    return samples.select(
        *leading_cols, posexplode("channels").alias("channel_idx", "value")
    )
