"""Channel profiling statistics that guide the choice of transforms and models.

Each uses map-side aggregation, so only a few partial results per channel are shuffled.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from chronowave.defaults import (
    BOOSTED_TREE_MAX_CATEGORIES,
    NUM_CHANNELS,
    DEEP_TREE_MAX_CATEGORIES,
    EVAL,
    TRAIN,
    TREE_BINS,
)
from chronowave.functions.errors import sample_sd
from chronowave.functions.numbers import finite_or_null
from chronowave.functions.sketches import distinct_estimate, distinct_sketch, quantiles
from chronowave.operators.features import fit_category_indexer
from chronowave.operators.moments import compute_moments
from chronowave.operators.samples import SampleSets, explode_channels
from chronowave.sources.tables import create_local_df


def channel_profile(samples: DataFrame, width: int = NUM_CHANNELS) -> DataFrame:
    """Count missing, non-finite and finite values per split and channel.

    The summary statistics cover only the finite values.
    """
    exploded = samples.withColumn(
        "channel_idx", explode(sequence(lit(0), lit(width - 1)))
    )
    raw_value = get("channels", "channel_idx")
    values = exploded.withColumns(
        {"is_missing": raw_value.isNull(), "value": finite_or_null(raw_value)}
    )
    return values.groupBy("split", "channel_idx").agg(
        count_if("is_missing").alias("missing"),
        (count("*") - count_if("is_missing") - count("value")).alias("non_finite"),
        count("value").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean"),
        sample_sd("value").alias("sd"),
    )


def scaler_statistics(samples: DataFrame) -> DataFrame:
    """Compute each channel's range over both splits and its train mean and standard deviation."""
    train_value = when(col("is_train"), col("value"))
    values = explode_channels(
        samples.withColumn("is_train", col("split") == TRAIN), "is_train"
    )
    return values.groupBy("channel_idx").agg(
        count("*").alias("all_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        count(train_value).alias("train_rows"),
        avg(train_value).alias("train_mean"),
        sample_sd(train_value).alias("train_sd"),
    )


def compute_correlations(samples: DataFrame, width: int = NUM_CHANNELS) -> DataFrame:
    """Compute pairwise Pearson correlations of the channels and age, which is indexed last.

    The correlation is null if either variable is constant.
    """
    moments = compute_moments(samples, "age")

    def correlation(a: int, b: int) -> float | None:
        scale = moments.deviation[a] * moments.deviation[b] if moments else 0.0
        return (
            float(np.clip(moments.scatter[a, b] / moments.n / scale, -1, 1))
            if scale
            else None
        )

    n = moments.n if moments else 0
    return create_local_df(
        samples.sparkSession,
        [(a, b, n, correlation(a, b)) for a, b in combinations(range(width + 1), 2)],
        "var_a int, var_b int, n bigint, correlation double",
    )


def estimate_bin_thresholds(samples: DataFrame, bins: int = TREE_BINS) -> DataFrame:
    """Estimate the thresholds that split each channel into equal-frequency bins."""
    probabilities = [cut / bins for cut in range(1, bins)]
    channel_quantiles = (
        explode_channels(samples)
        .groupBy("channel_idx")
        .agg(
            count("*").alias("n"), quantiles("value", probabilities).alias("thresholds")
        )
    )
    thresholds = channel_quantiles.select(
        "channel_idx", "n", posexplode("thresholds").alias("idx", "threshold")
    )
    return thresholds.select(
        "channel_idx", (col("idx") + 1).alias("cut"), "n", "threshold"
    )


def estimate_cardinalities(samples: DataFrame) -> DataFrame:
    """Estimate each channel's distinct count per split and overall (scope ``all``)."""
    per_split = (
        explode_channels(samples, "split")
        .groupBy("split", "channel_idx")
        .agg(count("*").alias("n"), distinct_sketch(col("value")).alias("sketch"))
    )
    scoped = per_split.withColumn("scope", explode(array("split", lit("all"))))
    n = F.sum("n")
    return scoped.groupBy("scope", "channel_idx").agg(
        n.alias("n"), least(distinct_estimate("sketch"), n).alias("distinct_values")
    )


def category_maps(
    samples: DataFrame,
    limits: Sequence[int] = (BOOSTED_TREE_MAX_CATEGORIES, DEEP_TREE_MAX_CATEGORIES),
) -> DataFrame:
    """List the categorical channels' values, indices and per-split counts for each category limit."""
    categorical_channels = list(fit_category_indexer(samples, max(limits)).categories)
    values = explode_channels(samples, "split").filter(
        col("channel_idx").isin(categorical_channels)
    )
    counts = values.groupBy("channel_idx", "value").agg(
        count_if(col("split") == TRAIN).alias("train_rows"),
        count_if(col("split") == EVAL).alias("eval_rows"),
    )
    channel_window = Window.partitionBy("channel_idx")
    indexed = counts.withColumns(
        {
            "category_idx": row_number().over(
                channel_window.orderBy(col("value") != 0, "value")
            )
            - 1,
            "categories": count("*").over(channel_window),
        }
    )
    return (
        indexed.withColumn("max_categories", explode(lit(list(limits))))
        .filter(col("categories") <= col("max_categories"))
        .select(
            "max_categories",
            "channel_idx",
            "category_idx",
            "value",
            "train_rows",
            "eval_rows",
        )
    )


def compute_train_coverage(
    sample_sets: SampleSets, max_categories: int = DEEP_TREE_MAX_CATEGORIES
) -> DataFrame:
    """Count each channel's eval values that fall outside the train range or train categories."""
    categories = fit_category_indexer(sample_sets.train, max_categories).categories
    ranges = (
        explode_channels(sample_sets.train)
        .groupBy("channel_idx")
        .agg(F.min("value"), F.max("value"))
    )
    # One row per channel, so always small enough to broadcast.
    train_stats = create_local_df(
        sample_sets.train.sparkSession,
        [(idx, low, high, categories.get(idx)) for idx, low, high in ranges.collect()],
        "channel_idx int, train_min double, train_max double, known array<double>",
    )
    value = col("value")
    is_categorical = col("known").isNotNull()
    joined = explode_channels(sample_sets.eval).join(
        broadcast(train_stats), "channel_idx"
    )
    eval_counts = joined.groupBy("channel_idx").agg(
        count("*").alias("eval_rows"),
        count_if(value < col("train_min")).alias("eval_below"),
        count_if(value > col("train_max")).alias("eval_above"),
        count_if(~array_contains("known", value)).alias("eval_unseen"),
    )
    return (
        train_stats.join(eval_counts, "channel_idx", "left")
        .fillna(0)
        .select(
            "channel_idx",
            "train_min",
            "train_max",
            "eval_rows",
            "eval_below",
            "eval_above",
            is_categorical.alias("is_categorical"),
            when(is_categorical, col("eval_unseen")).alias("eval_unseen"),
        )
    )
