"""Queries that index, scale and profile the channels."""

from pyspark.sql import DataFrame, SparkSession

from chronowave.defaults import DEEP_TREE_MAX_CATEGORIES, SAMPLE_KEY, TRAIN
from chronowave.operators import features, profiling
from chronowave.operators.samples import SampleSets, expand_channel_columns
from chronowave.queries.fragments import CHANNEL_COLUMNS_SQL, USABLE_CTE
from chronowave.queries.inputs import read_usable
from chronowave.sources.tables import read_table

_SAMPLE_COLUMNS = (*SAMPLE_KEY, "split", "age")

_CATEGORIES = """categories AS (
    SELECT channel_idx, value, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'eval') AS eval_rows,
           count(*) OVER (PARTITION BY channel_idx) AS different,
           row_number() OVER (PARTITION BY channel_idx ORDER BY value <> 0, value) - 1 AS place
    FROM channel_values GROUP BY channel_idx, value
)"""

_RESULTS_AS_SAMPLES = f"""
SELECT recording_id, sample_idx, split, age, {CHANNEL_COLUMNS_SQL}
FROM (SELECT recording_id, sample_idx, split, age, list(result ORDER BY channel_idx) AS channels
      FROM results GROUP BY ALL)
"""


def index_categorical(
    spark: SparkSession, data_dir: str, max_categories: int = DEEP_TREE_MAX_CATEGORIES
) -> DataFrame:
    """Replace the values of low-cardinality channels with category indexes."""
    samples = read_usable(spark, data_dir)
    indexer = features.fit_category_indexer(samples, max_categories)
    return expand_channel_columns(indexer(samples), *_SAMPLE_COLUMNS)


INDEX_CATEGORICAL_SQL = f"""
WITH {USABLE_CTE}, {_CATEGORIES},
results AS (
    SELECT *, if(different <= 24, place, value) AS result
    FROM channel_values JOIN categories USING (channel_idx, value)
)
{_RESULTS_AS_SAMPLES}
"""


def category_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical value's index and row counts for cardinality limits of 4 and 24."""
    return profiling.category_maps(read_usable(spark, data_dir))


CATEGORY_MAPS_SQL = f"""
WITH {USABLE_CTE}, {_CATEGORIES}
SELECT max_categories, channel_idx, place::INT AS category_idx, value, train_rows, eval_rows
FROM (SELECT *, unnest([4, 24]) AS max_categories FROM categories)
WHERE different <= max_categories
"""


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each channel to [0, 1] using its minimum and maximum across both splits."""
    samples = read_usable(spark, data_dir)
    return expand_channel_columns(
        samples.transform(features.fit_min_max(samples)), *_SAMPLE_COLUMNS
    )


SCALE_MIN_MAX_SQL = f"""
WITH {USABLE_CTE},
results AS (
    SELECT *, min(value) OVER channel AS low, max(value) OVER channel AS high,
           if(high > low, (value - low) / (high - low), 0.5) AS result
    FROM channel_values WINDOW channel AS (PARTITION BY channel_idx)
)
{_RESULTS_AS_SAMPLES}
"""


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize both splits using the train set's mean and standard deviation."""
    samples = read_usable(spark, data_dir)
    scaler = features.fit_standard(SampleSets.of(samples).train)
    return expand_channel_columns(scaler(samples), *_SAMPLE_COLUMNS)


SCALE_STANDARD_SQL = f"""
WITH {USABLE_CTE},
scales AS (
    SELECT channel_idx, avg(value) AS mean, stddev_samp(value) AS sd FROM channel_values
    WHERE split = 'train' GROUP BY channel_idx HAVING max(value) > min(value)
),
results AS (
    SELECT *, coalesce((value - mean) / sd, 0) AS result
    FROM channel_values LEFT JOIN scales USING (channel_idx)
)
{_RESULTS_AS_SAMPLES}
"""


def normalize_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each sample by its L1 norm to remove overall amplitude."""
    return expand_channel_columns(
        features.normalize_l1(read_usable(spark, data_dir)), *_SAMPLE_COLUMNS
    )


NORMALIZE_L1_SQL = f"""
WITH {USABLE_CTE},
results AS (
    SELECT *, sum(abs(value)) OVER (PARTITION BY recording_id, sample_idx) AS amplitude,
           if(amplitude > 0, value / amplitude, 0) AS result
    FROM channel_values
)
{_RESULTS_AS_SAMPLES}
"""


def train_only_fit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eval values per channel that a train-only fit would treat as out of range or unseen."""
    return profiling.compute_train_coverage(SampleSets.of(read_usable(spark, data_dir)))


TRAIN_ONLY_FIT_COVERAGE_SQL = f"""
WITH {USABLE_CTE}, {_CATEGORIES},
fitted AS (
    SELECT channel_idx, min(value) AS train_min, max(value) AS train_max,
           count(*) <= 24 AS is_categorical
    FROM categories WHERE train_rows > 0 GROUP BY channel_idx
)
SELECT channel_idx, train_min, train_max, sum(eval_rows)::BIGINT AS eval_rows,
       sum(if(value < train_min, eval_rows, 0))::BIGINT AS eval_below,
       sum(if(value > train_max, eval_rows, 0))::BIGINT AS eval_above, is_categorical,
       if(is_categorical, sum(if(train_rows = 0, eval_rows, 0)), NULL)::BIGINT AS eval_unseen
FROM fitted JOIN categories USING (channel_idx)
GROUP BY channel_idx, train_min, train_max, is_categorical
"""


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all rows by split and channel: missing and non-finite counts, summary statistics."""
    return profiling.channel_profile(read_table(spark, data_dir, "eeg_samples"))


CHANNEL_PROFILE_SQL = """
WITH cells AS (
    SELECT split, channel_idx, channels[channel_idx + 1] AS raw,
           if(isfinite(raw), raw, NULL) AS value
    FROM (SELECT *, unnest(range(24))::INT AS channel_idx FROM eeg_samples)
)
SELECT split, channel_idx, count(*) - count(raw) AS missing,
       count(raw) - count(value) AS non_finite, count(value) AS n, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean, stddev_samp(value) AS sd
FROM cells GROUP BY split, channel_idx
"""


def channel_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the channels (0 to 23) and age (24) in the train set."""
    return profiling.compute_correlations(read_usable(spark, data_dir, [TRAIN]))


CHANNEL_CORRELATIONS_SQL = f"""
WITH {USABLE_CTE},
variables AS (
    SELECT recording_id, sample_idx, unnest(range(25))::INT AS idx,
           unnest(list_append(channels, age)) AS value
    FROM usable WHERE split = 'train'
),
measured AS (
    SELECT a.idx AS var_a, b.idx AS var_b, count(*) AS n,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
              corr(a.value, b.value), NULL) AS correlation
    FROM variables a JOIN variables b USING (recording_id, sample_idx)
    WHERE a.idx < b.idx GROUP BY a.idx, b.idx
),
wanted AS (SELECT idx::INT AS var_a, unnest(range(idx + 1, 25))::INT AS var_b FROM range(25) t(idx))
SELECT var_a, var_b, coalesce(n, 0) AS n, correlation
FROM wanted LEFT JOIN measured USING (var_a, var_b)
"""


def approx_channel_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds that split each train channel into 32 equal-frequency bins."""
    return profiling.estimate_bin_thresholds(read_usable(spark, data_dir, [TRAIN]))


def approx_channel_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per channel, to help choose ``max_categories``."""
    return profiling.estimate_cardinalities(read_usable(spark, data_dir))
