"""Evaluation of scoring runs from their log of scored samples.

The log may contain duplicates. It is deduplicated on the full sample key, which is evenly
distributed, and all later steps aggregate before they shuffle or join, so a very large run or
recording does not cause data skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    regr_intercept,
    regr_slope,
    row_number,
    sqrt,
    try_divide,
    when,
)

from chronowave.defaults import PREVIEW_ROWS, SAMPLE_KEY, SEED
from chronowave.functions.errors import accuracy, mae, population_sd, rmse
from chronowave.functions.hashing import random_order
from chronowave.functions.numbers import finite_or_null, is_finite
from chronowave.operators.distribution import (
    join_lookup,
    median_by_position,
    with_position,
)
from chronowave.sources.workspace import checkpoint

SCORE_KEY = ("run_id", *SAMPLE_KEY)

_RUN_RECORDING_KEY = ["run_id", "recording_id"]
_MIN_AGE_SPREAD = 1e-6


def with_error(scored: DataFrame) -> DataFrame:
    """Keep rows with a finite label and prediction, and add their signed ``error``."""
    valid = scored.filter(is_finite("label") & is_finite("prediction"))
    return valid.withColumn("error", col("prediction") - col("label"))


def deduplicate_with_error(scored: DataFrame) -> DataFrame:
    """Apply ``with_error`` and deduplicate to one row per run and sample."""
    return with_error(scored).dropDuplicates(list(SCORE_KEY))


def compute_run_metrics(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's RMSE, MAE, skipped sample count and, for classifiers, accuracy."""
    is_valid = is_finite("label") & is_finite("prediction")
    errors = scored.withColumn(
        "error", when(is_valid, col("prediction") - col("label"))
    )
    error = col("error")
    metrics = (
        errors.dropDuplicates(list(SCORE_KEY))
        .groupBy("run_id")
        .agg(
            count(error).alias("n"),
            count_if(error.isNull()).alias("skipped"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
            accuracy(error).alias("accuracy"),
        )
    )
    return (
        runs.join(metrics, "run_id", "left")
        .fillna(0, ["n", "skipped"])
        .select(
            "run_id",
            "model",
            "n",
            "skipped",
            "rmse",
            "mae",
            when(col("is_classifier"), col("accuracy")).alias("accuracy"),
        )
    )


def sample_per_run(
    scored: DataFrame, size: int = PREVIEW_ROWS, seed: int = SEED
) -> DataFrame:
    """Draw a deterministic uniform sample of ``size`` rows per run, without replacement."""
    sort_key = random_order(*SCORE_KEY, seed=seed)
    run_window = Window.partitionBy("run_id").orderBy(sort_key, *SAMPLE_KEY)
    numbered = deduplicate_with_error(scored).withColumn(
        "draw", row_number().over(run_window)
    )
    sampled = numbered.filter(col("draw") <= size)
    return sampled.select("run_id", "draw", *SAMPLE_KEY, "label", "prediction")


def leaderboard(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank runs by RMSE. A ``spread_ratio`` near 0 means predictions collapsed to the mean age."""
    metrics = (
        deduplicate_with_error(scored)
        .groupBy("run_id")
        .agg(
            count("*").alias("n"),
            rmse(col("error")).alias("rmse"),
            population_sd("label").alias("label_sd"),
            population_sd("prediction").alias("prediction_sd"),
            F.min("prediction").alias("lowest"),
            F.max("prediction").alias("highest"),
        )
    )
    return metrics.join(runs, "run_id").select(
        "run_id",
        "model",
        "n",
        "rmse",
        "label_sd",
        "prediction_sd",
        try_divide("prediction_sd", "label_sd").alias("spread_ratio"),
        (col("lowest") + col("label_offset")).alias("min_predicted_age"),
        (col("highest") + col("label_offset")).alias("max_predicted_age"),
        row_number().over(Window.orderBy("rmse", "run_id")).alias("rank"),
    )


def error_by_age(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the mean predicted age, RMSE and MAE per run and true age."""
    error = col("error")
    per_label = (
        deduplicate_with_error(scored)
        .groupBy("run_id", "label")
        .agg(
            count("*").alias("n"),
            F.sum("prediction").alias("predicted"),
            F.sum(error * error).alias("squared"),
            F.sum(F.abs(error)).alias("absolute"),
        )
    )
    n = F.sum("n")
    age = col("label") + col("label_offset")
    return (
        per_label.join(runs, "run_id")
        .groupBy("run_id", age.alias("age"))
        .agg(
            n.alias("n"),
            (F.sum("predicted") / n + F.max("label_offset")).alias(
                "mean_predicted_age"
            ),
            sqrt(F.sum("squared") / n).alias("rmse"),
            (F.sum("absolute") / n).alias("mae"),
        )
    )


def compute_confusion_matrix(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute sample counts and proportions by true and predicted age for each classifier run."""
    classifiers = runs.filter("is_classifier")
    classifier_scores = deduplicate_with_error(
        scored.join(classifiers, "run_id", "left_semi")
    )
    cells = classifier_scores.join(classifiers, "run_id").groupBy(
        "run_id",
        (col("label") + col("label_offset")).alias("age"),
        (col("prediction") + col("label_offset")).alias("predicted_age"),
    )
    share_cols = {
        name: col("n") / F.sum("n").over(Window.partitionBy("run_id", partition_col))
        for name, partition_col in [
            ("share_of_age", "age"),
            ("share_of_predicted", "predicted_age"),
        ]
    }
    return cells.agg(count("*").alias("n")).withColumns(share_cols)


def compute_recording_errors(scored: DataFrame) -> DataFrame:
    """Compute the sample count, sum of squared errors and mean error per run and recording."""
    error = col("error")
    return (
        deduplicate_with_error(scored)
        .groupBy(*_RUN_RECORDING_KEY)
        .agg(
            count("*").alias("samples"),
            F.sum(error * error).alias("squared_error"),
            avg(error).alias("mean_error"),
        )
    )


def recording_level_metrics(scored: DataFrame) -> DataFrame:
    """Compute each run's RMSE and MAE with recordings weighted equally, plus per-sample RMSE."""
    return (
        compute_recording_errors(scored)
        .groupBy("run_id")
        .agg(
            F.sum("samples").alias("samples"),
            count("*").alias("recordings"),
            sqrt(F.sum("squared_error") / F.sum("samples")).alias("sample_rmse"),
            rmse(col("mean_error")).alias("recording_rmse"),
            mae(col("mean_error")).alias("recording_mae"),
        )
    )


def correct_age_bias(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Correct each recording's predicted age for its run's regression towards the mean age.

    ``pull`` is 1 minus the slope of the run's least-squares fit of predicted on true age, with
    recordings weighted equally. ``corrected_age`` is the true age plus the residual from that
    fit. Both are null for a run whose recordings all have the same age.
    """
    means = (
        deduplicate_with_error(scored)
        .groupBy(*_RUN_RECORDING_KEY)
        .agg(
            count("*").alias("n"),
            avg("label").alias("age"),
            avg("prediction").alias("predicted_age"),
        )
    )
    age_cols = {
        name: col(name) + col("label_offset") for name in ("age", "predicted_age")
    }
    recordings = checkpoint(
        means.join(runs, "run_id").withColumns(age_cols).select(means.columns)
    )
    age = col("age")
    predicted = col("predicted_age")
    has_spread = F.max(age) - F.min(age) >= _MIN_AGE_SPREAD
    coefficients = recordings.groupBy("run_id").agg(
        when(has_spread, regr_slope(predicted, age)).alias("slope"),
        regr_intercept(predicted, age).alias("intercept"),
    )
    expected = col("intercept") + col("slope") * age
    return join_lookup(recordings, coefficients, ["run_id"]).select(
        *means.columns,
        (1 - col("slope")).alias("pull"),
        (age + (predicted - expected)).alias("corrected_age"),
    )


def estimate_recording_ages(
    scored: DataFrame, runs: DataFrame, task_rows: int = 100_000
) -> DataFrame:
    """Estimate the age per run and recording by mean and exact median, ranked by descending error.

    Recordings with more than ``task_rows`` samples are distributed across several tasks, as is
    the ranking of a run's recordings.
    """
    predictions = scored.filter(is_finite("prediction")).select(
        *SCORE_KEY, "label", "prediction"
    )
    summaries = (
        _rank_by_prediction(predictions, task_rows)
        .groupBy(*_RUN_RECORDING_KEY)
        .agg(
            count("*").alias("n"),
            avg(finite_or_null(col("label"))).alias("age"),
            avg("prediction").alias("mean_age"),
            median_by_position("prediction").alias("median_age"),
        )
    )
    age_cols = {
        name: col(name) + col("label_offset")
        for name in ("age", "mean_age", "median_age")
    }
    estimates = (
        summaries.join(runs, "run_id").withColumns(age_cols).select(summaries.columns)
    )

    abs_error = F.round(F.abs(col("median_age") - col("age")), 6)
    sort_cols = [col("miss").desc_nulls_last(), "recording_id"]
    ranked = with_position(
        estimates.withColumn("miss", abs_error), ["run_id"], sort_cols
    )
    error_rank = when(col("age").isNotNull(), col("position") + 1)
    return ranked.select(*estimates.columns, error_rank.alias("error_rank"))


def _rank_by_prediction(predictions: DataFrame, task_rows: int) -> DataFrame:
    """Deduplicate and add ``position`` (by prediction) and ``group_size`` per run and recording."""
    sort_cols = ["prediction", "sample_idx"]

    def rank_within_partitions(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*_RUN_RECORDING_KEY)
        deduplicated = df.repartition(*_RUN_RECORDING_KEY).dropDuplicates(
            list(SCORE_KEY)
        )
        position = row_number().over(window.orderBy(*sort_cols)) - 1
        return deduplicated.withColumns(
            {"position": position, "group_size": count("*").over(window)}
        )

    sizes = predictions.groupBy(*_RUN_RECORDING_KEY).count()
    skewed_keys = checkpoint(sizes.filter(col("count") > task_rows))
    if skewed_keys.isEmpty():
        return rank_within_partitions(predictions)
    unskewed = join_lookup(predictions, skewed_keys, _RUN_RECORDING_KEY, "left_anti")
    skewed = join_lookup(
        predictions, skewed_keys, _RUN_RECORDING_KEY, "left_semi"
    ).dropDuplicates(list(SCORE_KEY))
    return rank_within_partitions(unskewed).unionByName(
        with_position(skewed, _RUN_RECORDING_KEY, sort_cols)
    )
