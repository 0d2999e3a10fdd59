"""Queries that evaluate previous scoring runs and compute baselines for comparison."""

from pyspark.sql import DataFrame, SparkSession

from chronowave.operators import runs, uncertainty
from chronowave.operators.baselines import constant_baselines
from chronowave.queries.fragments import PREDICTION_ERRORS_CTE, USABLE_CTE
from chronowave.queries.inputs import read_usable
from chronowave.sources.tables import read_table


def _read_scored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_samples")


def _read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and accuracy for each run."""
    return runs.compute_run_metrics(
        _read_scored_samples(spark, data_dir), _read_model_runs(spark, data_dir)
    )


RUN_METRICS_SQL = """
WITH errors AS (
    SELECT DISTINCT *, if(isfinite(label) AND isfinite(prediction), prediction - label, NULL) AS e
    FROM scored_samples
)
SELECT run_id, model, count(e) AS n, count(sample_idx) - count(e) AS skipped,
       sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       if(is_classifier, avg((e = 0)::INT), NULL) AS accuracy
FROM model_runs LEFT JOIN errors USING (run_id) GROUP BY run_id, model, is_classifier
"""


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 random predictions per run for manual inspection."""
    return runs.sample_per_run(_read_scored_samples(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by RMSE and report prediction spread to detect collapse to the mean age."""
    return runs.leaderboard(
        _read_scored_samples(spark, data_dir), _read_model_runs(spark, data_dir)
    )


COMPARE_RUNS_SQL = f"""
WITH {PREDICTION_ERRORS_CTE}
SELECT run_id, model, count(*) AS n, sqrt(avg(error * error)) AS rmse,
       stddev_pop(label) AS label_sd, stddev_pop(prediction) AS prediction_sd,
       if(min(label) < max(label), prediction_sd / label_sd, NULL) AS spread_ratio,
       min(prediction + label_offset) AS min_predicted_age,
       max(prediction + label_offset) AS max_predicted_age,
       row_number() OVER (ORDER BY rmse, run_id)::INT AS rank
FROM judged JOIN model_runs USING (run_id) GROUP BY run_id, model
"""


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eval errors for baselines that predict the mean, median or mode of training ages."""
    return constant_baselines(read_usable(spark, data_dir))


MEAN_BASELINE_SQL = f"""
WITH {USABLE_CTE},
train AS (SELECT age, count(*) OVER (PARTITION BY age) AS n FROM usable WHERE split = 'train'),
baselines AS (
    SELECT unnest(['mean', 'median', 'mode']) AS baseline, count(*) AS train_rows,
           unnest([avg(age), median(age), first(age ORDER BY n DESC, age)]) AS predicted_age
    FROM train HAVING count(*) > 0
)
SELECT baseline, predicted_age, train_rows, count(age) AS eval_rows,
       sqrt(avg((age - predicted_age) ** 2)) AS rmse, avg(abs(age - predicted_age)) AS mae
FROM baselines LEFT JOIN usable ON split = 'eval' GROUP BY baseline, predicted_age, train_rows
"""


def error_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error by true age to expose regression to the mean."""
    return runs.error_by_age(
        _read_scored_samples(spark, data_dir), _read_model_runs(spark, data_dir)
    )


ERROR_BY_AGE_SQL = f"""
WITH {PREDICTION_ERRORS_CTE}
SELECT run_id, label + label_offset AS age, count(*) AS n,
       avg(prediction + label_offset) AS mean_predicted_age,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM judged JOIN model_runs USING (run_id) GROUP BY ALL
"""


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier run's confusion matrix, with proportions for recall and precision."""
    return runs.compute_confusion_matrix(
        _read_scored_samples(spark, data_dir), _read_model_runs(spark, data_dir)
    )


CLASS_CONFUSION_SQL = f"""
WITH {PREDICTION_ERRORS_CTE},
cells AS (
    SELECT run_id, label + label_offset AS age, prediction + label_offset AS predicted_age,
           count(*) AS n
    FROM judged JOIN model_runs USING (run_id) WHERE is_classifier GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY run_id, age) AS share_of_age,
       n / sum(n) OVER (PARTITION BY run_id, predicted_age) AS share_of_predicted
FROM cells
"""


def recording_age_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age per run and recording, ranked by descending absolute error."""
    return runs.estimate_recording_ages(
        _read_scored_samples(spark, data_dir), _read_model_runs(spark, data_dir)
    )


RECORDING_AGE_ESTIMATES_SQL = """
WITH estimates AS (
    SELECT run_id, recording_id, count(*) AS n,
           avg(label) FILTER (isfinite(label)) + label_offset AS age,
           avg(prediction) + label_offset AS mean_age,
           median(prediction) + label_offset AS median_age
    FROM (SELECT DISTINCT * FROM scored_samples WHERE isfinite(prediction))
    JOIN model_runs USING (run_id) GROUP BY run_id, recording_id, label_offset
)
SELECT *, if(age IS NULL, NULL, row_number() OVER (
    PARTITION BY run_id ORDER BY round(abs(median_age - age), 6) DESC NULLS LAST, recording_id
)) AS error_rank
FROM estimates
"""


def recording_level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's errors with recordings weighted equally, plus the per-sample RMSE."""
    return runs.recording_level_metrics(_read_scored_samples(spark, data_dir))


RECORDING_LEVEL_METRICS_SQL = f"""
WITH {PREDICTION_ERRORS_CTE},
by_sample AS (
    SELECT run_id, count(*) AS samples, sqrt(avg(error * error)) AS sample_rmse
    FROM judged GROUP BY run_id
),
by_recording AS (SELECT run_id, avg(error) AS e FROM judged GROUP BY run_id, recording_id)
SELECT run_id, samples, count(*) AS recordings, sample_rmse,
       sqrt(avg(e * e)) AS recording_rmse, avg(abs(e)) AS recording_mae
FROM by_sample JOIN by_recording USING (run_id) GROUP BY ALL
"""


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs using only the samples that both scored."""
    return uncertainty.compare_runs_pairwise(_read_scored_samples(spark, data_dir))


PAIRED_RUN_COMPARISON_SQL = f"""
WITH {PREDICTION_ERRORS_CTE}
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n,
       avg(abs(a.error)) AS mae_a, avg(abs(b.error)) AS mae_b,
       count(*) FILTER (abs(b.error) - abs(a.error) > 1e-9) AS wins_a,
       count(*) FILTER (abs(a.error) - abs(b.error) > 1e-9) AS wins_b,
       n - wins_a - wins_b AS ties
FROM judged a JOIN judged b USING (recording_id, sample_idx)
WHERE a.run_id < b.run_id GROUP BY a.run_id, b.run_id
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and upper quantiles of each run's absolute error."""
    return uncertainty.estimate_error_quantiles(_read_scored_samples(spark, data_dir))


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's RMSE with a 95% confidence interval, bootstrapped over recordings."""
    return uncertainty.bootstrap_rmse_intervals(_read_scored_samples(spark, data_dir))


def bias_corrected_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each recording's predicted age for the run's linear bias against true age."""
    return runs.correct_age_bias(
        _read_scored_samples(spark, data_dir), _read_model_runs(spark, data_dir)
    )


BIAS_CORRECTED_AGES_SQL = f"""
WITH {PREDICTION_ERRORS_CTE},
recordings AS (
    SELECT run_id, recording_id, count(*) AS n, avg(label + label_offset) AS age,
           avg(prediction + label_offset) AS predicted_age
    FROM judged JOIN model_runs USING (run_id) GROUP BY run_id, recording_id
),
lines AS (
    SELECT run_id, regr_slope(predicted_age, age) AS slope,
           regr_intercept(predicted_age, age) AS intercept
    FROM recordings GROUP BY run_id HAVING max(age) - min(age) >= 1e-6
)
SELECT recordings.*, 1 - slope AS pull,
       age + predicted_age - intercept - slope * age AS corrected_age
FROM recordings LEFT JOIN lines USING (run_id)
"""
