"""Uncertainty of run errors: quantiles, bootstrap confidence intervals and pairwise comparisons."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    map_from_arrays,
    percentile,
    sqrt,
    struct,
)

from chronowave.defaults import SAMPLE_KEY, SEED
from chronowave.functions.sketches import quantiles
from chronowave.operators.distribution import with_position
from chronowave.operators.runs import (
    deduplicate_with_error,
    compute_recording_errors,
    with_error,
)

_TIE_TOLERANCE = 1e-9
_POSITION_COLUMNS = ("run_id", "position", "group_size")
_RESAMPLE_SCHEMA = (
    "run_id long, resample long, drawn_samples double, drawn_error double, "
    "recordings long, samples long, error double"
)
_PAIR_STATS_SCHEMA = "run_a long, run_b long, n long, error_a double, error_b double, wins_a long, wins_b long"


def estimate_error_quantiles(
    scored: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each run's absolute error."""
    estimates = quantiles(F.abs("error"), [percent / 100 for percent in percents])
    run_quantiles = (
        deduplicate_with_error(scored)
        .groupBy("run_id")
        .agg(
            count("*").alias("n"),
            map_from_arrays(lit(list(percents)), estimates).alias("errors"),
        )
    )
    exploded = run_quantiles.select(
        "run_id", "n", explode("errors").alias("percent", "abs_error")
    )
    return exploded.select("run_id", "percent", "n", "abs_error")


def bootstrap_rmse_intervals(
    scored: DataFrame,
    confidence: float = 0.95,
    resamples: int = 1_000,
    stratum_size: int = 4_096,
    seed: int = SEED,
) -> DataFrame:
    """Compute each run's RMSE and a bootstrap confidence interval by resampling whole recordings.

    A run's recordings are split into strata of ``stratum_size``, each processed by its own task.
    The draws of a resample are allocated to the strata by a single multinomial, so this is the
    standard bootstrap regardless of stratum size.
    """

    def resample_stratum(stratum: pa.Table) -> pa.Table:
        ordered = stratum.sort_by("position")
        run_id, stratum_start, group_size = (
            ordered[name][0].as_py() for name in _POSITION_COLUMNS
        )
        sample_counts = ordered["samples"].to_numpy()
        squared_errors = ordered["squared_error"].to_numpy()
        base_seed = [seed, run_id % 2**64]
        counts = _count_stratum_draws(
            stratum_start, stratum_size, np.full(resamples, group_size), base_seed
        )
        draws = np.random.default_rng([*base_seed, 1, stratum_start]).integers(
            len(ordered), size=counts.sum()
        )
        resample_idx = np.repeat(np.arange(resamples), counts)
        totals = {
            "recordings": len(ordered),
            "samples": sample_counts.sum(),
            "error": squared_errors.sum(),
        }
        return pa.table(
            {
                "run_id": np.full(resamples, run_id),
                "resample": np.arange(resamples),
                "drawn_samples": np.bincount(
                    resample_idx, sample_counts[draws], resamples
                ),
                "drawn_error": np.bincount(
                    resample_idx, squared_errors[draws], resamples
                ),
                **{name: np.full(resamples, total) for name, total in totals.items()},
            }
        )

    numbered = with_position(
        compute_recording_errors(scored), ["run_id"], ["recording_id"]
    )
    strata = numbered.withColumn("stratum", floor(col("position") / stratum_size))
    partials = strata.groupBy("run_id", "stratum").applyInArrow(
        resample_stratum, _RESAMPLE_SCHEMA
    )
    resampled = partials.groupBy("run_id", "resample").agg(
        F.sum("recordings").alias("recordings"),
        sqrt(F.sum("error") / F.sum("samples")).alias("rmse"),
        sqrt(F.sum("drawn_error") / F.sum("drawn_samples")).alias("drawn_rmse"),
    )
    tail_prob = (1 - confidence) / 2
    return resampled.groupBy("run_id", "recordings").agg(
        F.min("rmse").alias("rmse"),
        percentile("drawn_rmse", tail_prob).alias("rmse_low"),
        percentile("drawn_rmse", 1 - tail_prob).alias("rmse_high"),
    )


def _count_stratum_draws(
    start: int, stratum_size: int, draws: np.ndarray, base_seed: list[int]
) -> np.ndarray:
    """Count how many of each resample's ``draws`` (one per recording) fall in the stratum at ``start``.

    The range of recordings is bisected repeatedly, and a seeded binomial splits the draws at each
    step. All tasks therefore share one multinomial draw, while each computes only the splits that
    lead to its own stratum.
    """
    low, high = 0, int(draws[0])
    while high - low > stratum_size:
        middle = (
            low + (high - low + stratum_size - 1) // stratum_size // 2 * stratum_size
        )
        rng = np.random.default_rng([*base_seed, 2, middle])
        left_draws = rng.binomial(draws, (middle - low) / (high - low))
        low, high, draws = (
            (low, middle, left_draws)
            if start < middle
            else (middle, high, draws - left_draws)
        )
    return draws


def compare_runs_pairwise(scored: DataFrame) -> DataFrame:
    """Compare each pair of runs on the samples that both scored.

    A single shuffle collects each sample's errors, at most one per run. Tasks then aggregate each
    batch as a samples-by-runs matrix, which avoids materialising a row per sample and run pair.
    """
    score = struct("run_id", F.abs("error").alias("error"))
    samples = (
        with_error(scored).groupBy(*SAMPLE_KEY).agg(collect_set(score).alias("scores"))
    )
    shared = samples.filter(array_size("scores") > 1).select("scores")
    n = F.sum("n")
    return (
        shared.mapInArrow(_aggregate_pair_stats, _PAIR_STATS_SCHEMA)
        .groupBy("run_a", "run_b")
        .agg(
            n.alias("n"),
            (F.sum("error_a") / n).alias("mae_a"),
            (F.sum("error_b") / n).alias("mae_b"),
            F.sum("wins_a").alias("wins_a"),
            F.sum("wins_b").alias("wins_b"),
            (n - F.sum("wins_a") - F.sum("wins_b")).alias("ties"),
        )
    )


def _aggregate_pair_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch by run pair; NaN marks a sample that a run did not score."""
    for batch in batches:
        scores = batch["scores"].flatten()
        run_ids, run_idx = np.unique(
            scores.field("run_id").to_numpy(), return_inverse=True
        )
        errors = np.full((len(batch), len(run_ids)), np.nan)
        sample_idx = batch["scores"].value_parent_indices().to_numpy()
        errors[sample_idx, run_idx] = scores.field("error").to_numpy()
        for idx, run_id in enumerate(run_ids[:-1]):
            scored_by_run = errors[~np.isnan(errors[:, idx]), idx:]
            errors_a = scored_by_run[:, :1]
            errors_b = scored_by_run[:, 1:]
            both_scored = ~np.isnan(errors_b)
            pair_stats = {
                "run_a": np.full(errors_b.shape[1], run_id),
                "run_b": run_ids[idx + 1 :],
                "n": both_scored.sum(axis=0),
                "error_a": np.where(both_scored, errors_a, 0.0).sum(axis=0),
                "error_b": np.where(both_scored, errors_b, 0.0).sum(axis=0),
                "wins_a": (errors_b - errors_a > _TIE_TOLERANCE).sum(axis=0),
                "wins_b": (errors_a - errors_b > _TIE_TOLERANCE).sum(axis=0),
            }
            yield pa.RecordBatch.from_pydict(pair_stats).filter(pair_stats["n"] > 0)
