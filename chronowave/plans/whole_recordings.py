"""Job that trains an age model on per-recording features instead of individual samples."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    struct,
    zip_with,
)

from chronowave.functions.errors import population_sd
from chronowave.models.elastic_net import solve_elastic_net
from chronowave.operators.moments import compute_moments
from chronowave.operators.parsing import select_defects, select_samples
from chronowave.operators.samples import SampleSets, explode_channels
from chronowave.plans.assessment import measure
from chronowave.plans.ingest import summarize_defects_by_file, ingest_recordings
from chronowave.plans.report import Report
from chronowave.sources.stored import overwrite_table
from chronowave.sources.tables import create_local_df

_FILE_KEY = ["path", "split", "age"]


def aggregate_recording_features(samples: DataFrame) -> DataFrame:
    """Aggregate the samples into one feature row per file.

    ``samples`` holds the sample count and ``channels`` each channel's mean and standard deviation.
    """
    per_channel = explode_channels(samples, *_FILE_KEY).groupBy(
        *_FILE_KEY, "channel_idx"
    )
    per_channel = per_channel.agg(
        count("*").alias("samples"),
        array(avg("value"), population_sd("value")).alias("pair"),
    )
    sorted_stats = sort_array(collect_list(struct("channel_idx", "pair")))
    return per_channel.groupBy(*_FILE_KEY, "samples").agg(
        flatten(sorted_stats["pair"]).alias("channels")
    )


def train_on_recordings(
    spark: SparkSession,
    source: str,
    output: str,
    penalty: float = 0.01,
    l1_ratio: float = 0.08,
) -> tuple[DataFrame, Report]:
    """Fit an elastic net on the aggregated features of the train files and score each eval file.

    Files are weighted equally regardless of length. If there are no train files, nothing is scored.
    """
    lines = ingest_recordings(spark, source, f"{output}/lines")
    sets = SampleSets.of(
        overwrite_table(
            aggregate_recording_features(select_samples(lines)),
            f"{output}/features",
            ["split"],
        )
    )
    moments = compute_moments(sets.train, "age")
    held_out = sets.eval.limit(0)
    prediction = lit(0.0)
    if moments:
        (intercept,), (weights,) = solve_elastic_net(
            moments, np.array([penalty]), np.array([l1_ratio])
        )
        terms = zip_with(
            "channels", lit(weights.tolist()), lambda value, weight: value * weight
        )
        held_out = sets.eval
        prediction = aggregate(
            terms, lit(float(intercept)), lambda acc, term: acc + term
        )

    scored = held_out.select(
        "path", "age", "samples", prediction.alias("predicted_age")
    )
    scored = overwrite_table(scored, f"{output}/predictions")
    metrics = measure(scored)
    train_file_count = moments.n if moments else 0
    report = {
        "malformed_input": summarize_defects_by_file(select_defects(lines)),
        "errors": create_local_df(
            spark, [metrics[:3]], "eval_files bigint, rmse double, mae double"
        ),
    }
    metric_columns = {
        "train_files": lit(train_file_count).cast("long"),
        "rmse": lit(metrics.rmse).cast("double"),
        "mae": lit(metrics.mae).cast("double"),
    }
    return scored.withColumns(metric_columns), report
