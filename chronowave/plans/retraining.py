"""Job that retrains the published models and replaces each one whose new fit performs better."""

import uuid
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, lit, shiftright

from chronowave.functions.errors import rmse
from chronowave.functions.numbers import finite_or_null
from chronowave.models.candidates import (
    FOREST_CLASSIFIER,
    LOGISTIC_CLASSIFIER,
    TREE_REGRESSOR,
    Candidate,
)
from chronowave.models.softmax import SoftmaxModel
from chronowave.models.trees.forest import ClassificationForest
from chronowave.models.trees.regression import RegressionTree
from chronowave.models.tuning import fit_concurrently
from chronowave.operators.distribution import bounded_for_training
from chronowave.operators.parsing import select_defects, select_samples
from chronowave.operators.samples import SampleSets, is_class_age
from chronowave.plans import publishing
from chronowave.plans.ingest import summarize_defects_by_file, merge_uploads
from chronowave.plans.report import Report
from chronowave.sources.stored import load, overwrite_table
from chronowave.sources.tables import read_table, create_local_df

_COMPARISON_SCHEMA = (
    "model string, train_rows bigint, eval_rows bigint, baseline_rmse double, saved_rows bigint, "
    "saved_rmse double, new_rmse double, replaced boolean"
)
# Model name -> (function that fits it and returns a table, function that loads it from that table).
_MODEL_HANDLERS = {
    TREE_REGRESSOR.name: (publishing.fit_tree_table, RegressionTree.from_table),
    FOREST_CLASSIFIER.name: (
        publishing.fit_forest_table,
        ClassificationForest.from_table,
    ),
    LOGISTIC_CLASSIFIER.name: (publishing.fit_softmax_table, SoftmaxModel.from_table),
}
# Node ids of newly fitted models use fewer than this many bits.
_ID_BITS = 48


class _ModelComparison(NamedTuple):
    figures: tuple
    replaced: bool
    winner: DataFrame


def retrain(
    spark: SparkSession,
    source: str,
    uploads: DataFrame,
    published_folder: str,
    output: str,
) -> Report:
    """Refit the three full-size models on the current files and publish the better version of each.

    A new model replaces the one in ``published_folder`` if its held-out RMSE is lower, or if the
    saved model cannot score every held-out sample. The selected models are written to a new folder,
    which :func:`get_current_models_folder` returns only after the write completes. The report
    includes the metrics in its ``comparison`` table.
    """
    lines = merge_uploads(spark, source, uploads, f"{output}/lines")
    samples = select_samples(lines).withColumnRenamed("path", "recording_id")
    sets = SampleSets.of(samples.drop("upload_id", "uploaded_at"))
    nodes = read_table(spark, published_folder, "tree_nodes")
    with bounded_for_training(sets.train.filter(is_class_age())) as classifier_train:
        # Both classifiers train on the same samples, so partition them once and reuse the result.
        classifier_sets = sets.with_train(classifier_train)
        tasks = [
            (TREE_REGRESSOR, nodes.filter(col("model") == TREE_REGRESSOR.name), sets),
            (
                FOREST_CLASSIFIER,
                nodes.filter(col("model") == FOREST_CLASSIFIER.name),
                classifier_sets,
            ),
            (
                LOGISTIC_CLASSIFIER,
                read_table(spark, published_folder, "softmax_weights"),
                classifier_sets,
            ),
        ]
        # Start the slowest fit first so the others can use the idle time between its passes.
        train_rows = sets.train.count()
        results = fit_concurrently(
            spark, lambda task: _compare_with_saved(*task), tasks[::-1], train_rows
        )[::-1]

    id_offset = _unused_id_offset(nodes)
    shifted_ids = {
        name: col(name) + id_offset for name in ("node_id", "left_id", "right_id")
    }
    tree, forest = (
        result.winner.withColumns(shifted_ids) if result.replaced else result.winner
        for result in results[:2]
    )
    folder = f"{output}/models/{uuid.uuid4().hex}"
    publishing.write_models(tree.unionByName(forest), results[2].winner, folder)
    overwrite_table(
        create_local_df(spark, [(folder,)], "folder string"), f"{output}/current"
    )

    comparison_rows = [(*result.figures, result.replaced) for result in results]
    return {
        "malformed_input": summarize_defects_by_file(select_defects(lines)),
        "comparison": create_local_df(spark, comparison_rows, _COMPARISON_SCHEMA),
    }


def get_current_models_folder(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest complete set of models published by :func:`retrain`."""
    return load(spark, f"{output}/current", "folder string").first().folder


def _compare_with_saved(
    candidate: Candidate, saved_table: DataFrame, sets: SampleSets
) -> _ModelComparison:
    fit_table, load_model = _MODEL_HANDLERS[candidate.name]
    train = candidate.trainable(sets.train)
    train_rows, mean_age = train.agg(F.count("*"), avg("age")).first()
    new_table = fit_table(sets) if train_rows else None

    def with_error(
        df: DataFrame, model_table: DataFrame | None, error_col: str
    ) -> DataFrame:
        if model_table is None:
            return df.withColumn(error_col, lit(None).cast("double"))
        error = finite_or_null(col("prediction")) + candidate.label_offset - col("age")
        return (
            load_model(model_table)
            .transform(df)
            .select(*df.columns, error.alias(error_col))
        )

    scored = with_error(with_error(sets.eval, saved_table, "saved"), new_table, "new")
    metrics = scored.agg(
        F.count("*").alias("eval_rows"),
        rmse(col("age") - lit(mean_age).cast("double")),
        F.count("saved").alias("saved_rows"),
        rmse(col("saved")).alias("saved"),
        rmse(col("new")).alias("new"),
    ).first()
    replaced = metrics.new is not None and (
        metrics.saved_rows < metrics.eval_rows or metrics.new < metrics.saved
    )
    return _ModelComparison(
        (candidate.name, train_rows, *metrics),
        replaced,
        new_table if replaced else saved_table,
    )


def _unused_id_offset(nodes: DataFrame) -> Column:
    """Return the start of a node id range that no saved model uses."""
    used_blocks = set(
        nodes.agg(collect_set(shiftright("node_id", _ID_BITS))).first()[0]
    )
    return lit(next(block for block in count() if block not in used_blocks) << _ID_BITS)
