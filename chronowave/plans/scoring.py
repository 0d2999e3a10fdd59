"""Jobs that score new samples and files with the published models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, try_divide, when, zeroifnull

from chronowave.defaults import LABEL_OFFSET, SAMPLE_KEY
from chronowave.functions.numbers import finite_or_null
from chronowave.models.learners import Model
from chronowave.models.softmax import SoftmaxModel
from chronowave.models.trees.forest import ClassificationForest
from chronowave.models.trees.regression import RegressionTree
from chronowave.operators.parsing import HEADER, QUARANTINE, parse_files
from chronowave.operators.samples import filter_scorable
from chronowave.plans.ingest import summarize_defects_by_file
from chronowave.plans.publishing import PublishedModels
from chronowave.plans.report import Report
from chronowave.sources.stored import overwrite_table

_ESTIMATE_STATUS = "estimate"


def score_with_tree(samples: DataFrame, tree: RegressionTree, output: str) -> DataFrame:
    """Write the leaf id and predicted age for every scorable sample, labelled or not."""
    score_columns = {"leaf_id": col("leaf_id"), "predicted_age": col("prediction")}
    return _store_scores(samples, tree, score_columns, output)


def score_with_forest(
    samples: DataFrame, forest: ClassificationForest, output: str
) -> DataFrame:
    """Write the predicted age and its mean probability across trees for every scorable sample."""
    score_columns = {
        "predicted_age": _label_to_age("prediction"),
        "probability": col("probability"),
    }
    return _store_scores(samples, forest, score_columns, output)


def score_with_softmax(
    samples: DataFrame, softmax: SoftmaxModel, output: str
) -> DataFrame:
    """Write the predicted age, its probability and the expected age for every scorable sample."""
    score_columns = {
        "predicted_age": _label_to_age("prediction"),
        "probability": col("probability"),
        "expected_age": _label_to_age("expected_class"),
    }
    return _store_scores(samples, softmax, score_columns, output)


def estimate_file_ages(
    files: DataFrame, published_models: PublishedModels, output: str
) -> tuple[DataFrame, Report]:
    """Estimate each file's age by averaging the three models' mean predictions for its samples.

    Files without a parseable age are included. Parsing, scoring and aggregation run in one pass,
    which writes both the estimates and the quarantined malformed files and lines to ``output``.
    """
    lines = parse_files(files, require_age=False).filter(col("status") != HEADER)
    models = {
        "tree_age": (published_models.tree, col("prediction")),
        "forest_age": (published_models.forest, _label_to_age("prediction")),
        "softmax_age": (published_models.softmax, _label_to_age("prediction")),
    }
    for name, (model, predicted_age) in models.items():
        lines = model.transform(lines).select(*lines.columns, predicted_age.alias(name))

    # Group samples by file. Defects are also keyed by line number, so each keeps its own row.
    is_defect = col("status") == QUARANTINE
    grouped = lines.groupBy(
        when(is_defect, QUARANTINE).otherwise(_ESTIMATE_STATUS).alias("status"),
        "path",
        "age",
        when(is_defect, col("line_no")).alias("line_no"),
        "reason",
    )
    means = grouped.agg(
        count("*").alias("samples"), *(avg(name).alias(name) for name in models)
    )
    non_null_count = sum(col(name).isNotNull().cast("int") for name in models)
    estimated_age = try_divide(sum(map(zeroifnull, models)), non_null_count)
    stored = overwrite_table(
        means.withColumn("estimated_age", estimated_age), output, ["status"]
    )
    estimates = stored.filter(~is_defect).select(
        "path", "age", "samples", *models, "estimated_age"
    )
    return estimates, {
        "malformed_input": summarize_defects_by_file(stored.filter(is_defect))
    }


def _label_to_age(label_col: str) -> Column:
    return col(label_col) + LABEL_OFFSET


def _store_scores(
    samples: DataFrame, model: Model, score_columns: Mapping[str, Column], output: str
) -> DataFrame:
    scored = model.transform(filter_scorable(samples)).withColumn(
        "age", finite_or_null(col("age"))
    )
    return overwrite_table(
        scored.withColumns(dict(score_columns)).select(
            *SAMPLE_KEY, "age", *score_columns
        ),
        output,
    )
