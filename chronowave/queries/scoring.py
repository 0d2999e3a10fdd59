"""Queries that apply the published models to samples and files."""

from pyspark.sql import DataFrame, SparkSession

from chronowave.models.softmax import SoftmaxModel
from chronowave.models.trees.forest import ClassificationForest
from chronowave.models.trees.regression import RegressionTree
from chronowave.plans import scoring
from chronowave.plans.publishing import PublishedModels
from chronowave.plans.report import write_and_show_report
from chronowave.queries.fragments import (
    FOREST_VOTES_CTE,
    SCORABLE_CTE,
    SOFTMAX_OUTCOMES_CTE,
    build_parsing_ctes,
    build_tree_leaves_cte,
)
from chronowave.sources.recordings import read_recordings
from chronowave.sources.tables import read_table
from chronowave.sources.workspace import new_scratch_path

_SAMPLE_INPUTS = f"""{SCORABLE_CTE},
inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * REPLACE (if(isfinite(age), age, NULL) AS age) FROM scorable
)"""


def score_saved_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's age, labelled or not, with the published regression tree."""
    tree = RegressionTree.from_table(read_table(spark, data_dir, "tree_nodes"))
    samples_df = read_table(spark, data_dir, "eeg_samples")
    return scoring.score_with_tree(
        samples_df, tree, new_scratch_path(spark, "tree-scores")
    )


SCORE_SAVED_TREE_SQL = f"""
WITH RECURSIVE {_SAMPLE_INPUTS}, {build_tree_leaves_cte("tree_regressor")}
SELECT recording_id, sample_idx, age, node_id AS leaf_id, leaf_age AS predicted_age
FROM inputs LEFT JOIN tree_regressor_leaves USING (id)
"""


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's age and its probability with the published forest."""
    forest = ClassificationForest.from_table(read_table(spark, data_dir, "tree_nodes"))
    samples_df = read_table(spark, data_dir, "eeg_samples")
    return scoring.score_with_forest(
        samples_df, forest, new_scratch_path(spark, "forest-scores")
    )


SCORE_SAVED_FOREST_SQL = f"""
WITH RECURSIVE {_SAMPLE_INPUTS}, {FOREST_VOTES_CTE}
SELECT recording_id, sample_idx, age, predicted_age, probability
FROM inputs LEFT JOIN forest_votes USING (id)
"""


def score_saved_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's most likely and expected age with the published softmax model."""
    softmax = SoftmaxModel.from_table(read_table(spark, data_dir, "softmax_weights"))
    samples_df = read_table(spark, data_dir, "eeg_samples")
    return scoring.score_with_softmax(
        samples_df, softmax, new_scratch_path(spark, "softmax-scores")
    )


SCORE_SAVED_SOFTMAX_SQL = f"""
WITH {_SAMPLE_INPUTS}, {SOFTMAX_OUTCOMES_CTE}
SELECT recording_id, sample_idx, age, predicted_age, probability, expected_age
FROM inputs LEFT JOIN softmax_outcomes USING (id)
"""


def estimate_file_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age for each file, labelled or not, with all three published models."""
    files_df = read_recordings(spark, data_dir)
    models = PublishedModels.read(spark, data_dir)
    output_dir = new_scratch_path(spark, "file-ages")
    estimates_df, report = scoring.estimate_file_ages(files_df, models, output_dir)
    write_and_show_report(report, output_dir)
    return estimates_df


ESTIMATE_FILE_AGES_SQL = f"""
WITH RECURSIVE {build_parsing_ctes("recording_files")},
inputs AS MATERIALIZED (SELECT row_number() OVER () AS id, path, age, channels FROM sound_lines),
{build_tree_leaves_cte("tree_regressor")}, {FOREST_VOTES_CTE}, {SOFTMAX_OUTCOMES_CTE}
SELECT path, age, count(*) AS samples, avg(leaf_age) AS tree_age,
       avg(forest_votes.predicted_age) AS forest_age,
       avg(softmax_outcomes.predicted_age) AS softmax_age,
       list_avg([tree_age, forest_age, softmax_age]) AS estimated_age
FROM inputs LEFT JOIN tree_regressor_leaves USING (id) LEFT JOIN forest_votes USING (id)
LEFT JOIN softmax_outcomes USING (id) GROUP BY path, age
"""
