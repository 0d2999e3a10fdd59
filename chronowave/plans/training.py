"""Jobs that train and evaluate models from recording files."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chronowave.defaults import FULL_CAP, TRAIN, TRIAL_CAP
from chronowave.models.candidates import CANDIDATES, LOGISTIC_CLASSIFIER, Candidate
from chronowave.models.inspection import extract_class_weights
from chronowave.models.tuning import fit_concurrently
from chronowave.operators.baselines import train_rows_and_baseline
from chronowave.operators.capping import cap_per_age
from chronowave.operators.distribution import join_lookup, repartition_evenly
from chronowave.operators.parsing import (
    LINE_PARTITION_COLUMNS,
    STANDARD_LAYOUT,
    FileLayout,
    select_defects,
    parse_files,
    raise_on_defects,
    select_samples,
)
from chronowave.operators.samples import (
    SampleSets,
    count_out_of_class_ages,
    is_class_age,
    with_label,
)
from chronowave.plans.assessment import Assessment, assess
from chronowave.plans.ingest import summarize_defects_by_file, count_unread_lines
from chronowave.plans.report import Report
from chronowave.sources.recordings import read_recordings
from chronowave.sources.stored import load, overwrite_table
from chronowave.sources.tables import create_local_df
from chronowave.sources.workspace import checkpoint

_STORED_SETS_SCHEMA = "recording_id string, sample_idx bigint, split string, age double, channels array<double>"
_LEADERBOARD_SCHEMA = (
    "model string, train_rows bigint, eval_rows bigint, rmse double, mae double, "
    "accuracy double, prediction_sd double, baseline_rmse double, rank int"
)


@dataclass(frozen=True)
class Preparation:
    """Settings for building the train and eval sets from recording files.

    Both splits keep the first ``file_cap`` data lines of each file. The train set is then limited
    to the first ``age_cap`` samples per age and divided into ``pieces`` equally sized partitions
    (by default one per core, up to 50). With ``strict``, a malformed file or line fails the job.
    """

    file_cap: int
    age_cap: int
    strict: bool = False
    pieces: int | None = None
    layout: FileLayout = STANDARD_LAYOUT

    def __post_init__(self) -> None:
        if min(self.file_cap, self.age_cap) < 1:
            raise ValueError("both caps must be at least 1")


TRIAL_PREPARATION = Preparation(TRIAL_CAP, TRIAL_CAP)
FULL_PREPARATION = Preparation(FULL_CAP, FULL_CAP)


@dataclass(frozen=True)
class TrainingRun:
    """The result of training one model from recording files."""

    assessment: Assessment
    train_rows: int
    input_report: Report

    def scored_samples(self) -> DataFrame:
        """Return every held-out sample with its predicted age and the run-level metrics."""
        metrics = self.assessment.errors
        return self.assessment.predictions.select(
            col("recording_id").alias("path"),
            "sample_idx",
            "age",
            "predicted_age",
            lit(self.train_rows).cast("long").alias("train_rows"),
            lit(metrics.rmse).cast("double").alias("rmse"),
            lit(metrics.mae).cast("double").alias("mae"),
        )

    def report(self) -> Report:
        """Report the excluded input, the model's evaluation and any logistic coefficients."""
        tables = {**self.input_report, **self.assessment.report()}
        fitted = self.assessment.model
        if fitted.candidate.name == LOGISTIC_CLASSIFIER.name:
            spark = self.assessment.predictions.sparkSession
            tables["coefficients"] = extract_class_weights(spark, fitted.model)
        return tables


@dataclass(frozen=True)
class ModelSearchResult:
    """The result of training several models on the same samples."""

    assessments: Sequence[Assessment]
    leaderboard: DataFrame
    ages_left_out: DataFrame
    input_report: Report

    def report(self) -> Report:
        """Report the excluded input, a preview per model and the leaderboard."""
        return {
            **self.input_report,
            "ages_outside_classes": self.ages_left_out.orderBy("age"),
            **{
                f"{assessment.model.candidate.name}_preview": assessment.preview()
                for assessment in self.assessments
            },
            "leaderboard": self.leaderboard,
        }


def prepare_sets(
    spark: SparkSession, source: str, output: str, config: Preparation
) -> tuple[SampleSets, Report]:
    """Parse all files into ``output/lines``; return the capped sets and a report of excluded input.

    The age cap retains only a small fraction of a large input, so train samples are written without
    their channels, the cap is applied to their keys, and only files with retained samples are
    parsed again. The files must not change between the two passes. A file's path is used as its
    recording id.
    """
    files = read_recordings(spark, source)
    parsed = parse_files(files, config.layout, cap=config.file_cap)
    pruned = parsed.withColumn("channels", when(col("split") != TRAIN, col("channels")))
    lines = overwrite_table(pruned, f"{output}/lines", LINE_PARTITION_COLUMNS)
    if config.strict:
        raise_on_defects(select_defects(lines))
    sets = SampleSets.of(
        select_samples(lines).withColumnRenamed("path", "recording_id")
    )
    train = _parse_admitted(files, cap_per_age(sets.train, config.age_cap), config)
    return sets.with_train(repartition_evenly(train, config.pieces)), {
        "malformed_input": summarize_defects_by_file(select_defects(lines)),
        "beyond_file_cap": count_unread_lines(lines, config.file_cap),
    }


def _parse_admitted(
    files: DataFrame, retained: DataFrame, config: Preparation
) -> DataFrame:
    """Reparse the retained samples with channels. They must be each file's first valid samples."""
    cutoffs = retained.groupBy(col("recording_id").alias("path"))
    cutoffs = cutoffs.agg(F.max("sample_idx").alias("last_sample"))
    selected_files = join_lookup(
        files.filter(col("split") == TRAIN), cutoffs, ["path"], "inner"
    )
    lines = parse_files(
        selected_files, config.layout, cap=config.file_cap, deal_lines=True
    )
    samples = select_samples(lines).filter(col("sample_idx") <= col("last_sample"))
    return samples.withColumnRenamed("path", "recording_id").select(retained.columns)


def materialize_sets(
    spark: SparkSession,
    source: str,
    output: str,
    config: Preparation = TRIAL_PREPARATION,
) -> tuple[DataFrame, Report]:
    """Write the labelled train and eval sets to ``output/sets``, overwriting both atomically."""
    sets, input_report = prepare_sets(spark, source, output, config)
    stored = overwrite_table(with_label(sets.both), f"{output}/sets", ["split"])
    return stored, input_report


def load_sets(spark: SparkSession, output: str) -> SampleSets:
    """Load the sets written by ``materialize_sets``, ready for ``assess`` or ``Candidate.fit``."""
    return SampleSets.of(load(spark, f"{output}/sets", _STORED_SETS_SCHEMA))


def train_from_files(
    spark: SparkSession,
    source: str,
    output: str,
    candidate: Candidate,
    config: Preparation = FULL_PREPARATION,
) -> TrainingRun:
    """Train one model on the capped, balanced train files and score the eval files."""
    sets, input_report = prepare_sets(spark, source, output, config)
    sets = sets.with_train(checkpoint(sets.train))
    train_rows = candidate.trainable(sets.train).count()
    return TrainingRun(assess(candidate, sets, output), train_rows, input_report)


def search_models(
    spark: SparkSession,
    source: str,
    output: str,
    candidates: Iterable[Candidate] = CANDIDATES.values(),
    config: Preparation = TRIAL_PREPARATION,
) -> ModelSearchResult:
    """Train the candidates on the same samples and rank them by held-out RMSE.

    For a fair comparison, regressors also train only on ages that are valid classifier labels.
    """
    sets, input_report = prepare_sets(spark, source, output, config)
    balanced_train = checkpoint(sets.train)
    sets = sets.with_train(balanced_train.filter(is_class_age()))
    assessments = fit_concurrently(
        spark,
        lambda candidate: assess(candidate, sets, f"{output}/{candidate.name}"),
        candidates,
    )
    train_rows, baseline_rmse = train_rows_and_baseline(sets)
    results = sorted(
        (
            (assessment.model.candidate.name, assessment.errors)
            for assessment in assessments
        ),
        key=lambda result: (result[1].rmse or 0.0, result[0]),
    )
    leaderboard_rows = [
        (name, train_rows, *metrics, baseline_rmse, rank)
        for rank, (name, metrics) in enumerate(results, start=1)
    ]
    leaderboard = create_local_df(spark, leaderboard_rows, _LEADERBOARD_SCHEMA)
    return ModelSearchResult(
        assessments, leaderboard, count_out_of_class_ages(balanced_train), input_report
    )
