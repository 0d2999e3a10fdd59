"""Estimate age from EEG recordings on Spark."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from chronowave.defaults import FULL_CAP, TRIAL_CAP
from chronowave.models.candidates import CANDIDATES, TREE_REGRESSOR
from chronowave.models.softmax import SoftmaxModel
from chronowave.operators.parsing import (
    MalformedRecordingError,
    select_defects,
    parse_files,
    raise_on_defects,
)
from chronowave.plans import retraining
from chronowave.plans.auditing import audit_recordings
from chronowave.plans.ingest import (
    summarize_defects_by_file,
    ingest_recordings,
    merge_uploads,
)
from chronowave.plans.publishing import PublishedModels, publish_models
from chronowave.plans.report import Report, write_and_show_report, show_report
from chronowave.plans.scoring import estimate_file_ages
from chronowave.plans.training import (
    Preparation,
    load_sets,
    materialize_sets,
    search_models,
    train_from_files,
)
from chronowave.plans.whole_recordings import train_on_recordings
from chronowave.queries.catalog import QUERIES
from chronowave.session import build_session
from chronowave.sources.recordings import read_recordings
from chronowave.sources.stored import overwrite_table
from chronowave.sources.tables import read_table, stream_table
from chronowave.streaming.monitoring import monitor_hourly_errors
from chronowave.streaming.samples import fill_age_quotas, track_scaler_statistics
from chronowave.streaming.uploads import estimate_upload_ages, ingest_uploads

Command = Callable[[SparkSession, argparse.Namespace], Report]

_OPTIONS = {
    "input": {
        "required": True,
        "help": "root of train and eval folders, or a table of files",
    },
    "data": {"required": True, "help": "folder of the input tables"},
    "output": {"required": True, "help": "folder for the results"},
    "prepared": {"required": True, "help": "output folder of the prepare command"},
    "published": {
        "required": True,
        "help": "folder of the tree_nodes and softmax_weights tables",
    },
    "model": {"choices": CANDIDATES, "default": TREE_REGRESSOR.name},
    "models": {"choices": CANDIDATES, "default": list(CANDIDATES), "nargs": "+"},
    "file-cap": {"type": int, "help": "most samples per file (default: %(default)s)"},
    "age-cap": {
        "type": int,
        "help": "most train samples per age (default: %(default)s)",
    },
    "strict": {"action": "store_true", "help": "stop at a malformed file or line"},
    "every": {
        "help": "interval such as '1 minute'; without it, catch up once and stop"
    },
    "max-delay": {
        "help": "ignore rows later than this, such as '7 days', to bound the state"
    },
}


def validate(spark: SparkSession, args: argparse.Namespace) -> Report:
    """List malformed files and lines."""
    defects = select_defects(parse_files(read_recordings(spark, args.input)))
    if args.strict:
        raise_on_defects(defects)
    return {"malformed_input": summarize_defects_by_file(defects)}


def audit(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Account for every file and line: used, malformed, or cut by which cap."""
    return audit_recordings(
        spark, args.input, args.output, Preparation(args.file_cap, args.age_cap)
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Parse recording files into a sample table with a quarantine."""
    lines = ingest_recordings(spark, args.input, args.output)
    return {"malformed_input": summarize_defects_by_file(select_defects(lines))}


def merge(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Keep a sample table up to date with new, corrected and withdrawn files."""
    uploads = read_table(spark, args.data, "file_uploads")
    lines = merge_uploads(spark, args.input, uploads, args.output)
    return {"malformed_input": summarize_defects_by_file(select_defects(lines))}


def prepare(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Store capped, balanced train and eval sets for later fits."""
    _, report = materialize_sets(
        spark, args.input, args.output, _preparation_from_args(args)
    )
    return report


def train(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train one model from recording files and report its held-out errors."""
    candidate = CANDIDATES[args.model]
    run = train_from_files(
        spark, args.input, args.output, candidate, _preparation_from_args(args)
    )
    return run.report()


def train_recordings(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Learn age from each file's channel levels and amplitudes, and score the held-out files."""
    _, report = train_on_recordings(spark, args.input, args.output)
    return report


def search(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train all or the named models on the same samples and rank them."""
    candidates = [CANDIDATES[name] for name in dict.fromkeys(args.models)]
    result = search_models(
        spark, args.input, args.output, candidates, _preparation_from_args(args)
    )
    return result.report()


def publish(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Fit the deep tree, the forest and the logistic model, and write them as tables."""
    publish_models(load_sets(spark, args.prepared), args.output)
    return {
        "nodes": read_table(spark, args.output, "tree_nodes").groupBy("model").count()
    }


def retrain(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Refit the published models on the current files and publish the better of each pair."""
    uploads = read_table(spark, args.data, "file_uploads")
    return retraining.retrain(spark, args.input, uploads, args.published, args.output)


def estimate(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Estimate the age of each recording file with the three published models."""
    files = read_recordings(spark, args.input)
    models = PublishedModels.read(spark, args.published)
    estimates, report = estimate_file_ages(files, models, args.output)
    return {**report, "estimates": estimates}


def stream_ingest(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Append the samples of arriving uploads to a table."""
    uploads = stream_table(spark, args.data, "file_uploads")
    lines = ingest_uploads(uploads, args.output, args.every).result()
    return {"malformed_input": summarize_defects_by_file(select_defects(lines))}


def stream_estimate(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Keep a current age estimate for every uploaded file."""
    model = SoftmaxModel.from_table(
        read_table(spark, args.published, "softmax_weights")
    )
    uploads = stream_table(spark, args.data, "file_uploads")
    return {
        "estimates": estimate_upload_ages(
            uploads, model, args.output, args.every
        ).result()
    }


def stream_monitor(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Keep every run's hourly errors current."""
    scored = stream_table(spark, args.data, "scored_samples")
    stream = monitor_hourly_errors(scored, args.output, args.every, args.max_delay)
    return {"hourly_errors": stream.result().orderBy("run_id", "hour_start")}


def stream_balance(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Admit arriving samples to a train table until their age is full."""
    samples = stream_table(spark, args.data, "eeg_samples")
    admitted = fill_age_quotas(samples, args.output, args.every, args.age_cap).result()
    return {"admitted": admitted.groupBy("age").count().orderBy("age")}


def stream_scalers(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Keep the statistics of both scalers current."""
    samples = stream_table(spark, args.data, "eeg_samples")
    statistics = track_scaler_statistics(samples, args.output, args.every).result()
    return {"scaler_statistics": statistics.orderBy("channel_idx")}


def query(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run a ready-made query over a folder of the input tables."""
    result = QUERIES[args.name](spark, args.data)
    return {args.name: overwrite_table(result, args.output) if args.output else result}


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="chronowave", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *options: str, cap: int = FULL_CAP
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(command=command, file_cap=cap, age_cap=cap)
        return subparser

    from_files = ("input", "output", "file-cap", "age-cap", "strict")
    add(validate, "input", "strict").add_argument(
        "--output", help="folder for the whole report"
    )
    add(audit, "input", "output", "file-cap", "age-cap")
    add(ingest, "input", "output")
    add(merge, "input", "data", "output")
    add(prepare, *from_files)
    add(train, *from_files, "model")
    add(train_recordings, "input", "output")
    add(search, *from_files, "models", cap=TRIAL_CAP)
    add(publish, "prepared", "output")
    add(retrain, "input", "data", "published", "output")
    add(estimate, "input", "published", "output")
    add(stream_ingest, "data", "output", "every")
    add(stream_estimate, "data", "published", "output", "every")
    add(stream_monitor, "data", "output", "every", "max-delay")
    add(stream_balance, "data", "output", "every", "age-cap")
    add(stream_scalers, "data", "output", "every")
    ready_made = add(query, "data")
    ready_made.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    ready_made.add_argument(
        "--output", help="folder in which to store the whole result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, store and show its report and return the exit status."""
    args = build_parser().parse_args(argv)
    try:
        report = args.command(build_session(), args)
    except MalformedRecordingError as error:
        print(f"malformed recording: {error}", file=sys.stderr)
        return 1
    if args.output and args.command is not query:
        write_and_show_report(report, args.output)
    else:
        show_report(report)
    return 0


def _preparation_from_args(args: argparse.Namespace) -> Preparation:
    return Preparation(args.file_cap, args.age_cap, args.strict)
