"""Test the sample ingestion jobs: output layout and reruns in any order."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chronowave.models.candidates import GBT_REGRESSOR
from chronowave.operators.parsing import FileLayout
from chronowave.operators.uploads import parse_uploads, deduplicate_new_uploads
from chronowave.plans.ingest import ingest_recordings, merge_uploads, open_merged_table
from chronowave.plans.training import (
    Preparation,
    load_sets,
    materialize_sets,
    train_from_files,
)
from chronowave.queries.recordings import materialize_training
from chronowave.sources.recordings import select_recordings
from chronowave.sources.stored import load
from tests import awkward
from tests.support import (
    make_synthetic_files,
    line,
    get_physical_plan,
    make_recording_text,
    make_table_df,
    write_files,
    write_tables,
)


def test_uploads_are_deduplicated_map_side_in_jvm(spark, tmp_path):
    uploads_df = select_recordings(
        make_table_df(spark, "file_uploads", awkward.FILE_UPLOADS)
    )
    plan = get_physical_plan(
        parse_uploads(
            deduplicate_new_uploads(
                uploads_df, open_merged_table(spark, str(tmp_path)).history()
            )
        )
    )
    assert "partial_first(content" in plan and not re.search("Python|Arrow", plan)


def test_stored_report_lists_all_malformed_and_truncated_files(spark, tmp_path, capsys):
    malformed_paths = [
        f"{split}/{number:03d}.csv"
        for split in ("eval", "train")
        for number in range(110)
    ]
    files = [(path, make_recording_text("?")) for path in malformed_paths]
    files.append(("train/long.csv", make_recording_text(20, *[line(1)] * 2_003)))
    materialize_training(spark, write_tables(tmp_path, recording_files=files))
    stdout = capsys.readouterr().out
    report_dir = re.search(r"malformed_input: 220 rows in (.*)", stdout)[1]
    assert (
        sorted(row.path for row in load(spark, report_dir, "path string").collect())
        == malformed_paths
    )
    assert re.search(
        r"beyond_file_cap: 1 rows.*\|train/long.csv\|3 ", stdout, re.DOTALL
    )


def test_rerun_applies_both_caps_and_overwrites_both_splits(spark, tmp_path):
    content = make_recording_text(20, *map(line, range(4)))
    files = dict.fromkeys(
        ["train/a.csv", "train/b.csv", "eval/c.csv", "eval/d.csv"], content
    )
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    materialize_sets(
        spark, input_dir, output_dir, Preparation(file_cap=100, age_cap=100)
    )
    stored_df, _ = materialize_sets(
        spark, input_dir, output_dir, Preparation(file_cap=3, age_cap=4)
    )
    assert {row.label for row in stored_df.collect()} == {9}
    sample_counts = dict(
        load_sets(spark, output_dir).both.groupBy("recording_id").count().collect()
    )
    assert sample_counts == {
        "train/a.csv": 3,
        "train/b.csv": 1,
        "eval/c.csv": 3,
        "eval/d.csv": 3,
    }


def test_train_channels_are_stored_only_for_samples_within_caps(
    spark, tmp_path, as_if_huge
):
    files = {
        "train/a.csv": make_recording_text(20, line(1), "junk", line(2)),
        "train/b.csv": make_recording_text(20, "junk", line(3), line(4)),
        "train/c.csv": make_recording_text(20, line(5)),
        "eval/d.csv": make_recording_text(20, line(6)),
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    as_if_huge()
    stored_df, report = materialize_sets(
        spark, input_dir, output_dir, Preparation(file_cap=9, age_cap=3)
    )
    assert sorted(row.channels[0] for row in stored_df.collect()) == [1, 2, 3, 6]
    assert report["malformed_input"].count() == 2
    lines_df = load(spark, f"{output_dir}/lines", "path string, channels array<double>")
    assert [row.path for row in lines_df.dropna().collect()] == ["eval/d.csv"]


def test_training_runs_end_to_end_with_custom_channel_count(spark, tmp_path):
    files = {
        "train/a.csv": make_recording_text(
            20, "1,2,3,99", "4,5,6,99", "7,8,9,99", "10,11,12,99"
        ),
        "train/b.csv": make_recording_text(20, "-1,0,1,99", "-2,0,2,99"),
        "train/c.csv": make_recording_text(11, "0.5,1e1,-3,99"),
        "train/d.csv": make_recording_text(30),
        "eval/e.csv": make_recording_text(25, "1,1,1"),
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    config = Preparation(file_cap=3, age_cap=4, layout=FileLayout(channels=3))
    run = train_from_files(spark, input_dir, output_dir, GBT_REGRESSOR, config)
    # Five samples are too few to split, so the model predicts their mean age.
    assert run.scored_samples().first() == pytest.approx(
        ("eval/e.csv", 0, 25, 18.2, 5, 6.8, 6.8)
    )
    assert run.report()["tuning"].count() == 6


def test_train_split_is_written_as_evenly_sized_files(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", make_synthetic_files())
    materialize_sets(
        spark, input_dir, str(tmp_path / "out"), Preparation(1_000, 1_000, pieces=5)
    )
    part_files = (tmp_path / "out" / "sets").glob("*/split=train/*.parquet")
    row_counts = [pq.read_metadata(part_file).num_rows for part_file in part_files]
    assert (len(row_counts), sum(row_counts)) == (5, 1_200)
    assert max(row_counts) < 1.3 * min(row_counts)
