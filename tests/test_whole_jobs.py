"""End-to-end tests on synthetic files: auditing, recording-level training and retraining."""

import numpy as np
import pytest
from chronowave.plans import retraining
from chronowave.plans.auditing import audit_recordings
from chronowave.plans.retraining import retrain
from chronowave.plans.training import Preparation
from chronowave.sources.tables import read_table
from tests.support import (
    line,
    make_recording_text,
    rmse,
    make_table_df,
    write_files,
)


def test_audit_counts_every_line_once(spark, tmp_path):
    files = {
        "train/_a.csv": make_recording_text(
            20, line(1), "short", line(2), line(3), line("?")
        ),
        "train/b.csv": make_recording_text(20, line(1), line(2)),
        "train/c.csv": make_recording_text("?", line(1)),
        "eval/.d.csv": make_recording_text(20, *[line(1)] * 5),
        "eval/e.csv": "",
    }
    root = write_files(tmp_path / "in", files)
    report = audit_recordings(spark, root, str(tmp_path / "out"), Preparation(3, 3))
    assert sorted(report["account"].drop("bytes").collect()) == [
        ("eval/.d.csv", "ok", 5, 0, 2, 0, 3),
        ("eval/e.csv", "no_content", 0, 0, 0, 0, 0),
        ("train/_a.csv", "ok", 5, 2, 1, 0, 2),
        ("train/b.csv", "ok", 2, 0, 0, 1, 1),
        ("train/c.csv", "bad_age", 1, 1, 0, 0, 0),
    ]
    assert all(row.bytes == len(files[row.path]) for row in report["account"].collect())
    assert ("train/_a.csv", 8, "bad_number") in report["defects"].collect()
