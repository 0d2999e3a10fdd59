"""Small edge-case input tables. All data, including the malformed records, is synthetic."""

from datetime import datetime
from math import inf, nan

from tests.support import channels, line, make_recording_text


def make_timestamp(hour, minute=0):
    """Return a timestamp at the given time on a fixed date."""
    return datetime(2025, 3, 30, hour, minute)


RECORDING_FILES = [
    (
        "train/a.csv",
        make_recording_text(
            20, line(1, 2), "", line(" +.5\t", "6.", "1.2E+01") + ",junk"
        ),
    ),
    ("train/copy of a.csv", make_recording_text(20, line(1, 2))),
    (
        "train/B.csv",
        make_recording_text(20.5, line(3), line("nan"), "1,2,3").replace("\n", "\r\n"),
    ),
    ("train/é.csv", make_recording_text(9, line(-4), line("1e999"), line("")) + "\n\n"),
    ("train/no age.csv", make_recording_text("unknown", line(5), "short")),
    ("train/header only.csv", make_recording_text(30)),
    ("train/one line.csv", "Возраст:44"),
    ("train/marked.csv", "\N{BYTE ORDER MARK}" + make_recording_text(30, line(6))),
    ("eval/e.csv", make_recording_text(111, line(7, -7), line(0.5)).rstrip("\n")),
    ("eval/blank.csv", "\n\n"),
    ("eval/empty.csv", ""),
    ("eval/null.csv", None),
    ("train/old/a.csv", make_recording_text(20, line(8))),
    ("train/a.CSV", make_recording_text(20, line(8))),
    ("train/a.csv\n", make_recording_text(20, line(8))),
    ("pretrain/a.csv", make_recording_text(20, line(8))),
]

FILE_UPLOADS = [
    (5, "train/a.csv", make_recording_text(21, line(9)), make_timestamp(3)),
    (9, "train/a.csv", make_recording_text(22, line(10), line(11)), make_timestamp(1)),
    (5, "train/a.csv", make_recording_text(21, line(9)), make_timestamp(3)),
    (2, "train/B.csv", None, make_timestamp(2)),
    (3, "train/B.csv", make_recording_text(23, line(12)), make_timestamp(1)),
    (7, "eval/new.csv", make_recording_text(24, line(13), "short"), make_timestamp(4)),
    (6, "eval/new.csv", make_recording_text(25, line(-14)), make_timestamp(4)),
    (8, "eval/e.csv", make_recording_text("?", line(-15)), make_timestamp(5)),
    (1, "staging/x.csv", make_recording_text(26, line(16)), make_timestamp(6)),
    (4, "train/never there.csv", None, make_timestamp(7)),
]

EEG_SAMPLES = [
    (1, -3, "train", 20.0, channels(1.0, -0.0, 0.1)),
    (1, 70, "train", 20.0, channels(0.5, 0.0, 0.1) + [nan, None]),
    (1, 71, "train", 20.5, channels(-2.0, 3.0, 0.1)),
    (1, 72, "eval", 20.0, channels(9.0, 4.0, 0.2)),
    (-7, 0, "train", 111.0, channels(4.0, 3.0, 0.1)),
    (2, 2**62, "eval", 6.0, channels()),
    (3, 0, None, 30.0, channels(1e4, -1e4)),
    (3, 1, "Train", 30.0, channels(2.0)),
    (4, 0, "train", None, channels(2.0, 9.0)),
    (4, 1, "train", nan, channels(-9.0)),
    (4, 2, "eval", inf, channels(2.0)),
    (5, 0, "train", 40.0, None),
    (5, 1, "train", 40.0, []),
    (5, 2, "train", 40.0, channels()[:23]),
    (5, 3, "train", 40.0, channels(1.0, None)),
    (5, 4, "train", 40.0, channels(nan)),
    (5, 5, "eval", 40.0, channels(1.0, -inf)),
]

SCORED_SAMPLES = [
    (1, 10, 0, 0.0, 0.0, make_timestamp(1, 59)),
    (1, 10, 1, 9.0, 12.0, make_timestamp(2)),
    (1, 11, 0, 20.0, 16.0, make_timestamp(2, 30)),
    (1, 11, 1, 31.0, 31.0, None),
    (1, 10, 1, 9.0, 12.0, make_timestamp(2)),
    (1, 12, 0, None, 5.0, make_timestamp(3)),
    (1, 12, 1, nan, 6.0, make_timestamp(3)),
    (1, 13, 0, 4.0, inf, make_timestamp(3)),
    (2, 10, 0, 11.0, 0.1, make_timestamp(1)),
    (2, 10, 1, 11.0, 0.1, make_timestamp(1)),
    (2, 11, 0, 11.0, 0.1, make_timestamp(1)),
    (3, 10, 0, 1.0, None, make_timestamp(1)),
    (-9, 10, 1, 9.0, 6.0, make_timestamp(4)),
]

SOFTMAX_WEIGHTS = [
    (7, 0.5, channels(1.0, -2.0)),
    (3, 0.5, [1.0, -2.0]),
    (40, 0.0, [None, 1.0] + [0.0] * 28),
    (0, -1.0, [-3.0]),
]
