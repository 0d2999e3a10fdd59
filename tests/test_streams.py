"""Tests for streaming jobs across micro-batches, including crashes, batch replay and recovery."""

from collections import Counter
from functools import partial
from itertools import count

import pytest
from chronowave.queries import streams
from chronowave.sources.tables import stream_table
from chronowave.streaming.monitoring import monitor_hourly_errors
from chronowave.streaming.samples import fill_age_quotas, track_scaler_statistics
from tests import awkward
from tests.awkward import make_timestamp
from tests.support import (
    channels,
    to_pandas_utc,
    make_table_df,
    query_usable_samples,
    write_rows,
    write_tables,
)


class MicroBatchFeeder:
    """Feeds rows of one table to a streaming job, one file per micro-batch."""

    def __init__(self, spark, folder, name, job):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.job = job
        self.output = folder / "out"
        self.numbers = count()

    def deliver(self, *batches):
        """Write one file per batch, process all available input and return the output table."""
        for rows in batches:
            path = (
                self.folder / f"{self.name}.parquet" / f"{next(self.numbers)}.parquet"
            )
            write_rows(path, self.name, rows)
        stream_df = stream_table(
            self.spark, str(self.folder), self.name, files_per_batch=1
        )
        return self.job(stream_df, output=str(self.output)).result()

    def stop_before_the_last_batch_is_acknowledged(self):
        """Delete the last checkpoint commit to simulate a crash after a batch's output is written."""
        commits_dir = self.output / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)

    def with_interruptions(self, rows):
        """Process ``rows`` in four micro-batches, with two simulated crashes in between."""
        self.deliver(rows[:1], rows[1:4])
        self.stop_before_the_last_batch_is_acknowledged()
        self.deliver(rows[4:6])
        self.stop_before_the_last_batch_is_acknowledged()
        return self.deliver(rows[6:])


@pytest.fixture
def feed(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return partial(MicroBatchFeeder, spark, tmp_path)


def test_hourly_window_is_updated_until_watermark_passes(feed):
    feeder = feed("scored_samples", partial(monitor_hourly_errors, max_delay="2 hours"))
    feeder.deliver([(1, 1, 0, 0.0, 1.0, make_timestamp(1))])
    feeder.deliver(
        [
            (1, 1, 1, 0.0, 3.0, make_timestamp(1, 30)),
            (1, 1, 2, 0.0, 5.0, make_timestamp(9)),
        ]
    )
    metrics_df = feeder.deliver([(1, 1, 3, 0.0, 7.0, make_timestamp(1, 45))])
    assert sorted(metrics_df.select("n", "mae").collect()) == [(1, 5.0), (2, 2.0)]


def test_most_duplicates_are_dropped_before_stateful_deduplication(spark, tmp_path):
    rows = [(1, 1, 0, 0.0, 1.0, make_timestamp(1))] * 30_000 + [
        (1, 1, 1, 0.0, 3.0, make_timestamp(1))
    ]
    stream_df = stream_table(
        spark, write_tables(tmp_path, scored_samples=rows), "scored_samples"
    )
    stream = monitor_hourly_errors(stream_df, str(tmp_path / "out"))
    assert stream.result().select("n", "mae").collect() == [(2, 2.0)]
    state_operators = {
        op.operatorName: op for op in stream.query.lastProgress.stateOperators
    }
    assert state_operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10


def test_earlier_batches_keep_quota_slots_across_restarts(feed):
    age_by_recording = {
        9: 20.0,
        8: 20.0,
        7: 20.5,
        6: None,
        5: 20.0,
        4: 20.0,
        3: 20.0,
        2: 20.5,
    }
    rows = [
        (recording_id, 0, "train", age, channels(1))
        for recording_id, age in age_by_recording.items()
    ]
    rows += [(1, 0, "eval", 20.5, channels(1)), (0, 0, "train", 20.5, None)]
    admitted_df = feed(
        "eeg_samples", partial(fill_age_quotas, cap=3)
    ).with_interruptions(rows)
    assert sorted(admitted_df.select("age", "slot", "recording_id").collect()) == [
        (20.0, 1, 9),
        (20.0, 2, 8),
        (20.0, 3, 4),
        (20.5, 1, 7),
        (20.5, 2, 2),
    ]


def test_age_quotas_on_sample_table(spark, data_dir, database):
    train_samples = query_usable_samples(database, "train")
    admitted = to_pandas_utc(streams.stream_age_quota(spark, data_dir))
    assert not admitted.duplicated(["recording_id", "sample_idx"]).any()
    matched = admitted.merge(train_samples)
    assert matched.filter(regex=r"^ch\d").to_numpy().tolist() == list(
        map(list, matched.channels)
    )
    for age, sample_count in Counter(train_samples.age).items():
        assert sorted(matched.slot[matched.age == age]) == list(
            range(1, min(sample_count, 2_000) + 1)
        )


def test_stream_stays_active_with_processing_time_trigger(spark, tmp_path):
    write_rows(
        tmp_path / "eeg_samples.parquet" / "0.parquet",
        "eeg_samples",
        awkward.EEG_SAMPLES,
    )
    stream_df = stream_table(spark, str(tmp_path), "eeg_samples")
    stream = track_scaler_statistics(stream_df, str(tmp_path / "out"), every="1 second")
    try:
        stream.query.processAllAvailable()
        assert stream.query.isActive
        assert stream.read().count() == 24
    finally:
        stream.query.stop()
