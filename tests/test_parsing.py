"""Tests for reading and parsing recording files. All malformed lines are synthetic."""

import math
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, lit, spark_partition_id

from chronowave.functions.numbers import parse_number
from chronowave.operators.parsing import (
    FileLayout,
    MalformedRecordingError,
    select_defects,
    describe_files,
    parse_files,
    raise_on_defects,
    select_samples,
)
from chronowave.queries.recordings import scan_recordings
from chronowave.sources.recordings import read_recordings, select_recordings
from chronowave.sources.tables import create_local_df
from tests.support import (
    line,
    get_physical_plan,
    make_recording_text,
    make_table_df,
    write_files,
)

THREE_CHANNEL_LAYOUT = FileLayout(channels=3)


def make_files_df(spark, *contents):
    rows = [(f"train/{idx}.csv", content) for idx, content in enumerate(contents)]
    return select_recordings(make_table_df(spark, "recording_files", rows))


def parse(spark, content, **options):
    lines_df = parse_files(
        make_files_df(spark, content), THREE_CHANNEL_LAYOUT, **options
    )
    samples = {
        row.sample_idx: (row.age, row.channels)
        for row in select_samples(lines_df).collect()
    }
    return samples, {
        row.line_no: row.reason for row in select_defects(lines_df).collect()
    }


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    decimal_pattern = re.compile(
        r"[ \t\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*"
    )
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product("1.+-e \r,", repeat=size)
    ]
    texts += [
        "NaN",
        "inf",
        "-Infinity",
        "1d",
        "2f",
        "0x1p3",
        "1_0",
        "1e999",
        "1e-999",
        "1.2E+01",
    ]
    texts += [
        "1\n",
        "\x0b1",
        "\N{NO-BREAK SPACE}1",
        "\N{MINUS SIGN}1",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    texts_df = create_local_df(spark, [(text,) for text in texts], "text string")
    parsed = dict(texts_df.withColumn("value", parse_number(col("text"))).collect())
    for text in texts:
        is_number = decimal_pattern.fullmatch(text) and math.isfinite(float(text))
        assert parsed[text] == (float(text) if is_number else None), repr(text)


@pytest.mark.parametrize(
    "content",
    [
        make_recording_text(20, "1,2,3"),
        make_recording_text(20, "1,2,3").replace("\n", "\r\n"),
        make_recording_text(20, "1,2,3").rstrip("\n"),
        make_recording_text(20, "1,2,3", "", ""),
        make_recording_text(20, "1,2,3,,,"),
        make_recording_text(20, "1,2,3,junk,nan"),
        make_recording_text(" 2e1\t", " +1., 2.0 ,.3E+01"),
        "Возраст:20\n\n\n1,2,3",
    ],
)
def test_format_variations_parse_to_same_sample(spark, content):
    assert parse(spark, content) == ({0: (20.0, [1.0, 2.0, 3.0])}, {})


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (None, "no_content"),
        ("", "no_content"),
        ("\n\n\n", "no_content"),
        ("\r\n", "bad_age"),
        ("Age=20\n\n\n1,2,3", "bad_age"),
        (make_recording_text("NaN", "1,2,3", "short"), "bad_age"),
        (make_recording_text("3,5", "1,2,3"), "bad_age"),
    ],
)
def test_malformed_file_has_one_defect_and_no_samples(spark, content, reason):
    assert parse(spark, content) == ({}, {1: reason})


def test_malformed_lines_preserve_line_numbers_and_sample_indices(spark):
    content = make_recording_text(20, "1,2", "", "1,,3", "1,inf,3", "4,5,6", "x,y")
    samples, defects = parse(spark, content)
    assert samples == {4: (20.0, [4.0, 5.0, 6.0])}
    assert defects == {
        4: "short_row",
        5: "short_row",
        6: "bad_number",
        7: "bad_number",
        9: "short_row",
    }


def test_keeps_unlabeled_samples_when_age_is_not_required(spark):
    samples, defects = parse(
        spark, make_recording_text("?", "1,2,3", "x"), require_age=False
    )
    assert samples == {0: (None, [1.0, 2.0, 3.0])}
    assert defects == {1: "bad_age", 5: "short_row"}


def test_parses_custom_file_layout(spark):
    files_df = make_files_df(spark, "a=33\n1,2,3\n4,5,6\n")
    layout = FileLayout(2, 1, 2)
    samples_df = select_samples(parse_files(files_df, layout)).select(
        "sample_idx", "age", "channels"
    )
    assert sorted(samples_df.collect()) == [
        (0, 33.0, [1.0, 2.0]),
        (1, 33.0, [4.0, 5.0]),
    ]
    assert describe_files(files_df, layout).collect() == [
        ("train/0.csv", "train", 33.0, 17, 2)
    ]


def test_file_cap_counts_valid_and_malformed_lines(spark):
    files_df = make_files_df(
        spark,
        make_recording_text(20, line(0), "short", line(2), line(3), "short"),
        None,
    )
    lines_df = parse_files(files_df, cap=3)
    assert sorted(row.sample_idx for row in select_samples(lines_df).collect()) == [
        0,
        2,
    ]
    assert sorted(row.line_no for row in select_defects(lines_df).collect()) == [1, 5]


def test_strict_validation_reports_first_defect(spark):
    valid = make_recording_text(20, line(1))
    malformed = make_recording_text(20, line(1), line("?"), "short")
    raise_on_defects(select_defects(parse_files(make_files_df(spark, valid))))
    with pytest.raises(
        MalformedRecordingError, match=r"train/1\.csv, line 5: bad_number"
    ):
        raise_on_defects(
            select_defects(parse_files(make_files_df(spark, valid, malformed, None)))
        )


def test_large_file_is_parsed_across_multiple_partitions(spark):
    values = np.random.default_rng(9).normal(0, 20, (40_000, 24)).round(3)
    files_df = make_files_df(
        spark, make_recording_text(20, *(line(*sample) for sample in values))
    )
    partition_counts = (
        select_samples(parse_files(files_df))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 40_000
    assert len(partition_counts) >= min(spark.sparkContext.defaultParallelism, 4)


def test_large_scan_is_parsed_in_jvm_without_shuffle(spark):
    files_df = spark.range(100, numPartitions=100).select(
        format_string("eval/%d.csv", "id").alias("path"),
        lit(make_recording_text(20, line(1), line(2))).alias("content"),
    )
    samples_df = select_samples(parse_files(select_recordings(files_df)))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(samples_df))
    assert samples_df.count() == 200


def test_file_is_split_once_and_capped_before_explode(spark, data_dir):
    plan = get_physical_plan(parse_files(read_recordings(spark, data_dir), cap=5))
    assert plan.count("split(coalesce(content") == 1
    assert "posexplode(slice(" in plan


def test_file_listing_is_not_recursive(spark, tmp_path):
    root = write_files(
        tmp_path,
        dict.fromkeys(["train/a.csv", "train/old/b.csv"], make_recording_text(20)),
    )
    assert read_recordings(spark, root).inputFiles() == [f"file://{root}/train/a.csv"]


def test_directory_source_returns_same_files_as_table_source(spark, tmp_path):
    expected_files = {
        "train/a b (1).csv": make_recording_text(20, line(1)),
        "train/A+night%20[2].csv": "\N{BYTE ORDER MARK}Возраст:40\r\n\r\n",
        "eval/c.csv": make_recording_text(30),
        "eval/nothing é+%41.csv": "",
        "train/_b é+%41 [1].csv": make_recording_text(21, line(2)),
        "train/_k=v.csv": make_recording_text(22),
        "eval/.c.csv": make_recording_text(31),
        "eval/_empty.csv": "",
    }
    ignored_paths = [
        "train/old/a.csv",
        "train/k=v/a.csv",
        "train/a.CSV",
        "eval/a.csv.tmp",
        "staging/a.csv",
    ]
    root = write_files(
        tmp_path / "input [root]",
        expected_files | dict.fromkeys(ignored_paths, make_recording_text(50)),
    )
    for source in (root, f"file://{root}/"):
        rows = read_recordings(spark, source).collect()
        assert sorted((row.path, row.content) for row in rows) == sorted(
            expected_files.items()
        )
        assert all(row.path.startswith(f"{row.split}/") for row in rows)


def test_reads_directories_on_hadoop_only_filesystem(spark, tmp_path):
    files = {
        "train/a.csv": make_recording_text(20),
        "train/_b.csv": make_recording_text(21),
        "eval/c.csv": "",
    }
    mount_config = (
        "fs.viewfs.mounttable.elsewhere.link./in",
        f"file://{write_files(tmp_path, files)}",
    )
    spark._jsc.hadoopConfiguration().set(*mount_config)
    assert (
        dict(read_recordings(spark, "viewfs://elsewhere/in").drop("split").collect())
        == files
    )


def test_queries_read_root_with_single_split(spark, tmp_path):
    root = write_files(tmp_path, {"eval/c.csv": make_recording_text(30, line(1))})
    assert scan_recordings(spark, root).select("path", "age").collect() == [
        ("eval/c.csv", 30.0)
    ]


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    (tmp_path / "train").mkdir()
    files = {f"train/{idx}.csv": str(idx) for idx in range(400)}
    for path, content in files.items():
        (tmp_path / path).write_text(content)
    rows = (
        read_recordings(spark, str(tmp_path))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.path, row.content) for row in rows) == sorted(files.items())
    assert len({row.task for row in rows}) == spark.sparkContext.defaultParallelism
