"""Tests for stored tables, the shared directory and caching."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from chronowave.sources.stored import StoredTable, load, overwrite_table
from chronowave.sources.workspace import cached, new_scratch_path, get_shared_folder


@pytest.fixture
def numbers(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), "id long", compact_after=3)


def ids(df):
    return sorted(row.id for row in df.collect())


def make_stub_session(master, checkpoint_dir=None):
    """Return a stub SparkSession whose SparkContext has no checkpoint directory set."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    conf = {"spark.checkpoint.dir": checkpoint_dir} if checkpoint_dir else {}
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_append_adds_rows_and_replace_overwrites_them(spark, numbers):
    assert not numbers.exists() and numbers.read().isEmpty()
    numbers.append(spark.range(2))
    numbers.append(spark.range(5, 6))
    assert ids(numbers.read()) == [0, 1, 5]
    numbers.replace(spark.range(7, 8))
    assert ids(numbers.read()) == [7]
    assert not numbers.superseded()
    numbers.append(spark.range(8, 9))
    assert len(numbers.superseded()) == 2


def test_failed_write_leaves_table_unchanged(spark, numbers):
    numbers.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        numbers.replace(
            spark.range(100).where(assert_true(col("id") < 99, "stopped").isNull())
        )
    assert ids(numbers.read()) == [0, 1]


def test_read_ignores_uncommitted_files(spark, numbers, tmp_path):
    numbers.append(spark.range(2), version=0)
    uncommitted_dir = tmp_path / "commit=00000001-0-added"
    uncommitted_dir.mkdir()
    spark.range(8, 9).toPandas().to_parquet(uncommitted_dir / "part-0.parquet")
    assert ids(numbers.read()) == [0, 1]
    numbers.append(spark.range(8, 10), version=1)
    assert ids(numbers.read()) == [0, 1, 8, 9]
    assert numbers.superseded() == [str(uncommitted_dir)]


def test_versioned_append_is_idempotent_across_compaction(spark, numbers):
    for version in [0, 1, 1, 2, 3, 3, 4]:
        numbers.append(spark.range(version, version + 1), version)
    assert ids(numbers.read()) == [0, 1, 2, 3, 4]
    assert ids(numbers.read(before=3)) == [0, 1, 2]
    assert len({Path(path).parent for path in numbers.read().inputFiles()}) == 2


def test_compaction_does_not_rewrite_large_old_commit(spark, numbers):
    numbers.replace(spark.range(100, 50_000))
    large_commit_files = set(numbers.read().inputFiles())
    for row_id in range(6):
        numbers.append(spark.range(row_id, row_id + 1))
    files = set(numbers.read().inputFiles())
    assert (
        large_commit_files < files and len({Path(path).parent for path in files}) <= 3
    )
    assert ids(numbers.read()) == [*range(6), *range(100, 50_000)]


def test_empty_partitioned_table_is_readable(spark, tmp_path):
    empty_df = spark.range(0).withColumn("split", lit("train"))
    assert overwrite_table(empty_df, str(tmp_path), ["split"]).columns == [
        "id",
        "split",
    ]
    assert load(spark, str(tmp_path), "id long, split string").isEmpty()
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path / "elsewhere"), "id long")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/c")
    assert Path(get_shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn"))


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(3)) as df:
        with cached(df):
            assert df.is_cached
        assert df.is_cached
    assert not df.is_cached
