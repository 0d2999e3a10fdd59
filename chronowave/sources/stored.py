"""Versioned Parquet tables that interrupted or retried jobs cannot corrupt.

Each write goes to a new subdirectory and becomes visible once Spark writes its ``_SUCCESS``
marker. Files are never overwritten or deleted, so readers always see a consistent snapshot.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronowave.sources import filesystem
from chronowave.sources.tables import create_local_df

_COMMIT_NAME_PATTERN = re.compile(r"commit=(\d+)-(\d+)-(whole|added|from\d+)")


class _Commit(NamedTuple):
    version: int
    attempt: int
    kind: str

    @property
    def name(self) -> str:
        return f"commit={self.version:08d}-{self.attempt}-{self.kind}"

    @property
    def first_version(self) -> int:
        """The start of the version range this commit covers, which ends at ``version``."""
        if self.kind == "added":
            return self.version
        return 0 if self.kind == "whole" else int(self.kind.removeprefix("from"))


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table stored as a directory of Parquet commits.

    Streaming jobs pass their batch ID as ``version``, so a replayed batch replaces its earlier
    attempt. ``resolve`` reduces all stored rows to the current ones, which gives appends upsert
    semantics. Once there are ``compact_after`` live commits, the next append compacts the recent
    ones. An older commit is rewritten only when the newer commits total at least half its size.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()
    resolve: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 32

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._live_commits())

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot preceding version ``before``."""
        return self._resolved(self.history(before))

    def history(self, before: int | None = None) -> DataFrame:
        """Return the raw stored rows, including those that ``resolve`` would drop."""
        return self._rows(self._live_commits(before))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, version, "whole")

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to the table, compacting recent commits if needed."""
        live_commits = self._live_commits(version)
        if len(live_commits) < self.compact_after:
            self._write(df, version, "added")
        else:
            commits_to_compact = self._worth_merging(live_commits)
            merged_df = self._rows(commits_to_compact).unionByName(
                df.select(*self._columns)
            )
            self._write(
                self._resolved(merged_df),
                version,
                f"from{commits_to_compact[-1].first_version}",
            )

    def superseded(self) -> list[str]:
        """Return the commit directories that a retention policy can safely delete.

        The snapshot preceding the latest write is retained because that write may be replayed.
        """
        live_commits = self._live_commits()
        if not live_commits:
            return []
        retained_commits = {
            *live_commits,
            *self._live_commits(before=max(live_commits).version),
        }
        older_commits = [
            commit for commit in self._commits() if commit < max(live_commits)
        ]
        return [
            self._path(commit)
            for commit in older_commits
            if commit not in retained_commits
        ]

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _rows(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, commits)).select(*self._columns)

    def _worth_merging(self, live_commits: Sequence[_Commit]) -> Sequence[_Commit]:
        """Select the commits to compact.

        Start with the newer half, then add older commits until one is more than twice the
        combined size of those already selected.
        """
        sizes = [
            filesystem.get_total_bytes(self.spark, self._path(commit))
            for commit in live_commits
        ]
        count = len(live_commits) - self.compact_after // 2
        while count < len(live_commits) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        return live_commits[:count]

    def _resolved(self, df: DataFrame) -> DataFrame:
        return self.resolve(df) if self.resolve else df

    def _path(self, commit: _Commit) -> str:
        return f"{self.folder}/{commit.name}"

    def _commits(self) -> list[_Commit]:
        matches = map(
            _COMMIT_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.folder),
        )
        return sorted(
            _Commit(int(match[1]), int(match[2]), match[3])
            for match in matches
            if match
        )

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        """Return the latest successful attempt of each non-superseded version, newest first."""
        live_commits = []
        for commit in reversed(self._commits()):
            in_range = before is None or commit.version < before
            if in_range and filesystem.exists(
                self.spark, f"{self._path(commit)}/_SUCCESS"
            ):
                live_commits.append(commit)
                before = commit.first_version
        return live_commits

    def _write(self, df: DataFrame, version: int | None, kind: str) -> None:
        commits = self._commits()
        if version is None:
            version = commits[-1].version + 1 if commits else 0
        attempts = [commit.attempt for commit in commits if commit.version == version]
        commit = _Commit(version, max(attempts, default=-1) + 1, kind)
        writer = df.select(*self._columns).write.partitionBy(*self.partition_by)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path(commit))


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema.toDDL(), partition_by)
    table.replace(df)
    return table.read()


def load(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table that ``overwrite_table`` wrote to ``path``."""
    table = StoredTable(spark, path, schema)
    if not table.exists():
        raise FileNotFoundError(f"no finished table in {path}")
    return table.read()
