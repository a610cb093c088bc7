"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones exist, and history cannot be
recomputed once its captures are gone. Each commit is therefore written to its own folder,
`rows/commit=<name>`, and becomes visible once the empty marker file `commits/<name>` exists.
Nothing is deleted: `Table.superseded` lists the folders that a retention policy may expire.

A table should have a single writer. Each commit reserves its version by creating `claims/<number>`
before its marker, so the second of two concurrent writers fails.
"""

import operator
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import count, filterfalse
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructField, StructType

from flowloom.operators.literals import create_literal_df
from flowloom.operators.ranking import top_n_per_group
from flowloom.schemas import TEXT
from flowloom.session import with_tuning
from flowloom.sources.files import Folder
from flowloom.sources.text_files import CSV_DIALECT, CSV_READING

WHOLE, CHANGE = "whole", "change"

# Reads scan every delta commit, so unpartitioned tables are compacted beyond this many.
MAX_PENDING_CHANGES = 100


class Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    tag: str

    @property
    def name(self) -> str:
        return "-".join(self)

    @property
    def folder(self) -> str:
        return f"commit={self.name}"


class Table:
    """A versioned table that supports full overwrites; subclasses add delta commits.

    `initial` holds seed rows, which are read in place without copying until the first overwrite.
    Every write returns the rows it stored and may carry a `tag`, such as a batch ID. Writing again
    with the same tag is a no-op, which makes retries idempotent.
    """

    reading = writing = {"format": "parquet"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self.initial = initial
        self._listed: list[Commit] | None = None

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if there are no commits."""
        return _last_commit_number(self._commits())

    @property
    def latest_tag(self) -> str:
        return next(
            (commit.tag for commit in reversed(self._commits()) if commit.tag), ""
        )

    def exists(self) -> bool:
        return self.initial is not None or bool(self._commits())

    def has_applied(self, tag: str) -> bool:
        return any(commit.tag == tag for commit in self._commits())

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the latest or given version, unaffected by later commits."""
        live_commits = self._live_commits(version)
        dfs = [self._scan("rows", self.schema, live_commits)] if live_commits else []
        if self.initial is not None and not any(
            commit.kind == WHOLE for commit in live_commits
        ):
            dfs.append(self.initial.select(*self.schema.names, lit("").alias("commit")))
            deltas = live_commits
        else:
            deltas = live_commits[1:]
        if not dfs:
            return create_literal_df(self.spark, [], self.schema)
        df = reduce(DataFrame.unionByName, dfs)
        return (self._apply(df, deltas) if deltas else df).select(*self.schema.names)

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        return self._commit(WHOLE, tag, df)

    def compact(self) -> None:
        """Compact the live commits into one snapshot so that reads open fewer files."""
        if any(commit.kind == CHANGE for commit in self._live_commits()):
            df = self.read()
            self.replace(df if self.partition_by else df.hint("rebalance"))

    def superseded(self) -> list[str]:
        """List folders the current version doesn't use: superseded commits and orphaned writes."""
        live_folders = {commit.folder for commit in self._live_commits()}
        return [
            self.folder / f"{subdir}/{name}"
            for subdir in ("rows", "keys")
            for name in self.folder.names(subdir)
            if name not in live_folders
        ]

    def _apply(self, df: DataFrame, deltas: Sequence[Commit]) -> DataFrame:
        """Merge-on-read hook: subclasses resolve `deltas` against the rows of all live commits."""
        return df

    def _commits(self) -> list[Commit]:
        """Return the cached commits, refreshing if another writer has claimed the next version."""
        if self._listed is None or self._is_claimed(
            _last_commit_number(self._listed) + 1
        ):
            self._listed = [
                Commit(*name.split("-", 3)) for name in self.folder.names("commits")
            ]
        return self._listed

    def _is_claimed(self, version: int) -> bool:
        return self.folder.exists(f"claims/{version}")

    def _live_commits(self, version: int | None = None) -> list[Commit]:
        commits = [
            c for c in self._commits() if version is None or int(c.number) <= version
        ]
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == WHOLE
        ]
        return commits[max(snapshot_indices, default=0) :]

    def _scan(
        self, subdir: str, schema: StructType, commits: Sequence[Commit]
    ) -> DataFrame:
        return (
            self.spark.read.schema(StructType([*schema, StructField("commit", TEXT)]))
            .option("basePath", self.folder / subdir)
            .load(
                [self.folder / f"{subdir}/{commit.folder}" for commit in commits],
                **self.reading,
            )
        )

    def _change(
        self, tag: str, df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not self.partition_by and len(self._live_commits()) > MAX_PENDING_CHANGES:
            self.compact()
        return self._commit(CHANGE, tag, df, keys_df)

    def _commit(
        self, kind: str, tag: str, df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not re.fullmatch(r"[\w.-]*", tag, re.ASCII):
            raise ValueError(
                f"a tag may hold only letters, digits, '.', '_' and '-': {tag!r}"
            )
        commits = self._commits()
        commit = next((commit for commit in commits if tag and commit.tag == tag), None)
        if commit is None:
            version = next(
                filterfalse(self._is_claimed, count(_last_commit_number(commits) + 1))
            )
            commit = Commit(f"{version:09d}", kind, uuid.uuid4().hex[:8], tag)
            self._write(commit, df.select(*self.schema.names), keys_df)
        return self._scan("rows", self.schema, [commit]).select(*self.schema.names)

    def _write(self, commit: Commit, df: DataFrame, keys_df: DataFrame | None) -> None:
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        with with_tuning(df.sparkSession):
            path = self.folder / f"rows/{commit.folder}"
            df.write.save(path, partitionBy=self.partition_by, **self.writing)
        if keys_df is not None:
            keys_df.write.parquet(self.folder / f"keys/{commit.folder}")
        if self._is_claimed(int(commit.number)):
            raise RuntimeError(
                f"another job changed {self.folder.path} meanwhile; run again"
            )
        self.folder.touch(f"claims/{int(commit.number)}")
        self.folder.touch(f"commits/{commit.name}")
        self._listed.append(commit)


def _last_commit_number(commits: Sequence[Commit]) -> int:
    return int(commits[-1].number) if commits else 0


class CsvTable(Table):
    """A table for external tools. Each version is a folder of CSV files, each with a header."""

    reading = {"format": "csv", **CSV_READING}
    writing = {"format": "csv", "header": "true", **CSV_DIALECT}

    @property
    def current_folder(self) -> str:
        return self.folder / f"rows/{self._commits()[-1].folder}"


class AppendTable(Table):
    """A table that supports appending rows."""

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        return self._change(tag, df)


class _TableWithKey(Table):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.key = key


class SummedTable(_TableWithKey):
    """A table of sums per key. Increments are appended and then aggregated on read."""

    def add(self, increments_df: DataFrame, tag: str = "") -> DataFrame:
        """Add one row of increments per key. Keys whose sums are all 0 are dropped on read."""
        return self._change(tag, increments_df)

    def _apply(self, df: DataFrame, deltas: Sequence[Commit]) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.key]
        sums_df = df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )
        return sums_df.where(
            reduce(operator.or_, (col(name) != 0 for name in value_columns))
        )


class KeyedTable(_TableWithKey):
    """A table with one row per key, using null-safe key comparison."""

    def upsert(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Upsert rows by key. The full table is rewritten only during occasional compaction."""
        return self._change(tag, df)

    def _apply(self, df: DataFrame, deltas: Sequence[Commit]) -> DataFrame:
        return top_n_per_group(df, 1, [desc("commit")], by=self.key)


class GroupedTable(_TableWithKey):
    """A table whose rows are replaced in whole groups, such as all rows of a router-day."""

    def replace_groups(self, groups_df: DataFrame, df: DataFrame) -> DataFrame:
        """Overwrite the groups in `groups_df` with `df`. Groups with no new rows become empty."""
        return self._change("", df, groups_df.select(*self.key))

    def groups_changed_since(self, version: int) -> DataFrame | None:
        """Return the group keys replaced after `version`, or None after a full overwrite."""
        newer_commits = [
            commit for commit in self._commits() if int(commit.number) > version
        ]
        if any(commit.kind == WHOLE for commit in newer_commits):
            return None
        return self._keys(newer_commits).select(*self.key).distinct()

    def _keys(self, deltas: Sequence[Commit]) -> DataFrame:
        return self._scan(
            "keys", StructType([self.schema[name] for name in self.key]), deltas
        )

    def _apply(self, df: DataFrame, deltas: Sequence[Commit]) -> DataFrame:
        keys_df = self._keys(deltas)
        key_conditions = [df[name].eqNullSafe(keys_df[name]) for name in self.key]
        is_superseded = reduce(
            operator.and_, key_conditions, df["commit"] < keys_df["commit"]
        )
        return df.join(keys_df, is_superseded, "left_anti")
