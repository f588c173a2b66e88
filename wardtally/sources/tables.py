"""Parquet tables with atomic, idempotent writes.

Each write goes to its own directory, ``commit=<number>-<token>``, and is committed by creating an
empty marker file under ``_commits``. A failed write leaves no marker and is ignored. Nothing is
renamed, overwritten or deleted, so the protocol is also safe on object stores. A table supports
one writer at a time; ``compact`` may run concurrently with it.
"""

import re
import uuid
from dataclasses import dataclass
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from wardtally.schemas import empty_dataframe, require_schema
from wardtally.sources import storage

BATCH_LABEL_PREFIX = "batch-"

# How a commit affects existing rows. Commits with the same number apply in this order.
_WRITE_MODES = _ADDS_ROWS, _REPLACES_DAYS, _REPLACES_ALL, _COMPACTS_DAYS = (
    "rows",
    "days",
    "all",
    "span",
)
_NO_DAY = "none"


class _Commit(NamedTuple):
    """A committed write. Its fields, joined by dots, form the marker file name."""

    name: str
    effect: str
    first_day: str
    last_day: str
    label: str

    @property
    def number(self) -> int:
        return int(self.name.partition("-")[0])

    @property
    def span(self) -> set[date]:
        """All dates from ``first_day`` to ``last_day``, inclusive."""
        if self.first_day == _NO_DAY:
            return set()
        first = date.fromisoformat(self.first_day)
        last = date.fromisoformat(self.last_day)
        return set(
            map(date.fromordinal, range(first.toordinal(), last.toordinal() + 1))
        )

    @property
    def marker(self) -> str:
        return f"_commits/{'.'.join(self)}"


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at ``path`` with a declared schema.

    If ``keys`` is set, reads return the latest row for each key. ``day`` names a date column to
    partition by. Frequently updated tables can set ``compact_after`` to compact into one directory
    after that many writes; with ``day``, compaction starts at the earliest partition they touched.

    Writes take a ``label``, an idempotency key that identifies their content, such as a
    micro-batch. A write whose label is already committed is a no-op.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    day: str | None = None
    compact_after: int | None = None
    # Writes one file per small date partition and splits large ones, at the cost of a shuffle.
    rebalances: bool = True

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def written(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``, regardless of later commits."""
        commits = [commit for commit in self._commits() if commit.label == label]
        return self._read(commits, self._folders(commits, date.min, date.max), None)

    def read(
        self,
        first_day: date = date.min,
        last_day: date = date.max,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, pruning partitions outside the date range before listing.

        The range and ``where`` are applied before deduplicating by key, so if a row matches them,
        all newer rows for that key must match too.
        """
        commits = _filter_active_commits(self._commits())
        return self._read(commits, self._folders(commits, first_day, last_day), where)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, _ADDS_ROWS, label)

    def upsert(
        self, df: DataFrame, label: str | None = None, keep: Column | None = None
    ) -> None:
        """Upsert ``df`` by key, writing a tombstone to delete each key where ``keep`` is false."""
        if keep is not None:
            df = df.withColumn("withdrawn", ~keep)
        self.append(df, label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, _REPLACES_ALL, label)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``."""
        self._write(df, _REPLACES_DAYS, None)

    def compact(self) -> None:
        """Compact the table into one directory, so readers open fewer files."""
        self._compact(date.min, date.max, _REPLACES_ALL)

    def compact_days(self, first_day: date, last_day: date = date.max) -> None:
        """Compact only the partitions in the given date range.

        Keyed tables do not accept ``last_day``, as a key's newer rows may be in later partitions.
        """
        if not self.day or (self.keys and last_day != date.max):
            raise ValueError(
                "compacting by day needs days, and with keys all from the first on"
            )
        self._compact(first_day, last_day, _COMPACTS_DAYS)

    def _compact_if_due(self, commits: list[_Commit]) -> None:
        appends = list(
            takewhile(lambda commit: commit.effect == _ADDS_ROWS, reversed(commits))
        )
        if not self.compact_after or len(appends) < self.compact_after:
            return
        if not self.day:
            self.compact()
        elif days := set().union(*(commit.span for commit in appends)):
            self.compact_days(min(days))

    def _compact(self, first_day: date, last_day: date, mode: str) -> None:
        commits = _filter_active_commits(self._commits())
        paths = self._folders(commits, first_day, last_day)
        if len(paths) > 1:
            # Partial compaction must retain tombstones to mask rows in the untouched partitions.
            read_fn = self._read if mode == _REPLACES_ALL else self._newest
            # Reuse the number of the last compacted commit, so later commits stay active.
            self._commit(read_fn(commits, paths, None), commits[-1].number, mode, None)

    def _write(self, df: DataFrame, mode: str, label: str | None) -> None:
        if label is not None and not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"a label takes only letters, digits, '_' and '-': {label!r}"
            )
        commits = self._commits()
        if all(commit.label != label for commit in commits):
            # Compact first, so a job that stops after this commit can still read it separately.
            self._compact_if_due(commits)
            self._commit(df, commits[-1].number + 1 if commits else 1, mode, label)

    def _commit(
        self, df: DataFrame, commit_number: int, mode: str, label: str | None
    ) -> None:
        commit_name = f"{commit_number:010d}-{uuid.uuid4().hex[:12]}"
        if self.keys and "withdrawn" not in df.columns:
            df = df.withColumn("withdrawn", lit(False))
        df = require_schema(df, self._file_schema)
        if self.day and self.rebalances:
            df = df.hint("rebalance", self.day)
        df.write.parquet(self._folder(commit_name), partitionBy=self.day)
        days = sorted(map(str, self._days(commit_name))) or [_NO_DAY]
        commit = _Commit(commit_name, mode, days[0], days[-1], label or commit_name)
        storage.create_file(self.spark, f"{self.path}/{commit.marker}")

    def _read(
        self, commits: list[_Commit], paths: list[str], where: Column | None
    ) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        df = self._newest(commits, paths, where)
        return require_schema(
            df.filter(~col("withdrawn")) if self.keys else df, self.schema
        )

    def _newest(
        self, commits: list[_Commit], paths: list[str], where: Column | None
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{self._file_schema}, commit string")
        df = reader.option("basePath", self.path).parquet(*paths)
        if where is not None:
            df = df.filter(where)
        if self.keys and len(commits) > 1:
            latest_first = Window.partitionBy(*self.keys).orderBy(desc("commit"))
            df = df.withColumn("commit", row_number().over(latest_first)).filter(
                "commit = 1"
            )
        return df

    def _folders(
        self, commits: list[_Commit], first_day: date, last_day: date
    ) -> list[str]:
        if not self.day:
            return [self._folder(commit.name) for commit in commits]
        paths, replaced_days = [], set()
        for commit in reversed(commits):
            commit_dir = self._folder(commit.name)
            scan_days = {
                day for day in commit.span if first_day <= day <= last_day
            } - replaced_days
            if scan_days and scan_days == commit.span:
                paths.append(commit_dir)
            elif scan_days:
                days = sorted(scan_days & self._days(commit.name))
                paths += [f"{commit_dir}/{self.day}={day}" for day in days]
            if scan_days and commit.effect in (_REPLACES_DAYS, _COMPACTS_DAYS):
                replaced_days |= self._days(commit.name)
        return paths

    @property
    def _file_schema(self) -> str:
        return f"{self.schema}, withdrawn boolean" if self.keys else self.schema

    def _folder(self, commit_name: str) -> str:
        return f"{self.path}/commit={commit_name}"

    def _days(self, commit_name: str) -> set[date]:
        names = (
            storage.list_names(self.spark, self._folder(commit_name))
            if self.day
            else []
        )
        return {
            date.fromisoformat(name.partition("=")[2]) for name in names if "=" in name
        }

    def _commits(self) -> list[_Commit]:
        return _list_commits(self.spark, self.path)


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a table, even one with no committed writes."""
    names = storage.list_names(spark, path)
    return any(name == "_commits" or name.startswith("commit=") for name in names)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the rows read back from it."""
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
    table = StoredTable(df.sparkSession, path, schema)
    table.replace(df)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written to ``path`` by ``publish``."""
    return spark.read.parquet(get_published_dir(spark, path))


def get_published_dir(spark: SparkSession, path: str) -> str:
    """Return the latest published snapshot's plain Parquet directory, for external readers."""
    commits = _filter_active_commits(_list_commits(spark, path))
    if [commit.effect for commit in commits] != [_REPLACES_ALL]:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return f"{path}/commit={commits[0].name}"


def list_expired_paths(spark: SparkSession, path: str) -> list[str]:
    """List the obsolete commit directories and markers that a retention policy can delete.

    A marker is retained while its label can be replayed: indefinitely for a label chosen by a
    job, and until the next batch is committed for a micro-batch label.
    """
    commits = _list_commits(spark, path)
    batches = [
        commit for commit in commits if commit.label.startswith(BATCH_LABEL_PREFIX)
    ]
    expirable = {
        *batches[:-1],
        *(commit for commit in commits if commit.label == commit.name),
    }
    superseded = sorted(set(commits) - set(_filter_active_commits(commits)))
    dirs = [f"{path}/commit={commit.name}" for commit in superseded]
    return dirs + [
        f"{path}/{commit.marker}" for commit in superseded if commit in expirable
    ]


def _list_commits(spark: SparkSession, path: str) -> list[_Commit]:
    """List all commits, oldest first. A compaction sorts after the commit with the same number."""
    markers = storage.list_names(spark, f"{path}/_commits")
    commits = [_Commit(*marker.split(".")) for marker in markers if marker[0].isdigit()]
    # Deduplicate concurrent attempts at the same write, such as from a zombie job, by label.
    commits = {commit.label: commit for commit in reversed(commits)}.values()
    return sorted(
        commits, key=lambda commit: (commit.number, _WRITE_MODES.index(commit.effect))
    )


def _filter_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits not fully superseded by later ones, oldest first."""
    active_commits, compacted_days = [], set()
    for commit in reversed(commits):
        if commit.effect == _REPLACES_ALL:
            return [commit, *reversed(active_commits)]
        if not (compacted_days and commit.span <= compacted_days):
            active_commits.append(commit)
        if commit.effect == _COMPACTS_DAYS:
            compacted_days |= commit.span
    return active_commits[::-1]
