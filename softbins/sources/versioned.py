"""Versioned tables with idempotent writes."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from softbins.session import resolve
from softbins.sources.tables import write_table

BATCHES_PER_SNAPSHOT = 16

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as ``version=N/attempt=ID`` folders on any file system that Spark supports.

    Each attempt writes to a new folder and is committed by adding a marker file. Nothing is
    overwritten or deleted, so readers never see a partial version and a crash loses no data. A
    version may hold a full snapshot, appended rows or changed rows; use the matching read method.
    """

    spark: SparkSession
    path: str

    def versions(self) -> dict[int, str]:
        """Return a mapping from each committed version to its folder."""
        return self._find("*")

    def folder_of(self, version: int) -> str | None:
        """Return the folder of a version, or None if it has not been committed."""
        return self._find(str(version)).get(version)

    def newest_folder(self) -> str:
        """Return the latest version's folder, for data that isn't a single Parquet table, such as a saved model."""
        committed = self._require("*")
        return committed[max(committed)]

    def write_once(self, write_fn: Callable[[str], object], version: int = 0) -> str:
        """Write a version with ``write_fn`` unless it is already committed, and return its folder."""
        folder = self.folder_of(version)
        if folder is None:
            with self._attempt(version) as folder:
                write_fn(folder)
        return folder

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield an output folder and commit it as the next version if the block succeeds."""
        with self._attempt(max(self.versions(), default=-1) + 1) as folder:
            yield folder

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the latest snapshot and return a DataFrame that reads it back."""
        with self.next_version() as folder:
            return write_table(df, folder)

    def count_consecutive(self) -> int:
        """Count the versions without listing them all, assuming they are consecutive from 0."""
        upper_bound = 1
        while self.folder_of(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda version: not self.folder_of(version),
        )

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as Parquet under the given version unless it is already committed."""
        self.write_once(df.write.parquet, version)

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Read a single version, by default the latest."""
        committed = self._require("*" if version is None else str(version))
        return self.spark.read.parquet(committed[max(committed)])

    def history(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, by default all, with a ``version`` column."""
        committed = self._require(
            "*" if versions is None else f"{{{','.join(map(str, versions))}}}"
        )
        return (
            self.spark.read.option("basePath", self.path)
            .parquet(*committed.values())
            .drop("attempt")
        )

    def current(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest record for each key."""
        return _get_latest_records(self.history(), keys)

    @contextmanager
    def _attempt(self, version: int) -> Iterator[str]:
        folder = f"{self.path}/version={version}/attempt=a{uuid.uuid4().hex}"
        yield folder
        file_system, marker = resolve(self.spark, f"{folder}/{_COMMIT_MARKER}")
        file_system.create(marker).close()

    def _require(self, pattern: str) -> dict[int, str]:
        committed = self._find(pattern)
        if not committed:
            raise FileNotFoundError(
                f"nothing has been committed to {self.path}/version={pattern}"
            )
        return committed

    def _find(self, pattern: str) -> dict[int, str]:
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        file_system, marker_glob = resolve(
            self.spark, f"{escaped_path}/version={pattern}/attempt=*/{_COMMIT_MARKER}"
        )
        folders = (
            status.getPath().getParent().toString()
            for status in file_system.globStatus(marker_glob) or ()
        )
        return {
            int(folder.split("/")[-2].removeprefix("version=")): folder
            for folder in sorted(folders)
        }


@dataclass(frozen=True)
class ChangeLog:
    """A keyed table built from consecutive batches of upserts, numbered from 0.

    Changes are compacted into a snapshot every ``BATCHES_PER_SNAPSHOT`` batches, so reading the
    current table takes one snapshot and fewer than that many batches, however long the stream has run.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    @property
    def changes(self) -> VersionedTable:
        """The versioned table that holds each batch's changed rows."""
        return VersionedTable(self.spark, self.path)

    def compact(self, batch_id: int) -> None:
        """Write any missing snapshots if this committed batch completes a snapshot interval."""
        n_snapshots_due, remainder = divmod(batch_id + 1, BATCHES_PER_SNAPSHOT)
        if not remainder:
            for version in range(self._snapshots.count_consecutive(), n_snapshots_due):
                self._snapshots.commit(
                    self._after(version, (version + 1) * BATCHES_PER_SNAPSHOT), version
                )

    def current(self) -> DataFrame:
        """Return the latest record for each key."""
        return self._after(
            self._snapshots.count_consecutive(),
            max(self.changes.count_consecutive(), 1),
        )

    @property
    def _snapshots(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}_snapshots")

    def _after(self, n_snapshots: int, n_batches: int) -> DataFrame:
        uncompacted_batches = range(n_snapshots * BATCHES_PER_SNAPSHOT, n_batches)
        if not uncompacted_batches:
            return self._snapshots.snapshot(n_snapshots - 1)
        df = self.changes.history(uncompacted_batches)
        if n_snapshots:
            df = df.unionByName(
                self._snapshots.snapshot(n_snapshots - 1).withColumn("version", lit(-1))
            )
        return _get_latest_records(df, self.keys)


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [column for column in df.columns if column not in (*keys, "version")]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_cols), "version").alias("newest"))
        .select(*keys, "newest.*")
    )
