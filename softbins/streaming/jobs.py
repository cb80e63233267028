"""Structured Streaming job definitions.

Each job stores its tables and checkpoints in one folder. ``writers`` defines the queries to pass to
``start`` or ``process_available_data``, and the other methods read their output so far. Every sink
is idempotent and skips replayed batches, so a job restarts without losing or duplicating rows.
No job sets a watermark, because late rows and late duplicates must still be handled exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    count,
    count_distinct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from softbins.functions.dates import utc_day
from softbins.model import FuzzyModel
from softbins.operators.contingency import ContingencyTable, assign_bins, count_cells
from softbins.operators.grid import Grid
from softbins.operators.membership import (
    interval_masses,
    list_sets,
    interval_to_set_masses,
)
from softbins.operators.pinned import materialize
from softbins.operators.profile import feature_ranges
from softbins.operators.search import partition_cores
from softbins.operators.validation import rejected_rows, usable_rows
from softbins.operators.values import feature_values
from softbins.sources import text
from softbins.sources.versioned import ChangeLog, VersionedTable

_TALLIES_SCHEMA = (
    "file_id bigint, status string, label double, n bigint, n_nonzero bigint"
)


def deduplicate_stream(stream_df: DataFrame, row_id: str) -> DataFrame:
    """Deduplicate a stream by ``row_id``, regardless of how late duplicates arrive.

    Streaming deduplication sends all rows with the same id to one task and has no partial
    aggregation step, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[row_id]), batch[row_id]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [row_id]
    )


@dataclass(frozen=True)
class StreamJob:
    """Base class that provides a streaming job's output folder and sinks."""

    spark: SparkSession
    folder: str

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def _writer(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        return stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )

    def _append(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        return (
            self._writer(stream_df, name)
            .format("parquet")
            .option("path", f"{self.folder}/{name}")
        )

    def _publish(
        self,
        stream_df: DataFrame,
        name: str,
        output_mode: str,
        then: Callable[[int], object] | None = None,
    ) -> DataStreamWriter:
        """Build a writer that commits each micro-batch of an aggregation as a version of table ``name``."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._table(name).folder_of(batch_id) is None:
                self._table(name).commit(batch_df, batch_id)
            else:
                # A replayed batch must be recomputed for the state store to advance.
                batch_df.write.format("noop").mode("append").save()
            if then is not None:
                then(batch_id)

        return (
            self._writer(stream_df, name)
            .outputMode(output_mode)
            .foreachBatch(commit_batch)
        )


@dataclass(frozen=True)
class LibsvmIngest(StreamJob):
    """Ingests a stream of LibSVM lines into the ``vectors``, ``quarantine`` and ``tallies`` tables."""

    num_features: int

    def writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        """Build the ingestion writer for a stream of ``file_id, raw_line``."""
        parsed_df = text.parse_libsvm(lines, self.num_features)
        return [self._writer(parsed_df, "ingest").foreachBatch(self._store)]

    def vectors(self) -> DataFrame:
        """Return the valid lines as ``file_id, label, features``."""
        return self._table("vectors").history().drop("version")

    def quarantine(self) -> DataFrame:
        """Return the invalid lines as ``raw_line, file_id, reason``."""
        return self._table("quarantine").history().drop("version")

    def file_report(self) -> DataFrame:
        """Return per-file counts of lines by status, distinct classes and non-zero entries."""
        status_counts = (
            F.sum(when(col("status") == status, col("n")).otherwise(0)).alias(
                f"n_{status}"
            )
            for status in (text.GOOD, text.BAD, text.SKIPPED)
        )
        n_classes = count_distinct("label").cast("int").alias("n_classes")
        n_nonzero = zeroifnull(F.sum("n_nonzero")).alias("n_nonzero")
        counts_table = self._table("tallies")
        counts_df = (
            counts_table.history()
            if counts_table.versions()
            else self.spark.createDataFrame([], _TALLIES_SCHEMA)
        )
        return counts_df.groupBy("file_id").agg(*status_counts, n_classes, n_nonzero)

    def _store(self, parsed_df: DataFrame, batch_id: int) -> None:
        n_nonzero = array_size(array_remove("features", 0.0))
        counts_df = parsed_df.groupBy("file_id", "status", "label").agg(
            count("*").alias("n"), F.sum(n_nonzero).alias("n_nonzero")
        )
        parsed_df.persist()
        try:
            self._table("vectors").commit(text.vectors(parsed_df), batch_id)
            self._table("quarantine").commit(
                text.get_invalid_lines(parsed_df), batch_id
            )
            self._table("tallies").commit(counts_df, batch_id)
        finally:
            parsed_df.unpersist()


@dataclass(frozen=True)
class RunningRanges(StreamJob):
    """Maintains per-group feature ranges in the ``ranges`` table, writing only changed rows."""

    num_features: int
    by: Sequence[str] = ()

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Build the writer for a stream of labelled rows. Rows with a null in any ``by`` column are dropped."""
        valid_df = usable_rows(stream_df, self.num_features).dropna(
            subset=list(self.by)
        )
        ranges_df = feature_ranges(feature_values(valid_df, self.by), self.by)
        return [self._publish(ranges_df, "ranges", "update", then=self._log.compact)]

    def ranges(self) -> DataFrame:
        """Return the current ranges as ``by, feature, n_rows, min_value, max_value``."""
        return self._log.current()

    @property
    def _log(self) -> ChangeLog:
        return ChangeLog(self.spark, self._table("ranges").path, [*self.by, "feature"])


@dataclass(frozen=True)
class RunningCounts(StreamJob):
    """Maintains bin-by-class counts in the ``counts`` table, deduplicating redelivered rows."""

    num_features: int
    grid: Grid
    row_id: str

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Build the ``counts`` and ``quarantine`` writers for a stream of labelled rows."""
        valid_df = usable_rows(stream_df, self.num_features).select(
            self.row_id, "label", "features"
        )
        binned_df = assign_bins(
            feature_values(deduplicate_stream(valid_df, self.row_id)), self.grid
        )
        return [
            self._publish(count_cells(binned_df), "counts", "complete"),
            self._append(rejected_rows(stream_df, self.num_features), "quarantine"),
        ]

    def counts(self) -> DataFrame:
        """Return the current non-empty contingency table cells as ``feature, bin, label, n``."""
        return self._table("counts").snapshot()


@dataclass(frozen=True)
class RunningFit(StreamJob):
    """Refits a full model from running counts after each batch and publishes it to the ``models`` table."""

    num_features: int
    grid: Grid
    min_instances_ratio: float = 0.0

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Build the writer for a stream of labelled rows."""
        binned_df = assign_bins(
            feature_values(usable_rows(stream_df, self.num_features)), self.grid
        )
        return [
            self._publish(
                count_cells(binned_df), "counts", "complete", then=self._refit
            )
        ]

    def model(self, version: int | None = None) -> FuzzyModel:
        """Return the model published after the given batch, by default the latest."""
        return FuzzyModel(self._table("models").snapshot(version))

    def _refit(self, batch_id: int) -> None:
        table = ContingencyTable(self.grid, self._table("counts").snapshot(batch_id))
        self._table("models").commit(
            partition_cores(table, self.min_instances_ratio), batch_id
        )


@dataclass(frozen=True)
class Discretizer(StreamJob):
    """Deduplicates incoming rows and appends each value's highest-membership set to the ``sets`` table.

    A model fitted per group can be large. It is applied per micro-batch so that, above the
    broadcast limit, each batch's hot keys can be detected and only those are salted.
    """

    num_features: int
    model: FuzzyModel
    row_id: str

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Build the ``sets`` and ``quarantine`` writers for a stream of unlabelled rows."""
        valid_df = usable_rows(stream_df, self.num_features, labeled=False)
        deduplicated_df = deduplicate_stream(
            valid_df.select(self.row_id, *self.model.by, "features"), self.row_id
        )
        return [
            self._writer(deduplicated_df, "sets").foreachBatch(self._apply),
            self._append(
                rejected_rows(stream_df, self.num_features, labeled=False), "quarantine"
            ),
        ]

    def strongest_sets(self) -> DataFrame:
        """Return all results written so far as the row id plus ``feature, set_id, membership``."""
        return self._table("sets").history().drop("version")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            # count() runs the deduplication once and advances its state, even for a replayed batch.
            batch_df.persist().count()
            self._table("sets").commit(
                self.model.strongest_sets(batch_df, [self.row_id]), batch_id
            )
        finally:
            batch_df.unpersist()


@dataclass(frozen=True)
class DailySetMass(StreamJob):
    """Maintains the distribution of readings over fuzzy sets for each UTC day.

    A reading is late if its ``received_at`` is more than ``allowed_delay`` after its
    ``observed_at``. This depends only on the row, so arrival order does not affect the result.
    """

    num_features: int
    sets: Grid
    row_id: str
    allowed_delay: timedelta = timedelta(days=7)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Build the ``masses`` writer and a ``set_aside`` writer for late, undated and invalid rows."""
        delay_micros = unix_micros("received_at") - unix_micros("observed_at")
        is_late = delay_micros > self.allowed_delay // timedelta(microseconds=1)
        validated_df = usable_rows(
            stream_df, self.num_features, labeled=False
        ).withColumn(
            "reason", when(col("observed_at").isNull(), "undated").when(is_late, "late")
        )
        on_time_df = validated_df.filter(col("reason").isNull()).select(
            self.row_id, utc_day("observed_at").alias("observed_day"), "features"
        )
        values_df = feature_values(
            deduplicate_stream(on_time_df, self.row_id), ["observed_day"]
        )
        rejected_df = validated_df.filter(col("reason").isNotNull()).unionByName(
            rejected_rows(stream_df, self.num_features, labeled=False)
        )
        return [
            self._publish(
                interval_masses(values_df, self.sets, ["observed_day"]),
                "masses",
                "update",
                then=self._log.compact,
            ),
            self._append(rejected_df, "set_aside"),
        ]

    def masses(self) -> DataFrame:
        """Return ``observed_day, feature, set_id, n_points, mass`` for every set on each day with readings."""
        group_cols = ["observed_day", "feature"]
        intervals_df = materialize(self._log.current()).df
        daily_counts_df = intervals_df.groupBy(*group_cols).agg(
            F.sum("n").alias("n_points")
        )
        daily_sets_df = daily_counts_df.join(list_sets(self.sets), "feature")
        masses_df = daily_sets_df.join(
            interval_to_set_masses(intervals_df, group_cols),
            [*group_cols, "set_id"],
            "left",
        )
        return masses_df.select(
            *group_cols, "set_id", "n_points", zeroifnull("mass").alias("mass")
        )

    @property
    def _log(self) -> ChangeLog:
        return ChangeLog(
            self.spark, self._table("masses").path, ["observed_day", "feature", "bin"]
        )
