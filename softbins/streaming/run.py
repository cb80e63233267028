"""Start streaming jobs and backfill them from stored data."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from softbins.session import is_local
from softbins.sources.versioned import VersionedTable

_MAX_FILES_PER_BATCH = 1000
_QUERY_START_LOCK = threading.Lock()

# Deduplication state grows with the stream, so use RocksDB unless the session configures another store.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writers: Iterable[DataStreamWriter], **trigger: Any
) -> list[StreamingQuery]:
    """Start a job's queries with a trigger such as ``processingTime="1 minute"``."""
    defaults = dict(_STATE_STORE_CONFIG)
    if is_local(spark):
        # Adaptive query execution can't coalesce a stateful query's partitions, and each opens a state store.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    queries = []
    with _session_defaults(spark, defaults):
        try:
            for writer in writers:
                queries.append(
                    (writer.trigger(**trigger) if trigger else writer).start()
                )
        except Exception:
            _stop_queries(queries)
            raise
    return queries


def process_available_data(
    spark: SparkSession, writers: Iterable[DataStreamWriter]
) -> None:
    """Run a job until it has processed all available data, then stop it."""
    queries = start(spark, writers, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        _stop_queries(queries)


def replay_table(
    spark: SparkSession, path: str, schema: str, staging_path: str, n_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of ``n_batches`` micro-batches, or more if the table is large.

    A table with enough files is read in place. Otherwise it is first partitioned into ``staging_path``.
    """
    source_df = spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    n_files = len(source_df.inputFiles())
    if n_files < max(n_batches, 2):
        batched_df = source_df.withColumn(
            "lot", pmod(monotonically_increasing_id(), lit(n_batches))
        )
        writer = (
            source_df.write
            if source_df.isEmpty()
            else batched_df.write.partitionBy("lot")
        )
        path = VersionedTable(spark, staging_path).write_once(writer.parquet)
        reader = reader.option("recursiveFileLookup", True)
        n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return reader.option(
        "maxFilesPerTrigger", get_files_per_batch(n_files, n_batches)
    ).parquet(path)


def get_files_per_batch(n_files: int, n_batches: int) -> int:
    """Return a capped number of files per micro-batch that gives at least ``n_batches`` batches if possible."""
    return min(max(n_files // n_batches, 1), _MAX_FILES_PER_BATCH)


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = _MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream text files from a folder and its subfolders as ``raw_line, file_name, file_id``.

    Files in a ``file_id=N`` subfolder are parts of file N. Other files use a hash of their path as the id.
    """
    reader = spark.readStream.schema("raw_line string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = col("_metadata.file_path")
    partition_value = regexp_extract(path, "/file_id=([^/]+)/[^/]*$", 1)
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        "raw_line",
        "_metadata.file_name",
        when(partition_value == "", xxhash64(path))
        .otherwise(partition_value.try_cast("bigint"))
        .alias("file_id"),
    )


@contextmanager
def _session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys, so that queries copy them at startup."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _stop_queries(queries: Iterable[StreamingQuery]) -> None:
    for query in queries:
        query.stop()
