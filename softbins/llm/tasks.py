"""Helpers for distributing vectorized code to executors and running it on size-limited batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from softbins.session import max_tasks, unique_temp_path, resolve

# Approximate input size per kernel call. Kernels use many times their input size in memory.
CHUNK_BYTES = 2**20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: WeakSet = WeakSet()


def distribute_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Distribute a file to every executor and return the name to pass to ``local_file_path``."""
    uri = _publish(spark, name, content)
    spark.sparkContext.addFile(uri)
    return uri.rpartition("/")[2]


def local_file_path(name: str) -> Path:
    """Return the local path of a distributed file."""
    return Path(SparkFiles.get(name))


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those that start later.

    Also limit the Arrow batch size unless the session already does. With Spark's default, a batch
    of texts can use hundreds of megabytes off-heap across the JVM and Python, including buffer growth.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "7m")
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    spark.sparkContext.addPyFile(
        _publish(spark, f"{_PACKAGE_DIR.name}.zip", buffer.getvalue())
    )
    _prepared_contexts.add(spark.sparkContext)


def iter_chunks[Batch: (pa.Array, pa.RecordBatch)](
    batch: Batch, chunk_bytes: int
) -> Iterator[Batch]:
    """Yield consecutive non-empty slices, each either at most ``chunk_bytes`` or a single row."""
    if len(batch) > 1 and batch.nbytes > chunk_bytes:
        yield from iter_chunks(batch.slice(0, len(batch) // 2), chunk_bytes)
        yield from iter_chunks(batch.slice(len(batch) // 2), chunk_bytes)
    elif len(batch):
        yield batch


def map_column(
    column: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a column in chunks. It must return one value per input value."""
    prepare_workers(SparkSession.active())

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(kernel, _chunk_batches(batches, chunk_bytes))

    return arrow_udf(apply_kernel, result_type)(column)


def map_partitions(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Run ``kernel`` with ``mapInArrow``, splitting input batches into size-limited chunks."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: kernel(_chunk_batches(batches, chunk_bytes)), schema
    )


def sum_partitions(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``kernel`` to every chunk and sum the resulting fixed-shape arrays."""
    return aggregate_partitions(
        rows, lambda batch, total: np.add(total, kernel(batch), out=total), shape
    )


def aggregate_partitions(
    rows: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], object],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate each partition's chunks in place into a fixed-shape array, then sum the arrays in Spark."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(batch, total)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = map_partitions(
        rows, aggregate_partition, "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result


def meet(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``kernel`` to each group. Group sizes must be bounded.

    Groups are expensive to process for their size, so they are explicitly repartitioned across all
    tasks to prevent size-based partition coalescing.
    """
    prepare_workers(left.sparkSession)
    n_tasks = max_tasks(left.sparkSession)
    left_grouped, right_grouped = (
        df.toDF(*df.columns).repartition(n_tasks, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        lambda left_table, right_table: kernel(left_table, right_table), schema
    )


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _chunk_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterator[Batch], chunk_bytes: int
) -> Iterator[Batch]:
    for batch in batches:
        yield from iter_chunks(batch, chunk_bytes)
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()


def _publish(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a new file to the shared temp directory and return its URI, which ends in ``name``."""
    file_system, path = resolve(spark, f"{unique_temp_path(spark, 'file')}-{name}")
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(path).toString()
