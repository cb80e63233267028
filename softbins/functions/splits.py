"""Map-side computation of equal-frequency edges for an input split.

Each task tracks value counts per feature: the distinct values and their frequencies. These use about
as much memory as the split's size in Parquet, regardless of its row count.

Output rows are ``by, feature, values, counts``. If ``counts`` is null, the row holds a split's edges.
Otherwise it holds partial value counts that exceeded the task's memory budget, for Spark to merge and sort.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from softbins.functions.kernels import frequency_edges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIST_FIELDS = "feature int, values array<double>, counts array<bigint>"

# Buffered rows are merged into the value counts once they reach the task's memory budget divided by this.
_CHUNKS_PER_MEMORY_BUDGET = 16
_VALUE_COUNTS_OVERHEAD_BYTES = 400
_VALUES_PER_ROW = 2**18


class ValueCounts(NamedTuple):
    """Distinct finite values in ascending order, with their counts in the smallest dtype that fits."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> ValueCounts:
        """Count the occurrences of each finite value, treating -0.0 and 0.0 as equal."""
        distinct_values, counts = np.unique(
            values[np.isfinite(values)] + 0.0, return_counts=True
        )
        return cls(distinct_values, _downcast_counts(counts))

    @property
    def n_bytes(self) -> int:
        """Estimated memory usage in bytes."""
        return _VALUE_COUNTS_OVERHEAD_BYTES + self.values.nbytes + self.counts.nbytes

    def plus(self, other: ValueCounts) -> ValueCounts:
        """Return these value counts merged with ``other``."""
        if not len(self.values):
            return other
        idx = np.searchsorted(self.values, other.values)
        is_new = self.values.take(idx, mode="clip") != other.values
        sums = _downcast_counts(
            np.where(is_new, 0, self.counts.take(idx, mode="clip")).astype(np.uint64)
            + other.counts
        )
        counts = self.counts.astype(np.promote_types(self.counts.dtype, sums.dtype))
        counts[idx[~is_new]] = sums[~is_new]
        return ValueCounts(
            np.insert(self.values, idx[is_new], other.values[is_new]),
            np.insert(counts, idx[is_new], sums[is_new]),
        )


class _GroupState(NamedTuple):
    """A group's key (a single ``by, n_bins`` row) and its per-feature value counts."""

    key: pa.Table
    tallies: list[ValueCounts]


def edges_or_value_counts(
    batches: Iterator[pa.RecordBatch],
    by: Sequence[str],
    skipped: Sequence[int],
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield edges or partial value counts for one input split's ``by, n_bins, features`` rows.

    The input vectors exclude the ``skipped`` features. If the value counts exceed ``max_bytes`` in
    total, they are flushed before more rows are added.
    """
    groups: dict[str, _GroupState] = {}
    is_complete = True
    for chunk in _buffer_batches(batches, max_bytes // _CHUNKS_PER_MEMORY_BUDGET):
        if (
            sum(
                value_counts.n_bytes
                for group in groups.values()
                for value_counts in group.tallies
            )
            > max_bytes
        ):
            is_complete = False
            yield from _lists(groups.values(), skipped, is_complete)
            groups.clear()
        _accumulate_rows(groups, chunk, [*by, "n_bins"])
    yield from _lists(groups.values(), skipped, is_complete)


def partial_counts(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Sum the last column, grouped by all other columns, within each chunk of about ``max_bytes``."""
    for chunk in _buffer_batches(batches, max_bytes):
        *key_cols, weight_col = temp_cols = [str(i) for i in range(chunk.num_columns)]
        sums = (
            chunk.rename_columns(temp_cols)
            .group_by(key_cols, use_threads=False)
            .aggregate([(weight_col, "sum")])
        )
        yield from sums.select([*key_cols, f"{weight_col}_sum"]).rename_columns(
            chunk.column_names
        ).to_batches(_VALUES_PER_ROW)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _accumulate_rows(
    groups: dict[str, _GroupState], chunk: pa.Table, key_cols: list[str]
) -> None:
    vectors = pc.list_flatten(chunk["features"]).to_numpy().reshape(len(chunk), -1)
    indexed = chunk.select(key_cols).append_column("row", [np.arange(len(chunk))])
    grouped = indexed.group_by(key_cols, use_threads=False).aggregate([("row", "list")])
    # Look up groups by the repr of their key, since NaN doesn't equal itself.
    for i, (key_repr, row_list) in enumerate(
        zip(map(repr, grouped.select(key_cols).to_pylist()), grouped["row_list"])
    ):
        row_idx = row_list.values.to_numpy()
        new_counts = (ValueCounts.of(column[row_idx]) for column in vectors.T)
        if key_repr not in groups:
            groups[key_repr] = _GroupState(
                grouped.select(key_cols).take([i]), list(new_counts)
            )
            continue
        feature_counts = groups[key_repr].tallies
        for feature, value_counts in enumerate(new_counts):
            feature_counts[feature] = feature_counts[feature].plus(value_counts)


def _lists(
    groups: Iterable[_GroupState], skipped: Sequence[int], is_complete: bool
) -> Iterator[pa.RecordBatch]:
    for key, feature_counts in groups:
        indexed = zip(
            (feature for feature in count() if feature not in skipped), feature_counts
        )
        if is_complete:
            n_bins = key["n_bins"][0].as_py()
            yield from _to_record_batches(
                key,
                [
                    (feature, frequency_edges(*value_counts, n_bins), None)
                    for feature, value_counts in indexed
                ],
            )
            continue
        for feature, (values, counts) in indexed:
            for start in range(0, len(values), _VALUES_PER_ROW):
                chunk = slice(start, start + _VALUES_PER_ROW)
                yield from _to_record_batches(
                    key,
                    [
                        (
                            feature,
                            values[chunk].astype(np.float64),
                            counts[chunk].astype(np.int64),
                        )
                    ],
                )


def _to_record_batches(
    key: pa.Table, rows: list[tuple[int, np.ndarray, np.ndarray | None]]
) -> list[pa.RecordBatch]:
    table = key.take(np.zeros(len(rows), np.int64))
    column_types = {
        "feature": pa.int32(),
        "values": pa.list_(pa.float64()),
        "counts": pa.list_(pa.int64()),
    }
    for i, (name, data_type) in enumerate(column_types.items()):
        table = table.append_column(name, pa.array([row[i] for row in rows], data_type))
    return table.drop_columns("n_bins").to_batches()


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))
