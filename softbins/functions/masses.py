"""Map-side partial aggregation of fuzzy set memberships by group."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MASS_FIELDS = "feature int, set_id int, mass double"


def partial_masses(
    batches: Iterator[pa.RecordBatch],
    peaks: Mapping[int, np.ndarray],
    by: Sequence[str],
    max_cells: int,
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``by, group, weight, features`` rows into ``by, feature, set_id, mass`` sums for non-empty sets.

    ``group`` is a numeric surrogate key for the ``by`` columns. The buffer holds at most ``max_cells``
    sums (or one group's sums, if larger), so a group may be emitted as several partial results.
    """
    max_groups = max(max_cells // sum(map(len, peaks.values())), 1)
    slot_by_group, key_batches = {}, []
    sums = {
        feature: np.zeros((max_groups, len(feature_peaks)))
        for feature, feature_peaks in peaks.items()
    }
    for batch in (
        source.slice(start, max_groups)
        for source in batches
        for start in range(0, len(source), max_groups)
    ):
        groups, first_idx, group_idx = np.unique(
            batch["group"].to_numpy(), return_index=True, return_inverse=True
        )
        if (
            len(slot_by_group) + len(set(groups.tolist()).difference(slot_by_group))
            > max_groups
        ):
            yield from _flush_sums(sums, key_batches)
            slot_by_group, key_batches = {}, []
        n_buffered = len(slot_by_group)
        group_slots = np.array(
            [
                slot_by_group.setdefault(group, len(slot_by_group))
                for group in groups.tolist()
            ]
        )
        if len(slot_by_group) > n_buffered:
            key_batches.append(
                batch.select(by).take(first_idx[group_slots >= n_buffered])
            )
        vectors = (
            batch["features"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        row_slots = group_slots[group_idx]
        weights = batch["weight"].to_numpy()
        for feature in peaks.keys() & range(vectors.shape[1]):
            offsets = row_slots * len(peaks[feature])
            for set_id, degree in _adjacent_memberships(
                np.ascontiguousarray(vectors[:, feature]), peaks[feature]
            ):
                np.add.at(sums[feature].ravel(), offsets + set_id, degree * weights)
    if key_batches:
        yield from _flush_sums(sums, key_batches)


def _adjacent_memberships(
    values: np.ndarray, peaks: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return IDs and membership degrees of the sets peaking below and above each value, clamped to the outer sets."""
    insert_idx = np.searchsorted(peaks, values)
    lower = np.maximum(insert_idx - 1, 0)
    upper = np.minimum(insert_idx, len(peaks) - 1)
    low = peaks[lower]
    high = peaks[upper]
    in_range = lower < upper
    with np.errstate(all="ignore"):
        if not np.isfinite(peaks[-1] - peaks[0]):
            scale = np.where(np.isfinite(high - low), 1.0, 0.5)
            low, high, values = low * scale, high * scale, values * scale
        lower_degree = (high - values) / (high - low)
        upper_degree = (values - low) / (high - low)
    return [
        (lower, np.where(in_range, lower_degree, 1.0)),
        (upper, np.where(in_range, upper_degree, 0.0)),
    ]


def _flush_sums(
    sums: Mapping[int, np.ndarray], key_batches: list[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero sums with their group keys, and reset the sums to 0 in place."""
    group_keys = pa.concat_batches(key_batches)
    for feature, masses in sums.items():
        slots, set_ids = np.nonzero(masses[: len(group_keys)])
        yield (
            group_keys.take(slots)
            .append_column("feature", pa.array(np.full(len(slots), feature, np.int32)))
            .append_column("set_id", pa.array(set_ids.astype(np.int32)))
            .append_column("mass", pa.array(masses[slots, set_ids]))
        )
        masses[: len(group_keys)] = 0
