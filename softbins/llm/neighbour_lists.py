"""Per-task steps of the neighbour search: generate candidates within groups and merge them into neighbour lists.

Each row holds either all of a vector's candidates from one group or its entire neighbour list. Cosine
similarities are computed on quantized sketches, and a similarity of at least ``reach`` is a possible link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from softbins.llm.tasks import list_array
from softbins.llm.vectors import dequantize_unit_vectors

CANDIDATE_SCHEMA = "node bigint, others array<bigint>, cosines array<float>"
NEIGHBOUR_LIST_SCHEMA = """node bigint, neighbours array<struct<other: bigint, cosine: float, is_new: boolean, may_link: boolean>>,
    bar float, is_crowded boolean, has_new_link boolean, weakest_link float"""
# Admission threshold (``bar``) for a list with spare capacity. It is lower than any cosine similarity.
NO_THRESHOLD = -2.0

_ENTRY_DTYPE = np.dtype(
    [("node", np.int64), ("other", np.int64), ("cosine", np.float32), ("is_new", bool)]
)
_MAX_COSINES = 2**20
_BUFFER_BYTES = 2**22


@dataclass(frozen=True)
class NeighbourListPolicy:
    """Keeps the top ``shortest`` neighbours, doubling a list's capacity up to ``longest`` while possible links fill it."""

    reach: float
    shortest: int
    longest: int

    def offers(
        self, members: pa.StructArray, group_sizes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidates that meet each member's ``bar`` threshold, within consecutive groups of distinct members."""
        nodes = members.field("node").to_numpy()
        thresholds = members.field("bar").to_numpy().astype(np.float32)
        vectors = dequantize_unit_vectors(members.field("sketch"))
        starts = np.cumsum(group_sizes) - group_sizes
        for size in np.unique(group_sizes[group_sizes > 1]):
            groups = starts[group_sizes == size][:, None] + np.arange(size)
            for chunk in np.array_split(
                groups, min(groups.size * size // _MAX_COSINES + 1, len(groups))
            ):
                yield self._offers(
                    nodes[chunk], vectors[chunk], thresholds[chunk].ravel()
                )

    def offers_in_groups(
        self, batches: Iterator[pa.RecordBatch], buffer_bytes: int = _BUFFER_BYTES
    ) -> Iterator[pa.RecordBatch]:
        """Apply ``offers`` to members sorted by ``group``. A group may span batches and contain duplicate members."""
        for members in filter(len, _rebatch_by_group(batches, buffer_bytes)):
            group = members["group"].to_numpy()
            node = members["node"].to_numpy()
            order = np.lexsort((node, group))
            distinct = order[
                np.append(True, (np.diff(group) != 0) | (np.diff(node[order]) != 0))
            ]
            group_sizes = np.unique(group[distinct], return_counts=True)[1]
            yield from self.offers(
                members.take(distinct).to_struct_array(), group_sizes
            )

    def merged(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge ``CANDIDATE_SCHEMA`` rows with an added ``is_new`` column into neighbour lists.

        Rows must be sorted by node. A node may have any number of rows.
        """
        pending = np.empty(0, _ENTRY_DTYPE)
        for batch in batches:
            lengths = batch["others"].value_lengths().to_numpy()
            node, is_new = (
                np.repeat(batch[c].to_numpy(zero_copy_only=False), lengths)
                for c in ("node", "is_new")
            )
            other, cosine = (
                batch[c].flatten().to_numpy() for c in ("others", "cosines")
            )
            entries = self._best(
                np.concatenate(
                    [
                        pending,
                        np.rec.fromarrays([node, other, cosine, is_new], _ENTRY_DTYPE),
                    ]
                )
            )
            complete, pending = np.split(
                entries, [np.searchsorted(entries["node"], node[-1])]
            )
            yield self._lists(complete)
        yield self._lists(pending)

    def _offers(
        self, nodes: np.ndarray, vectors: np.ndarray, thresholds: np.ndarray
    ) -> pa.RecordBatch:
        """Compute candidates for equal-sized groups stacked along the first axis of ``nodes`` and ``vectors``."""
        size = nodes.shape[1]
        cosines = vectors @ np.ascontiguousarray(vectors.mT)
        cosines[:, np.arange(size), np.arange(size)] = -np.inf
        cosines = cosines.reshape(-1, size)
        k = min(self.longest, size)
        top_k = np.sort(np.partition(cosines, size - k)[:, -k:])
        cutoffs = np.maximum.reduce(
            [
                np.minimum(top_k[:, -min(self.shortest, k)], self.reach),
                top_k[:, 0],
                thresholds,
            ]
        )
        row, column = np.divmod(np.flatnonzero(cosines >= cutoffs[:, None]), size)
        # Near-duplicates share a sketch, so ties are common. Cap them at the maximum list capacity.
        ties = np.flatnonzero(cosines[row, column] == cutoffs[row])
        excess_ties = ties[
            np.arange(len(ties)) - np.searchsorted(row[ties], row[ties]) >= self.longest
        ]
        row = np.delete(row, excess_ties)
        column = np.delete(column, excess_ties)
        unique_rows, lengths = np.unique(row, return_counts=True)
        others = nodes[row // size, column]
        candidate_cosines = cosines[row, column]
        columns = [
            nodes.ravel()[unique_rows],
            list_array(others, lengths),
            list_array(candidate_cosines, lengths),
        ]
        return pa.record_batch(columns, ["node", "others", "cosines"])

    def _best(self, entries: np.ndarray) -> np.ndarray:
        """Deduplicate each node's entries, sort them by descending similarity and truncate to the list's capacity.

        An existing neighbour that reappears as a candidate is not marked as new.
        """
        entries = entries[
            np.lexsort((entries["is_new"], entries["other"], entries["node"]))
        ]
        entries = entries[
            np.append(
                True, (np.diff(entries["node"]) != 0) | (np.diff(entries["other"]) != 0)
            )
        ]
        entries = entries[np.lexsort((-entries["cosine"], entries["node"]))]
        starts, lengths, _, capacity = self._measure(entries)
        return entries[np.arange(len(entries)) < np.repeat(starts + capacity, lengths)]

    def _measure(self, entries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's start offset, entry count, number of possible links and list capacity."""
        _, starts, lengths = np.unique(
            entries["node"], return_index=True, return_counts=True
        )
        n_links = np.add.reduceat(
            entries["cosine"] >= self.reach, starts, dtype=np.int64
        )
        doublings = (
            np.ceil(np.log2((n_links + 1) / self.shortest)).clip(0).astype(np.int64)
        )
        return (
            starts,
            lengths,
            n_links,
            np.minimum(self.shortest << doublings, self.longest),
        )

    def _lists(self, entries: np.ndarray) -> pa.RecordBatch:
        starts, lengths, n_links, capacity = self._measure(entries)
        fields = {name: entries[name].copy() for name in ("other", "cosine", "is_new")}
        cosine = fields["cosine"]
        fields["may_link"] = cosine >= self.reach
        return pa.record_batch(
            {
                "node": entries["node"][starts],
                "neighbours": list_array(
                    pa.record_batch(fields).to_struct_array(), lengths
                ),
                "bar": np.where(
                    lengths == capacity, cosine[starts + lengths - 1], NO_THRESHOLD
                ),
                "is_crowded": n_links == self.longest,
                "has_new_link": np.logical_or.reduceat(
                    fields["is_new"] & fields["may_link"], starts
                ),
                "weakest_link": pa.array(
                    cosine[starts + n_links - 1], mask=n_links == 0
                ),
            }
        )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``group`` into batches of about ``buffer_bytes`` that end on group boundaries."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= buffer_bytes:
            combined = pa.concat_batches(buffered)
            group = combined["group"].to_numpy()
            last_group_start = np.searchsorted(group, group[-1])
            yield combined.slice(0, last_group_start)
            buffered = [combined.slice(last_group_start)]
    if buffered:
        yield pa.concat_batches(buffered)
