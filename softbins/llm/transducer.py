"""A minimal acyclic finite-state transducer mapping words to token ids (Mihov and Maurel, 2001).

Each arc emits the remaining id prefix common to all words that pass through it. Equivalent states
are deduplicated, so words share suffixes as well as prefixes. The automaton is serialized as one
integer array, which all processes on a machine can memory-map from the same file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby, pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np

from softbins.llm.tasks import ranges

MAX_WORD_BYTES = 64

# Word terminator. This byte never occurs in valid UTF-8.
_END_OF_WORD = b"\xff"
_N_LABELS = 256

_Arc = tuple[int, tuple[int, ...], int]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a lexicon to the ``Transducer`` file format. Words must be UTF-8 and at most ``MAX_WORD_BYTES`` long."""
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple[int, ...]]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            arc_entries = list(group)
            output_prefix = (
                arc_entries[0][1]
                if len(arc_entries) == 1
                else commonprefix([ids for _, ids in arc_entries])
            )
            arcs.append(
                (
                    label,
                    output_prefix[n_emitted:],
                    (
                        0
                        if label in _END_OF_WORD
                        else build_state(arc_entries, depth + 1, len(output_prefix))
                    ),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(
        sorted((word + _END_OF_WORD, tuple(ids)) for word, ids in lexicon.items()), 0, 0
    )
    keys = [
        state * _N_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for _, _, target in chain.from_iterable(states)]
    outputs = [output for _, output, _ in chain.from_iterable(states)]
    offsets = np.cumsum([0, *map(len, outputs)]).tolist()
    return np.array(
        [
            start_state,
            len(keys),
            *keys,
            *targets,
            *offsets,
            *chain.from_iterable(outputs),
        ],
        "<i4",
    ).tobytes()


class Transducer:
    """A compiled, memory-mapped transducer with arcs sorted by state and label."""

    def __init__(self, path: Path) -> None:
        data = np.asarray(np.memmap(path, "<i4", "r"))
        self.start, self.n_arcs = map(int, data[:2])
        sections = np.split(
            data[2:], [self.n_arcs, 2 * self.n_arcs, 3 * self.n_arcs + 1]
        )
        self._keys, self._targets, self._offsets, self._ids = sections

    def look_up(self, words: Sequence[bytes]) -> list[bytes | None]:
        """Return each word's ids as int32 bytes, or ``None`` if it isn't accepted. Vectorized across words."""
        if not words or not self.n_arcs:
            return [None] * len(words)
        labels = np.frombuffer(_END_OF_WORD.join(words) + _END_OF_WORD, np.uint8)
        lengths = np.fromiter(map(len, words), np.int64) + 1
        starts = np.cumsum(lengths) - lengths
        arc_path = np.full(len(labels), -1)
        positions = starts
        states = np.full(len(words), self.start, np.int32)
        while len(positions):
            lookup_keys = states * _N_LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, lookup_keys), self.n_arcs - 1)
            has_arc = self._keys[arcs] == lookup_keys
            arc_path[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END_OF_WORD[0])
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        n_emitted = np.where(
            arc_path < 0, 0, self._offsets[arc_path + 1] - self._offsets[arc_path]
        )
        emitted = (
            self._ids[ranges(self._offsets[arc_path], n_emitted)]
            .astype(np.int32)
            .tobytes()
        )
        bounds = pairwise(
            [0, *(4 * np.cumsum(np.add.reduceat(n_emitted, starts))).tolist()]
        )
        accepted = (arc_path[starts + lengths - 1] >= 0).tolist()
        return [
            emitted[begin:end] if is_accepted else None
            for (begin, end), is_accepted in zip(bounds, accepted)
        ]
