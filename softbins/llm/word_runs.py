"""Split texts into runs of words that may contain frequent phrases.

A phrase is never more frequent than any of its bigrams (adjacent word pairs). Texts can therefore be
split at infrequent bigrams without changing the count of any word or frequent phrase. Most long
n-grams occur only once, and this prunes them before the shuffle.

Bigrams are counted by hash, and the frequent ones are recorded in a bounded-size bitset. Hash
collisions only cause false positives, which cost time but do not affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from softbins.llm.tasks import CHUNK_BYTES, list_array, map_partitions, iter_chunks
from softbins.operators.pinned import materialize_as_table
from softbins.session import Limits, max_tasks

_LETTER, _BLANK, _STOP = range(3)
# _BLANK bytes delimit words. _STOP bytes also delimit segments, and phrases never span segments.
_BYTE_CLASSES = bytes(
    _STOP if byte in b".,;:!?\n\v\f\r" else _BLANK if byte in b" \t" else _LETTER
    for byte in range(256)
)

# Small enough to compress well in a shuffle, yet large enough for the bigrams of 10**13 words.
_HASH_BITS = 40
# Hashes that differ only in this many low bits are shuffled as one row.
_TAIL_BITS = 25
_PAIRS_PER_BUFFER = 2**22
_BITS_PER_FREQUENT_PAIR = 32
_HASH_WEIGHTS = np.random.default_rng(0).integers(
    0, 2**64, 64, np.uint64
) | np.uint64(1)
_CHUNK_BYTES = 2**18


class _TokenizedTexts(NamedTuple):
    """A batch of texts split into words, with the word bytes stored contiguously in ``letters``."""

    letters: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    opens_piece: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        buffer = b".".join([b"", *raw_texts, b""]).lower()
        byte_classes = np.frombuffer(buffer.translate(_BYTE_CLASSES), np.uint8)
        is_letter = byte_classes == _LETTER
        starts, ends = (
            (np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1).reshape(-1, 2).T
        )
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _STOP))
        ] = True
        n_words = np.diff(
            np.searchsorted(
                starts, np.cumsum([0, *(len(text) + 1 for text in raw_texts)])
            )
        )
        return cls(
            np.frombuffer(buffer, np.uint8)[is_letter],
            np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32),
            np.repeat(np.arange(len(raw_texts)), n_words),
            is_segment_start[:-1],
        )

    def pair_hashes(self, seeds: np.ndarray) -> np.ndarray:
        """Hash each bigram that lies within a segment, using the seed of its text."""
        starts = self.offsets[:-1]
        second_word_idx = np.flatnonzero(~self.opens_piece)
        pos_in_word = np.arange(len(self.letters), dtype=np.int32) - np.repeat(
            starts, np.diff(self.offsets)
        )
        word_hashes = np.add.reduceat(
            _HASH_WEIGHTS.take(pos_in_word & (len(_HASH_WEIGHTS) - 1)) * self.letters,
            starts,
        )
        word_hashes ^= word_hashes >> np.uint64(32)
        hashes = (
            word_hashes[second_word_idx - 1] * _HASH_WEIGHTS[0]
            + word_hashes[second_word_idx] * _HASH_WEIGHTS[1]
        )
        hashes += seeds.view(np.uint64)[self.text[second_word_idx]]
        return (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)

    def strings(self) -> pa.StringArray:
        return pa.StringArray.from_buffers(
            len(self.text), pa.py_buffer(self.offsets), pa.py_buffer(self.letters)
        )


def word_runs(texts: DataFrame, min_count: int) -> DataFrame:
    """Split ``lang, text`` into ``lang, words`` runs without breaking phrases that occur at least ``min_count`` times.

    All words are kept, with A to Z lowercased. Words are delimited by spaces and tabs, and a run never
    crosses a line break or any of ``.,;:!?``. Neither input column may be null.
    """
    seeded_df = texts.select("lang", "text", xxhash64("lang").alias("seed"))
    broadcast_bitset = texts.sparkSession.sparkContext.broadcast(
        _frequent_pair_bitset(seeded_df.drop("lang"), min_count)
    )

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _TokenizedTexts.of(batch["text"])
            bit_idx = words.pair_hashes(batch["seed"].to_numpy()) & (
                64 * len(broadcast_bitset.value) - 1
            )
            is_run_start = words.opens_piece.copy()
            is_run_start[~words.opens_piece] = (
                broadcast_bitset.value[bit_idx >> 6] >> (bit_idx & 63)
            ) & 1 == 0
            run_starts = np.flatnonzero(is_run_start)
            runs = pa.ListArray.from_arrays(
                np.append(run_starts, len(is_run_start)).astype(np.int32),
                words.strings(),
            )
            yield pa.record_batch(
                {"lang": batch["lang"].take(words.text[run_starts]), "words": runs}
            )

    return map_partitions(
        seeded_df, split_into_runs, "lang string, words array<string>", _CHUNK_BYTES
    )


def _pair_counts(
    seeded_df: DataFrame, load_pairs: int = _PAIRS_PER_BUFFER
) -> DataFrame:
    """Count bigram hashes as ``pair, n``. Each buffer is pre-aggregated, so frequent bigrams cause no skew."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            _TokenizedTexts.of(batch["text"]).pair_hashes(batch["seed"].to_numpy())
            for batch in batches
        )
        for buffer in _buffer_arrays(hashes, load_pairs):
            pairs, counts = np.unique(buffer, return_counts=True)
            prefixes, lengths = np.unique(pairs >> _TAIL_BITS, return_counts=True)
            list_columns = (
                list_array(column.astype(np.int32), lengths)
                for column in (pairs % 2**_TAIL_BITS, counts)
            )
            yield from iter_chunks(
                pa.record_batch([prefixes, *list_columns], ["head", "tail", "n"]),
                CHUNK_BYTES,
            )

    return (
        map_partitions(
            seeded_df,
            count_pairs,
            "head bigint, tail array<int>, n array<int>",
            _CHUNK_BYTES,
        )
        .repartition(max_tasks(seeded_df.sparkSession), "head")
        .selectExpr("head", "n", "posexplode(tail) AS (pos, tail)")
        .groupBy("head", "tail")
        .agg(expr("sum(n[pos]) AS n"))
        .selectExpr(f"shiftleft(head, {_TAIL_BITS}) + tail AS pair", "n")
    )


def _buffer_arrays(
    arrays: Iterator[np.ndarray], flush_size: int
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for array in filter(len, arrays):
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= flush_size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _frequent_pair_bitset(seeded_df: DataFrame, min_count: int) -> np.ndarray:
    """Build a bitset of all frequent bigram hashes, as an int64 array whose length is a power of two."""
    frequent_pairs = materialize_as_table(
        _pair_counts(seeded_df).filter(col("n") >= min_count).select("pair")
    )
    # Each 64-bit cell collected to the driver takes 16 bytes, including its index.
    max_cells = Limits.of(seeded_df.sparkSession).broadcast_bytes // 16
    n_cells = 2 ** (
        min(
            frequent_pairs.n_rows * _BITS_PER_FREQUENT_PAIR // 64, max_cells // 2
        ).bit_length()
    )
    nonzero_cells = (
        frequent_pairs.df.groupBy(
            expr(f"shiftright(pair, 6) % {n_cells}").alias("cell")
        )
        .agg(expr("bit_or(shiftleft(1L, int(pair % 64))) AS bits"))
        .toArrow()
    )
    frequent_pairs.release()
    bitset = np.zeros(n_cells, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset
