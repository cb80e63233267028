"""Document-level statistics for quality filtering in any language with whitespace-separated words."""

from __future__ import annotations

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from softbins.llm.rows import text_or_empty
from softbins.llm.tasks import list_array, map_column

_PUNCTUATION = ".,;:'\"()-"
_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    set(string.punctuation) - set(_PUNCTUATION),
)
_BYTE_CLASSES = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _CLASSES], float
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_SHORT_WORD_BYTES = 3


class TextStatistics(NamedTuple):
    """Text quality features. Counts and lengths are log-scaled; the rest are ratios from 0 to 1."""

    n_words: float
    words_per_line: float
    word_length: float
    word_length_spread: float
    short_words: float
    repeated_words: float
    repeated_word_pairs: float
    doubled_words: float
    commonest_word: float
    repeated_lines: float
    finished_lines: float
    capitals: float
    digits: float
    punctuation: float
    symbols: float


def compute_statistics(content: bytes) -> TextStatistics:
    """Compute statistics for a UTF-8 encoded text. All values are 0 if it has no words."""
    words = content.split()
    if not words:
        return TextStatistics(*[0.0] * len(TextStatistics._fields))
    n = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    _, word_ids, counts = np.unique(
        np.fromiter(map(hash, words), np.int64, n),
        return_inverse=True,
        return_counts=True,
    )
    bigrams = np.sort(word_ids[:-1] * n + word_ids[1:])
    lines = list(filter(None, map(bytes.strip, content.splitlines())))
    mean_length = lengths.sum() / n
    byte_class_ratios = (
        _BYTE_CLASSES
        @ np.bincount(np.frombuffer(content, np.uint8), minlength=256)
        / len(content)
    )
    return TextStatistics(
        math.log1p(n),
        math.log1p(n / len(lines)),
        math.log1p(mean_length),
        math.log1p(math.sqrt(max(lengths @ lengths / n - mean_length**2, 0))),
        np.count_nonzero(lengths <= _SHORT_WORD_BYTES) / n,
        1 - len(counts) / n,
        np.count_nonzero(bigrams[:-1] == bigrams[1:]) / n,
        np.count_nonzero(word_ids[:-1] == word_ids[1:]) / n,
        (counts.max() - 1) / n,
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
        *byte_class_ratios,
    )


def text_statistics(text: str = "text") -> Column:
    """Return the result of ``compute_statistics`` as an array column. Nulls are treated as empty text."""

    def compute_features(texts: pa.Array) -> pa.Array:
        features = compute_batch_statistics(texts)
        return list_array(features.ravel(), np.full(len(features), features.shape[1]))

    return map_column(text_or_empty(text), compute_features, "array<double>")


def compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of statistics per text."""
    return np.array(
        [compute_statistics(content) for content in texts.cast(pa.binary()).to_pylist()]
    )
