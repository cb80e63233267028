"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training uses every labelled text: each partition accumulates a language-by-bucket count matrix, and
Spark sums the matrices. The fixed-size log-probability matrix is broadcast. Texts are scored in
batches, without a shuffle, by multiplying their sparse n-gram counts with that matrix.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from softbins.llm.rows import pack_columns, text_or_empty, unpack
from softbins.llm.tasks import aggregate_partitions, map_column

UNDETERMINED = "und"

# Upper bound on the matrix size (64 MiB of counts). With more languages, each gets fewer buckets.
_MAX_CELLS = 2**23
_MAX_LANGUAGES = 2**13
_SPACE = ord(" ")
# A prime near 2**32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION = "struct<lang_pred: string, score: double>"
_SLAB_BYTES = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Attributes:
        languages: The learned languages in ascending order.
        log_priors: The logarithm of each language's share of the training rows.
        log_probabilities: A matrix with one row per language and one column per n-gram bucket.
        max_order: The maximum n-gram length in characters. All lengths from 1 up to this are used.
    """

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace ``lang_pred``, the most likely language, and ``score``, its posterior probability.

        Prediction uses only the text, without truncation. Ties resolve to the first language. A text
        that is null or has no letters gets ``und`` with score 0, as does every text if the model has
        no languages. All rows, including duplicates, and all other columns are preserved.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        prediction = map_column(
            text_or_empty(text),
            lambda texts: broadcast_model.value.predict(texts),
            _PREDICTION,
            _SLAB_BYTES,
        )
        predicted = pack_columns(docs, prediction=prediction)
        return unpack(
            predicted,
            lang_pred=col("prediction.lang_pred"),
            score=col("prediction.score"),
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred, score`` for a batch of non-null texts."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            encoded = _EncodedTexts.of(texts)
            log_joint = np.repeat(self.log_priors[:, None], len(encoded.rows), axis=1)
            for buckets, starts, stops in encoded.n_grams(
                self.max_order, self.log_probabilities.shape[1]
            ):
                bounds = np.column_stack([starts, stops]).ravel()
                for total, weights in zip(log_joint, self.log_probabilities):
                    total += np.add.reduceat(
                        weights.take(buckets), bounds, dtype=np.float64
                    )[::2] * (starts < stops)
            lang_indices[encoded.rows] = log_joint.argmax(axis=0)
            scores[encoded.rows] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        lang_names = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([lang_names, scores], ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    max_order: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the full text of every row with a non-null language, including duplicates.

    Texts are lowercased and padded with a space at each end, and each run of characters other than
    letters or combining marks collapses to one space. A text that is null or has no letters
    contributes only to its language's prior. Languages whose texts contain no letters are dropped,
    and an empty input produces a model with no languages.

    Args:
        max_order: The maximum n-gram length.
        bucket_bits: N-grams are hashed into ``2 ** bucket_bits`` buckets, or fewer if there are very many languages.
        smoothing: The additive smoothing constant applied to every bucket count.
    """
    if min(max_order, bucket_bits) < 1 or smoothing <= 0:
        raise ValueError("max_order, bucket_bits and smoothing must be positive")
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    ).dropna(subset="lang")
    rows_per_lang = dict(
        sorted(labelled.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    )
    if len(rows_per_lang) > _MAX_LANGUAGES:
        raise ValueError(
            f"column {lang} has more than {_MAX_LANGUAGES} values, so it can't hold languages"
        )
    languages = pa.array(rows_per_lang, pa.string())
    n_buckets = 2 ** min(
        bucket_bits, (_MAX_CELLS // max(len(rows_per_lang), 1)).bit_length() - 1
    )

    def add_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        lang_indices = pc.index_in(batch["lang"], languages).to_numpy()
        for lang_index in np.unique(lang_indices):
            encoded = _EncodedTexts.of(batch["text"].filter(lang_indices == lang_index))
            for buckets, starts, stops in encoded.n_grams(max_order, n_buckets):
                lengths = np.diff(
                    np.column_stack([starts, stops]).ravel(), append=len(buckets)
                )
                is_within_text = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
                counts[lang_index] += np.bincount(
                    buckets[: len(is_within_text)][is_within_text], minlength=n_buckets
                )

    counts = aggregate_partitions(labelled, add_counts, (len(rows_per_lang), n_buckets))
    has_ngrams = counts.any(axis=1)
    counts, n_rows = (
        counts[has_ngrams] + smoothing,
        np.array(list(rows_per_lang.values()))[has_ngrams],
    )
    return LanguageModel(
        languages.filter(has_ngrams).to_pylist(),
        np.log(n_rows / n_rows.sum()),
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
        max_order,
    )


class _EncodedTexts(NamedTuple):
    """Concatenated code points of the texts that contain a letter, with each text's row index and offset."""

    characters: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedTexts:
        decoded = [
            content.decode(errors="replace")
            for content in texts.cast(pa.binary()).to_pylist()
        ]
        rows = np.flatnonzero([any(map(str.isalpha, text)) for text in decoded])
        padded = [f" {decoded[row].lower()} " for row in rows]
        characters = _letter_translation_table().take(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        offsets = np.cumsum([0, *map(len, padded)])
        keep_mask = characters != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        return cls(
            characters[keep_mask],
            rows,
            offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
        )

    def n_grams(
        self, max_order: int, n_buckets: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield one sparse matrix per order, where text ``i`` has the n-grams ``buckets[starts[i]:stops[i]]``."""
        starts = self.offsets[:-1]
        length = len(self.characters) + 1
        characters = np.pad(self.characters, (0, max_order))
        hashes = np.ones(length, np.uint32)
        for shift in range(max_order):
            hashes = (
                hashes ^ (hashes >> np.uint32(15)) ^ characters[shift : shift + length]
            ) * _MULTIPLIER
            buckets = (hashes >> np.uint32(33 - n_buckets.bit_length())).astype(np.intp)
            yield buckets, starts, np.maximum(self.offsets[1:] - shift, starts)


@cache
def _letter_translation_table() -> np.ndarray:
    """Build a lookup table that keeps letters and combining marks and maps all other code points to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    keep_mask = np.fromiter(
        (
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(len(code_points))
        ),
        bool,
    )
    return np.where(keep_mask, code_points, np.uint32(_SPACE))
