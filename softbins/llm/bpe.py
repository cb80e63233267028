"""Byte-pair encoding (BPE) and decoding, using a precompiled lexicon of frequent words.

Spark computes word counts over the corpus. The most frequent words are encoded once and compiled
into a minimal transducer, which each executor memory-maps. Other words are encoded on the fly, so
token ids match the ``tokenizers`` library regardless of the lexicon's contents.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from softbins.llm.rows import pack_columns, text_or_empty, unpack
from softbins.llm.tasks import (
    CHUNK_BYTES,
    distribute_file,
    list_array,
    local_file_path,
    map_column,
    map_partitions,
    iter_chunks,
)
from softbins.llm.transducer import MAX_WORD_BYTES, Transducer, compile_transducer
from softbins.llm.vocabulary import (
    TEXT_CHUNK_BYTES,
    Encoder,
    Vocabulary,
    read_vocabulary,
    bytes_to_token,
    token_to_bytes,
)
from softbins.operators.pinned import stage_as_parquet


class BpeMerger:
    """Applies a vocabulary's BPE merges to a word, lowest rank first and leftmost first on ties."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        model = json.loads(vocabulary.tokenizer.to_str())["model"]
        token_ids = model["vocab"]
        self._merges = {
            (token_ids[a], token_ids[b]): (rank, token_ids[a + b])
            for rank, (a, b) in enumerate(model["merges"])
        }
        byte_tokens = [bytes_to_token(bytes([byte])) for byte in range(256)]
        self._inner = [token_ids[token] for token in byte_tokens]
        self._final = [token_ids[token + vocabulary.word_end] for token in byte_tokens]

    def __call__(self, word: bytes) -> list[int]:
        """Encode an n-byte word as token ids in O(n log n), using a heap over a linked list."""
        get_merge = self._merges.get
        symbols = [
            None,
            *map(self._inner.__getitem__, word[:-1]),
            self._final[word[-1]],
            None,
        ]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
            if merge
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_merge((symbols[pos], symbols[right])) is not merge:
                continue
            symbols[pos], symbols[right] = merge[1], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if merge := get_merge((symbols[left], symbols[next_pos[left]])):
                    heapq.heappush(heap, (merge, left))
        return [symbol for symbol in symbols if symbol is not None]


@dataclass(frozen=True)
class Codec:
    """A BPE codec backed by a vocabulary and a lexicon of ``n_words``, both distributed to executors."""

    vocabulary_file: str
    lexicon_file: str
    n_words: int

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Tokenize each text into an ``ids`` column, without adding tokens, truncating or padding.

        Special tokens that appear literally in the text map to their ids. All rows are preserved,
        including duplicates. Null or empty text produces no ids. Only the text column is read, and
        an existing ``ids`` column is replaced.
        """
        ids = map_column(
            text_or_empty(text),
            lambda texts: _build_encoder(self).encode(texts),
            "array<int>",
            TEXT_CHUNK_BYTES,
        )
        return docs.withColumn("ids", ids)

    def decode(
        self, docs: DataFrame, ids: str = "ids", readable: bool = False
    ) -> DataFrame:
        """Add or replace a ``decoded`` column, matching ``tokenizers`` with special tokens kept.

        If the tokenizer file has no decoder, tokens are joined by spaces; set ``readable`` to get the
        normalized words instead. Null and unknown ids are skipped, and a null list is treated as empty.
        """
        return docs.withColumn(
            "decoded",
            map_column(ids, lambda id_lists: self._texts(id_lists, readable), "string"),
        )

    def round_trip(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Encode and decode in the same worker process, so the ids are serialized only once.

        All rows are preserved, including duplicates, and text is never truncated. Null or empty text
        produces empty ``ids`` and ``decoded``. Existing columns with those names are replaced.
        """

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = _build_encoder(self).encode(texts)
            decoded = pa.concat_arrays(
                [self._texts(chunk, False) for chunk in iter_chunks(ids, CHUNK_BYTES)]
            )
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        result = map_column(
            text_or_empty(text),
            encode_and_decode,
            "struct<ids: array<int>, decoded: string>",
            TEXT_CHUNK_BYTES,
        )
        return unpack(
            pack_columns(docs, result=result),
            ids=col("result.ids"),
            decoded=col("result.decoded"),
        )

    def _texts(self, id_lists: pa.ListArray, readable: bool) -> pa.Array:
        token_bytes, separator = _decoding_table(self.vocabulary_file, readable)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        unknown_indices = np.flatnonzero((ids < 0) | (ids >= len(token_bytes)))
        n_unknown = np.diff(
            np.searchsorted(unknown_indices, np.cumsum(lengths)), prepend=0
        )
        joined = pc.binary_join(
            list_array(
                token_bytes.take(np.delete(ids, unknown_indices)), lengths - n_unknown
            ),
            separator,
        )
        return pa.array(
            [content.decode(errors="replace") for content in joined.to_pylist()],
            pa.string(),
        )


def compile_codec(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    text: str = "text",
    max_words: int = 2**17,
) -> Codec:
    """Build a codec with a lexicon of up to ``max_words`` recurring words. The lexicon may be empty."""
    spark = docs.sparkSession
    vocabulary_json = read_vocabulary(tokenizer_path)
    merger = BpeMerger(Vocabulary(vocabulary_json))
    vocabulary_file = distribute_file(spark, "vocabulary.json", vocabulary_json)
    words = _frequent_words(
        docs.select(text_or_empty(text).alias("text")), vocabulary_file, max_words
    )
    lexicon = compile_transducer({word: merger(word) for word in words})
    return Codec(
        vocabulary_file, distribute_file(spark, "lexicon.bin", lexicon), len(words)
    )


def _frequent_words(
    texts: DataFrame, vocabulary_file: str, max_words: int
) -> list[bytes]:
    """Return the most frequent words, using the lowest count cutoff that selects at most ``max_words``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _vocabulary(vocabulary_file).words(batch["text"])
            yield pa.record_batch({"word": words.distinct, "n": words.counts()})

    partial_counts = map_partitions(
        texts, count_words, "word binary, n bigint", TEXT_CHUNK_BYTES
    )
    totals = (
        partial_counts.filter(length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    counts = stage_as_parquet(totals.filter("n > 1"))
    histogram = (
        counts.groupBy("n").count().orderBy(desc("n")).limit(max_words).toArrow()
    )
    cutoffs = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_words
    ]
    return (
        counts.filter(col("n") >= int(cutoffs[-1])).toArrow()["word"].to_pylist()
        if len(cutoffs)
        else []
    )


@lru_cache(maxsize=1)
def _vocabulary(vocabulary_file: str) -> Vocabulary:
    return Vocabulary(local_file_path(vocabulary_file).read_bytes())


@lru_cache(maxsize=1)
def _build_encoder(codec: Codec) -> Encoder:
    vocabulary = _vocabulary(codec.vocabulary_file)
    lexicon = Transducer(local_file_path(codec.lexicon_file))
    merger = BpeMerger(vocabulary)

    def encode_words(words: list[bytes]) -> list[bytes]:
        return [
            ids or array("i", merger(word)).tobytes()
            for word, ids in zip(words, lexicon.look_up(words))
        ]

    return Encoder(vocabulary, encode_words)


@lru_cache(maxsize=2)
def _decoding_table(vocabulary_file: str, readable: bool) -> tuple[pa.Array, bytes]:
    """Return the decoded bytes for each token id and the separator used to join tokens."""
    vocabulary = _vocabulary(vocabulary_file)
    tokens = list(
        map(
            vocabulary.tokenizer.id_to_token,
            range(vocabulary.tokenizer.get_vocab_size()),
        )
    )
    if vocabulary.decoder not in (None, "ByteLevel"):
        raise ValueError(f"the decoder {vocabulary.decoder} isn't supported")
    if not (vocabulary.decoder or readable):
        return pa.array(tokens, pa.binary()), b" "
    token_bytes = [
        (
            token.encode()
            if token.encode() in vocabulary.special_ids
            else token_to_bytes(token)
        )
        for token in tokens
    ]
    if readable and (word_end := vocabulary.word_end.encode()):
        token_bytes = [
            content.removesuffix(word_end) + b" " * content.endswith(word_end)
            for content in token_bytes
        ]
    return pa.array(token_bytes, pa.binary()), b""
