"""ORC storage of token ids for training data loaders that need parallel reads or random access.

``tokens`` holds one row per document, sorted by ascending document id across files. ORC compresses
the token ids with integer run-length encoding. Each stripe can be read by a separate task, and
min/max statistics and Bloom filters let lookups skip irrelevant row groups.
``manifest`` has one row per file. It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, xxhash64

from softbins.llm.ordering import sort_across_partitions
from softbins.llm.rows import text_or_empty
from softbins.llm.tasks import (
    distribute_file,
    local_file_path,
    map_column,
    map_partitions,
)
from softbins.llm.vocabulary import (
    TEXT_CHUNK_BYTES,
    Encoder,
    Vocabulary,
    read_vocabulary,
    bytes_to_token,
)
from softbins.operators.ordered import RunningAggregate, with_local_running_aggregates
from softbins.operators.pinned import materialize

_DOCUMENT_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class TokenStore:
    """Reader for a directory written by ``write_token_store``."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return one row per file: ``part, first_doc_id, last_doc_id, n_docs, n_tokens, start``."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def stripes(self) -> DataFrame:
        """Return the raw stored rows, where ``offset`` is a document's token offset within its ``part``."""
        return self.spark.read.schema(f"{_DOCUMENT_SCHEMA}, part int").orc(
            f"{self.path}/tokens"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, where ``start`` is the document's global token offset."""
        return self._with_starts(self.stripes())

    def lookup(self, doc_ids: Sequence[int]) -> DataFrame:
        """Return the documents with the given ids. Predicate pushdown skips non-matching row groups."""
        return self._with_starts(
            self.stripes().filter(col("doc_id").isin(list(doc_ids)))
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the documents overlapping the global token range ``[start, stop)``, trimmed to that range."""
        overlaps = expr(f"greatest(start, {start}L) < least(start + n_tokens, {stop}L)")
        first_part, last_part = (
            self.manifest().filter(overlaps).agg(F.min("part"), F.max("part")).first()
        )
        return (
            self._with_starts(
                self.stripes().filter(col("part").between(first_part, last_part))
            )
            .filter(overlaps)
            .selectExpr(
                "*",
                f"greatest(start, {start}L) AS cut",
                f"least(start + n_tokens, {stop}L) - cut AS n",
            )
            .selectExpr(
                "doc_id", "cut", "n", "slice(ids, int(cut - start + 1), int(n))"
            )
            .toDF("doc_id", "start", "n_tokens", "ids")
        )

    def _with_starts(self, stripes: DataFrame) -> DataFrame:
        joined = materialize(self.manifest().select("part", "start")).attach(
            stripes, ["part"], skewed=False
        )
        return joined.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    stripe_bytes: int = 2**24,
    index_stride: int = 1000,
) -> TokenStore:
    """Tokenize full texts with the ``tokenizers`` library, append ``end_id`` to each, and write a new store.

    Null and empty texts are encoded as just ``end_id``. Null document ids sort first. Rows with
    duplicate ids are all stored, ordered by a hash of their text. Empty input produces an empty
    store, and no other column is read. Roughly one file is written per shuffle partition.

    Args:
        stripe_bytes: ORC stripe size. A stripe is the unit read by one task.
        index_stride: Documents per row group, the unit read by a lookup. Must be at least 1000.
    """
    spark = docs.sparkSession
    vocabulary_file = distribute_file(
        spark, "vocabulary.json", read_vocabulary(tokenizer_path)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            ids = _library_encoder(vocabulary_file).encode(batch["text"], end_id)
            n_tokens = ids.value_lengths().to_numpy().astype(np.int64)
            offset = tokens_written + np.cumsum(n_tokens) - n_tokens
            tokens_written += n_tokens.sum()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "offset": offset,
                    "n_tokens": n_tokens,
                    "ids": ids,
                }
            )

    texts = docs.select(
        col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")
    )
    encoded = map_partitions(
        sort_across_partitions(texts, "doc_id", xxhash64("text")),
        encode_partition,
        _DOCUMENT_SCHEMA,
        TEXT_CHUNK_BYTES,
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded.withColumn("part", spark_partition_id()).write.options(**orc_options).orc(
        f"{path}/tokens"
    )

    store = TokenStore(spark, path)
    file_stats = (
        store.stripes()
        .groupBy("part")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    with_local_running_aggregates(
        file_stats, [], "part", start=RunningAggregate("sum", "n_tokens", "before")
    ).write.parquet(f"{path}/manifest")
    return store


def checksum(ids: Column | str = "ids") -> Column:
    """Compute the CRC-32 of each list of token ids, serialized as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.ListArray) -> pa.Array:
        id_arrays = np.split(
            id_lists.flatten().to_numpy().astype("<u4"),
            np.cumsum(id_lists.value_lengths())[:-1],
        )
        return pa.array(map(zlib.crc32, id_arrays), pa.int64())

    return map_column(ids, compute_checksums, "bigint")


@lru_cache(maxsize=1)
def _library_encoder(vocabulary_file: str) -> Encoder:
    """Return an encoder cached per worker process, so ``tokenizers`` runs BPE merges once for a recurring word."""
    vocabulary = Vocabulary(local_file_path(vocabulary_file).read_bytes())
    tokenize = vocabulary.tokenizer.model.tokenize

    def encode_words(words: list[bytes]) -> list[bytes]:
        return [
            array("i", [token.id for token in tokenize(bytes_to_token(word))]).tobytes()
            for word in words
        ]

    return Encoder(vocabulary, encode_words)
