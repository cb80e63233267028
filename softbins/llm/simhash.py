"""Near-duplicate text detection with SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so it scales to any number of exact duplicates.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from softbins.llm.bk_trees import BITS, hamming_links
from softbins.llm.components import connected_components
from softbins.llm.rows import pack_columns, text_or_empty, unpack
from softbins.llm.tasks import map_column
from softbins.operators.pinned import (
    MaterializedTable,
    materialize,
    materialize_as_table,
    stage_as_parquet,
)
from softbins.session import Limits

_SEED = 42
# The largest chunk that cannot overflow the 16-bit counters.
_MAX_SHINGLES_PER_CHUNK = 2**16 - 1


def fingerprint(text: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting repeats.
    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms one shingle. Nulls and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [
            _majority_bits(content, shingle_words)
            for content in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.packbits(bits).view(np.int64))

    return map_column(text_or_empty(text), compute_fingerprints, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, fingerprint, component_id, group_size`` per input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. The search is exact. Null and
    empty texts all fall in one group. Duplicate rows are preserved. Rows with null ids are grouped
    too, but are ignored when choosing ``component_id``. Empty input returns no rows, and no other
    column is read.
    """
    fingerprints = stage_as_parquet(
        docs.select(
            col(doc_id).alias("doc_id"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    grouped = _find_duplicate_groups(fingerprints, "doc_id", max_distance).attach(
        fingerprints, ["fingerprint"], "left"
    )
    return grouped.selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(leader, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of ``near_duplicate_groups``.

    The retained row has the group's smallest id, or a null id if all ids are null. Exact duplicate
    rows are also deduplicated.
    """
    row_key = struct(
        isnull(doc_id).alias("is_nameless"),
        col(doc_id).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
    )
    fingerprints = stage_as_parquet(
        docs.select(
            row_key.alias("identity"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    duplicate_keys = materialize(
        _find_duplicate_groups(fingerprints, "identity", max_distance)
        .attach(fingerprints, ["fingerprint"])
        .groupBy("identity", expr("identity = leader").alias("leads"))
        .count()
        .filter("NOT leads OR count > 1"),
        n_repeated_leaders=count_if("leads"),
        n_hot=count_if(col("count") > Limits.of(docs.sparkSession).task_rows),
    )
    # Every repeated key is counted in duplicate_keys, so detecting hot keys needs no second scan of the texts.
    flagged = duplicate_keys.attach(
        pack_columns(docs, identity=row_key),
        ["identity"],
        "left",
        skewed=duplicate_keys.stats["n_hot"] > 0,
    )
    deduplicated = flagged.filter("leads IS NULL")
    if duplicate_keys.stats["n_repeated_leaders"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("leads").dropDuplicates(["identity"])
        )
    return unpack(deduplicated)


def _majority_bits(content: bytes, shingle_words: int) -> np.ndarray:
    words = content.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, _MAX_SHINGLES_PER_CHUNK):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + i : start + i + _MAX_SHINGLES_PER_CHUNK]
                    for i in range(width)
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return 2 * bit_counts > n_shingles


def _find_duplicate_groups(
    fingerprints: DataFrame, id_column: str, max_distance: int
) -> MaterializedTable:
    """Return ``fingerprint, leader, group_size`` for multi-row groups, where ``leader`` is the minimum ``id_column``."""
    distinct = materialize_as_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min(id_column).alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(hamming_links(distinct, max_distance))
    members = stage_as_parquet(
        components.attach(
            distinct.df.withColumn("node", col("fingerprint")),
            ["node"],
            "left",
            skewed=False,
        )
        .filter("root IS NOT NULL OR n > 1")
        .selectExpr("fingerprint", "first", "n", "coalesce(root, node) AS root")
    )
    representatives = materialize(
        members.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("n").alias("group_size")
        )
    )
    return materialize(
        representatives.attach(members, ["root"]).select(
            "fingerprint", "leader", "group_size"
        )
    )
