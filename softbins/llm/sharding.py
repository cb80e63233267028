"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. Going
from n to n + 1 shards moves about 1 / (n + 1) of the rows, all of them to the new shard.
Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from softbins.llm.ordering import (
    POSITION_COLUMN,
    with_contiguous_index,
    with_sort_positions,
)
from softbins.llm.rows import pack_columns, unpack

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
# A key jumps about ln(n) times. The probability of this many jumps is below 1e-50 for any shard count.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``n_shards - 1``."""
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"n_shards must be a positive 32-bit integer, not {n_shards}")

    def make_state(seed: Column, shard: Column, target: Column) -> Column:
        return struct(
            seed.alias("seed"),
            shard.cast("bigint").alias("shard"),
            target.cast("bigint").alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        seed = _next_seed(state["seed"])
        target = floor(
            (state["target"] + 1) * (float(2**31) / (shiftrightunsigned(seed, 33) + 1))
        )
        return when(
            state["target"] < n_shards, make_state(seed, state["target"], target)
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        return when(state["target"] >= n_shards, state["shard"]).otherwise(
            raise_error("a key jumped too often")
        )

    jumps = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return aggregate(
        jumps, make_state(key.cast("bigint"), lit(0), lit(0)), jump, finalize
    ).cast("int")


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type. Null keys are hashed like any other value."""
    return jump_hash(xxhash64(key), n_shards)


def moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with ``shard`` and ``new_shard`` columns.

    Assignment depends only on the key, so rows with equal keys, including nulls, move together.
    Other columns are unchanged unless they have one of those two names. Empty input returns no rows.
    """
    sharded = df.withColumns(
        {
            "shard": shard_for_key(key, n_shards),
            "new_shard": shard_for_key(key, new_n_shards),
        }
    )
    return sharded.filter("shard != new_shard")


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    key: str = "doc_id",
    ties: Sequence[Column | str] = (),
) -> None:
    """Write all columns to a new directory as Parquet files under ``rows/shard=N``, sorted by key.

    Each shard is written by multiple tasks, so a large shard or hot key doesn't overload one task.
    Null keys sort first. Rows with duplicate keys are all kept in the same shard, with ``ties`` as
    tiebreakers. Empty input produces a readable, empty dataset. Existing ``shard`` and ``slot``
    columns are replaced.
    """
    sharded = with_sort_positions(
        df.drop("slot").withColumn("shard", shard_for_key(key, n_shards)),
        "shard",
        key,
        *ties,
    )
    sharded.write.partitionBy("shard").parquet(f"{path}/rows")
    sharded.limit(0).write.parquet(f"{path}/schema")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a sharded dataset with ``shard`` and ``slot``, a contiguous zero-based index within each shard."""
    stored = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )
    indexed = with_contiguous_index(
        pack_columns(
            stored, shard=col("shard"), **{POSITION_COLUMN: col(POSITION_COLUMN)}
        ),
        "slot",
        ["shard"],
    )
    return unpack(indexed, shard=col("shard"), slot=col("slot")).drop(POSITION_COLUMN)


def _next_seed(seed: Column) -> Column:
    """Compute ``seed * _MULTIPLIER + 1`` modulo 2**64, using 32-bit halves to avoid overflow."""
    factor_high = (_MULTIPLIER + 2**31) >> 32
    factor_low = _MULTIPLIER - (factor_high << 32)
    seed_high = shiftright(seed, 32)
    seed_low = seed.bitwiseAND(2**32 - 1)
    low = seed_low * factor_low + 1
    high = shiftright(low, 32) + seed_high * factor_low + seed_low * factor_high
    return shiftleft(high, 32).bitwiseOR(low.bitwiseAND(2**32 - 1))
