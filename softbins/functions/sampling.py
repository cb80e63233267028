"""Column expressions for reproducible sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, rand, substring

from softbins.settings import require_in_range


def sampling_value(key: str | None, seed: int = 0) -> Column:
    """Return a pseudorandom number in [0, 1) for each row.

    With a key, the value comes from the first 32 bits of the MD5 hash of the key cast to string, so
    it is independent of the data layout and reproducible in other systems. Without a key, it comes
    from Spark's seeded generator, which is reproducible only for the same partitioning and row order.
    """
    if key is None:
        return rand(seed)
    hash_input = concat_ws(
        ":", col(key).cast("string"), *([lit(str(seed))] if seed else [])
    )
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("long") / float(2**32)


def is_sampled(fraction: float, key: str | None = None, seed: int = 0) -> Column:
    """Return whether a row is in the sample. A larger fraction selects a superset of any smaller one."""
    require_in_range("sample_fraction", fraction)
    return lit(True) if fraction == 1 else sampling_value(key, seed) < fraction
