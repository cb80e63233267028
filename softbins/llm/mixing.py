"""Temperature-based mixing: sample a token budget from sources using flattened weights.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``; 1 preserves
the shares and 0 weights all sources equally. Each source fills its quota of the budget with full
epochs over its documents plus one partial epoch. Documents are hashed into blocks, each epoch uses
its own permutation of the blocks, and the last epoch stops once the quota is reached.

Only built-in Spark functions are used. One summary row per source determines which documents are
sampled, so texts are never sorted or grouped, and source sizes may be arbitrarily skewed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from softbins.llm.rows import pack_columns, text_or_empty, unpack
from softbins.operators.ordered import RunningAggregate, with_local_running_aggregates
from softbins.operators.pinned import MaterializedTable, materialize, stage_as_parquet

_MAX_BLOCK_BITS = 20
# Each aggregation evaluates all midpoints of six bisection steps, so four passes find the exponent to within 2**-24.
_BISECTIONS_PER_PASS = 6
_SEARCH_PASSES = 4
_ROUNDING_TOLERANCE = 1e-12


class _Trial(NamedTuple):
    exponent: float
    mass: float
    entropy: float


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mixture of sources. ``entropy`` is the entropy of the weights, in bits."""

    exponent: float
    entropy: float
    budget: int
    seed: int
    plan: MaterializedTable
    keys: dict[str, Column]

    def weights(self) -> DataFrame:
        """Return each source's token count (``supply``), ``weight``, token ``quota`` and required ``epochs``."""
        return self.plan.df.selectExpr(
            "origin.source", "supply", "weight", "quota", "quota / supply AS epochs"
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents unchanged, with one row for each time a document is sampled."""
        return unpack(self._passes(docs))

    def schedule(self, docs: DataFrame) -> DataFrame:
        """Return the output of ``draw`` with ``weight``, ``epoch`` and ``position`` added or replaced.

        ``position`` runs from 0 to about 1 as a source's quota is consumed, so ordering by it
        interleaves the sources in proportion to their weights.
        """
        position = expr("(epoch + turn / n_blocks) * supply / quota")
        return unpack(
            self._passes(docs),
            weight=col("weight"),
            epoch=col("epoch"),
            position=position,
        )

    def _passes(self, docs: DataFrame) -> DataFrame:
        return (
            self.plan.attach(pack_columns(docs, **self.keys), ["origin"])
            .withColumn("epoch", expr("explode(sequence(0, int(quota div supply)))"))
            .withColumn("turn", _block_order(col("epoch"), self.seed))
            .filter(
                "epoch < quota div supply OR turn < last_turn OR turn = last_turn AND ticket <= last_ticket"
            )
        )


def word_count(text: str = "text") -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("bigint")


def plan_mixture(
    docs: DataFrame,
    *,
    target_entropy: float | None = None,
    flatten: float = 0.75,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
    block_tokens: int = 2**14,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture, bisecting for the lowest exponent that stays within the target entropy and epoch limit.

    Each source meets its quota to within half a document. Null is treated as a separate source.
    Rows with the same id, or a null id, are sampled together. A null or empty text has no tokens
    and is sampled along with its block, but a source with no tokens has no weight and is never
    sampled. An empty input produces an empty mixture. The result is independent of the input's
    partitioning and row order.

    Args:
        target_entropy: The target entropy of the weights, in bits. A target below the entropy of the
            original shares leaves them unchanged.
        flatten: If no target is given, the interpolation factor between the entropy of the original
            shares (0) and that of uniform weights (1).
        max_epochs: The maximum number of epochs over any source.
        budget: The number of tokens to sample. Defaults to the total token count.
        tokens: The token count per document. Defaults to the word count of column ``text``.
        block_tokens: The maximum mean block size in tokens. Exceeded once a source reaches 2**20 blocks.
    """
    if (
        not 0 <= flatten <= 1
        or max_epochs <= 0
        or block_tokens < 1
        or (budget or 0) < 0
    ):
        raise ValueError(
            "flatten must be in [0, 1], and max_epochs, block_tokens and budget positive"
        )
    keys = {
        "origin": struct(col(source).alias("source")),
        "ticket": xxhash64(doc_id, lit(seed)),
    }
    n_tokens = greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), lit(0)
    )
    doc_sizes = stage_as_parquet(
        docs.select(
            *(
                column.alias(name)
                for name, column in {**keys, "tokens": n_tokens}.items()
            )
        )
    )
    source_sizes = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("tokens").alias("supply"))
        .filter("supply > 0"),
        total=F.sum("supply"),
        smallest=F.min("supply"),
    )
    total = source_sizes.stats["total"] or 0
    budget = total if budget is None or not total else budget
    if budget > max_epochs * total:
        raise ValueError(
            f"{max_epochs} epochs of {total} tokens can't fill a budget of {budget}"
        )

    best = (
        _choose_exponent(source_sizes, budget, target_entropy, flatten, max_epochs)
        if total
        else _Trial(1.0, 1.0, 0.0)
    )
    block_bits = least(
        greatest(ceil(log2(col("supply") / block_tokens)), lit(0)), lit(_MAX_BLOCK_BITS)
    )
    quotas = (
        source_sizes.df.withColumn(
            "weight", F.pow(col("supply") / (total or 1), best.exponent) / best.mass
        )
        .withColumn("quota", F.round(col("weight") * budget).cast("bigint"))
        .withColumn("n_blocks", F.pow(2, block_bits).cast("bigint"))
    )
    return Mixture(
        best.exponent,
        best.entropy,
        budget,
        seed,
        _with_cutoffs(materialize(quotas), doc_sizes, seed),
        keys,
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Plan a mixture and sample the documents from it. See ``plan_mixture`` and ``Mixture.draw``."""
    return plan_mixture(docs, **options).draw(docs)


def _choose_exponent(
    source_sizes: MaterializedTable,
    budget: int,
    target: float | None,
    flatten: float,
    max_epochs: float,
) -> _Trial:
    """Find the lowest exponent that stays within the target entropy and epoch limit.

    The smallest source needs the most epochs. Both its epoch count and the entropy decrease as the
    exponent increases, so bisection applies.
    """
    total = source_sizes.stats["total"]
    smallest = source_sizes.stats["smallest"]

    def evaluate(exponents: Sequence[float]) -> list[_Trial]:
        grid = expr(
            f"explode(array({', '.join(f'{exponent!r}D' for exponent in exponents)}))"
        )
        raw_weights = source_sizes.df.withColumn("exponent", grid).withColumn(
            "m", F.pow(col("supply") / total, "exponent")
        )
        stats = raw_weights.groupBy("exponent").agg(
            F.sum("m"), expr("log2(sum(m)) - sum(m * log2(m)) / sum(m)")
        )
        return sorted(_Trial(*row) for row in stats.collect())

    if target is None:
        target = (1 - flatten) * evaluate([1.0])[0].entropy + flatten * math.log2(
            source_sizes.n_rows
        )

    def is_feasible(trial: _Trial) -> bool:
        epochs = budget * (smallest / total) ** trial.exponent / trial.mass / smallest
        return (
            trial.entropy <= target + _ROUNDING_TOLERANCE
            and epochs <= max_epochs * (1 + _ROUNDING_TOLERANCE)
        )

    return _bisect(evaluate, is_feasible)


def _bisect(
    evaluate: Callable[[Sequence[float]], list[_Trial]],
    is_feasible: Callable[[_Trial], bool],
) -> _Trial:
    """Return the feasible trial with the lowest exponent in [0, 1], falling back to the trial for exponent 1."""
    low, step = 0.0, 1.0
    for _ in range(_SEARCH_PASSES):
        step /= 2**_BISECTIONS_PER_PASS
        trials = evaluate([low + step * i for i in range(2**_BISECTIONS_PER_PASS + 1)])
        best = next(filter(is_feasible, trials), trials[-1])
        if best.exponent == 0 or not is_feasible(best):
            break
        low = best.exponent - step
    return best


def _block_order(epoch: Column, seed: int) -> Column:
    """Return the position of a document's block within an epoch.

    The block count is a power of two, so an odd multiplier gives a permutation.
    """
    mask = col("n_blocks") - 1
    epoch_hash = xxhash64("origin", epoch.cast("int"), lit(seed))
    block = col("ticket").bitwiseAND(mask)
    multiplier = epoch_hash.bitwiseAND(mask).bitwiseOR(1)
    return (block * multiplier + shiftrightunsigned(epoch_hash, 32)).bitwiseAND(mask)


def _with_cutoffs(
    quotas: MaterializedTable, doc_sizes: DataFrame, seed: int
) -> MaterializedTable:
    """Add each source's partial-epoch cutoff: the last block position (``last_turn``) and hash (``last_ticket``).

    One window runs over a source's block totals, and a second over the documents in its cutoff block.
    """
    positioned_docs = quotas.attach(doc_sizes, ["origin"]).withColumns(
        {
            "turn": _block_order(expr("quota div supply"), seed),
            "owed": expr("quota % supply"),
        }
    )
    block_totals = positioned_docs.groupBy("origin", "owed", "turn").agg(
        F.sum("tokens").alias("tokens")
    )
    cutoff_blocks = materialize(
        with_local_running_aggregates(
            block_totals,
            ["origin"],
            "turn",
            before=RunningAggregate("sum", "tokens", "before"),
        )
        .filter("before < owed AND owed <= before + tokens")
        .selectExpr("origin", "turn", "owed - before AS room")
    )
    cutoff_block_docs = cutoff_blocks.attach(positioned_docs, ["origin", "turn"])
    hash_totals = cutoff_block_docs.groupBy("origin", "turn", "room", "ticket").agg(
        F.sum("tokens").alias("tokens")
    )
    cutoffs = (
        with_local_running_aggregates(
            hash_totals,
            ["origin"],
            "ticket",
            before=RunningAggregate("sum", "tokens", "before"),
        )
        .groupBy("origin", col("turn").alias("last_turn"))
        .agg(
            expr(
                "max(ticket) FILTER (WHERE before + tokens / 2 <= room) AS last_ticket"
            )
        )
    )
    return materialize(quotas.df.join(cutoffs, "origin", "left"))
