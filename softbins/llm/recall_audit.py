"""Estimate the recall of a neighbour search in time linear in the table size.

A fixed-size sample is compared with all vectors in one pass. If too few sampled vectors have
neighbours, as in an already deduplicated table, synthetic near-duplicates of isolated sampled
vectors are injected for the search to find. The synthetic duplicate of node ``n`` is node ``-1 - n``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, lit, pmod, xxhash64

from softbins.llm.tasks import list_array, sum_partitions
from softbins.llm.vectors import to_unit_vectors
from softbins.operators.pinned import MaterializedTable

_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class RecallAudit:
    """Ground truth for a sample of nodes.

    Attributes:
        sample: ``node, due, has_copy``, where ``due`` is the node's true neighbour count.
        copies: ``node, vector`` of the synthetic near-duplicates.
    """

    sample: DataFrame
    copies: DataFrame

    @classmethod
    def of(
        cls,
        nodes: MaterializedTable,
        width: int,
        threshold: float,
        sample_size: int,
        min_linked: int,
        hub_degree: int,
        seed: int,
    ) -> RecallAudit:
        """Sample up to ``sample_size`` nodes and count their true neighbours.

        If fewer than ``min_linked`` have a nonzero degree below ``hub_degree``, generate up to
        ``min_linked`` synthetic near-duplicates.
        """
        sample_hash = xxhash64("vector", lit(seed))
        spark = nodes.df.sparkSession
        candidates = nodes.df.filter(
            pmod(sample_hash, max(nodes.n_rows // (4 * sample_size), 1)) == 0
        )
        sample = (
            candidates.select("node", "vector")
            .orderBy(sample_hash)
            .limit(sample_size)
            .toArrow()
        )
        node_ids = sample["node"].to_numpy()
        unit_vectors = to_unit_vectors(sample["vector"], width)

        def count_neighbours(batch: pa.RecordBatch) -> np.ndarray:
            chunks = np.array_split(
                to_unit_vectors(batch["vector"], width), len(batch) // _CHUNK_ROWS + 1
            )
            return sum(
                np.count_nonzero(chunk @ unit_vectors.T >= threshold, axis=0)
                for chunk in chunks
            )

        degrees = np.maximum(
            sum_partitions(
                nodes.df.select("vector"), count_neighbours, (len(node_ids),)
            )
            - 1,
            0,
        )
        needs_synthetic = (
            np.count_nonzero((0 < degrees) & (degrees < hub_degree)) < min_linked
        )
        has_copy = (
            (degrees == 0) & (np.cumsum(degrees == 0) <= min_linked) & needs_synthetic
        )
        synthetic = _generate_near_duplicates(
            unit_vectors[has_copy], threshold, np.random.default_rng(seed)
        )
        vectors = list_array(synthetic.ravel(), np.full(len(synthetic), width))
        return cls(
            spark.createDataFrame(
                pa.table({"node": node_ids, "due": degrees, "has_copy": has_copy})
            ).coalesce(1),
            spark.createDataFrame(
                pa.table({"node": -1 - node_ids[has_copy], "vector": vectors})
            ).coalesce(1),
        )

    def recall(
        self, links: DataFrame, retrieved_pairs: DataFrame, hub_nodes: DataFrame
    ) -> float | None:
        """Return the lower of two recall estimates, or ``None`` if there is nothing to measure.

        One is the mean recall of ``links`` per sampled node. The other is the fraction of synthetic
        duplicates found in ``retrieved_pairs``. The high-degree ``hub_nodes`` are excluded: their
        links are counted exactly, and they would mask misses among isolated pairs.
        """
        found_copies = retrieved_pairs.filter("node + other = -1").selectExpr(
            "greatest(node, other)", "'copy'"
        )
        events = (
            links.selectExpr("node", "'link' AS kind")
            .union(found_copies)
            .union(hub_nodes.selectExpr("node", "'crowd'"))
        )
        counts_by_node = (
            events.join(broadcast(self.sample), "node")
            .unionByName(self.sample, allowMissingColumns=True)
            .groupBy(*self.sample.columns)
            .agg(
                *(
                    count_if(col("kind") == kind).alias(f"n_{kind}")
                    for kind in ("link", "copy", "crowd")
                )
            )
        )
        estimates = counts_by_node.filter("n_crowd = 0").selectExpr(
            "avg(if(due > 0, least(n_link / due, 1), NULL))",
            "avg(if(has_copy, least(n_copy, 1), NULL))",
        )
        return min(
            (estimate for estimate in estimates.first() if estimate is not None),
            default=None,
        )


def _generate_near_duplicates(
    unit_vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector in a random direction, with cosine similarities evenly spaced in ``[threshold, 1)``."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= np.vecdot(orthogonal, unit_vectors)[:, None] * unit_vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    cosines = np.linspace(threshold, 1, len(unit_vectors), endpoint=False)[:, None]
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal
