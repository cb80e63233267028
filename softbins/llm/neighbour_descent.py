"""Approximate nearest neighbour search with NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialized from the leaves of random-projection trees. Since a neighbour's
neighbour is likely also a neighbour, each round compares a vector's forward and reverse neighbours
with each other, and every vector keeps its best candidates. A *link* is a pair whose cosine
similarity is at or above the threshold. A list that fills up with links doubles in capacity.

Vectors are shuffled to trees and groups as sketches, quantized to one byte per component. The measured
quantization error is enough to accept or reject most pairs; the rest are verified in double precision.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    posexplode_outer,
    struct,
    xxhash64,
)

from softbins.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    NO_THRESHOLD,
    CANDIDATE_SCHEMA,
    NeighbourListPolicy,
)
from softbins.llm.ordering import sort_across_partitions
from softbins.llm.recall_audit import RecallAudit
from softbins.llm.tasks import list_array, map_column, map_partitions
from softbins.llm.vectors import (
    to_unit_vectors,
    quantize_unit_vectors,
    dequantize_unit_vectors,
)
from softbins.operators.pinned import (
    MaterializedTable,
    materialize,
    materialize_as_table,
    stage_as_parquet,
)

log = logging.getLogger(__name__)

_CODE_BITS = 32
# Number of hash bits used to break ties, so vectors with the same code are ordered differently in each tree.
_TIE_BITS = 20
_LEAF_SLAB_BYTES = 2**23
# Number of candidates per neighbour list slot, summed over all trees in a forest.
_CANDIDATES_PER_SLOT = 3


@dataclass(frozen=True)
class DescentSettings:
    """Tuning parameters for the neighbour search.

    Attributes:
        n_neighbours: The initial capacity of a neighbour list.
        max_neighbours: A list with this many links or near misses stops growing, and its node is marked *crowded*.
        n_trees: The number of trees per forest.
        leaf_rows: The maximum number of vectors per leaf, which are compared pairwise.
        n_wide_rounds: The number of initial rounds that expand every new neighbour. Later rounds expand only new links.
        audit_rows: The number of sampled vectors whose links are counted by brute force, in one pass.
        audit_linked: If fewer sampled vectors have links, this many get a synthetic near-duplicate that must be found.
        min_recall: While recall is below this, another forest is built and the descent resumes.
        max_forests: The maximum number of forests to build.
        required_recall: If the final recall is below this, all vectors are marked crowded, which makes the result exact.
    """

    n_neighbours: int = 8
    max_neighbours: int = 64
    n_trees: int = 6
    leaf_rows: int = 2048
    n_wide_rounds: int = 1
    audit_rows: int = 2000
    audit_linked: int = 200
    min_recall: float = 0.98
    max_forests: int = 8
    required_recall: float = 0.9
    seed: int = 0


@dataclass(frozen=True)
class NeighbourDescent:
    """NN-descent over ``nodes``: distinct non-zero ``vector`` values of at most ``width`` dimensions, with ``node >= 0``."""

    nodes: MaterializedTable
    width: int
    threshold: float
    settings: DescentSettings

    def run(self) -> tuple[DataFrame, float | None]:
        """Return the links from all neighbour lists as ``node, other, is_crowded``, and their audited recall.

        Each crowded node also gets a self-link marked as crowded, since its list may contain no other
        link. Its links must be counted exactly, and the reported recall assumes that they are.
        """
        graph = None
        for forest in range(self.settings.max_forests):
            graph = self.descend(self.merge(graph, self.leaf_neighbours(forest)))
            links = self.links(graph)
            crowded = self.crowded_nodes(graph)
            recall = self.audit.recall(links, _edges(graph), crowded)
            if recall is None or recall >= self.settings.min_recall:
                break
        if recall is not None and recall < self.settings.required_recall:
            log.warning(
                "the neighbour search reached a recall of only %.3f and is completed exactly",
                recall,
            )
            crowded, recall = self.nodes.df, 1.0
        return (
            links.unionByName(
                crowded.selectExpr("node", "node AS other", "true AS is_crowded")
            ),
            recall,
        )

    @cached_property
    def audit(self) -> RecallAudit:
        """The ground truth for a sample of nodes, computed once and reused for all forests."""
        sizes = (
            self.settings.audit_rows,
            self.settings.audit_linked,
            self.settings.max_neighbours,
        )
        return RecallAudit.of(
            self.nodes, self.width, self.threshold, *sizes, self.settings.seed
        )

    @cached_property
    def sketches(self) -> MaterializedTable:
        """``node, sketch, error`` for the nodes and the audit's near-duplicates, with the maximum ``error`` as a statistic."""
        width = self.width
        quantized = map_column(
            "vector",
            lambda column: quantize_unit_vectors(column, width),
            "struct<sketch: binary, error: double>",
        )
        original, synthetic = (
            vectors.select("node", quantized.alias("s"))
            for vectors in (self.nodes.df, self.audit.copies)
        )
        return materialize_as_table(
            original.union(synthetic).select("node", "s.*"), error=F.max("error")
        )

    def descend(self, graph: MaterializedTable) -> MaterializedTable:
        """Refine the neighbour lists until a round adds no new link to any list that can still grow."""
        for _ in range(self.settings.n_wide_rounds):
            graph = self.merge(
                graph, self.neighbours_of_neighbours(graph, is_wide=True)
            )
        while graph.stats["n_growing"]:
            graph = self.merge(
                graph, self.neighbours_of_neighbours(graph, is_wide=False)
            )
        return graph

    def leaf_neighbours(self, forest: int) -> DataFrame:
        """Generate candidates by comparing the vectors within each leaf of a random-projection forest.

        Each tree sorts the vectors by the signs of their random projections, and a leaf is a contiguous
        range of that order. Leaf sizes are therefore independent of how the vectors cluster.
        """
        n_trees, leaf_rows, policy = (
            self.settings.n_trees,
            self.settings.leaf_rows,
            self._rules(),
        )
        hyperplanes = np.random.default_rng([self.settings.seed, forest]).normal(
            size=(self.width, n_trees * _CODE_BITS)
        )
        policy = replace(
            policy,
            shortest=math.ceil(
                policy.shortest * min(_CANDIDATES_PER_SLOT / n_trees, 1)
            ),
        )

        def compute_codes(sketches: pa.BinaryArray) -> pa.ListArray:
            sign_bits = np.packbits(
                dequantize_unit_vectors(sketches) @ hyperplanes > 0
            ).view(f">u{_CODE_BITS // 8}")
            return list_array(
                sign_bits.astype(np.int64), np.full(len(sketches), n_trees)
            )

        def compare_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows_per_tree = np.unique(batch["tree"], return_counts=True)[1]
                leaf_sizes = [
                    np.diff(np.linspace(0, n, -(-n // leaf_rows) + 1).astype(int))
                    for n in rows_per_tree
                ]
                yield from policy.offers(
                    batch.to_struct_array(), np.concatenate(leaf_sizes)
                )

        tree_codes = posexplode_outer(
            map_column("sketch", compute_codes, "array<bigint>")
        ).alias("tree", "code")
        encoded = self.sketches.df.select("node", "sketch", tree_codes)
        # Pack the sort key into a single integer so Spark can sort without comparing rows.
        tiebreaker = f"pmod(xxhash64(node, tree, {forest}), {2**_TIE_BITS})"
        sort_key = f"shiftleft(shiftleft(bigint(tree), {_CODE_BITS}) + code, {_TIE_BITS}) + {tiebreaker} AS place"
        ordered = sort_across_partitions(
            encoded.selectExpr("node", "sketch", "tree", sort_key), "place"
        )
        members = ordered.select(
            "node", "sketch", "tree", lit(NO_THRESHOLD).alias("bar")
        )
        return map_partitions(
            members, compare_leaves, CANDIDATE_SCHEMA, _LEAF_SLAB_BYTES
        )

    def neighbours_of_neighbours(
        self, graph: MaterializedTable, is_wide: bool
    ) -> DataFrame:
        """Compare the forward and reverse neighbours of each endpoint of a new link, or of any new edge if ``is_wide``.

        A hub can have any number of reverse neighbours, so they are split into groups of bounded size,
        each of which also includes the hub's forward neighbours.
        """
        policy, edges = self._rules(), _edges(graph)
        uncrowded_edges = edges.filter("NOT is_crowded")
        is_active = "is_new" if is_wide else "is_new AND may_link"
        has_active = (
            "array_contains(neighbours.is_new, true)" if is_wide else "has_new_link"
        )
        group_counts = materialize(
            uncrowded_edges.selectExpr(
                "other AS pivot", f"{is_active} AS is_active", "1 AS n_listers"
            )
            .union(
                graph.df.filter(f"{has_active} AND NOT is_crowded").selectExpr(
                    "node", "true", "0"
                )
            )
            .groupBy("pivot")
            .agg(
                F.max("is_active").alias("is_active"),
                F.sum("n_listers").alias("n_listers"),
            )
            .filter("is_active")
            .selectExpr(
                "pivot", f"greatest(ceil(n_listers / {policy.longest}), 1) AS n_groups"
            )
        )
        reverse = group_counts.attach(
            uncrowded_edges.selectExpr("other AS pivot", "node"), ["pivot"]
        ).selectExpr("pivot", "pmod(xxhash64(node), n_groups) AS part", "node")
        forward = group_counts.attach(
            edges.selectExpr("node AS pivot", "other AS node"), ["pivot"], skewed=False
        ).selectExpr("pivot", "explode(sequence(0, n_groups - 1)) AS part", "node")
        # A hash collision only merges two groups, so no comparisons are lost.
        members = forward.unionByName(reverse).select(
            xxhash64("pivot", "part").alias("group"), "node"
        )
        thresholds = graph.df.select("node", "bar")
        node_lookup = self.sketches.reduced_to(
            self.sketches.df.select("node", "sketch").join(thresholds, "node")
        )
        if node_lookup.is_small:
            members = node_lookup.attach(members.repartition("group"), ["node"])
        else:
            members = node_lookup.attach(members, ["node"]).repartition("group")
        return map_partitions(
            members.sortWithinPartitions("group"),
            policy.offers_in_groups,
            CANDIDATE_SCHEMA,
            _LEAF_SLAB_BYTES,
        )

    def merge(
        self, graph: MaterializedTable | None, candidates: DataFrame
    ) -> MaterializedTable:
        """Merge candidates into the neighbour lists in one shuffle, keeping each node's best. Releases the old graph."""
        rows = candidates.withColumn("is_new", lit(True))
        if graph is not None:
            rows = rows.union(
                graph.df.selectExpr(
                    "node", "neighbours.other", "neighbours.cosine", "false"
                )
            )
        merged = materialize_as_table(
            map_partitions(
                rows.repartition("node").sortWithinPartitions("node"),
                self._rules().merged,
                NEIGHBOUR_LIST_SCHEMA,
            ),
            n_growing=expr("count_if(has_new_link AND NOT is_crowded)"),
            n_doubtful=count_if(col("weakest_link") < self._proving_cosine()),
            n_crowded=count_if("is_crowded"),
        )
        if graph is not None:
            graph.release()
        return merged

    def links(self, graph: MaterializedTable) -> DataFrame:
        """Return ``node, other, is_crowded`` for the edges whose exact cosine similarity meets the threshold."""
        columns = ["node", "other", "is_crowded"]
        width = self.width
        candidates = _edges(graph).filter(
            "weakest_link IS NOT NULL AND may_link AND node >= 0 AND other >= 0"
        )
        is_confirmed = col("cosine") >= self._proving_cosine()
        confirmed = candidates.filter(is_confirmed).select(columns)
        borderline = candidates.filter(~is_confirmed).select(columns)
        if not graph.stats["n_doubtful"]:
            return confirmed

        def compute_cosines(pairs: pa.StructArray) -> pa.Array:
            return pa.array(
                np.vecdot(*(to_unit_vectors(side, width) for side in pairs.flatten()))
            )

        endpoints = materialize(
            self.nodes.df.join(
                borderline.selectExpr("explode(array(node, other)) AS node").distinct(),
                "node",
            )
        )
        other_endpoints = endpoints.reduced_to(
            endpoints.df.selectExpr("node AS other", "vector AS other_vector")
        )
        pairs = endpoints.attach(
            other_endpoints.attach(borderline, ["other"]), ["node"], skewed=False
        )
        is_link = (
            map_column(struct("vector", "other_vector"), compute_cosines, "double")
            >= self.threshold
        )
        return confirmed.unionByName(
            stage_as_parquet(pairs.filter(is_link).select(columns))
        )

    def crowded_nodes(self, graph: MaterializedTable) -> DataFrame:
        """Return each ``node`` that may be missing links due to a saturated list, whether or not any were found.

        This covers nodes with a saturated list and nodes that may link to one: a saturated list has
        no capacity for the latter, so they can't discover the rest of the cluster through it.
        """
        saturated = graph.df.filter("is_crowded").select("node")
        if not graph.stats["n_crowded"]:
            return saturated
        reverse_edges = (
            _edges(graph)
            .filter("may_link AND NOT is_crowded")
            .selectExpr("node AS lister", "other AS node")
        )
        reverse_neighbours = (
            graph.reduced_to(saturated)
            .attach(reverse_edges, ["node"])
            .select("lister")
            .distinct()
        )
        return stage_as_parquet(saturated.union(reverse_neighbours).filter("node >= 0"))

    def _rules(self) -> NeighbourListPolicy:
        """Build the list policy. Pairs below its ``reach`` can't be links, even with worst-case quantization and rounding."""
        angle = min(
            math.acos(self.threshold) + 2 * self.sketches.stats["error"], math.pi
        )
        return NeighbourListPolicy(
            math.cos(angle) - self._rounding(),
            self.settings.n_neighbours,
            self.settings.max_neighbours,
        )

    def _proving_cosine(self) -> float:
        """Return the sketch similarity that guarantees a link, even with worst-case quantization and rounding."""
        return (
            math.cos(
                max(math.acos(self.threshold) - 2 * self.sketches.stats["error"], 0)
            )
            + self._rounding()
        )

    def _rounding(self) -> float:
        return (self.width + 4) * 2.0**-22


def _edges(graph: MaterializedTable) -> DataFrame:
    return graph.df.selectExpr(
        "node", "is_crowded", "weakest_link", "inline(neighbours)"
    )
