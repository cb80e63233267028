"""Near-duplicate detection for embeddings.

Identical vectors are deduplicated first, then NN-descent finds links between the distinct vectors.
If links or near misses saturate a vector's neighbour list, links are counted exactly for its whole
cluster and the vectors on its boundary. If the search can't reach the required recall, all vectors
fall back to exact counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    unhex,
)
from pyspark.sql.types import FloatType

from softbins.llm.components import connected_components
from softbins.llm.crowds import count_dense_cluster_links
from softbins.llm.neighbour_descent import NeighbourDescent, DescentSettings
from softbins.llm.tasks import map_column
from softbins.llm.vectors import pack_vectors
from softbins.operators.pinned import (
    materialize,
    materialize_as_table,
    stage_as_parquet,
)


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: DescentSettings | None = None,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``vec_id, n_links, component_id, kept, audited_recall`` per row.

    Two rows are linked only if their double-precision cosine similarity is at least ``threshold``.
    The search may miss links; ``audited_recall`` reports its recall on distinct vectors outside dense
    clusters. It is never below ``settings.required_recall``, and is null if there are no such vectors
    to search. ``component_id`` is the smallest id in the connected component, and ``kept`` is true
    for rows with that id.

    Null, empty and zero vectors, and vectors with null or non-finite elements, have no links.
    Shorter vectors are zero-padded. Duplicate rows are preserved and link to each other. Rows with a
    null id can be linked but never determine the component id. Empty input produces no rows. Only
    the id and vector columns are read.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be in (0, 1], not {threshold}")
    df = embeddings.select(col(vec_id).alias("vec_id"), col(vector).alias("vector"))
    element_type, element_bytes = (
        ("float", 4)
        if df.schema["vector"].dataType.elementType == FloatType()
        else ("double", 8)
    )
    df = df.withColumn(
        "vector",
        map_column(
            col("vector").cast(f"array<{element_type}>"), pack_vectors, "binary"
        ),
    )
    distinct_vectors = df.groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), count("vector").alias("weight")
    )
    nodes = materialize_as_table(
        distinct_vectors.filter("weight > 0").withColumn(
            "node", monotonically_increasing_id()
        ),
        width=expr(f"max(length(vector)) div {element_bytes}"),
    )
    if nodes.n_rows > 1:
        links, recall = NeighbourDescent(
            nodes, nodes.stats["width"], threshold, settings or DescentSettings()
        ).run()
    else:
        links = df.sparkSession.createDataFrame(
            [], "node bigint, other bigint, is_crowded boolean"
        )
        recall = None

    linked_nodes = materialize_as_table(
        _linked_nodes(nodes.df, links, nodes.stats["width"], threshold)
    )
    # Join results back to the input by digest to avoid shuffling the vectors again.
    digest = unhex(sha2("vector", 256)).alias("digest")
    members = stage_as_parquet(
        linked_nodes.attach(
            nodes.df.select("node", "first_id", "weight", digest),
            ["node"],
            "left",
            skewed=False,
        )
        .filter("root IS NOT NULL OR weight > 1")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(root, node) AS root",
            "coalesce(reach, weight) - 1 AS n_links",
        )
    )
    component_ids = materialize(
        members.groupBy("root").agg(F.min("first_id").alias("leader"))
    )
    results = materialize(
        component_ids.attach(members, ["root"]).select("digest", "n_links", "leader")
    )
    return results.attach(df.select("vec_id", digest), ["digest"], "left").select(
        "vec_id",
        expr("coalesce(n_links, 0) AS n_links"),
        expr("coalesce(leader, vec_id) AS component_id"),
        expr("coalesce(leader, vec_id) <=> vec_id AS kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _linked_nodes(
    nodes: DataFrame, links: DataFrame, dim: int, threshold: float
) -> DataFrame:
    """Return ``node, root, reach`` for each node in ``links``; ``reach`` is its weight plus that of its neighbours."""
    node_roots = connected_components(links.selectExpr("node AS a", "other AS b")).df
    dense_nodes = links.filter("node = other").select("node")
    components = stage_as_parquet(
        node_roots.join(dense_nodes, "node", "full").withColumn(
            "root", coalesce("root", "node")
        )
    )
    symmetric_links = links.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    approx_counts = (
        symmetric_links.unionByName(components.selectExpr("node", "node AS other"))
        .distinct()
        .join(nodes.selectExpr("node AS other", "weight"), "other")
        .groupBy("node")
        .agg(F.sum("weight").alias("reach"))
        .join(components, "node")
    )
    dense_clusters = materialize(
        components.join(dense_nodes, "node", "semi").select("root").distinct()
    )
    if not dense_clusters.n_rows:
        return approx_counts

    dense_members = materialize_as_table(dense_clusters.attach(components, ["root"]))
    partial_counts = count_dense_cluster_links(
        dense_members.attach(nodes, ["node"], skewed=False), dim, threshold
    )
    merged_roots = connected_components(
        partial_counts.selectExpr("root AS a", "other_root AS b")
    )
    totals = partial_counts.groupBy("node", "root").agg(F.sum("weight").alias("reach"))
    exact_counts = merged_roots.reduced_to(
        merged_roots.df.toDF("root", "new_root")
    ).attach(totals, ["root"], "left")
    return dense_clusters.attach(approx_counts, ["root"], "anti").unionByName(
        exact_counts.selectExpr("node", "coalesce(new_root, root) AS root", "reach")
    )
