"""DuckDB reference queries for the jobs in ``candidates``."""

from softbins.plans.inputs_sql import (
    IS_CONTINUOUS,
    POINTS,
    SAMPLE_HASH,
    candidate_edges_sql,
    build_query,
)

_EDGES = "SELECT feature, pos, edge FROM edges"

EQUI_WIDTH_EDGES = build_query(POINTS, candidate_edges_sql(uniform="true"), _EDGES)

EQUI_FREQUENCY_EDGES = build_query(POINTS, candidate_edges_sql(), _EDGES)

SHARDED_FREQUENCY_EDGES = build_query(
    POINTS, candidate_edges_sql(shard="batch_id"), _EDGES
)

CANDIDATE_EDGES = build_query(
    POINTS,
    candidate_edges_sql(
        f"""(SELECT *, unnest(['EquiFreqPerPartition', 'EquiWidth']) AS strategy
             FROM point_values WHERE {IS_CONTINUOUS})""",
        model="strategy",
        shard="batch_id",
        drawn=f"{SAMPLE_HASH} < 0.1",
        uniform="strategy = 'EquiWidth'",
    ),
    "SELECT model AS strategy, feature, pos, edge FROM edges",
)

MERGE_EDGES = build_query(
    POINTS,
    """SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY edge) - 1)::INT AS pos,
              edge, count(DISTINCT grid_name)::INT AS n_grids
       FROM (SELECT feature, edge + 0 AS edge, grid_name FROM preset_edges
             WHERE isfinite(edge) AND feature BETWEEN 0 AND 11
             UNION ALL
             SELECT feature, unnest([min(x), max(x)]), NULL FROM point_values GROUP BY feature)
       GROUP BY feature, edge""",
)
