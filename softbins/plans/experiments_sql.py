"""DuckDB reference queries for the jobs in ``experiments``."""

from softbins.plans.inputs_sql import (
    COMPLEXITY,
    IS_CONTINUOUS,
    CORES,
    DEFAULT_FIT,
    POINTS,
    SAMPLE_HASH,
    gains,
    candidate_edges_sql,
    build_query,
)

RANK_FEATURES = build_query(
    DEFAULT_FIT,
    gains(),
    """SELECT *, (row_number() OVER (ORDER BY round(gain, 9) DESC, feature))::INT AS gain_rank
       FROM (SELECT feature, n_sets, coalesce(gain, 0) AS gain
             FROM sizes LEFT JOIN gains USING (model, feature))""",
)

COMPARE_STRATEGIES = build_query(
    POINTS,
    """trials(trial, strategy, budget) AS (VALUES
        (0, 'EquiFreqPerPartition', 30), (1, 'EquiFreqPerPartition', 100),
        (2, 'EquiFreqPerPartition', 1000),
        (3, 'EquiWidth', 30), (4, 'EquiWidth', 100), (5, 'EquiWidth', 1000))""",
    candidate_edges_sql(
        f"""(SELECT *, unnest(range(6)) AS trial FROM point_values WHERE {IS_CONTINUOUS})
            JOIN trials USING (trial)""",
        model="trial",
        shard="batch_id",
        uniform="strategy = 'EquiWidth'",
        max_bins="budget",
    ),
    CORES,
    gains(),
    """SELECT strategy, budget AS max_bins, feature, n_sets, coalesce(gain, 0) AS gain
       FROM sizes LEFT JOIN gains USING (model, feature) JOIN trials ON trial = model""",
)

COMPLEXITY_BY_DATA_SIZE = build_query(
    POINTS,
    candidate_edges_sql(
        f"""(SELECT *, unnest([25, 50, 75, 100]) AS data_percent FROM point_values)
            WHERE {IS_CONTINUOUS} AND {SAMPLE_HASH} < data_percent / 100""",
        model="data_percent",
        shard="batch_id",
    ),
    CORES,
    COMPLEXITY,
    """SELECT model AS data_percent, n_rows, total_sets, average_sets, max_sets, n_discarded
       FROM complexity
       JOIN (SELECT model, count(*) AS n_rows FROM fitted WHERE feature = 0 GROUP BY model)
       USING (model)""",
)

CROSS_VALIDATE_SETS = build_query(
    POINTS,
    candidate_edges_sql(
        f"""(SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM point_values)
            WHERE {IS_CONTINUOUS} AND (point_id % 5 + 5) % 5 != fold""",
        model="fold",
    ),
    CORES,
    gains(part="(point_id % 5 + 5) % 5 = model"),
    """SELECT model AS fold, feature, n_sets,
              coalesce(max(gain) FILTER (NOT part AND gain >= 1e-9), 0) AS train_gain,
              coalesce(max(gain) FILTER (part AND gain >= 1e-9), 0) AS test_gain
       FROM sizes LEFT JOIN gains USING (model, feature) GROUP BY ALL""",
)
