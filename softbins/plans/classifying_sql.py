"""DuckDB reference queries for the deterministic jobs in ``classifying``."""

from softbins.plans.inputs_sql import (
    IS_CONTINUOUS,
    CORES,
    EXPERT_CORES,
    MEMBERSHIP,
    POINTS,
    TRIANGLES,
    candidate_edges_sql,
    build_query,
)

_MEMBERSHIPS = f"""{TRIANGLES},
shares AS (
    SELECT point_id, label, feature, set_id, {MEMBERSHIP} AS membership, count(*) AS copies
    FROM point_values JOIN triangles USING (feature) WHERE membership > 0 GROUP BY ALL)"""

FUZZY_RULE_BASE = build_query(
    POINTS,
    EXPERT_CORES,
    _MEMBERSHIPS,
    """scores AS (
        SELECT a.set_id AS set_0, b.set_id AS set_3, c.set_id AS set_4, a.label,
               sum(a.copies * a.membership * b.membership * c.membership) AS score
        FROM shares a JOIN shares b USING (point_id) JOIN shares c USING (point_id)
        WHERE a.feature = 0 AND b.feature = 3 AND c.feature = 4 GROUP BY ALL)""",
    """SELECT set_0, set_3, set_4, min(label) FILTER (ties) AS rule_label, sum(score) AS support,
              arg_min(score, label) FILTER (ties) / sum(score) AS confidence
       FROM (SELECT *, score >= max(score) OVER (PARTITION BY set_0, set_3, set_4) * (1 - 1e-9) AS ties
             FROM scores)
       GROUP BY set_0, set_3, set_4 HAVING support > 1e-6""",
)

FUZZY_BAYES_CLASSIFIER = build_query(
    POINTS,
    candidate_edges_sql(f"point_values WHERE {IS_CONTINUOUS} AND point_id % 10 != 0"),
    CORES,
    _MEMBERSHIPS,
    """classes AS (
        SELECT label AS candidate, count(*) AS n FROM points WHERE point_id % 10 != 0 GROUP BY ALL),
    trained AS (
        SELECT feature, set_id, label AS candidate, sum(copies * membership) AS mass
        FROM shares WHERE point_id % 10 != 0 GROUP BY ALL),
    options AS (
        SELECT *, unnest((SELECT list(candidate) FROM classes)) AS candidate
        FROM (SELECT DISTINCT point_id, label FROM points WHERE point_id % 10 = 0)),
    factors AS (
        SELECT point_id, label, candidate, n, feature,
               sum(membership * (coalesce(mass, 0) + 1) / (n + n_sets)) AS factor
        FROM options JOIN classes USING (candidate) LEFT JOIN shares USING (point_id, label)
        LEFT JOIN sizes USING (feature) LEFT JOIN trained USING (feature, set_id, candidate)
        GROUP BY point_id, label, candidate, n, feature),
    scores AS (
        SELECT point_id, label, candidate, n * coalesce(product(factor), 1) AS score
        FROM factors GROUP BY point_id, label, candidate, n)""",
    """SELECT point_id, label, min(candidate) FILTER (ties) AS predicted,
              arg_min(score, candidate) FILTER (ties) / sum(score) AS probability
       FROM (SELECT *, score >= max(score) OVER (PARTITION BY point_id) * (1 - 1e-9) AS ties
             FROM scores)
       GROUP BY point_id, label""",
)
