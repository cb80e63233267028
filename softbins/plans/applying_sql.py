"""DuckDB reference queries for the jobs in ``applying``."""

from softbins.plans.inputs_sql import (
    DEFAULT_FIT,
    EXPERT_CORES,
    IS_STRONGEST,
    MEMBERSHIP,
    NEW_POINTS,
    POINTS,
    TRIANGLES,
    entropy,
    build_query,
)

_MEMBERSHIPS = f"""
SELECT point_id, feature, set_id, {MEMBERSHIP} AS membership
FROM new_values JOIN triangles USING (feature) WHERE membership > 1e-9"""

TRIANGLE_TABLE = build_query(
    DEFAULT_FIT,
    TRIANGLES,
    f"""SELECT feature, set_id, coalesce(left_foot, peak) AS left_foot, peak,
               coalesce(right_foot, peak) AS right_foot, mass
        FROM (SELECT feature, set_id, left_foot, peak, right_foot, sum({MEMBERSHIP}) AS mass
              FROM point_values JOIN triangles USING (feature) GROUP BY ALL)""",
)

FUZZIFY_POINTS = build_query(NEW_POINTS, EXPERT_CORES, TRIANGLES, _MEMBERSHIPS)

STRONGEST_SETS = build_query(
    NEW_POINTS,
    EXPERT_CORES,
    TRIANGLES,
    "terms AS (SELECT feature, core AS peak, min(term) AS term FROM expert_cores GROUP BY ALL)",
    f"""SELECT point_id, feature, set_id, term
        FROM new_values JOIN triangles USING (feature) JOIN terms USING (feature, peak)
        WHERE {IS_STRONGEST}""",
)

FIT_SAVE_APPLY = build_query(DEFAULT_FIT, NEW_POINTS, TRIANGLES, _MEMBERSHIPS)

SCORE_EXPERT_SETS = build_query(
    POINTS,
    EXPERT_CORES,
    TRIANGLES,
    f"""scored AS (
        SELECT feature, set_id, sum(w) AS mass, {entropy("w")} AS entropy
        FROM (SELECT feature, set_id, label, sum(if(x IS NULL, 0, {MEMBERSHIP})) AS w
              FROM triangles LEFT JOIN point_values USING (feature) GROUP BY ALL)
        GROUP BY feature, set_id)""",
    """SELECT *, coalesce(sum(mass * entropy) OVER sets / nullif(sum(mass) OVER sets, 0), 0)
                 AS feature_entropy
       FROM scored WINDOW sets AS (PARTITION BY feature)""",
)

MEMBERSHIP_DRIFT = build_query(
    POINTS,
    NEW_POINTS,
    EXPERT_CORES,
    TRIANGLES,
    f"""shares AS (
        SELECT feature, set_id, avg({MEMBERSHIP}) FILTER (NOT is_new) AS train_share,
               avg({MEMBERSHIP}) FILTER (is_new) AS new_share
        FROM triangles
        LEFT JOIN (SELECT feature, x, false AS is_new FROM point_values
                   UNION ALL SELECT feature, x, true FROM new_values) USING (feature)
        GROUP BY ALL)""",
    """SELECT *, sum(abs(train_share - new_share)) OVER (PARTITION BY feature) / 2 AS drift
       FROM shares""",
)
