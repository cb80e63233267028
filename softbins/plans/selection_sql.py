"""DuckDB SQL reference queries for the ``selection`` jobs."""

from softbins.plans.inputs_sql import (
    CORES,
    SELECT_CORES,
    candidate_edges_sql,
    build_query,
    unnest_features,
    usable_condition,
)

_SCAN_FIT = f"""
scans AS (FROM wide_points WHERE isfinite(label) AND {usable_condition(160)}),
{candidate_edges_sql(unnest_features("scans"), ratio="1e-4")}, {CORES}"""

FIT_WIDE_POINTS = build_query(_SCAN_FIT, SELECT_CORES)

DISCARDED_FEATURES = build_query(
    _SCAN_FIT,
    """SELECT feature, a = z AS is_constant
       FROM sizes JOIN limits USING (model, feature) WHERE n_sets = 0""",
)

SELECT_FEATURES = build_query(
    _SCAN_FIT,
    "kept AS (SELECT coalesce(list(feature + 1 ORDER BY feature), []) FROM sizes WHERE n_sets > 0)",
    "SELECT scan_id, label, list_select(features::DOUBLE[], (FROM kept)) AS features FROM scans",
)
