"""DuckDB reference queries for the jobs in ``counting``."""

from softbins.plans.inputs_sql import (
    CELLS,
    IS_CONTINUOUS,
    POINTS,
    PRESET_BINS,
    preset_counts,
    build_query,
)

IS_FIRST_LOAD = "received_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'"

_VALIDATED_RANGES = """
judged AS (
    SELECT *, coalesce(0 <= lo AND lo <= hi AND hi <= m + 1 AND lo <= m, false) AS is_legal
    FROM bin_ranges LEFT JOIN (SELECT feature, count(*) AS m FROM edges GROUP BY ALL) USING (feature))"""
_COUNT_IN_RANGE = "coalesce(sum(n) FILTER (lo <= bin AND bin < hi), 0)::BIGINT"

ASSIGN_BINS = build_query(PRESET_BINS, "SELECT point_id, feature, bin FROM binned")

ASSIGN_UNIFORM_BINS = build_query(
    POINTS,
    f"""SELECT point_id, feature,
               if(a = z, 0, least(floor(((x - a) / (z - a)) * n_bins), n_bins - 1))::INT AS bin
        FROM point_values
        JOIN (SELECT feature, min(x) AS a, max(x) AS z, least(1000, count(*)) AS n_bins
              FROM point_values WHERE {IS_CONTINUOUS} GROUP BY feature) USING (feature)""",
)

CONTINGENCY_TABLE = build_query(
    preset_counts(), CELLS, "SELECT feature, bin, label, n FROM cells"
)

MERGE_CONTINGENCY = build_query(
    PRESET_BINS,
    f"""SELECT feature, bin, label, count(*) FILTER ({IS_FIRST_LOAD}) AS n_stored,
               count(*) - n_stored AS n_added, count(*) AS n
        FROM binned GROUP BY feature, bin, label""",
)

RANGE_COUNTS = build_query(
    preset_counts(),
    _VALIDATED_RANGES,
    f"""SELECT range_id, is_legal, if(is_legal, {_COUNT_IN_RANGE}, NULL) AS n_rows
        FROM judged LEFT JOIN counts USING (feature) GROUP BY range_id, is_legal""",
)

RANGE_CLASS_COUNTS = build_query(
    preset_counts(),
    _VALIDATED_RANGES,
    f"""SELECT range_id, label, {_COUNT_IN_RANGE} AS n_rows
        FROM judged JOIN counts USING (feature) WHERE is_legal GROUP BY range_id, label""",
)
