"""DuckDB SQL reference queries for the ``profiling`` jobs."""

from softbins.plans.inputs_sql import POINTS, SETTINGS, entropy, build_query

VALIDATE_INPUT = build_query(
    POINTS,
    """totals AS (
        SELECT count(*) FILTER (label IS NULL) AS null_label,
               count(*) FILTER (NOT isfinite(label)) AS non_finite_label,
               count(*) FILTER (features IS NULL) AS null_features,
               count(*) FILTER (len(features) != 12) AS wrong_width,
               count(*) FILTER (list_count(features) < len(features)) AS null_value,
               count(*) FILTER (len(list_filter(features, lambda x: isnan(x))) > 0) AS nan_value,
               count(*) FILTER (len(list_filter(features, lambda x: isinf(x))) > 0) AS infinite_value,
               count(*) - (SELECT count(*) FROM points) AS invalid_rows,
               count(*) FILTER (isfinite(label) AND label NOT IN (SELECT label FROM points))
                   AS unknown_label,
               (SELECT abs(4 - count(DISTINCT label)) FROM points) AS class_count
        FROM labeled_points)""",
    "SELECT * FROM totals UNPIVOT (violations FOR check_name IN (COLUMNS(*)))",
)

VALIDATE_SETTINGS = build_query(
    POINTS,
    SETTINGS,
    "SELECT setting_id, problems = '' AS is_valid, problems FROM settings",
)

DATASET_PROFILE = build_query(
    POINTS,
    """SELECT count(*) AS n_rows, 12 AS n_features, 10 AS n_continuous,
              count(DISTINCT label)::INT AS n_classes, least(1000, count(*))::INT AS n_bins,
              n_bins - 1 AS n_splits, floor(1e-4 * count(*))::BIGINT AS min_instances
       FROM points""",
)

CLASS_INDEX = build_query(
    POINTS,
    """SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS class_id, count(*) AS n_rows
       FROM points GROUP BY label""",
)

CLASS_ENTROPY = build_query(
    POINTS,
    f"""SELECT station_id, sum(n)::BIGINT AS n_rows, count(*)::INT AS n_classes,
               {entropy("n")} AS entropy
        FROM (SELECT station_id, label, count(*) AS n FROM points GROUP BY ALL)
        GROUP BY station_id""",
)

FEATURE_RANGES = build_query(
    POINTS,
    "SELECT feature, min(x) AS min_value, max(x) AS max_value FROM point_values GROUP BY ALL",
)

MERGE_RANGES = build_query(
    POINTS,
    """SELECT batch_id, feature, min(x) AS batch_min, max(x) AS batch_max,
              min(min(x)) OVER so_far AS merged_min, max(max(x)) OVER so_far AS merged_max
       FROM (SELECT batch_id, unnest(range(12))::INT AS feature
             FROM (SELECT DISTINCT batch_id FROM labeled_points))
       LEFT JOIN point_values USING (batch_id, feature)
       GROUP BY batch_id, feature WINDOW so_far AS (PARTITION BY feature ORDER BY batch_id)""",
)
