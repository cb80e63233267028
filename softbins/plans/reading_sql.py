"""DuckDB SQL reference queries for the ``reading`` jobs."""

from softbins.plans.inputs_sql import (
    IS_CONTINUOUS,
    CSV,
    LIBSVM,
    POINTS,
    SAMPLE_HASH,
    build_query,
    unnest_features,
)

ASSAY_NAMES = "['density', 'moisture', 'hardness', 'mass_ug', 'purity']"
ASSAY_VALUES = f"""
assays AS (
    SELECT assay_id, grade,
           [density, moisture::DOUBLE, hardness::DOUBLE, mass_ug::DOUBLE, purity::DOUBLE] AS features
    FROM lab_assays),
assay_values AS (FROM {unnest_features("assays")} WHERE isfinite(x))"""

READ_LIBSVM = build_query(LIBSVM, "SELECT line_id, status, label, features FROM parsed")

READ_LABELED_CSV = build_query(
    CSV, "SELECT line_id, status, label, features FROM parsed"
)

FEATURE_VALUES = build_query(
    ASSAY_VALUES,
    f"""SELECT assay_id, feature, {ASSAY_NAMES}[feature + 1] AS feature_name, x AS value, grade
        FROM assay_values""",
)

CONTINUOUS_FEATURES = build_query(
    POINTS,
    f"SELECT point_id, feature, x AS value, label FROM point_values WHERE {IS_CONTINUOUS}",
)

SAMPLE_ROWS = build_query(
    POINTS,
    f"SELECT point_id, batch_id, label, features FROM points WHERE {SAMPLE_HASH} < 0.1",
)
