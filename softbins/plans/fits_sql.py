"""DuckDB reference queries for the jobs in ``fits``."""

from softbins.plans.inputs_sql import (
    COMPLEXITY,
    IS_CONTINUOUS,
    CORES,
    CSV,
    DEFAULT_FIT,
    LIBSVM,
    SELECT_CORES,
    POINTS,
    SETTINGS,
    SAMPLE_HASH,
    candidate_edges_sql,
    build_query,
    unnest_features,
)
from softbins.plans.reading_sql import ASSAY_NAMES, ASSAY_VALUES

_LIBSVM_EDGES = candidate_edges_sql(
    f"{unnest_features('parsed')} WHERE {IS_CONTINUOUS}", shard="file_id", ratio="1e-4"
)

FIT_PARTITIONS = build_query(DEFAULT_FIT, SELECT_CORES)

DESCRIBE_MODEL = build_query(
    DEFAULT_FIT,
    """SELECT feature, count(core)::INT AS n_sets,
              coalesce(list(core ORDER BY pos) FILTER (core IS NOT NULL), []) AS cores,
              (count(*) OVER ())::INT AS n_continuous,
              (count_if(count(core) > 0) OVER ())::INT AS n_partitioned,
              (count_if(count(core) = 0) OVER ())::INT AS n_discarded
       FROM listed GROUP BY feature""",
)

FIT_SINGLE_SHARD = build_query(POINTS, candidate_edges_sql(), CORES, SELECT_CORES)

FIT_EQUI_WIDTH = build_query(
    POINTS, candidate_edges_sql(uniform="true"), CORES, SELECT_CORES
)

FIT_SAMPLED_EDGES = build_query(
    POINTS,
    candidate_edges_sql(shard="batch_id", drawn=f"{SAMPLE_HASH} < 0.1"),
    CORES,
    SELECT_CORES,
)

FIT_BY_SETTINGS = build_query(
    POINTS,
    SETTINGS,
    candidate_edges_sql(
        "point_values JOIN settings ON problems = '' AND NOT list_contains(categorical, feature)",
        model="setting_id",
        shard="batch_id",
        drawn=f"{SAMPLE_HASH} < sample_fraction",
        uniform="lower(strategy) = 'equiwidth'",
        max_bins="max_bins",
        ratio="min_instances_ratio",
        min_gain="min_info_gain",
    ),
    CORES,
    "SELECT model AS setting_id, feature, pos, core FROM listed",
)

FIT_NAMED_COLUMNS = build_query(
    ASSAY_VALUES,
    candidate_edges_sql(
        "(SELECT *, lower(trim(grade, ' ')) AS label FROM assay_values) WHERE label != ''"
    ),
    CORES,
    f"""SELECT feature_name, coalesce(pos, 0) AS pos, core
        FROM (SELECT unnest(range(5)) AS feature, unnest({ASSAY_NAMES}) AS feature_name)
        LEFT JOIN cores USING (feature)""",
)

FIT_LIBSVM_FILES = build_query(LIBSVM, _LIBSVM_EDGES, CORES, SELECT_CORES)

MODEL_COMPLEXITY = build_query(
    LIBSVM, _LIBSVM_EDGES, CORES, COMPLEXITY, "SELECT * EXCLUDE (model) FROM complexity"
)

FIT_CSV_FILES = build_query(
    CSV,
    candidate_edges_sql(unnest_features("parsed"), max_bins="30"),
    CORES,
    SELECT_CORES,
)
