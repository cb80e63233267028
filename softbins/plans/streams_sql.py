"""DuckDB SQL reference queries for the output of the ``streams`` jobs once all input is processed."""

from softbins.plans.inputs_sql import (
    CORES,
    DEFAULT_FIT,
    EXPERT_CORES,
    IS_STRONGEST,
    LIBSVM,
    SELECT_CORES,
    MEMBERSHIP,
    NEW_POINTS,
    POINTS,
    PRESET_BINS,
    TRIANGLES,
    preset_counts,
    build_query,
)

STREAM_INGEST_LIBSVM = build_query(
    LIBSVM,
    """SELECT file_id, count(*) FILTER (status = 'good') AS n_good,
              count(*) FILTER (status = 'bad') AS n_bad,
              count(*) FILTER (status = 'skipped') AS n_skipped,
              count(DISTINCT label)::INT AS n_classes,
              coalesce(sum(len(list_filter(features, lambda x: x != 0))), 0)::BIGINT AS n_nonzero
       FROM parsed GROUP BY file_id""",
)

STREAM_FEATURE_RANGES = build_query(
    POINTS,
    """SELECT station_id, feature, count(*) AS n_rows, min(x) AS min_value, max(x) AS max_value
       FROM point_values WHERE station_id IS NOT NULL GROUP BY ALL""",
)

STREAM_CONTINGENCY_TABLE = build_query(
    PRESET_BINS,
    "SELECT feature, bin, label, count(DISTINCT point_id) AS n FROM binned GROUP BY ALL",
)

STREAM_REFIT_CORES = build_query(preset_counts(ratio="1e-4"), CORES, SELECT_CORES)

STREAM_FUZZIFY = build_query(
    DEFAULT_FIT,
    NEW_POINTS,
    TRIANGLES,
    f"""SELECT point_id, feature, set_id, {MEMBERSHIP} AS membership
        FROM new_values JOIN triangles USING (feature) WHERE {IS_STRONGEST}""",
)

STREAM_DAILY_SET_MASS = build_query(
    NEW_POINTS,
    EXPERT_CORES,
    TRIANGLES,
    f"""SELECT make_timestamp(epoch_us(observed_at))::DATE AS observed_day, feature, set_id,
               count(*) AS n_points, sum({MEMBERSHIP}) AS mass
        FROM new_values JOIN triangles USING (feature)
        WHERE epoch_us(received_at) - epoch_us(observed_at) <= 168 * 3600000000
        GROUP BY ALL""",
)
