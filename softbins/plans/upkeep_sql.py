"""DuckDB SQL reference queries for the ``upkeep`` jobs."""

from softbins.plans.counting_sql import IS_FIRST_LOAD
from softbins.plans.inputs_sql import (
    COMPLEXITY,
    IS_CONTINUOUS,
    CORES,
    IS_STRONGEST,
    MEMBERSHIP,
    NEW_POINTS,
    POINTS,
    PRESET_BINS,
    TRIANGLES,
    candidate_edges_sql,
    build_query,
)

_OF_STATIONS = f"point_values WHERE {IS_CONTINUOUS} AND station_id IS NOT NULL"
_STATION_FITS = f"{POINTS}, {candidate_edges_sql(_OF_STATIONS, model='station_id')}, {CORES}, {COMPLEXITY}"

FIT_PER_STATION = build_query(
    _STATION_FITS, "SELECT model AS station_id, feature, pos, core FROM listed"
)

APPLY_STATION_MODELS = build_query(
    _STATION_FITS,
    NEW_POINTS,
    TRIANGLES,
    f"""SELECT point_id, station_id, feature, set_id, {MEMBERSHIP} AS membership
        FROM new_values JOIN triangles USING (feature) WHERE model = station_id AND {IS_STRONGEST}""",
)

TOTAL_FUZZY_SETS = build_query(
    _STATION_FITS, "SELECT model AS station_id, total_sets FROM complexity"
)

AVERAGE_FUZZY_SETS = build_query(
    _STATION_FITS, "SELECT model AS station_id, average_sets FROM complexity"
)

MAX_FUZZY_SETS = build_query(
    _STATION_FITS, "SELECT model AS station_id, max_feature, max_sets FROM complexity"
)

MIN_FUZZY_SETS = build_query(
    _STATION_FITS,
    "SELECT model AS station_id, min_feature, min_sets FROM complexity WHERE total_sets > 0",
)

UPSERT_STATION_MODELS = build_query(
    POINTS,
    f"""stations AS (
        SELECT station_id, bool_or({IS_FIRST_LOAD}) AS is_stored, bool_and({IS_FIRST_LOAD}) AS is_kept
        FROM points GROUP BY station_id)""",
    candidate_edges_sql(
        f"""point_values JOIN stations USING (station_id)
            WHERE {IS_CONTINUOUS} AND ({IS_FIRST_LOAD}) = is_kept""",
        model="station_id",
    ),
    CORES,
    """SELECT station_id, feature, pos, core,
              CASE WHEN is_kept THEN 'kept' WHEN is_stored THEN 'replaced' ELSE 'added' END
              AS model_state
       FROM listed JOIN stations ON model = station_id""",
)

ROLLING_REFIT_CORES = build_query(
    PRESET_BINS,
    """dated AS (
        SELECT *, date_trunc('month', make_timestamp(epoch_us(observed_at)))::DATE AS month
        FROM binned WHERE observed_at IS NOT NULL),
    limits AS (SELECT DISTINCT month AS model, feature, 0 AS min_rows, 1e-6 AS min_gain FROM dated),
    edges AS (SELECT model, feature, pos, edge FROM limits JOIN preset USING (feature)),
    counts AS (
        SELECT model, feature, bin, label, count(*) AS n FROM dated JOIN limits USING (feature)
        WHERE date_diff('month', month, model) IN (0, 1) GROUP BY ALL)""",
    CORES,
    "SELECT model AS month_start, feature, pos, core FROM listed",
)
