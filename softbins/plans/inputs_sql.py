"""DuckDB reference implementation of the algorithm, as CTEs that the ``*_sql`` modules combine.

Nothing here runs on Spark. The tests compare each job with its reference query, which is derived from
the definitions and shares no code with the operators. The ``model`` column identifies each fit.
"""

from __future__ import annotations

NUMBER_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
SAMPLE_HASH = "('0x' || md5(point_id::VARCHAR)[:8])::BIGINT / 4294967296::DOUBLE"
IS_CONTINUOUS = "feature NOT IN (1, 2)"


def build_query(*parts: str) -> str:
    """Build a query from CTE definitions followed by the final statement."""
    return "WITH RECURSIVE " + ",".join(parts[:-1]) + "\n" + parts[-1]


def usable_condition(num_features: int) -> str:
    """Return a predicate checking that ``features`` has exactly ``num_features`` values, all finite."""
    return f"len(features) = {num_features} AND len(list_filter(features, lambda x: isfinite(x))) = {num_features}"


def unnest_features(table: str) -> str:
    """Return a subquery that unnests ``features`` into an index ``feature`` and a value ``x``."""
    return f"""(SELECT * EXCLUDE (features), (generate_subscripts(features, 1) - 1)::INT AS feature,
                       unnest(features)::DOUBLE + 0 AS x FROM {table})"""


def entropy(mass: str) -> str:
    """Return an aggregate expression that computes entropy from one row per class."""
    return f"""(CASE WHEN count_if({mass} > 0) < 2 THEN 0 ELSE
        log2(sum({mass})) - sum({mass} * log2(CASE WHEN {mass} > 0 THEN {mass} END)) / sum({mass})
        END)"""


POINTS = f"""
points AS (SELECT * FROM labeled_points WHERE isfinite(label) AND {usable_condition(12)}),
point_values AS {unnest_features("points")}"""

NEW_POINTS = f"""
arrivals AS (SELECT DISTINCT ON (point_id) * FROM new_points WHERE {usable_condition(12)}),
new_values AS {unnest_features("arrivals")}"""

_TRIMMED_LINE = (
    "trim(ltrim(coalesce(raw_line, ''), chr(65279)), ' ' || chr(9) || chr(13))"
)

LIBSVM = f"""
tokens AS (
    SELECT line_id, file_id, {_TRIMMED_LINE} AS line,
           CASE WHEN regexp_full_match(line, '{NUMBER_PATTERN}( +[0-9]+:{NUMBER_PATTERN})*')
                THEN regexp_split_to_array(line, ' +') END AS words,
           try_cast(words[1] AS DOUBLE) AS head,
           list_transform(words[2:], lambda w: try_cast(split_part(w, ':', 1) AS DOUBLE)) AS indexes,
           list_transform(words[2:], lambda w: try_cast(split_part(w, ':', 2) AS DOUBLE)) AS entries
    FROM libsvm_lines),
parsed AS (
    SELECT line_id, file_id,
           CASE WHEN line = '' OR line[1] = '#' THEN 'skipped'
                WHEN isfinite(head)
                     AND len(list_filter(entries, lambda x: isfinite(x))) = len(entries)
                     AND indexes = list_filter(range(1, 21)::DOUBLE[], lambda i: i IN indexes)
                THEN 'good' ELSE 'bad' END AS status,
           CASE WHEN status = 'good' THEN head END AS label,
           CASE WHEN status = 'good' THEN list_transform(
               range(1, 21), lambda i: coalesce(entries[list_position(indexes, i)], 0)) END AS features
    FROM tokens)"""

CSV = f"""
tokens AS (
    SELECT line_id, {_TRIMMED_LINE} AS line,
           list_transform(string_split(line, ','), lambda f: trim(f, ' ' || chr(9) || chr(13))) AS fields
    FROM csv_lines),
numbers AS (
    SELECT *, list_transform(fields, lambda f:
               CASE WHEN regexp_full_match(f, '{NUMBER_PATTERN}') THEN try_cast(f AS DOUBLE) END) AS entries
    FROM tokens),
parsed AS (
    SELECT line_id,
           CASE WHEN line = '' THEN 'skipped'
                WHEN len(entries) = 5 AND len(list_filter(entries, lambda x: isfinite(x))) = 5
                THEN 'good' ELSE 'bad' END AS status,
           CASE WHEN status = 'good' THEN entries[5] END AS label,
           CASE WHEN status = 'good' THEN entries[1:4] END AS features
    FROM numbers)"""

SETTINGS = """
completed AS (
    SELECT setting_id, num_features, num_classes, coalesce(categorical, []) AS categorical,
           coalesce(impurity, 'FuzzyEntropy') AS impurity, coalesce(max_bins, 1000) AS max_bins,
           coalesce(strategy, 'EquiFreqPerPartition') AS strategy,
           coalesce(min_info_gain, 1e-6) AS min_info_gain,
           coalesce(sample_fraction, 1) AS sample_fraction,
           coalesce(min_instances_ratio, 0) AS min_instances_ratio
    FROM fit_settings),
settings AS (
    SELECT *, concat_ws(',',
        if(num_features = 12, NULL, 'num_features'),
        if(num_classes = (SELECT count(DISTINCT label) FROM points), NULL, 'num_classes'),
        if(len(list_filter(categorical, lambda f: f BETWEEN 0 AND 11)) = len(categorical),
           NULL, 'categorical'),
        if(lower(impurity) IN ('entropy', 'fuzzyentropy') AND strlen(impurity) = len(impurity),
           NULL, 'impurity'),
        if(max_bins >= 1, NULL, 'max_bins'),
        if(lower(strategy) IN ('equifreqperpartition', 'equiwidth') AND strlen(strategy) = len(strategy),
           NULL, 'strategy'),
        if(min_info_gain >= 0 AND NOT isnan(min_info_gain), NULL, 'min_info_gain'),
        if(sample_fraction > 0 AND sample_fraction <= 1 AND NOT isnan(sample_fraction),
           NULL, 'sample_fraction'),
        if(min_instances_ratio BETWEEN 0 AND 1 AND NOT isnan(min_instances_ratio),
           NULL, 'min_instances_ratio')) AS problems
    FROM completed)"""


def _manual_grid_sql(table: str, column: str) -> str:
    return f"""
    SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY {column}) - 1)::INT AS pos, {column}
    FROM (SELECT DISTINCT feature, {column} + 0 AS {column} FROM {table}
          WHERE isfinite({column}) AND feature BETWEEN 0 AND 11)"""


PRESET_BINS = f"""{POINTS},
preset AS ({_manual_grid_sql("preset_edges", "edge")}),
binned AS (
    SELECT v.*, coalesce(e.pos + 1, 0) AS bin
    FROM point_values v ASOF LEFT JOIN preset e ON v.feature = e.feature AND v.x > e.edge
    WHERE v.feature IN (SELECT feature FROM preset))"""

EXPERT_CORES = (
    f"cores AS (SELECT 0 AS model, * FROM ({_manual_grid_sql('expert_cores', 'core')}))"
)


def preset_counts(ratio: str = "0") -> str:
    """Return the ``edges``, ``counts`` and ``limits`` CTEs for the labelled readings and preset edges."""
    return f"""{PRESET_BINS},
edges AS (SELECT 0 AS model, * FROM preset),
counts AS (SELECT 0 AS model, feature, bin, label, count(*) AS n FROM binned GROUP BY ALL),
limits AS (
    SELECT DISTINCT model, feature, 1e-6 AS min_gain,
           floor({ratio}::DOUBLE * (SELECT count(*) FROM points)) AS min_rows
    FROM edges)"""


def candidate_edges_sql(
    source: str = f"point_values WHERE {IS_CONTINUOUS}",
    model: str = "0",
    shard: str = "0",
    drawn: str = "true",
    uniform: str = "false",
    max_bins: str = "1000",
    ratio: str = "0",
    min_gain: str = "1e-6",
) -> str:
    """Return the ``edges``, ``counts`` and ``limits`` CTEs for a source with ``feature, x, label``.

    All parameters are SQL fragments. The ``t``-th equal-frequency cut point is the first gap between
    distinct values that is past both its target rank and the previous cut point.
    """
    return f"""
fitted AS (
    SELECT {model} AS model, {shard} AS shard, {drawn} AS drawn, {uniform} AS uniform,
           {max_bins} AS max_bins, {ratio}::DOUBLE AS ratio, {min_gain} AS min_gain, feature, x, label
    FROM {source}),
limits AS (
    SELECT model, feature, uniform, min_gain, least(max_bins, count(*))::INT AS n_bins,
           floor(ratio * count(*)) AS min_rows,
           min(x) FILTER (drawn) AS a, max(x) FILTER (drawn) AS z
    FROM fitted GROUP BY model, feature, uniform, min_gain, max_bins, ratio),
gaps AS (
    SELECT model, shard, feature, x, lead(x) OVER upward AS next_x, row_number() OVER upward AS gap,
           2 * sum(n) OVER upward + lead(n) OVER upward AS twice_rank, n
    FROM (SELECT model, shard, feature, x, count(*) AS n FROM fitted
          WHERE drawn AND NOT uniform GROUP BY ALL)
    WINDOW upward AS (PARTITION BY model, shard, feature ORDER BY x)),
shards AS (
    SELECT model, shard, feature, sum(n) AS size, min(x) AS low, max(x) AS high
    FROM gaps GROUP BY ALL),
targets AS (
    SELECT *, 2 * size * t // n_bins AS twice_rank
    FROM (SELECT model, shard, feature, size, n_bins, unnest(range(1, least(n_bins, size)::INT)) AS t
          FROM shards JOIN limits USING (model, feature))),
cuts AS (
    SELECT t.model, t.shard, t.feature,
           t + max(g.gap - t) OVER (PARTITION BY t.model, t.shard, t.feature ORDER BY t) AS gap
    FROM targets t ASOF JOIN (FROM gaps WHERE next_x IS NOT NULL) g
      ON t.model = g.model AND t.shard = g.shard AND t.feature = g.feature
     AND t.twice_rank < g.twice_rank),
united AS (
    SELECT model, feature, (x + next_x) / 2 AS edge
    FROM gaps JOIN cuts USING (model, shard, feature, gap) WHERE next_x IS NOT NULL
    UNION SELECT model, feature, unnest([low, high]) FROM shards),
edges AS (
    SELECT model, feature,
           (row_number() OVER (PARTITION BY model, feature ORDER BY edge) - 1)::INT AS pos, edge
    FROM united
    UNION ALL
    SELECT model, feature, pos::INT, if(pos = n_bins, z, a + ((z - a) / n_bins) * pos)
    FROM (SELECT *, unnest(range(if(a = z, 1, n_bins) + 1)) AS pos FROM limits
          WHERE uniform AND a IS NOT NULL)),
counts AS (
    SELECT v.model, v.feature, coalesce(e.pos + 1, 0) AS bin, label, count(*) AS n
    FROM (FROM fitted WHERE NOT uniform) v
    ASOF LEFT JOIN edges e ON v.model = e.model AND v.feature = e.feature AND v.x > e.edge
    GROUP BY ALL
    UNION ALL
    SELECT model, feature,
           if(a = z, 0, greatest(least(floor(((x - a) / (z - a)) * n_bins), n_bins - 1), 0))::INT,
           label, count(*)
    FROM fitted JOIN limits USING (model, feature, uniform) WHERE uniform GROUP BY ALL)"""


CELLS = """
cells AS MATERIALIZED (
    SELECT model, feature, bin, edge, label, coalesce(n, 0) AS n
    FROM (SELECT model, feature, pos AS bin, edge FROM edges
          UNION ALL SELECT model, feature, max(pos) + 1, NULL FROM edges GROUP BY model, feature)
    JOIN (SELECT DISTINCT model, feature, label FROM counts) USING (model, feature)
    LEFT JOIN counts USING (model, feature, bin, label))"""

_FUZZY_MASSES = """[if(before = 0, 0, greatest(before - risen / (edge - a), 1e-300)),
                    risen / (edge - a) + n + fallen / (z - edge),
                    if(after = 0, 0, greatest(after - fallen / (z - edge), 1e-300))]"""


def search(crisp: bool = False) -> str:
    """Return CTEs that derive ``splits`` from ``edges``, ``counts`` and ``limits``, recursing once per tree level."""
    node_key = "model, feature, depth, lo, hi"
    return f"""{CELLS},
nodes AS (
    SELECT model, feature, 0 AS depth, 0 AS lo, max(pos) + {2 if crisp else 0} AS hi,
           NULL::INT AS parent_hi, NULL::DOUBLE AS gain, NULL::DOUBLE AS threshold
    FROM edges GROUP BY model, feature
    UNION ALL (
        WITH spread AS (
            SELECT {node_key}, bin, edge, label, n, min(edge) OVER whole AS a, max(edge) OVER whole AS z
            FROM nodes JOIN cells USING (model, feature) WHERE lo <= bin AND bin < hi
            WINDOW whole AS (PARTITION BY {node_key})),
        priors AS (
            SELECT {node_key}, sum(n) AS s, count_if(n > 0) AS c,
                   if(depth = 0 OR {crisp}, {entropy("n")},
                      (sum(w0) * {entropy("w0")} + sum(w1) * {entropy("w1")}) / sum(n)) AS prior
            FROM (SELECT {node_key}, label, sum(n)::DOUBLE AS n,
                         sum(n * (z - edge) / nullif(z - a, 0)) AS w0,
                         sum(n * (edge - a) / nullif(z - a, 0)) AS w1
                  FROM spread GROUP BY ALL)
            GROUP BY {node_key}),
        sides AS (
            SELECT *, coalesce(sum(n) OVER below, 0)::BIGINT AS before,
                   coalesce(sum(n) OVER above, 0)::BIGINT AS after,
                   sum(n * (edge - a)) OVER below AS risen, sum(n * (z - edge)) OVER above AS fallen
            FROM spread
            WINDOW upward AS (PARTITION BY {node_key}, label ORDER BY bin),
                   below AS (upward ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                   above AS (upward ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
        masses AS (
            SELECT {node_key}, k, n_left, n_right, generate_subscripts(ws, 1) AS set_id, unnest(ws) AS w
            FROM (SELECT *, bin + 1 AS k, before + n AS n_left, after AS n_right,
                         {"[before + n, after]::DOUBLE[]" if crisp else _FUZZY_MASSES} AS ws
                  FROM sides WHERE {crisp} OR (a < edge AND edge < z))),
        scores AS (
            SELECT {node_key}, k, min_gain, sum(mass * h) / any_value(n_left + n_right) AS score,
                   sum(n_classes * h) AS cost
            FROM (SELECT {node_key}, k, set_id, sum(n_left) AS n_left, sum(n_right) AS n_right,
                         sum(w) AS mass, count_if(w > 0) AS n_classes, {entropy("w")} AS h
                  FROM masses GROUP BY {node_key}, k, set_id)
            JOIN limits USING (model, feature)
            WHERE least(n_left, n_right) > min_rows GROUP BY {node_key}, k, min_gain),
        best AS (
            FROM (FROM scores QUALIFY score <= min(score) OVER (PARTITION BY {node_key}) + 1e-12)
            QUALIFY k = min(k) OVER (PARTITION BY {node_key})),
        tested AS (
            SELECT *, prior - score AS gain,
                   (log2(greatest(s - 1, 1)) + log2(greatest(pow(3, c) - 2, 1)) - c * prior + cost) / s
                   AS threshold
            FROM best JOIN priors USING ({node_key}))
        SELECT model, feature, depth + 1, unnest([lo, k]), unnest([k, hi]), hi, gain, threshold
        FROM tested WHERE gain > min_gain AND gain >= threshold)),
splits AS (
    SELECT model, feature, hi AS k, depth - 1 AS depth, lo, parent_hi AS hi, gain, threshold
    FROM nodes WHERE nodes.hi < parent_hi)"""


CORES = f"""{search()},
cores AS (
    SELECT model, feature,
           (row_number() OVER (PARTITION BY model, feature ORDER BY pos) - 1)::INT AS pos, edge AS core
    FROM (SELECT *, max(pos) OVER (PARTITION BY model, feature) AS last_pos FROM edges)
    JOIN (SELECT model, feature, list(k) AS ks FROM splits GROUP BY ALL) USING (model, feature)
    WHERE pos IN (0, last_pos) OR list_contains(ks, pos)),
listed AS (
    SELECT model, feature, coalesce(pos, 0) AS pos, core
    FROM limits LEFT JOIN cores USING (model, feature)),
sizes AS (SELECT model, feature, count(core)::INT AS n_sets FROM listed GROUP BY ALL)"""

SELECT_CORES = "SELECT feature, pos, core FROM listed"
DEFAULT_FIT = f"{POINTS}, {candidate_edges_sql(shard='batch_id')}, {CORES}"

COMPLEXITY = """
complexity AS (
    SELECT model, count(*)::INT AS n_continuous, count_if(n_sets = 0)::INT AS n_discarded,
           sum(n_sets)::INT AS total_sets, avg(n_sets) AS average_sets,
           first(feature ORDER BY n_sets DESC, feature) AS max_feature, max(n_sets) AS max_sets,
           first(feature ORDER BY n_sets, feature) FILTER (n_sets > 0) AS min_feature,
           min(n_sets) FILTER (n_sets > 0) AS min_sets
    FROM sizes GROUP BY model)"""

TRIANGLES = """
triangles AS (
    SELECT model, feature, pos AS set_id, lag(core) OVER upward AS left_foot, core AS peak,
           lead(core) OVER upward AS right_foot
    FROM cores WINDOW upward AS (PARTITION BY model, feature ORDER BY pos))"""

MEMBERSHIP = """greatest(0, coalesce(
    if(x < peak, (x - left_foot) / (peak - left_foot), (right_foot - x) / (right_foot - peak)), 1))"""

IS_STRONGEST = """(x = peak OR (coalesce(x > (left_foot + peak) / 2, true)
    AND coalesce(x <= (peak + right_foot) / 2 AND x < right_foot, true)))"""


def gains(part: str = "0") -> str:
    """Return CTEs for the information gain of ``triangles`` on the labelled readings, grouped by ``part``."""
    return f"""{TRIANGLES},
class_masses AS (
    SELECT model, feature, {part} AS part, set_id, label, sum({MEMBERSHIP}) AS w, count(*) AS n
    FROM point_values JOIN triangles USING (feature) GROUP BY ALL),
gains AS (
    SELECT model, feature, part, any_value(plain) - sum(mass * h) / sum(mass) AS gain
    FROM (SELECT model, feature, part, set_id, sum(w) AS mass, {entropy("w")} AS h,
                 {entropy("n")} AS plain
          FROM class_masses GROUP BY model, feature, part, set_id)
    GROUP BY ALL)"""
