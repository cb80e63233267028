"""DuckDB SQL reference queries for the ``splitting`` jobs.

The single-step queries sum bin memberships directly for each candidate split, without cumulative sums.
"""

from softbins.plans.inputs_sql import (
    CELLS,
    CORES,
    SELECT_CORES,
    entropy,
    preset_counts,
    build_query,
    search,
)

_NODES = f"""{preset_counts()}, {CELLS},
spread AS (
    SELECT range_id, lo, hi, lo = 0 AND hi = m - 1 AS is_root, bin, edge, label, n,
           min(edge) OVER (PARTITION BY range_id) AS a, max(edge) OVER (PARTITION BY range_id) AS z
    FROM bin_ranges JOIN (SELECT feature, count(*) AS m FROM edges GROUP BY ALL) USING (feature)
    JOIN cells USING (feature)
    WHERE 0 <= lo AND hi <= m AND lo <= bin AND bin < hi),
positions AS (SELECT DISTINCT range_id, bin + 1 AS k, edge AS p FROM spread WHERE bin + 1 < hi),
sides AS (
    SELECT range_id, k, sum(n) FILTER (bin < k)::BIGINT AS n_left,
           sum(n) FILTER (bin >= k)::BIGINT AS n_right
    FROM spread JOIN positions USING (range_id) GROUP BY ALL),
two_sets AS (
    SELECT range_id, set_id, label,
           sum(if(a = z, 0, n * if(set_id = 0, z - edge, edge - a) / (z - a))) AS cardinality
    FROM (SELECT *, unnest([0, 1]) AS set_id FROM spread) GROUP BY ALL),
three_sets AS (
    SELECT range_id, k, set_id, label,
           sum(n * if(bin < k, [(p - edge) / (p - a), (edge - a) / (p - a), 0],
                               [0, (z - edge) / (z - p), (edge - p) / (z - p)])[set_id + 1])
           AS cardinality
    FROM spread JOIN (SELECT *, unnest([0, 1, 2]) AS set_id FROM positions) USING (range_id)
    WHERE k >= lo + 2 GROUP BY ALL),
scores AS (
    SELECT range_id, k, n_left, n_right, sum(mass * h) / (n_left + n_right) AS score,
           sum(n_classes * h) AS cost
    FROM (SELECT range_id, k, sum(cardinality) AS mass, count_if(cardinality > 0) AS n_classes,
                 {entropy("cardinality")} AS h
          FROM three_sets GROUP BY range_id, k, set_id)
    JOIN sides USING (range_id, k)
    WHERE n_left + n_right > 0 GROUP BY range_id, k, n_left, n_right),
priors AS (
    SELECT range_id, s, c, if(is_root, plain, bits / s) AS prior
    FROM (SELECT range_id, is_root, sum(n)::BIGINT AS s, count_if(n > 0) AS c, {entropy("n")} AS plain
          FROM (SELECT range_id, is_root, label, sum(n) AS n FROM spread GROUP BY ALL)
          GROUP BY range_id, is_root)
    JOIN (SELECT range_id, sum(bits) AS bits
          FROM (SELECT range_id, sum(cardinality) * {entropy("cardinality")} AS bits
                FROM two_sets GROUP BY range_id, set_id)
          GROUP BY range_id) USING (range_id)),
best AS (
    SELECT *, if(prior - score < 1e-9, 0, prior - score) AS gain
    FROM (FROM scores WHERE least(n_left, n_right) > 0
          QUALIFY score <= min(score) OVER (PARTITION BY range_id) + 1e-12)
    JOIN priors USING (range_id)
    QUALIFY k = min(k) OVER (PARTITION BY range_id))"""

ELIGIBLE_SPLITS = build_query(
    _NODES,
    """SELECT range_id, k, n_left, n_right FROM sides
       WHERE least(n_left, n_right) > (SELECT floor(1e-4 * count(*)) FROM points)""",
)

TWO_SET_CARDINALITY = build_query(_NODES, "SELECT * FROM two_sets")

THREE_SET_CARDINALITY = build_query(_NODES, "SELECT * FROM three_sets")

WEIGHTED_FUZZY_ENTROPY = build_query(
    _NODES, "SELECT range_id, k, score AS entropy FROM scores"
)

BEST_SPLIT = build_query(
    _NODES,
    "SELECT range_id, k, prior AS prior_entropy, score AS split_entropy, gain FROM best",
)

MDL_TEST = build_query(
    _NODES,
    """SELECT range_id, k, s AS n_rows, gain,
              (log2(s - 1) + log2(pow(3, c) - 2) - c * prior + cost) / s AS threshold,
              gain > 1e-6 AND gain >= threshold AS accepted
       FROM best""",
)

RECURSIVE_SPLITS = build_query(
    preset_counts(), search(), "SELECT * EXCLUDE (model) FROM splits"
)

PARTITION_CORES = build_query(preset_counts(), CORES, SELECT_CORES)

CRISP_MDL_CUTS = build_query(
    preset_counts(),
    search(crisp=True),
    """SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY k) - 1)::INT AS pos,
              edge AS cut
       FROM splits JOIN edges USING (model, feature) WHERE edges.pos = k - 1""",
)
