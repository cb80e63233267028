"""Test the built-in jobs against plain Python reference implementations on the edge-case tables."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from softbins import FuzzyModel
from softbins.plans import classifying, experiments, fits, selection, splitting, upkeep
from softbins.redundancy import LABEL, mutual_information
from tests import brute_force
from tests.awkward_tables import write_tables
from tests.comparing import assert_rows
from tests.samples import ROW_SCHEMA, create_df, hash_to_unit_interval, make_valid_rows

CONTINUOUS_FEATURES = [0, *range(3, 12)]
MEASURES = ["density", "moisture", "hardness", "mass_ug", "purity"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


def read_stored_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def is_finite(x):
    return x is not None and math.isfinite(x)


def read_valid_rows(folder, table_name="labeled_points", n_features=12):
    rows = [
        row
        for row in read_stored_rows(folder, table_name)
        if len(row["features"] or ()) == n_features
    ]
    return [
        row
        for row in rows
        if all(map(is_finite, [row.get("label", 0), *row["features"]]))
    ]


def points(rows, feature):
    return [(row["features"][feature], row["label"]) for row in rows]


def fit_single_shard_cores(pairs):
    return brute_force.cores(
        pairs,
        brute_force.compute_equal_frequency_edges(
            [x for x, _ in pairs], min(1000, len(pairs))
        ),
    )


def fit_batch_cores(rows, feature, max_bins=1000):
    edges = set()
    for batch_id in {row["batch_id"] for row in rows}:
        values = [
            row["features"][feature] for row in rows if row["batch_id"] == batch_id
        ]
        edges.update(
            brute_force.compute_equal_frequency_edges(values, min(max_bins, len(rows)))
        )
    return brute_force.cores(points(rows, feature), sorted(edges))


def fit_assay_cores(assays, measure):
    pairs = [(row[measure], (row["grade"] or "").strip(" ").lower()) for row in assays]
    return fit_single_shard_cores(
        [(float(x), grade) for x, grade in pairs if grade and is_finite(x)]
    )


def compute_membership_degrees(x, cores):
    return {
        s: degree
        for s in range(len(cores))
        if (degree := brute_force.membership(x, cores, s))
    }


def compute_mutual_information(left_degrees, right_degrees):
    """Return the mutual information of two lists of per-row {set ID: membership degree} dicts."""
    joint = Counter()
    left = Counter()
    right = Counter()
    for (a, x), (b, y) in (
        pair
        for row in zip(left_degrees, right_degrees)
        for pair in product(*map(dict.items, row))
    ):
        joint[a, b] += x * y
        left[a] += x * y
        right[b] += x * y
    return sum(
        mass * math.log2(mass * len(left_degrees) / left[a] / right[b])
        for (a, b), mass in joint.items()
    ) / len(left_degrees)


@pytest.fixture(scope="module")
def scans(folder):
    """Return the valid scan rows and the fitted cores for each feature."""
    rows = read_valid_rows(folder, "wide_points", 160)
    return rows, [
        fit_single_shard_cores(points(rows, feature)) for feature in range(160)
    ]


def test_weighted_fuzzy_entropy(spark, folder):
    rows = read_valid_rows(folder)
    presets = read_stored_rows(folder, "preset_edges")
    expected = []
    for range_id, feature, lo, hi in map(
        dict.values, read_stored_rows(folder, "bin_ranges")
    ):
        edges = sorted(
            {
                row["edge"]
                for row in presets
                if row["feature"] == feature and is_finite(row["edge"])
            }
        )
        if feature in range(12) and lo is not None and 0 <= lo < hi <= len(edges):
            binned = [
                (brute_force.find_right_closed_bin(x, edges), label)
                for x, label in points(rows, feature)
            ]
            edge_points = [(edges[b], label) for b, label in binned if lo <= b < hi]
            for k in range(lo + 2, hi) if edge_points else ():
                masses = brute_force.compute_class_masses(
                    edge_points, [edges[lo], edges[k - 1], edges[hi - 1]]
                )
                expected.append((range_id, k, brute_force.weighted_entropy(masses)))
    assert_rows(splitting.weighted_fuzzy_entropy(spark, folder), expected)
    assert len({entropy for _, _, entropy in expected}) > 20


def test_compare_strategies(spark, folder):
    rows, expected = read_valid_rows(folder), []
    for max_bins, feature in product((30, 100, 1000), CONTINUOUS_FEATURES):
        pairs = points(rows, feature)
        equal_width_edges = brute_force.compute_equal_width_edges(
            [x for x, _ in pairs], min(max_bins, len(rows))
        )
        models = {
            "EquiFreqPerPartition": fit_batch_cores(rows, feature, max_bins),
            "EquiWidth": brute_force.cores(
                pairs, equal_width_edges, brute_force.find_uniform_bin
            ),
        }
        expected += [
            (name, max_bins, feature, len(c), brute_force.gain(pairs, c))
            for name, c in models.items()
        ]
    assert_rows(experiments.compare_strategies(spark, folder), expected)


def test_complexity_by_data_size(spark, folder):
    expected = []
    for percent in (25, 50, 75, 100):
        sample = [
            row
            for row in read_valid_rows(folder)
            if hash_to_unit_interval(row["point_id"]) < percent / 100
        ]
        sizes = [
            len(fit_batch_cores(sample, feature)) for feature in CONTINUOUS_FEATURES
        ]
        expected.append(
            (
                percent,
                len(sample),
                sum(sizes),
                sum(sizes) / 10,
                max(sizes),
                sizes.count(0),
            )
        )
    assert_rows(experiments.complexity_by_data_size(spark, folder), expected)


def test_apply_station_models(spark, folder):
    rows_by_station = defaultdict(list)
    expected = set()
    for row in read_valid_rows(folder):
        rows_by_station[row["station_id"]].append(row)
    del rows_by_station[None]
    models = {
        (s, f): fit_single_shard_cores(points(rows, f))
        for s, rows in rows_by_station.items()
        for f in CONTINUOUS_FEATURES
    }
    for row, feature in product(
        read_valid_rows(folder, "new_points"), CONTINUOUS_FEATURES
    ):
        if cores := models.get((row["station_id"], feature)):
            strongest = max(
                compute_membership_degrees(row["features"][feature], cores).items(),
                key=lambda entry: round(entry[1], 12),
            )
            expected.add((row["point_id"], row["station_id"], feature, *strongest))
    assert_rows(upkeep.apply_station_models(spark, folder), expected)
    assert len({row[1] for row in expected}) > 1


def test_select_features_and_discarded_features(spark, folder, scans):
    rows, cores = scans
    reduced = [
        (
            row["scan_id"],
            row["label"],
            [x for x, peaks in zip(row["features"], cores) if peaks],
        )
        for row in rows
    ]
    assert_rows(selection.select_features(spark, folder), reduced)
    discarded = [
        (f, len({x for x, _ in points(rows, f)}) == 1)
        for f, peaks in enumerate(cores)
        if not peaks
    ]
    assert_rows(selection.discarded_features(spark, folder), discarded)
    assert any(cores) and {is_constant for _, is_constant in discarded} == {False, True}


def test_fit_named_columns(spark, folder):
    assays = read_stored_rows(folder, "lab_assays")
    expected = [
        (name, *core)
        for name in MEASURES
        for core in enumerate(fit_assay_cores(assays, name) or [None])
    ]
    assert_rows(fits.fit_named_columns(spark, folder), expected)


def test_grades_are_normalized_for_case_and_whitespace(spark, tmp_path):
    grade_expr = "CASE id div 100 WHEN 0 THEN 'été' WHEN 1 THEN 'ÉTÉ' WHEN 2 THEN ' été ' WHEN 3 THEN ' ' END AS grade"
    spark.range(500).selectExpr(grade_expr, "double(id) AS density").write.parquet(
        str(tmp_path / "lab_assays.parquet")
    )
    assert_rows(
        fits.fit_named_columns(spark, str(tmp_path)),
        [(name, 0, None) for name in MEASURES],
    )


def test_feature_redundancy(spark, folder, scans):
    rows, cores = scans
    degrees = {
        f: [compute_membership_degrees(x, peaks) for x, _ in points(rows, f)]
        for f, peaks in enumerate(cores)
        if peaks
    }
    classes = [{row["label"]: 1} for row in rows]
    expected = []
    while remaining := degrees.keys() - (selected := {row[0] for row in expected}):
        redundancy = {
            f: sum(compute_mutual_information(degrees[f], degrees[s]) for s in selected)
            / max(len(selected), 1)
            for f in remaining
        }
        candidates = [
            (
                f,
                len(selected) + 1,
                compute_mutual_information(degrees[f], classes),
                redundancy[f],
            )
            for f in sorted(remaining)
        ]
        expected.append(
            max(candidates, key=lambda candidate: candidate[2] - candidate[3])
        )
    assert_rows(selection.feature_redundancy(spark, folder), expected)


def test_mutual_information_across_multiple_blocks(spark):
    rows = make_valid_rows()
    cores = {0: [-1.0, 2.0, 5.0, 7.0], 1: [0.0, 3.0, 6.0], 2: []}
    model = FuzzyModel(
        create_df(spark, cores.items(), "feature int, cores array<double>")
    )
    degrees = {LABEL: [{row[2]: 1} for row in rows]} | {
        f: [compute_membership_degrees(row[3][f], cores[f]) for row in rows]
        for f in (0, 1)
    }
    expected = [
        (a, b, compute_mutual_information(degrees[a], degrees[b]))
        for a, b in combinations(degrees, 2)
    ]
    assert_rows(
        mutual_information(model, create_df(spark, rows, ROW_SCHEMA), max_cells=35),
        expected,
    )


def test_fuzzy_regression(spark, folder):
    assays = read_stored_rows(folder, "lab_assays")
    train_rows = [row for row in assays if row["assay_id"] % 10]
    cores = {
        name: peaks
        for name in MEASURES[:-1]
        if (peaks := fit_assay_cores(train_rows, name))
    }

    def compute_firing_strengths(row):
        degrees = [
            (
                compute_membership_degrees(float(row[name]), peaks)
                if is_finite(row[name])
                else dict.fromkeys(range(len(peaks)), 1)
            )
            for name, peaks in cores.items()
        ]
        return {
            tuple(s for s, _ in rule): math.prod(m for _, m in rule)
            for rule in product(*map(dict.items, degrees))
        }

    weights = Counter()
    totals = Counter()
    expected = []
    for row in train_rows:
        if all(is_finite(row[name]) for name in ["purity", *cores]):
            weights.update(compute_firing_strengths(row))
            totals.update(
                {
                    rule: strength * float(row["purity"])
                    for rule, strength in compute_firing_strengths(row).items()
                }
            )
    for row in assays[::10]:
        weight, total = (
            sum(
                strength * sums[rule]
                for rule, strength in compute_firing_strengths(row).items()
            )
            for sums in (weights, totals)
        )
        predicted = (
            total / weight if weight > 1e-9 else totals.total() / weights.total()
        )
        expected.append(
            (
                row["assay_id"],
                None if row["purity"] is None else float(row["purity"]),
                predicted,
            )
        )
    assert_rows(classifying.fuzzy_regression(spark, folder), expected)
    assert len(cores) > 1 and not all(
        is_finite(row[name]) for row in assays[::10] for name in cores
    )


def test_mine_association_rules(spark, folder):
    rows = read_valid_rows(folder)
    masses = defaultdict(Counter)
    cores = {
        feature: fit_single_shard_cores(points(rows, feature))
        for feature in CONTINUOUS_FEATURES
    }
    for row in rows:
        strengths = {(): 1.0}
        for f, peaks in cores.items():
            degrees = compute_membership_degrees(row["features"][f], peaks).items()
            strengths |= {
                (*items, f"{f}:{s}"): strength * m
                for items, strength in strengths.items()
                for s, m in degrees
            }
        for items, strength in strengths.items():
            masses[items][row["label"]] += strength
    rules = {
        (items, label): (mass / len(rows), mass / by_label.total())
        for items, by_label in masses.items()
        for label, mass in by_label.items()
        if items
        and mass / len(rows) >= 0.002 - 1e-12
        and mass / by_label.total() >= 0.6 - 1e-12
    }
    expected = [
        (",".join(items), label, len(items), support, confidence)
        for (items, label), (support, confidence) in rules.items()
        if all(
            confidence > rules.get((subset, label), (0, 0))[1] + 1e-9
            for size in range(len(items))
            for subset in combinations(items, size)
        )
    ]
    assert_rows(classifying.mine_association_rules(spark, folder), expected)
    assert len(rules) > len(expected) and max(row[2] for row in expected) > 2
