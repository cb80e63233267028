"""Synthetic input tables for the built-in jobs, covering edge cases that are rare in real data.

A third of the readings duplicate a single row, ids are negative, a label is -0.0, the first batch has
no valid rows, some bin edges are adjacent doubles, and dates cross the epoch and skip months.
"""

import math
import random
from datetime import UTC, datetime
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq

from softbins.sources.tables import SCHEMAS
from tests.samples import INF, NAN, create_arrow_table

LABELS = [0.0, -0.0, -3.5, 2.0, 10.0, 1e300]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(2025, 3, 31, 23, 59, 59, 999_999, UTC),
    datetime(2025, 4, 1, tzinfo=UTC),
    datetime(2025, 4, 8, tzinfo=UTC),
]
TERMS = ["b", "B", "é", "𝒜", "ﬁ", "", None]
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 11,
    [1.0] * 4000,
    [None] * 12,
    [NAN, -INF, *[1.0] * 10],
]
ADJACENT_FLOATS = [1 + i * math.ulp(1) for i in range(8)]


def write_tables(data_dir, n_valid=240):
    """Write all tables as Parquet. With ``n_valid=0``, every reading and text line is invalid."""
    rng = random.Random(7)
    readings = [_make_reading(rng, i - 100) for i in range(n_valid)]
    readings += readings[:1] * (n_valid // 2)
    readings += [
        (900 + i, -5, 1, None, TIMESTAMPS[0], 77.0, vector)
        for i, vector in enumerate(INVALID_VECTORS)
    ]
    unlabeled = [
        (950 + i, 3, 1, None, TIMESTAMPS[0], label, None)
        for i, label in enumerate([None, NAN, -INF])
    ]
    classes = [rng.randrange(3) for _ in range(n_valid)]
    tables = {
        "labeled_points": readings + unlabeled,
        "new_points": [
            (row[0], *row[2:5], row[6] and [x and x * 2 for x in row[6]])
            for row in readings
        ],
        "wide_points": [(i, c, _make_scan(rng, c)) for i, c in enumerate(classes)],
        "lab_assays": [_make_assay(rng, i, c) for i, c in enumerate(classes)],
        "libsvm_lines": _make_line_rows(
            f"{c} 1:{rng.gauss(c, 0.3):.2f} 020:{-c:e}" for c in classes
        ),
        "csv_lines": _make_line_rows(
            f"{rng.gauss(c, 0.3):.2f}, -0,{rng.random()},{c}e300,{c}." for c in classes
        ),
        "preset_edges": [
            (f, name, x)
            for f, xs in _EDGES.items()
            for x in xs
            for name in ("a", "A")[: 1 + f % 2]
        ],
        "bin_ranges": [(i, *bounds) for i, bounds in enumerate(_RANGES)],
        "expert_cores": [
            (f, x, rng.choice(TERMS)) for f, xs in _EDGES.items() for x in xs * 3
        ],
        "fit_settings": [(i, *setting) for i, setting in enumerate(_SETTINGS)],
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


_EDGES = {
    -1: [1.0],
    0: [x / 2 for x in range(-3, 12)],
    1: [NAN, None],
    3: [-0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 1e9, INF],
    4: [2.0],
    5: ADJACENT_FLOATS,
    6: [100.0, 200.0, 300.0, 400.0],
    12: [1.0, 2.0],
}
_RANGES = list(
    product((None, 0, 1, 3, 4, 5, 6, 12), (None, -1, 0, 2), (1, 2, 4, 5, 7, 8, 14))
)
_SETTINGS = [
    (12, 5, None, None, None, None, None, None, None),
    (12, 5, [0, 11], "entropy", 2**31 - 1, "EQUIWIDTH", 0.0, 0.5, 0.05),
    (12, 5, [], None, 2**31 - 1, None, INF, 1e-9, 1.0),
    (12, 5, list(range(12)), None, 3, "EquiWidth", None, None, None),
    (12, 5, [1], None, 2, "EquiWidth", None, 1e-9, None),
    (12, 4, [None], "", -1, "x", -1.0, 2.0, NAN),
]


def _make_reading(rng, point_id):
    class_id = rng.randrange(len(LABELS))
    features = [
        round(rng.gauss(class_id, 0.4), 1),
        float(class_id),
        0.0,
        rng.choice([-0.0, 0.0, float(class_id), float(class_id)]),
        rng.uniform(0, 4),
        ADJACENT_FLOATS[class_id + rng.randrange(3)],
        class_id * 1e150 * rng.randint(5, 7),
        class_id * 1e-150 * rng.randint(5, 7),
        *[-2.5] * 4,
    ]
    station = rng.choice([1, 1, 1, -2, None, point_id])
    observed_at = rng.choice([None, *TIMESTAMPS])
    return (
        point_id,
        rng.choice([3, 3, 2**40]),
        station,
        observed_at,
        rng.choice(TIMESTAMPS),
        LABELS[class_id],
        features,
    )


def _make_assay(rng, assay_id, class_id):
    grade = rng.choice(
        [["été", " ÉTÉ "], ["a", "A", "\ta"], ["b", "b", None, "  "]][class_id]
    )
    measures = (
        rng.gauss(class_id, 0.3),
        rng.choice([None, INF]),
        class_id,
        2**62 + 700 * class_id,
        Decimal(class_id) / 10,
    )
    return (
        assay_id,
        grade,
        *(None if (assay_id + 3 * i) % 13 == 0 else x for i, x in enumerate(measures)),
        None,
    )


def _make_scan(rng, class_id):
    features = [
        round(rng.gauss(class_id * (feature % 40 == 0), 0.3)) for feature in range(159)
    ]
    return [*features, rng.choice([0.0, -0.0])]


def _make_line_rows(valid_lines):
    return [
        (i, i % 3 - 1, line)
        for i, line in enumerate([None, "\r", "# note", "1 2", *valid_lines])
    ]
