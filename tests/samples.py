"""Shared test data and helpers. All data is synthetic except the iris measurements."""

import hashlib
import math
import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from softbins.operators.contingency import contingency_table
from softbins.operators.grid import Grid

NAN, INF = math.nan, math.inf
ROW_SCHEMA = "row_id bigint, shard int, label double, features array<double>"
NUM_FEATURES = 4

INVALID_ROWS = [
    (-1, 0, None, [1.0, 1.0, 1.0, 1.0]),
    (-2, 0, NAN, [1.0, 1.0, 1.0, 1.0]),
    (-3, 1, -INF, [1.0, 1.0, 1.0, 1.0]),
    (-4, 1, 1.0, None),
    (-5, 9, 7.0, []),
    (-6, 0, 1.0, [900.0, 1.0, 1.0]),
    (-7, 0, 1.0, [900.0, None, 1.0, 1.0]),
    (-8, 0, 1.0, [900.0, NAN, 1.0, 1.0]),
    (-9, 0, 1.0, [900.0, -INF, NAN, None, 1.0]),
]

# The public iris dataset (45 samples per species). Each feature lists "value:count/count/count", one count per species.
IRIS_VALUE_COUNTS = (
    """4.3:1/0/0 4.4:2/0/0 4.5:1/0/0 4.6:4/0/0 4.7:1/0/0 4.8:5/0/0 4.9:3/1/1 5.0:7/2/0 5.1:8/1/0
    5.2:3/1/0 5.3:1/0/0 5.4:5/1/0 5.5:2/5/0 5.6:0/5/1 5.7:2/5/1 5.8:0/3/3 5.9:0/2/1 6.0:0/2/1
    6.1:0/4/2 6.2:0/2/1 6.3:0/3/6 6.4:0/2/5 6.5:0/0/3 6.6:0/1/0 6.7:0/3/5 6.8:0/0/2 6.9:0/1/2
    7.0:0/1/0 7.1:0/0/1 7.2:0/0/3 7.3:0/0/1 7.4:0/0/1 7.6:0/0/1 7.7:0/0/3 7.9:0/0/1""",
    """2.0:0/1/0 2.2:0/2/0 2.3:1/3/0 2.4:0/3/0 2.5:0/4/4 2.6:0/3/1 2.7:0/5/4 2.8:0/4/7 2.9:1/5/2
    3.0:6/8/11 3.1:4/3/4 3.2:3/3/4 3.3:2/1/3 3.4:9/0/2 3.5:5/0/0 3.6:2/0/1 3.7:3/0/0 3.8:4/0/2
    3.9:2/0/0 4.1:1/0/0 4.2:1/0/0 4.4:1/0/0""",
    """1.0:1/0/0 1.1:1/0/0 1.2:1/0/0 1.3:5/0/0 1.4:12/0/0 1.5:13/0/0 1.6:6/0/0 1.7:4/0/0 1.9:2/0/0
    3.0:0/1/0 3.3:0/2/0 3.5:0/2/0 3.6:0/1/0 3.7:0/1/0 3.8:0/1/0 3.9:0/3/0 4.0:0/5/0 4.1:0/3/0
    4.2:0/4/0 4.3:0/2/0 4.4:0/4/0 4.5:0/5/1 4.6:0/1/0 4.7:0/5/0 4.8:0/1/1 4.9:0/2/3 5.0:0/1/2
    5.1:0/1/7 5.2:0/0/2 5.3:0/0/2 5.4:0/0/2 5.5:0/0/2 5.6:0/0/6 5.7:0/0/2 5.8:0/0/3 5.9:0/0/2
    6.0:0/0/2 6.1:0/0/3 6.3:0/0/1 6.4:0/0/1 6.6:0/0/1 6.7:0/0/2""",
    """0.1:5/0/0 0.2:25/0/0 0.3:7/0/0 0.4:7/0/0 0.5:1/0/0 1.0:0/7/0 1.1:0/3/0 1.2:0/5/0 1.3:0/12/0
    1.4:0/6/1 1.5:0/8/1 1.6:0/2/1 1.7:0/1/1 1.8:0/1/9 1.9:0/0/5 2.0:0/0/6 2.1:0/0/6 2.2:0/0/3
    2.3:0/0/6 2.4:0/0/3 2.5:0/0/3""",
)


def make_iris_rows():
    """Expand ``IRIS_VALUE_COUNTS`` into ``(label, features)`` rows.

    Features are fitted independently, so it does not matter which values share a row.
    """
    rows = []
    for species in range(3):
        columns = [
            [
                float(value)
                for value, counts in (
                    entry.split(":") for entry in value_counts.split()
                )
                for _ in range(int(counts.split("/")[species]))
            ]
            for value_counts in IRIS_VALUE_COUNTS
        ]
        rows += [
            (float(species), list(features)) for features in zip(*columns, strict=True)
        ]
    return rows


def make_valid_rows(n_rows=300, seed=1):
    """Generate ``ROW_SCHEMA`` rows with four features: informative, sparse, noise and constant."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(n_rows):
        label = rng.choice([1.0, 1.0, 2.0, 10.0])
        class_mean = {1.0: 0, 2.0: 3, 10.0: 6}[label]
        sparse_value = (
            rng.choice([0.0, -0.0])
            if rng.random() < 0.8 - class_mean / 8
            else class_mean + rng.random()
        )
        features = [
            round(rng.gauss(class_mean, 1), 2),
            sparse_value,
            float(rng.randrange(5)),
            3.3,
        ]
        rows.append((row_id, rng.choice([0, 0, 0, 1, None]), label, features))
    return rows + rows[:5]


def create_arrow_table(rows, schema):
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark, rows, schema):
    """Create a JVM-backed DataFrame via Arrow to avoid Python worker overhead on each action."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def make_grid(spark, edges):
    """Build a grid for feature 0 from the given bin edges."""
    return Grid.of_points(
        create_df(
            spark, [(0, float(edge)) for edge in edges], "feature int, edge double"
        ),
        "edge",
    )


def make_contingency_table(spark, pairs, edges, **options):
    """Build a contingency table for feature 0 from ``(x, label)`` pairs."""
    rows = [(0, float(x), float(label)) for x, label in pairs]
    schema = "feature int, value double, label double"
    return contingency_table(
        create_df(spark, rows, schema), make_grid(spark, edges), **options
    )


def points(rows, feature):
    """Extract one feature's ``(x, label)`` pairs from rows that end in ``label, features``."""
    return [(row[-1][feature], row[-2]) for row in rows]


def hash_to_unit_interval(key):
    return int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) / 2**32
