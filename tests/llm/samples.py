"""Small synthetic corpora and embedding tables, including edge-case rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = """row digest identity origin ticket tokens turn salt ways node root kind body id vector weight part
    offset band block target statistics count kept tail leads quota supply length""".split()

INVALID_VECTORS = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
    [-float("inf")],
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü ñe".split()


def create_df(spark, rows, schema, n_partitions=3):
    """Create a DataFrame from the rows with at most ``n_partitions`` partitions."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).coalesce(n_partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with intermediate columns, plus a map column with a dot in its name."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
        | {"odd.name": expr("map('a', 1)")}
    )


def prose(seed, n_words=120):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def make_low_quality_text(seed, n_words=120):
    """Generate text degraded by all caps, symbols or repetition, depending on the seed."""
    words = prose(seed, n_words).split()
    variants = (
        [word.upper() + "!!" for word in words],
        [word + "###" for word in words],
        words[:2] * 60,
    )
    return " ".join(variants[seed % 3])


def make_edge_case_documents():
    """Return a shuffled mix of regular, null, empty, very long and duplicate documents."""
    rows = [(n, prose(n, 5 + 7 * n), f"site{n % 3}") for n in range(30)]
    rows += [(40, None, "site0"), (41, "", None), (42, " \n\t ", "site1")]
    rows += [(43, "one", "site2"), (44, "two words", None)]
    rows += [
        (45, prose(45, 80_000), "site0"),
        (-(2**40), prose(1, 12), "site1"),
        (None, prose(46), "site2"),
    ]
    rows += [rows[5], rows[5], (6, prose(47), "site0")]
    random.Random(0).shuffle(rows)
    return rows


def make_vector_cluster(rng, n_vectors, noise, width=16, centre=None):
    """Generate a cluster of vectors by adding Gaussian noise to one unit vector."""
    centre = rng.normal(size=width) if centre is None else centre
    return centre / np.linalg.norm(centre) + rng.normal(
        size=(n_vectors, width)
    ) * noise / np.sqrt(width)
