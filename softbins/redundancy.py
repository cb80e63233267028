"""Pairwise fuzzy mutual information and minimum redundancy, maximum relevance (mRMR) feature ranking."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from softbins.functions.entropy import entropy
from softbins.functions.kernels import membership_matrix
from softbins.model import FuzzyModel
from softbins.operators.pinned import materialize
from softbins.operators.profile import class_index

# The label is treated as a feature with one crisp set per class.
LABEL = -1

# A dummy feature with a single set. Its joint entropy with any feature is that feature's marginal entropy.
_CONSTANT = -2
_NEGLIGIBLE_BITS = 1e-9
_MAX_LOCAL_PAIRS = 4096 * 4097 // 2


def mutual_information(
    model: FuzzyModel, df: DataFrame, max_cells: int = 2**22
) -> DataFrame:
    """Compute pairwise mutual information, in bits, among ``LABEL`` and the features with fuzzy sets.

    Returns ``feature_a, feature_b, information``.

    The joint mass of two sets is the sum of their membership products over the valid rows in ``df``.
    Each task computes it for all pairs as a matrix product, and Spark sums the partial results. A task
    holds about ``max_cells`` matrix cells, so a larger model needs one pass per block of that size.
    """
    feature_cores = {
        feature: cores for feature, cores in model.to_dict().items() if cores
    }
    classes = materialize(class_index(df).drop("n_rows"))
    all_cores = {
        _CONSTANT: [0.0],
        LABEL: list(range(max(classes.n_rows, 1))),
        **feature_cores,
    }
    entries_sql = ", ".join(
        ["0D", "class_id", *(f"features[{feature}]" for feature in feature_cores)]
    )
    vectors_df = classes.attach(df, ["label"]).selectExpr(
        f"array({entries_sql}) AS entries"
    )
    feature_ids = np.repeat(
        np.int32(list(all_cores)), [len(cores) for cores in all_cores.values()]
    )
    step = max(max_cells // len(feature_ids), 1)

    def compute_block(start: int) -> DataFrame:
        def compute_joint_masses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            masses = np.zeros(
                (len(feature_ids[start : start + step]), len(feature_ids) - start)
            )
            for batch in batches:
                values = (
                    batch["entries"].flatten().to_numpy().reshape(-1, len(all_cores))
                )
                for chunk in np.split(values, range(step, len(values), step)):
                    memberships = np.hstack(
                        [
                            membership_matrix(*pair)
                            for pair in zip(chunk.T, all_cores.values())
                        ]
                    )
                    masses += (
                        memberships[:, start : start + step].T @ memberships[:, start:]
                    )
            i, j = np.nonzero(
                masses * (feature_ids[start : start + step, None] < feature_ids[start:])
            )
            columns = [
                feature_ids[start + i],
                feature_ids[start + j],
                (start + i) * len(feature_ids) + start + j,
                masses[i, j],
            ]
            yield pa.record_batch(columns, ["feature_a", "feature_b", "cell", "mass"])

        return vectors_df.mapInArrow(
            compute_joint_masses,
            "feature_a int, feature_b int, cell bigint, mass double",
        )

    joint_df = materialize(
        reduce(DataFrame.union, map(compute_block, range(0, len(feature_ids), step)))
        .groupBy("feature_a", "feature_b", "cell")
        .agg(F.sum("mass").alias("mass"))
        .groupBy("feature_a", "feature_b")
        .agg(entropy("mass").alias("bits"))
    ).df
    marginal_df = joint_df.filter(col("feature_a") == _CONSTANT).drop("feature_a")
    pairs_df = joint_df.join(marginal_df.toDF("feature_a", "a"), "feature_a").join(
        marginal_df.toDF("feature_b", "b"), "feature_b"
    )
    mi_col = expr(
        f"if(a + b - bits < {_NEGLIGIBLE_BITS}D, 0D, a + b - bits) AS information"
    )
    return pairs_df.select("feature_a", "feature_b", mi_col)


def rank_features_mrmr(mi_df: DataFrame) -> DataFrame:
    """Rank features greedily by relevance minus redundancy (mRMR).

    Returns ``feature, pick_order, relevance, redundancy``.

    Relevance is a feature's ``mutual_information`` with the label, and redundancy is its mean mutual
    information with the features already selected. Ties go to the lowest index. The input has one row
    per feature pair regardless of dataset size, so selection runs on the driver. Raises ``ValueError``
    for more than 4,096 features.
    """
    pairs = mi_df.limit(_MAX_LOCAL_PAIRS + 1).toArrow()
    if len(pairs) > _MAX_LOCAL_PAIRS:
        raise ValueError(
            "there are too many features to order; drop the least relevant ones first"
        )
    feature_a, feature_b, mi_values = (column.to_numpy() for column in pairs.columns)
    features, indexes = np.unique([feature_a, feature_b], return_inverse=True)
    mi_matrix = np.zeros((len(features), len(features)))
    mi_matrix[indexes[0], indexes[1]] = mi_matrix[indexes[1], indexes[0]] = mi_values

    selected = []
    remaining = np.arange(1, len(features))
    redundancy_sum = np.zeros(len(features))
    while len(remaining):
        relevance = mi_matrix[0, remaining]
        redundancy = redundancy_sum[remaining] / max(len(selected), 1)
        scores = relevance - redundancy
        best = np.argmax(scores >= scores.max() - _NEGLIGIBLE_BITS)
        selected.append(
            (
                int(features[remaining[best]]),
                len(selected) + 1,
                float(relevance[best]),
                float(redundancy[best]),
            )
        )
        redundancy_sum += mi_matrix[remaining[best]]
        remaining = np.delete(remaining, best)
    schema = "feature int, pick_order int, relevance double, redundancy double"
    return mi_df.sparkSession.createDataFrame(selected, schema)
