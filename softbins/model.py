"""The fitted fuzzy discretization model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from softbins.operators import membership, reports
from softbins.operators.grid import Grid
from softbins.operators.pinned import materialize
from softbins.operators.values import (
    as_vectors,
    finite_values,
    require_unreserved_names,
)
from softbins.settings import FitSettings

_MAX_LOCAL_BYTES = 64 * 2**20


class FuzzyModel:
    """Triangular fuzzy sets for each continuous feature, optionally per group.

    The cores are checkpointed on construction, so the training data is never rescanned.

    Attributes:
        cores: A DataFrame of ``by, feature, cores``. Categorical features have no row, and discarded
            features have an empty list.
        by: The grouping columns that identify each group's model.
        settings: The fit parameters, if the same ones were used for the whole table.
    """

    def __init__(self, cores: DataFrame, settings: FitSettings | None = None) -> None:
        self.by = tuple(
            column for column in cores.columns if column not in ("feature", "cores")
        )
        self._saved = materialize(
            cores.select(*self.by, "feature", "cores"), longest=F.max(size("cores"))
        )
        self.cores = self._saved.df
        self.settings = settings

    @cached_property
    def sets(self) -> Grid:
        """A lookup grid of the peaks of all non-discarded features."""
        return Grid.of_arrays(self._saved, "cores", self._saved.stats["longest"] or 0)

    def list_cores(self) -> DataFrame:
        """Return one row per core: ``by, feature, pos, core``. A discarded feature has one null core."""
        return reports.list_cores(self.cores)

    def triangles(self) -> DataFrame:
        """Return one row per fuzzy set: ``by, feature, set_id, left_foot, peak, right_foot``."""
        return membership.triangles(self.sets)

    def complexity(self) -> DataFrame:
        """Return the total, average, maximum and minimum set counts, and the number of discarded features."""
        return reports.model_complexity(self.cores, self.by)

    def discarded_features(self) -> DataFrame:
        """Return the continuous features for which no split was accepted."""
        return reports.discarded_features(self.cores)

    def describe(self) -> DataFrame:
        """Return each feature's cores with the counts of continuous, partitioned and discarded features."""
        return reports.describe_model(self.cores, self.by)

    def to_dict(self) -> dict[int, list[float]]:
        """Collect the cores by feature, in index order. Requires an ungrouped model small enough for the driver."""
        if self.by or self._saved.n_bytes > _MAX_LOCAL_BYTES:
            raise ValueError(
                "only a single, small model fits in local memory; use the cores table"
            )
        return dict(sorted(tuple(row) for row in self.cores.collect()))

    def listing(self) -> str:
        """Format the model as text: a summary line, then one line per feature."""
        cores = self.to_dict()
        n_partitioned = sum(map(bool, cores.values()))
        lines = [
            f"{len(cores)} continuous features: {n_partitioned} partitioned, {len(cores) - n_partitioned} discarded"
        ]
        for feature, peaks in cores.items():
            lines.append(
                f"feature {feature}: {', '.join(map(repr, peaks)) or 'discarded'}"
            )
        return "\n".join(lines)

    def fuzzify(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Compute memberships for the ``features`` vectors, as ``keep, by, feature, set_id, membership``."""
        return membership.memberships(self._values(df, keep), self.sets)

    def strongest_sets(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Like ``fuzzify``, but return only the set with the highest membership for each value."""
        return membership.strongest_sets(self._values(df, keep), self.sets)

    def save(self, path: str) -> None:
        """Write the cores, including discarded features, and the settings to a new directory."""
        self.cores.write.parquet(f"{path}/cores")
        settings_json = json.dumps(self.settings and asdict(self.settings))
        single_row_df = self.cores.sparkSession.range(0, 1, numPartitions=1)
        single_row_df.select(lit(settings_json)).write.text(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FuzzyModel:
        """Load a model written by ``save``."""
        settings = json.loads(spark.read.text(f"{path}/settings").first().value)
        return cls(
            spark.read.parquet(f"{path}/cores"), settings and FitSettings(**settings)
        )

    def _values(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        require_unreserved_names(keep)
        return finite_values(as_vectors(df), [*keep, *self.by])
