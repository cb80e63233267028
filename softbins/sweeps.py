"""Fit multiple models on the same data, with different settings or on overlapping subsets.

The fits share sorts and aggregations as well as scans. Fits that use the same sample sort it once,
regardless of ``max_bins``, and all fits count the rows once, over the union of their bin edges.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, posexplode

from softbins.functions.numeric import index_array
from softbins.functions.sampling import sampling_value
from softbins.model import FuzzyModel
from softbins.operators.contingency import (
    ContingencyTable,
    aggregate_by_bin,
    contingency_table,
)
from softbins.operators.edges import candidate_edges, cut_ranked_values, rank_values
from softbins.operators.grid import Grid
from softbins.operators.reports import with_features
from softbins.operators.search import partition_cores
from softbins.operators.validation import TrainingSet
from softbins.operators.values import feature_values
from softbins.settings import EQUI_WIDTH, FitSettings


def fit_each(
    data: TrainingSet,
    settings: Mapping[int, FitSettings],
    id_column: str,
    subsets: Mapping[int, str] | None = None,
) -> FuzzyModel:
    """Fit one model per entry in ``settings``, identified by its key in the bigint ``id_column``.

    ``subsets`` optionally maps a model id to a SQL predicate. That model is fitted only on matching rows.
    """
    groups = defaultdict(list)
    for model_id, config in settings.items():
        data.require_shape(config.num_features, config.num_classes)
        if config.continuous(data.n_features):
            member = _SweepMember(
                model_id, config, (subsets or {}).get(model_id, "true")
            )
            groups[
                config.strategy, config.shard_by, config.sample_key, config.seed
            ].append(member)
    cores_dfs = [
        _SweepGroup(data, members).cores(id_column) for members in groups.values()
    ]
    if not cores_dfs:
        cores_dfs = [
            data.rows.sparkSession.createDataFrame(
                [], f"{id_column} bigint, feature int, cores array<double>"
            )
        ]
    return FuzzyModel(reduce(DataFrame.unionByName, cores_dfs))


@dataclass(frozen=True)
class _SweepMember:
    model_id: int
    settings: FitSettings
    subset: str

    @property
    def sample(self) -> str:
        """The SQL predicate that selects the rows used to compute candidate edges."""
        fraction = float(self.settings.sample_fraction)
        return (
            self.subset
            if fraction == 1
            else f"({self.subset}) AND sample_ticket < {fraction!r}D"
        )


@dataclass(frozen=True)
class _SweepGroup:
    """Fits that share a strategy, sharding, sample key and seed. The ``member`` column indexes ``members``."""

    data: TrainingSet
    members: list[_SweepMember]

    def cores(self, id_column: str) -> DataFrame:
        table = self._count(self._propose())
        cores_df = partition_cores(
            table, self._setting("min_instances_ratio"), self._setting("min_info_gain")
        )
        members_df = cores_df.sparkSession.range(
            0, len(self.members), numPartitions=1
        ).selectExpr("int(id) AS member")
        features = _lookup_by_index(
            "member",
            (
                index_array(m.settings.continuous(self.data.n_features))
                for m in self.members
            ),
        )
        model_id = (
            _lookup_by_index("member", (member.model_id for member in self.members))
            .cast("long")
            .alias(id_column)
        )
        return with_features(cores_df, features, members_df).select(
            model_id, "feature", "cores"
        )

    def _propose(self) -> Grid:
        shared_settings = self.members[0].settings
        n_rows = self.data.n_rows
        df = self.data.rows.withColumn(
            "sample_ticket",
            sampling_value(shared_settings.sample_key, shared_settings.seed),
        )
        if shared_settings.strategy == EQUI_WIDTH or shared_settings.shard_by is None:
            sample_flags = array(
                [
                    expr(f"if({member.subset}, {member.sample}, NULL)")
                    for member in self.members
                ]
            )
            return candidate_edges(
                df.select(
                    "*", posexplode(sample_flags).alias("member", "drawn")
                ).dropna(subset="drawn"),
                shared_settings.strategy,
                self._setting("max_bins"),
                self._categorical(),
                by=["member"],
                drawn=col("drawn"),
                n_rows=n_rows,
            )

        members_by_sample = defaultdict(list)
        for index, member in enumerate(self.members):
            members_by_sample[member.sample].append(index)
        values_df = feature_values(
            _explode_by_conditions(df, "sample", members_by_sample),
            ["sample", *shared_settings.shard_by],
            self._categorical(),
        )
        ranked_df = rank_values(
            values_df,
            ["sample"],
            shared_settings.shard_by,
            n_rows,
            n_budgets=max(map(len, members_by_sample.values())),
        )
        member_index = explode(
            _lookup_by_index("sample", map(index_array, members_by_sample.values()))
        )
        edges_df = cut_ranked_values(
            ranked_df.withColumn("member", member_index), self._setting("max_bins")
        )
        return Grid.of_points(edges_df, "edge", ["member"], 2 * n_rows)

    def _count(self, grid: Grid) -> ContingencyTable:
        subset_flags = {
            f"in_subset_{index}": expr(member.subset)
            for index, member in enumerate(self.members)
        }
        values_df = feature_values(
            self.data.rows.withColumns(subset_flags),
            [*subset_flags, "label"],
            self._categorical(),
        )
        is_uniform = self.members[0].settings.strategy == EQUI_WIDTH
        if not is_uniform:
            values_df = aggregate_by_bin(
                values_df, grid.united(), [*subset_flags, "label"]
            )
        weight_col = None if is_uniform else "weight"
        return contingency_table(
            _explode_by_conditions(values_df, "member", subset_flags),
            grid,
            is_uniform,
            self.data.n_classes,
            weight_col,
        )

    def _setting(self, name: str) -> Column:
        return _lookup_by_index(
            "member", (getattr(member.settings, name) for member in self.members)
        )

    def _categorical(self) -> list[int]:
        """Return the features that every member treats as categorical."""
        return sorted(
            set.intersection(
                *(set(member.settings.categorical) for member in self.members)
            )
        )


def _lookup_by_index(index_col: str, values: Iterable) -> Column:
    return array([lit(value) for value in values])[col(index_col)]


def _explode_by_conditions(
    df: DataFrame, index_col: str, conditions: Iterable[str]
) -> DataFrame:
    """Emit each row once per SQL condition it matches, with that condition's index in ``index_col``."""
    indexes_sql = ", ".join(
        f"if({condition}, {index}, NULL)" for index, condition in enumerate(conditions)
    )
    return df.selectExpr("*", f"explode(array({indexes_sql})) AS {index_col}").dropna(
        subset=index_col
    )
