"""Model fitting from labelled rows.

Fitting makes three passes over the rows: one to validate them and collect statistics, one to compute
candidate edges and one to count by bin and class. The split search then uses only the counts. All
groups share these passes, and when each group is a single shard, edges and counts are computed in
one pass. For exact equal-frequency edges, a shard too large for one task is first aggregated into
value counts, and a small sample of those counts determines its range boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode

from softbins.functions.numeric import index_array
from softbins.functions.sampling import is_sampled
from softbins.model import FuzzyModel
from softbins.operators.contingency import (
    ContingencyTable,
    assign_bins,
    contingency_table,
    count_cells,
)
from softbins.operators.edges import approx_frequency_edges, candidate_edges
from softbins.operators.grid import Grid
from softbins.operators.own_bins import PackedLayout, count_on_own_edges
from softbins.operators.pinned import materialize
from softbins.operators.reports import with_features
from softbins.operators.search import partition_cores
from softbins.operators.validation import TrainingSet, screen
from softbins.operators.values import (
    as_vectors,
    feature_values,
    finite_values,
    require_unreserved_names,
)
from softbins.settings import EQUI_WIDTH, FitSettings


def fit(
    table: DataFrame,
    num_features: int | None = None,
    num_classes: int | None = None,
    categorical: Iterable[int] = (),
    impurity: str = FitSettings.impurity,
    max_bins: int = FitSettings.max_bins,
    strategy: str = FitSettings.strategy,
    min_info_gain: float = FitSettings.min_info_gain,
    sample_fraction: float = FitSettings.sample_fraction,
    min_instances_ratio: float = FitSettings.min_instances_ratio,
    *,
    features: str | Sequence[str] = "features",
    label: str = "label",
    by: Sequence[str] = (),
    shard_by: Sequence[str] | None = None,
    sample_key: str | None = None,
    seed: int = 0,
    quarantine: str | None = None,
) -> FuzzyModel:
    """Learn triangular fuzzy sets for every continuous feature of a labelled table.

    See ``FitSettings`` for the algorithm parameters. The remaining parameters describe the data.

    Args:
        features: An array or ML vector column, or a list of numeric columns.
        label: The class column, of any atomic type.
        by: Grouping columns. A separate model is fitted for each group.
        quarantine: A Parquet table that invalid rows are written to, with the rejection reason.
    """
    settings = FitSettings(
        num_features=num_features,
        num_classes=num_classes,
        categorical=categorical,
        impurity=impurity,
        max_bins=max_bins,
        strategy=strategy,
        min_info_gain=min_info_gain,
        sample_fraction=sample_fraction,
        min_instances_ratio=min_instances_ratio,
        shard_by=shard_by,
        sample_key=sample_key,
        seed=seed,
    )
    labelled_df = as_vectors(table, features).withColumn("label", col(label))
    return fit_model(
        screen(labelled_df, num_features, num_classes, quarantine), settings, by
    )


def fit_model(
    data: TrainingSet, settings: FitSettings, by: Sequence[str] = ()
) -> FuzzyModel:
    """Fit a model on validated rows. Rows with a null in any ``by`` column are dropped."""
    settings = _resolve_settings(settings, data)
    df = data.rows.dropna(subset=list(by))
    needs_sort = settings.strategy != EQUI_WIDTH and settings.shard_by is not None
    shard_rows = data.group_rows([*by, *settings.shard_by] if needs_sort else [])
    if by and needs_sort and not settings.shard_by and settings.sample_fraction == 1:
        require_unreserved_names(by)
        keep_cols = [*by, "label"]
        n_continuous = len(settings.continuous(data.n_features))
        vectors_df = df.select(*dict.fromkeys(keep_cols), "features")
        layout = PackedLayout(
            n_continuous,
            partial(finite_values, keep=keep_cols, categorical=settings.categorical),
        )
        contingency = count_on_own_edges(
            vectors_df,
            settings.max_bins,
            by,
            shard_rows,
            data.n_classes,
            n_values=data.n_rows * n_continuous,
            packing=layout,
        )
    else:
        contingency = _propose_and_count(
            df, settings, by, data.n_rows, shard_rows, data.n_classes
        )
    cores_df = partition_cores(
        contingency, settings.min_instances_ratio, settings.min_info_gain
    )
    if settings.sample_fraction < 1:
        groups_df = df.select(*by).distinct() if by else None
        cores_df = with_features(
            cores_df, index_array(settings.continuous(data.n_features)), groups_df
        )
    return FuzzyModel(cores_df, settings)


def fit_on_grid(data: TrainingSet, settings: FitSettings, grid: Grid) -> FuzzyModel:
    """Fit a model on precomputed bin edges. Features without edges are discarded."""
    settings = _resolve_settings(settings, data)
    values_df = feature_values(data.rows, ["label"], settings.categorical)
    contingency = contingency_table(values_df, grid, num_classes=data.n_classes)
    cores_df = partition_cores(
        contingency, settings.min_instances_ratio, settings.min_info_gain
    )
    return FuzzyModel(
        with_features(cores_df, index_array(settings.continuous(data.n_features))),
        settings,
    )


def fit_approx(data: TrainingSet, settings: FitSettings) -> FuzzyModel:
    """Fit a model on approximate quantiles instead of the edges from ``settings.strategy``.

    Use this for the largest tables: no values are shuffled and the number of edges is fixed.
    """
    sample_df = feature_values(
        data.rows.filter(_sample_predicate(settings)), [], settings.categorical
    )
    n_bins = min(settings.max_bins, data.n_rows)
    grid = Grid.of_points(
        approx_frequency_edges(sample_df, n_bins), "edge", longest=n_bins + 1
    )
    return fit_on_grid(data, settings, grid)


def fit_columns(
    table: DataFrame, columns: Sequence[str], settings: FitSettings
) -> FuzzyModel:
    """Fit each column on its own finite values, so missing values in one don't affect the others.

    Features are indexed by their position in ``columns``. Rows with a null ``label`` are dropped.
    """
    contingency = _propose_and_count(
        as_vectors(table.dropna(subset="label"), columns), settings
    )
    cores_df = partition_cores(
        contingency, settings.min_instances_ratio, settings.min_info_gain
    )
    return FuzzyModel(
        with_features(cores_df, index_array(settings.continuous(len(columns)))),
        settings,
    )


def fit_rolling(df: DataFrame, grid: Grid, month_col: str, n_months: int) -> FuzzyModel:
    """Fit valid rows on precomputed edges, over a trailing window ending at each month that has data.

    ``month_col`` holds the first day of each row's month. Rows are counted once, and each window
    then sums the counts of its ``n_months`` months.
    """
    binned_df = assign_bins(
        feature_values(df.dropna(subset=month_col), [month_col, "label"]), grid
    )
    monthly_counts_df = materialize(count_cells(binned_df, [month_col, *grid.keys])).df
    model_keys_df = monthly_counts_df.select(month_col, *grid.keys).distinct()
    window_counts_df = (
        monthly_counts_df.withColumn("age", explode(index_array(range(n_months))))
        .withColumn(month_col, add_months(month_col, "age"))
        .join(model_keys_df, model_keys_df.columns, "semi")
        .groupBy(*model_keys_df.columns, "bin", "label")
        .agg(F.sum("n").alias("n"))
    )
    return FuzzyModel(
        partition_cores(
            ContingencyTable(grid.repeated_for(model_keys_df), window_counts_df)
        )
    )


def _propose_and_count(
    df: DataFrame,
    settings: FitSettings,
    by: Sequence[str] = (),
    n_rows: int | None = None,
    shard_rows: int | None = None,
    n_classes: int | None = None,
) -> ContingencyTable:
    """Compute candidate edges and count rows by bin and class. Omitted sizes are computed from the data."""
    require_unreserved_names([*by, *(settings.shard_by or ())])
    grid = candidate_edges(
        df,
        settings.strategy,
        settings.max_bins,
        settings.categorical,
        by=by,
        shard_by=settings.shard_by,
        drawn=_sample_predicate(settings),
        n_rows=n_rows,
        shard_rows=shard_rows,
    )
    values_df = finite_values(df, [*by, "label"], settings.categorical)
    return contingency_table(
        values_df, grid, settings.strategy == EQUI_WIDTH, n_classes
    )


def _sample_predicate(settings: FitSettings) -> Column:
    return is_sampled(settings.sample_fraction, settings.sample_key, settings.seed)


def _resolve_settings(settings: FitSettings, data: TrainingSet) -> FitSettings:
    """Validate the settings against the data and fill in the feature and class counts."""
    data.require_shape(settings.num_features, settings.num_classes)
    return replace(
        settings, num_features=data.n_features, num_classes=data.n_classes or None
    )
