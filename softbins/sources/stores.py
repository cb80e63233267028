"""Count and model stores that are updated incrementally by load ID.

Applying a load is idempotent, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from softbins.operators.contingency import (
    ContingencyTable,
    merge_counts,
    require_same_rows,
)
from softbins.operators.validation import InvalidInput
from softbins.sources.versioned import VersionedTable


def pending_loads(table: VersionedTable, load_ids: Iterable[int]) -> list[int]:
    """Return the load IDs not yet applied to ``table``. Call this first to avoid rereading applied loads."""
    return [load_id for load_id in load_ids if _is_unapplied_load(table, load_id)]


def add_counts(
    path: str, load_id: int, contingency: ContingencyTable, classes_df: DataFrame
) -> DataFrame:
    """Add a load's counts to those stored at ``path`` and return the latest snapshot.

    The first load also stores its edges and its declared classes (``classes_df``, with a ``label`` column).
    A later load is rejected if either differs, as is any load with an undeclared label. Returns
    ``keys, bin, label, n_stored, n_added, n``, where ``n_added`` is the count from the latest load.
    """
    spark = contingency.counts.sparkSession
    counts_table = VersionedTable(spark, f"{path}/counts")
    if _is_unapplied_load(counts_table, load_id):
        if not contingency.counts.join(classes_df, "label", "anti").isEmpty():
            raise InvalidInput(f"load {load_id} has a label that was not declared")
        for name, metadata_df in {
            "edges": contingency.grid.edges(),
            "classes": classes_df,
        }.items():
            metadata_table = VersionedTable(spark, f"{path}/{name}")
            if metadata_table.versions():
                require_same_rows(metadata_table.snapshot(), metadata_df, name)
            else:
                metadata_table.commit(metadata_df, 0)
        existing_df = (
            counts_table.snapshot()
            if counts_table.versions()
            else contingency.counts.limit(0)
        )
        counts_table.commit(
            merge_counts(existing_df, contingency.counts, contingency.grid.keys),
            load_id,
        )
    return counts_table.snapshot()


def upsert_models(path: str, load_id: int, cores_df: DataFrame) -> DataFrame:
    """Upsert each group's model from ``cores_df``, fully replacing any existing one, and return the latest snapshot.

    ``cores_df`` has the group key columns plus ``feature, cores``. The added ``model_state`` column records
    how the latest load affected each group's model: ``kept``, ``added`` or ``replaced``.
    """
    models_table = VersionedTable(cores_df.sparkSession, path)
    if _is_unapplied_load(models_table, load_id):
        group_keys = [
            column for column in cores_df.columns if column not in ("feature", "cores")
        ]
        existing_df = (
            models_table.snapshot() if models_table.versions() else cores_df.limit(0)
        )
        unchanged_df = existing_df.join(cores_df, group_keys, "anti").withColumn(
            "model_state", lit("kept")
        )
        existing_keys_df = existing_df.select(
            *group_keys, lit("replaced").alias("model_state")
        ).distinct()
        upserts_df = cores_df.join(existing_keys_df, group_keys, "left").fillna(
            "added", "model_state"
        )
        models_table.commit(unchanged_df.unionByName(upserts_df), load_id)
    return models_table.snapshot()


def _is_unapplied_load(table: VersionedTable, load_id: int) -> bool:
    applied_ids = table.versions()
    if load_id not in applied_ids and load_id < max(applied_ids, default=load_id):
        raise InvalidInput(f"load {load_id} can't follow load {max(applied_ids)}")
    return load_id not in applied_ids
