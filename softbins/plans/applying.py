"""Jobs that apply fuzzy sets to data points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from softbins.fitting import fit_model
from softbins.model import FuzzyModel
from softbins.operators import membership
from softbins.operators.validation import rejected_rows
from softbins.operators.values import feature_values
from softbins.plans import inputs
from softbins.sources.tables import read_table


def triangle_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the default model's triangular sets, each with its total membership (mass) over the training data."""
    training_set = inputs.load_training_set(spark, data_dir, out_dir)
    model = fit_model(training_set, inputs.BY_BATCH_SETTINGS)
    masses = membership.set_masses(feature_values(training_set.rows, []), model.sets)
    return (
        model.triangles()
        .join(masses, ["feature", "set_id"], "left")
        .fillna(0.0, "mass")
    )


def fuzzify_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the new points' membership degrees in the expert-defined sets."""
    values = feature_values(inputs.new_points(spark, data_dir), ["point_id"])
    return membership.memberships(values, inputs.expert_sets(spark, data_dir))


def strongest_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each value of the new points to its highest-membership expert-defined set and that set's linguistic term."""
    sets = inputs.expert_sets(spark, data_dir)
    values = feature_values(inputs.new_points(spark, data_dir), ["point_id"])
    expert_cores = read_table(spark, data_dir, "expert_cores")
    assignments = membership.with_terms(
        membership.strongest_sets(values, sets), sets, expert_cores
    )
    return assignments.select("point_id", "feature", "set_id", "term")


def fit_save_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the default model, then write the new points' memberships."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    with inputs.output_table(spark, output_dir, "model").next_version() as model_path:
        inputs.fit_default_model(spark, data_dir, output_dir).save(model_path)
    model = FuzzyModel.load(spark, model_path)
    raw_points = read_table(spark, data_dir, "new_points")
    rejected = rejected_rows(raw_points, model.settings.num_features, labeled=False)
    inputs.output_table(spark, output_dir, "new_points_quarantine").publish(rejected)
    memberships = model.fuzzify(inputs.new_points(spark, data_dir), ["point_id"])
    return inputs.output_table(spark, output_dir, "memberships").publish(memberships)


def score_expert_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the expert-defined sets by class entropy, per set and per feature."""
    values = inputs.point_values(spark, data_dir, "label")
    return membership.score_sets(values, inputs.expert_sets(spark, data_dir))


def membership_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift by comparing the distributions of labelled and new points over the expert-defined sets."""
    new_values = feature_values(inputs.new_points(spark, data_dir), [])
    sets = inputs.expert_sets(spark, data_dir)
    return membership.membership_drift(
        inputs.point_values(spark, data_dir), new_values, sets
    )
