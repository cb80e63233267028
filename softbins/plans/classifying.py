"""Jobs that train rule bases, classifiers and a regression model on fuzzy sets.

The classifier jobs hold out every tenth ``point_id`` and fit both the sets and the classifier on
the remaining labelled points only. Each writes its holdout accuracy to the ``accuracy`` table.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from softbins.classifiers.association import association_rules
from softbins.classifiers.bayes import FuzzyBayes
from softbins.classifiers.linear import index_classes, train_linear
from softbins.classifiers.regression import FuzzyRegression, prediction_error
from softbins.classifiers.rules import learn_rule_base
from softbins.classifiers.tree import FuzzyTree
from softbins.classifiers.votes import accuracy
from softbins.fitting import fit_columns, fit_model
from softbins.ml import ENCODINGS, FuzzyEncoder
from softbins.model import FuzzyModel
from softbins.operators.validation import usable_rows
from softbins.operators.values import as_vectors
from softbins.plans import inputs
from softbins.settings import FitSettings
from softbins.sources.tables import read_table
from softbins.tuning import FuzzyClassifier, select_best_setting, compare_settings

RULE_FEATURES = (0, 3, 4)
_POINT_COLUMNS = ("point_id", "label")
_HOLDOUT_FILTER = "point_id % 10 = 0"


def fuzzy_rule_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn if-then rules over the expert-defined sets of three features, with support and confidence."""
    sets = inputs.expert_sets(spark, data_dir)
    return learn_rule_base(inputs.labeled_points(spark, data_dir), sets, RULE_FEATURES)


def mine_association_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_support: float = 0.002,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Mine frequent class association rules over the fitted sets, keeping those that improve on their sub-rules."""
    training_set = inputs.load_training_set(spark, data_dir, out_dir)
    return association_rules(
        training_set,
        fit_model(training_set, inputs.SINGLE_SHARD_SETTINGS).sets,
        min_support,
        min_confidence,
    )


def fuzzy_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every tenth assay's purity from its other measurements, using rules trained on the remaining assays.

    Writes the tables ``rules``, ``predictions`` and ``prediction_error``.
    """
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    feature_columns = [name for name in inputs.ASSAY_MEASURES if name != "purity"]
    assays = as_vectors(
        inputs.graded_assays(spark, data_dir), feature_columns
    ).withColumn("purity", expr("double(purity)"))
    is_holdout = expr("assay_id % 10 <=> 0")
    model = fit_columns(
        assays.filter(~is_holdout), feature_columns, FitSettings(shard_by=())
    )
    selected_features = [feature for feature, cores in model.to_dict().items() if cores]
    regression = FuzzyRegression.train(
        assays.filter(~is_holdout), model.sets, selected_features, "purity"
    )
    column_mapping = {
        f"set_{feature}": f"{feature_columns[feature]}_set"
        for feature in selected_features
    }
    inputs.output_table(spark, output_dir, "rules").publish(
        regression.rules.df.withColumnsRenamed(column_mapping)
    )
    predictions = regression.predict(assays.filter(is_holdout), ["assay_id", "purity"])
    saved_predictions = inputs.output_table(spark, output_dir, "predictions").publish(
        predictions
    )
    inputs.output_table(spark, output_dir, "prediction_error").publish(
        prediction_error(saved_predictions, "purity")
    )
    return saved_predictions


def fuzzy_bayes_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the holdout points using naive Bayes on fitted fuzzy sets."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    train_df, holdout_df, model = _split_and_fit(spark, data_dir, output_dir)
    return _write_prediction_report(
        FuzzyBayes.train(train_df, model.sets).predict(holdout_df, _POINT_COLUMNS),
        output_dir,
    )


def fuzzy_tree_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the holdout points using a fuzzy decision tree, which is saved as ``tree``."""
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    train_df, holdout_df, model = _split_and_fit(spark, data_dir, output_dir)
    tree = FuzzyTree.train(train_df, model.sets)
    with inputs.output_table(spark, output_dir, "tree").next_version() as model_path:
        tree.save(model_path)
    return _write_prediction_report(
        tree.predict(holdout_df, _POINT_COLUMNS), output_dir
    )


def compare_encodings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the holdout points using logistic regression on values, highest-membership sets and memberships.

    Each pipeline takes raw rows and is saved as ``pipelines/ENCODING``.
    """
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    train_df, holdout_df, model = _split_and_fit(spark, data_dir, output_dir)
    cores = model.to_dict()
    classes = index_classes(train_df)

    @inheritable_thread_target(spark)
    def train_and_predict(encoding: str) -> DataFrame:
        pipeline = train_linear(
            train_df, FuzzyEncoder.of(cores, encoding=encoding), classes
        )
        with inputs.output_table(
            spark, output_dir, f"pipelines/{encoding}"
        ).next_version() as model_path:
            pipeline.save(model_path)
        return pipeline.transform(holdout_df).select(
            lit(encoding).alias("encoding"), *_POINT_COLUMNS, "predicted"
        )

    # The optimizer leaves the cluster idle between its short jobs, so train the three pipelines concurrently.
    with ThreadPoolExecutor(len(ENCODINGS)) as pool:
        predictions = reduce(
            DataFrame.unionByName, pool.map(train_and_predict, ENCODINGS)
        )
    return _write_prediction_report(predictions, output_dir, ["encoding"])


def tune_and_classify(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the new points using the submitted setting with the best holdout accuracy.

    Writes each valid setting's accuracy and number of cores to ``comparison``, and invalid settings
    to ``refused_settings``. The best model is retrained on all labelled points and saved as
    ``classifier``. Returns an empty DataFrame if there are no valid settings or no training rows.
    """
    output_dir = inputs.resolve_output_dir(spark, out_dir)
    training_set = inputs.build_training_set(
        read_table(spark, data_dir, "labeled_points"),
        inputs.POINT_WIDTH,
        output_dir,
        allow_empty=True,
    )
    valid_settings = inputs.valid_settings(training_set, data_dir, output_dir)
    if (
        valid_settings.isEmpty()
        or training_set.rows.filter(f"NOT {_HOLDOUT_FILTER}").isEmpty()
    ):
        return spark.createDataFrame(
            [],
            "point_id bigint, setting_id bigint, predicted double, probability double",
        )

    scores = (
        compare_settings(training_set, batch, _HOLDOUT_FILTER, "point_id")
        for batch in inputs.iter_settings_batches(valid_settings)
    )
    comparison = inputs.output_table(spark, output_dir, "comparison").publish(
        reduce(DataFrame.unionByName, scores)
    )
    best_setting_id = select_best_setting(comparison)
    [settings_by_id] = inputs.iter_settings_batches(
        valid_settings.filter(col("setting_id") == best_setting_id)
    )
    classifier = FuzzyClassifier.train(training_set, settings_by_id[best_setting_id])
    with inputs.output_table(
        spark, output_dir, "classifier"
    ).next_version() as model_path:
        classifier.save(model_path)
    predictions = classifier.predict(inputs.new_points(spark, data_dir), ["point_id"])
    return predictions.select(
        "point_id",
        lit(best_setting_id).cast("bigint").alias("setting_id"),
        "predicted",
        "probability",
    )


def _split_and_fit(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame, FuzzyModel]:
    """Return the training rows, the holdout rows deduplicated by ``point_id``, and a model fitted on the training rows."""
    points = read_table(spark, data_dir, "labeled_points").select(
        *_POINT_COLUMNS, "features"
    )
    is_holdout = expr(_HOLDOUT_FILTER)
    training_set = inputs.build_training_set(
        points.filter(~is_holdout), inputs.POINT_WIDTH, output_dir
    )
    holdout_df = usable_rows(
        points.filter(is_holdout), inputs.POINT_WIDTH
    ).dropDuplicates(["point_id"])
    return (
        training_set.rows,
        holdout_df,
        fit_model(training_set, inputs.SINGLE_SHARD_SETTINGS),
    )


def _write_prediction_report(
    predictions: DataFrame, output_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    saved_predictions = inputs.output_table(
        predictions.sparkSession, output_dir, "predictions"
    ).publish(predictions)
    inputs.output_table(predictions.sparkSession, output_dir, "accuracy").publish(
        accuracy(saved_predictions, by)
    )
    return saved_predictions
