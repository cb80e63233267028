"""Logistic regression on encoded features, packaged as a single pipeline that accepts raw rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame

from softbins.ml import FuzzyEncoder


def index_classes(rows: DataFrame) -> StringIndexerModel:
    """Fit an indexer that maps labels to zero-based indices, as Spark's classifiers require."""
    return StringIndexer(inputCol="label", outputCol="class_id").fit(rows)


def train_linear(
    rows: DataFrame,
    encoder: FuzzyEncoder,
    indexer: StringIndexerModel | None = None,
    max_iterations: int = 15,
    regularization: float = 1e-4,
) -> PipelineModel:
    """Train on valid labelled rows and return a persistable pipeline that adds a ``predicted`` label column."""
    indexer = indexer or index_classes(rows)
    lr_model = LogisticRegression(
        featuresCol=encoder.getOutputCol(),
        labelCol="class_id",
        predictionCol="predicted_id",
        maxIter=max_iterations,
        regParam=regularization,
    ).fit(encoder.transform(indexer.transform(rows)))
    label_decoder = IndexToString(
        inputCol="predicted_id",
        outputCol="predicted_text",
        labels=list(indexer.labelsArray[0]),
    )
    label_type = rows.schema["label"].dataType.simpleString()
    label_cast = SQLTransformer(
        statement=f"SELECT * EXCEPT (predicted_text), CAST(predicted_text AS {label_type})"
        " AS predicted FROM __THIS__"
    )
    return PipelineModel([encoder, lr_model, label_decoder, label_cast])
