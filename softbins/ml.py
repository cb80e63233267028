"""``pyspark.ml`` pipeline stages for fuzzy discretization."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, get, lit

from softbins.fitting import fit
from softbins.operators.values import vector_column
from softbins.settings import FitSettings

ENCODINGS = ("raw", "crisp", "fuzzy")

# Maps Spark ML param names to the keyword arguments of ``fit``.
_FIT_ARGUMENTS = {
    "categorical": "categorical",
    "maxBins": "max_bins",
    "strategy": "strategy",
    "minInfoGain": "min_info_gain",
    "sampleFraction": "sample_fraction",
    "minInstancesRatio": "min_instances_ratio",
    "shardBy": "shard_by",
    "sampleKey": "sample_key",
    "seed": "seed",
}


def _param(name: str, doc: str, converter: Any = None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _EncodingParams(
    HasFeaturesCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    encoding = _param(
        "encoding",
        "fuzzy: the memberships in all sets; crisp: an indicator of each feature's strongest set;"
        " raw: the values of the features that have sets",
        TypeConverters.toString,
    )

    def _configure(self, params: dict[str, Any]) -> None:
        self._setDefault(encoding="fuzzy", outputCol="encoded")
        self._set(**params)


class FuzzyDiscretizer(Estimator, _EncodingParams, HasLabelCol):
    """Learns fuzzy sets and returns a ``FuzzyEncoder``. See ``FitSettings`` for the parameters."""

    categorical = _param(
        "categorical", "features to leave out", TypeConverters.toListInt
    )
    maxBins = _param("maxBins", "bins per feature and shard", TypeConverters.toInt)
    strategy = _param("strategy", "how to propose edges", TypeConverters.toString)
    minInfoGain = _param(
        "minInfoGain", "gain that a split must exceed", TypeConverters.toFloat
    )
    sampleFraction = _param(
        "sampleFraction", "rows that propose edges", TypeConverters.toFloat
    )
    minInstancesRatio = _param(
        "minInstancesRatio", "rows on a split's sides", TypeConverters.toFloat
    )
    shardBy = _param(
        "shardBy", "columns that name the shards", TypeConverters.toListString
    )
    sampleKey = _param(
        "sampleKey", "column that decides the sample", TypeConverters.toString
    )
    seed = _param("seed", "varies the sample", TypeConverters.toInt)

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(maxBins=FitSettings.max_bins, strategy=FitSettings.strategy)
        self._configure(params)

    def _fit(self, dataset: DataFrame) -> FuzzyEncoder:
        fit_kwargs = {
            arg_name: self.getOrDefault(param)
            for param, arg_name in _FIT_ARGUMENTS.items()
            if self.isDefined(param)
        }
        model = fit(
            dataset,
            features=self.getFeaturesCol(),
            label=self.getLabelCol(),
            **fit_kwargs,
        )
        return self._copyValues(FuzzyEncoder.of(model.to_dict()))


class FuzzyEncoder(Model, _EncodingParams):
    """Adds a vector column encoding the features that have fuzzy sets, ordered by feature index and set."""

    cores = _param("cores", "pairs of a feature and its ascending peaks")

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._configure(params)

    @classmethod
    def of(cls, cores: dict[int, list[float]], **params: Any) -> FuzzyEncoder:
        """Create an encoder from the cores returned by ``FuzzyModel.to_dict``."""
        return cls(
            cores=[[feature, peaks] for feature, peaks in cores.items() if peaks],
            **params,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoding = self.getOrDefault(self.encoding)
        cores = dict(self.getOrDefault(self.cores))
        if encoding not in ENCODINGS:
            raise ValueError(
                f"encoding must be one of {', '.join(ENCODINGS)}, not {encoding!r}"
            )
        vector = vector_column(dataset, self.getFeaturesCol())
        # Spark ML estimators reject empty vectors, so a model without sets encodes every row as a single 0.
        selected_features = array(
            [get(vector, feature) for feature in cores] or [lit(0)]
        ).cast("array<double>")
        encode = array_to_vector
        if cores and encoding != "raw":
            encode = _make_vector_encoder(
                list(cores.values()), crisp=encoding == "crisp"
            )
        return dataset.withColumn(self.getOutputCol(), encode(selected_features))


def _make_vector_encoder(
    cores: list[list[float]], crisp: bool
) -> Callable[[Column], Column]:
    """Build a UDF that encodes one value per feature as a sparse vector, which no Spark built-in can create.

    Each value lies between two adjacent peaks, so each feature contributes two entries.
    """
    feature_offsets = np.cumsum([0, *map(len, cores)])

    @arrow_udf(VectorUDT())
    def encode(vectors: pa.Array) -> pa.Array:
        n_rows = len(vectors)
        values = (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(n_rows, len(cores))
        )
        indices = np.empty((n_rows, len(cores), 2), np.int32)
        memberships = np.empty((n_rows, len(cores), 2))
        for column, peaks in enumerate(map(np.array, cores)):
            value = values[:, column]
            lower_idx = np.searchsorted(peaks[1:-1], value)
            half_low = peaks[lower_idx] / 2
            half_high = peaks[lower_idx + 1] / 2
            upper_membership = (
                value > half_low + half_high
                if crisp
                else np.clip((value / 2 - half_low) / (half_high - half_low), 0, 1)
            )
            indices[:, column] = feature_offsets[column] + lower_idx[:, None] + [0, 1]
            memberships[:, column] = np.column_stack(
                [1 - upper_membership, upper_membership]
            )
        memberships[~np.isfinite(values)] = 0
        row_offsets = pa.array(np.arange(n_rows + 1) * 2 * len(cores), pa.int32())
        fields = {
            "type": np.zeros(n_rows, np.int8),
            "size": np.full(n_rows, feature_offsets[-1], np.int32),
            "indices": pa.ListArray.from_arrays(row_offsets, indices.ravel()),
            "values": pa.ListArray.from_arrays(row_offsets, memberships.ravel()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return encode
