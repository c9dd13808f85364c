"""Feature encoding: population standard scaling and sorted one-hot indicators.

The encoding is a Spark ML ``Pipeline`` fitted on training rows only:

* numeric columns become ``(x - mean) / scale`` with the population standard
  deviation as scale (1 when the deviation is 0); MLlib's ``StandardScaler``
  uses the sample deviation and does not centre, hence the small estimator
  here, which computes both statistics in one aggregate;
* each categorical column gets one indicator per distinct training value,
  sorted by code point; an unseen or NULL value encodes as all zeros;
* everything is assembled into one ``features`` vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _ScalerParams(HasInputCols, HasOutputCols):
    pass


class PopulationStandardScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Centre and scale columns by their mean and population standard deviation."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationStandardScalerModel":
        cols = self.getInputCols()
        stats = dataset.agg(
            *[F.avg(F.col(c)).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(F.col(c)).alias(f"s{i}") for i, c in enumerate(cols)],
        ).first()
        means = [float(stats[f"m{i}"]) if stats[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        scales = []
        for i in range(len(cols)):
            sd = stats[f"s{i}"]
            scales.append(1.0 if sd is None or sd == 0 else float(sd))
        model = PopulationStandardScalerModel(inputCols=cols, outputCols=self.getOutputCols(), means=means, scales=scales)
        return self._copyValues(model)


class PopulationStandardScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted scaler: ``(x - mean) / scale`` per column; NULL stays NULL."""

    means = Param(Params._dummy(), "means", "column means", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "column scales", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means, scales = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        exprs = {
            out: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            for c, out, m, s in zip(self.getInputCols(), self.getOutputCols(), means, scales)
        }
        return dataset.withColumns(exprs)


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def feature_columns(schema: T.StructType, exclude: Sequence[str]) -> tuple[list[str], list[str]]:
    """Numeric and categorical (string) feature columns by type, leaving out ``exclude``.

    Every numeric type counts, so integer hour and weekday columns reach the
    model along with the floating-point ones.
    """
    numeric, categorical = [], []
    for f in schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, NUMERIC_TYPES):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            categorical.append(f.name)
    return numeric, categorical


def encoding_stages(numeric: Sequence[str], categorical: Sequence[str], features_col: str = "features") -> list:
    """Stages that turn raw columns into the ``features`` vector."""
    numeric, categorical = list(numeric), list(categorical)
    stages = []
    scaled = [f"{c}__scaled" for c in numeric]
    if numeric:
        stages.append(PopulationStandardScaler(inputCols=numeric, outputCols=scaled))
    vectors = [f"{c}__onehot" for c in categorical]
    if categorical:
        indexed = [f"{c}__index" for c in categorical]
        stages.append(
            StringIndexer(inputCols=categorical, outputCols=indexed, stringOrderType="alphabetAsc", handleInvalid="keep")
        )
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=vectors, dropLast=True, handleInvalid="error"))
    stages.append(VectorAssembler(inputCols=scaled + vectors, outputCol=features_col, handleInvalid="error"))
    return stages


def encoding_pipeline(numeric: Sequence[str], categorical: Sequence[str], features_col: str = "features") -> Pipeline:
    return Pipeline(stages=encoding_stages(numeric, categorical, features_col))


def feature_names(model: PipelineModel, numeric: Sequence[str], categorical: Sequence[str]) -> list[str]:
    """Names of the encoded features in vector order: numeric names, then ``column=value``."""
    names = list(numeric)
    for stage in model.stages:
        labels = getattr(stage, "labelsArray", None)
        if labels is not None and categorical:
            for col, values in zip(categorical, stage.labelsArray):
                names.extend(f"{col}={v}" for v in values)
    return names
