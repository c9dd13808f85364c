"""Delay models as MLlib estimators with summed-loss objectives.

``C`` and ``alpha`` here apply to *summed* losses (the scikit-style
convention), while MLlib averages the loss over (weighted) rows. The estimators here translate the
penalty from the training rows they are fitted on, so the translation is
redone inside every cross-validation fold:

* class-balanced L2 logistic regression minimising
  ``|w|^2 / 2 + C * sum_i s_i * logloss_i`` with ``s_i = N / (k * N_c)``:
  MLlib's ``regParam = 1 / (C * sum_i s_i)``;
* ridge regression minimising ``sum_i (y_i - b - w.x_i)^2 + alpha * |w|^2``:
  MLlib standardises the label, so ``regParam = alpha * sd_pop(y) / n``.

Neither penalises the intercept. Features arrive already scaled, so MLlib's
own standardisation is off.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasSeed
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT_COL = "__class_weight"


def balanced_weight_column(dataset: DataFrame, label: str) -> tuple[object, float]:
    """Column giving each row ``N / (k * N_c)`` for its class, and the sum of all weights."""
    counts = {r[0]: int(r[1]) for r in dataset.groupBy(label).count().collect()}
    n, k = sum(counts.values()), len(counts)
    if n == 0:
        raise ValueError("cannot fit on an empty training set")
    expr = None
    for c, nc in counts.items():
        w = n / (k * nc)
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr, float(sum(nc * (n / (k * nc)) for nc in counts.values()))


class BalancedLogisticRegression(Estimator, HasFeaturesCol, HasLabelCol, HasMaxIter, DefaultParamsReadable, DefaultParamsWritable):
    """Binary L2 logistic regression with an sklearn-style ``C`` and optional balanced class weights."""

    C = Param(Params._dummy(), "C", "inverse penalty on the summed loss", typeConverter=TypeConverters.toFloat)
    balanced = Param(Params._dummy(), "balanced", "weight classes by N / (k * N_c)", typeConverter=TypeConverters.toBoolean)
    tol = Param(Params._dummy(), "tol", "convergence tolerance", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", C=1.0, maxIter=100, balanced=True, tol=1e-6):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", C=1.0, maxIter=100, balanced=True, tol=1e-6)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        label = self.getLabelCol()
        c = self.getOrDefault(self.C)
        lr = LogisticRegression(
            featuresCol=self.getFeaturesCol(),
            labelCol=label,
            family="binomial",
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=self.getMaxIter(),
            tol=self.getOrDefault(self.tol),
        )
        if self.getOrDefault(self.balanced):
            weight, total = balanced_weight_column(dataset, label)
            data = dataset.withColumn(WEIGHT_COL, weight)
            lr.setWeightCol(WEIGHT_COL)
        else:
            data, total = dataset, float(dataset.count())
        lr.setRegParam(1.0 / (c * total))
        return lr.fit(data)


class RidgeRegression(Estimator, HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Least squares with an unpenalised intercept and penalty ``alpha * |w|^2`` on the summed loss."""

    alpha = Param(Params._dummy(), "alpha", "penalty on the summed squared error", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", alpha=1.0):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", alpha=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        label = self.getLabelCol()
        stats = dataset.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(F.col(label)).alias("sd")).first()
        n, sd = int(stats["n"]), float(stats["sd"] or 0.0)
        if n == 0:
            raise ValueError("cannot fit on an empty training set")
        reg = self.getOrDefault(self.alpha) * sd / n if sd > 0 else 0.0
        lr = LinearRegression(
            featuresCol=self.getFeaturesCol(),
            labelCol=label,
            elasticNetParam=0.0,
            regParam=reg,
            standardization=False,
            fitIntercept=True,
            solver="auto",  # normal equations up to 4,096 features, iterations beyond
            maxIter=1000,
            tol=1e-10,
        )
        return lr.fit(dataset)


class BalancedRandomForestClassifier(Estimator, HasFeaturesCol, HasLabelCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Random forest classifier with balanced class weights recomputed on the rows it is fitted on."""

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "maximum tree depth", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", numTrees=100, maxDepth=5, seed=42):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", numTrees=100, maxDepth=5, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        label = self.getLabelCol()
        weight, _ = balanced_weight_column(dataset, label)
        rf = RandomForestClassifier(
            featuresCol=self.getFeaturesCol(),
            labelCol=label,
            weightCol=WEIGHT_COL,
            numTrees=self.getOrDefault(self.numTrees),
            maxDepth=self.getOrDefault(self.maxDepth),
            featureSubsetStrategy="sqrt",
            seed=self.getSeed(),
        )
        return rf.fit(dataset.withColumn(WEIGHT_COL, weight))


def random_forest_regressor(trees: int, depth: int, label: str, seed: int = 42) -> RandomForestRegressor:
    """Random forest regressor considering every feature at each split."""
    return RandomForestRegressor(labelCol=label, numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=seed)
