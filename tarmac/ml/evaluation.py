"""Scoring fitted pipelines and reporting held-out metrics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.ml.features import feature_names
from tarmac.operators.metrics import confusion_metrics, exact_roc_auc, regression_metrics
from tarmac.session import new_run_dir
from tarmac.sources.tables import create_table, read_table


def score_classifier(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the positive-class ``probability`` and ``prediction`` (1 when above 0.5)."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *keep,
        p.alias("probability"),
        F.when(p > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("prediction"),
    )


def score_regressor(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return model.transform(df).select(*keep, F.col("prediction").cast("double").alias("prediction"))


def stored_scores(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """These columns from a table in shared storage, so that metrics with several passes score every row once."""
    path = new_run_dir(scored.sparkSession, "scored-rows")
    create_table(scored.select(*columns), path)
    return read_table(scored.sparkSession, path)


def classification_report(scored: DataFrame, label: str) -> dict:
    """Accuracy; precision, recall and F1 of class 1 (0 when undefined); exact ROC AUC."""
    scored = stored_scores(scored, [label, "probability", "prediction"])
    conf = confusion_metrics(scored, [], label=label, prediction="prediction").first()
    auc = exact_roc_auc(scored, [], label=label, score="probability").first()
    return {
        "test_rows": int(conf["rows"]),
        "accuracy": conf["accuracy"],
        "precision": conf["precision"],
        "recall": conf["recall"],
        "f1": conf["f1"],
        "roc_auc": auc["roc_auc"] if auc is not None else None,
    }


def regression_report(scored: DataFrame, label: str) -> dict:
    """Test RMSE, MAE and R squared."""
    scored = stored_scores(scored, [label, "prediction"])
    m = regression_metrics(scored, [], label=label, prediction="prediction").first()
    return {"test_rows": int(m["rows"]), "rmse": m["rmse"], "mae": m["mae"], "r2": m["r2"]}


def linear_coefficients(model: PipelineModel, numeric: Sequence[str], categorical: Sequence[str]) -> list[tuple[str, float]]:
    """``(feature, coefficient)`` of a fitted linear pipeline, then ``('intercept', b)``."""
    est = model.stages[-1]
    names = feature_names(model, numeric, categorical)
    coefs = est.coefficients.toArray()
    if len(names) != len(coefs):
        raise ValueError("feature names do not match the coefficient vector")
    return [(n, float(c)) for n, c in zip(names, coefs)] + [("intercept", float(est.intercept))]


def importance_shares(coefficients: Sequence[float]) -> list[float]:
    """Absolute coefficients over their sum (all zeros when every coefficient is 0)."""
    a = np.abs(np.asarray(coefficients, dtype=float))
    total = a.sum()
    return [float(v) for v in (a / total if total > 0 else np.zeros_like(a))]


def coefficient_importance(model: PipelineModel, numeric: Sequence[str], categorical: Sequence[str]) -> list[tuple[str, float]]:
    """Each feature's absolute coefficient over the sum of all of them (intercept excluded)."""
    pairs = [p for p in linear_coefficients(model, numeric, categorical) if p[0] != "intercept"]
    return list(zip([n for n, _ in pairs], importance_shares([c for _, c in pairs])))
