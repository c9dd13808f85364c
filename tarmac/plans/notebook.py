"""The model comparison: tuned logistic regression, random forest and boosted trees.

All models share one exact sample of the feature mart at the 1-minute
threshold (``min(100000, N)`` rows, seed 42) and one 80/20 split of it
(stratified for classifiers, plain for regressors). Each model is tuned by
cross-validated grid search (5 stratified folds on log loss for classifiers;
3 folds on RMSE for the forest regressor and 2 folds on MSE for ridge),
refitted on all training rows and scored on the held-out rows.

Each job tunes its models on the current input and keeps their reports in the
model store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.ml.boosting import boosted_grid_losses, fit_boosted_trees, score_boosted_trees
from tarmac.ml.evaluation import classification_report, regression_report, score_classifier, score_regressor
from tarmac.ml.models import BalancedLogisticRegression, BalancedRandomForestClassifier, random_forest_regressor
from tarmac.ml.tuning import grid_search_cv
from tarmac.operators.sampling import KEY, ROW_ID, assign_folds, exact_train_test_split
from tarmac.plans.modeling import (
    LABEL,
    SEED,
    TARGET,
    TEST_SIZE,
    log_loss_evaluator,
    mark_complete,
    model_store,
    mse_evaluator,
    save_report,
    task_runs,
    tuned_ridge,
)
from tarmac.plans.preparation import notebook_sample
from tarmac.sources.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tarmac.sources.tables import read_table

CLASSIFIER_FOLDS = 5
# Grids of the comparison, as the notebook writes them.
NOTEBOOK_LOGISTIC_C = [1.0, 10.0, 100.0]
NOTEBOOK_LOGISTIC_MAX_ITER = [100, 500, 700]
FOREST_TREES = [50, 100, 150]
FOREST_DEPTHS = [4, 6, 10]
BOOSTED_ROUNDS = [100, 150, 200, 300]
BOOSTED_DEPTHS = [3, 6, 9]
REGRESSOR_FOREST_TREES = [50, 100]
REGRESSOR_FOREST_DEPTHS = [3, 6, 9]
REGRESSOR_FOREST_FOLDS = 3
NOTEBOOK_RIDGE_ALPHA = [0.1, 1.0, 10.0, 50.0, 100.0]
NOTEBOOK_RIDGE_FOLDS = 2

CLASSIFIER_ORDER = ["logistic_regression", "random_forest", "boosted_trees"]
REGRESSOR_ORDER = ["ridge", "random_forest"]


def _split(spark: SparkSession, input_dir: str, stratify: str | None) -> tuple[DataFrame, DataFrame]:
    split = exact_train_test_split(notebook_sample(spark, input_dir), TEST_SIZE, SEED, stratify=stratify)
    train = split.where(F.col("split") == "train").drop("split", KEY, ROW_ID)
    test = split.where(F.col("split") == "test").drop("split", KEY, ROW_ID)
    return train, test


def _classifier_data(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    train, test = _split(spark, input_dir, LABEL)
    return assign_folds(train, CLASSIFIER_FOLDS, SEED, stratify=LABEL), test


def tune_logistic(train: DataFrame, test: DataFrame) -> dict:
    est = BalancedLogisticRegression(labelCol=LABEL)
    grid = [{est.C: c, est.maxIter: m} for c in NOTEBOOK_LOGISTIC_C for m in NOTEBOOK_LOGISTIC_MAX_ITER]
    model, cv, best = grid_search_cv(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES, est, grid, log_loss_evaluator(), "fold", CLASSIFIER_FOLDS)
    report = classification_report(score_classifier(model, test, [LABEL]), LABEL)
    return {**report, "best_C": float(cv[best][0]["C"]), "best_max_iter": int(cv[best][0]["maxIter"])}


def tune_forest_classifier(train: DataFrame, test: DataFrame) -> dict:
    est = BalancedRandomForestClassifier(labelCol=LABEL, seed=SEED)
    grid = [{est.numTrees: t, est.maxDepth: d} for t in FOREST_TREES for d in FOREST_DEPTHS]
    model, cv, best = grid_search_cv(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES, est, grid, log_loss_evaluator(), "fold", CLASSIFIER_FOLDS)
    report = classification_report(score_classifier(model, test, [LABEL]), LABEL)
    return {**report, "best_trees": int(cv[best][0]["numTrees"]), "best_depth": int(cv[best][0]["maxDepth"])}


def tune_boosted_classifier(train: DataFrame, test: DataFrame) -> dict:
    losses = boosted_grid_losses(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES, LABEL, "fold", CLASSIFIER_FOLDS, BOOSTED_ROUNDS, BOOSTED_DEPTHS)
    best = losses.orderBy("mean_log_loss", "rounds", "depth").first()
    model = fit_boosted_trees(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES, LABEL, best["rounds"], best["depth"])
    report = classification_report(score_boosted_trees(model, test, LABEL), LABEL)
    return {**report, "best_rounds": best["rounds"], "best_depth": best["depth"]}


def tune_forest_regressor(train: DataFrame, test: DataFrame) -> dict:
    folded = assign_folds(train, REGRESSOR_FOREST_FOLDS, SEED)
    est = random_forest_regressor(REGRESSOR_FOREST_TREES[0], REGRESSOR_FOREST_DEPTHS[0], TARGET, SEED)
    grid = [{est.numTrees: t, est.maxDepth: d} for t in REGRESSOR_FOREST_TREES for d in REGRESSOR_FOREST_DEPTHS]
    model, cv, best = grid_search_cv(
        folded, NUMERIC_FEATURES, CATEGORICAL_FEATURES, est, grid, mse_evaluator(metric="rmse"), "fold", REGRESSOR_FOREST_FOLDS
    )
    report = regression_report(score_regressor(model, test, [TARGET]), TARGET)
    return {**report, "best_trees": int(cv[best][0]["numTrees"]), "best_depth": int(cv[best][0]["maxDepth"])}


def tune_ridge(train: DataFrame, test: DataFrame) -> dict:
    folded = assign_folds(train, NOTEBOOK_RIDGE_FOLDS, SEED)
    model, cv, best = tuned_ridge(folded, NUMERIC_FEATURES, CATEGORICAL_FEATURES, NOTEBOOK_RIDGE_FOLDS, NOTEBOOK_RIDGE_ALPHA)
    report = regression_report(score_regressor(model, test, [TARGET]), TARGET)
    return {**report, "best_alpha": float(cv[best][0]["alpha"])}


# name -> (classification?, tuner, report schema)
CLASSIFIER_REPORT = "test_rows bigint, accuracy double, precision double, recall double, f1 double, roc_auc double"
REGRESSOR_REPORT = "test_rows bigint, rmse double, mae double, r2 double"
MODELS: dict[str, tuple[bool, Callable, str]] = {
    "logistic_regression": (True, tune_logistic, "best_C double, best_max_iter int, " + CLASSIFIER_REPORT),
    "random_forest": (True, tune_forest_classifier, "best_trees int, best_depth int, " + CLASSIFIER_REPORT),
    "boosted_trees": (True, tune_boosted_classifier, "best_rounds int, best_depth int, " + CLASSIFIER_REPORT),
    "random_forest_regressor": (False, tune_forest_regressor, "best_trees int, best_depth int, " + REGRESSOR_REPORT),
    "ridge": (False, tune_ridge, "best_alpha double, " + REGRESSOR_REPORT),
}


def model_report(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """The held-out report of one notebook model, tuned on the current input and kept in the model store."""
    is_cls, tuner, schema = MODELS[name]
    runs = task_runs(spark, model_store(spark, input_dir), f"notebook_{name}")
    train, test = _classifier_data(spark, input_dir) if is_cls else _split(spark, input_dir, None)
    values = tuner(train, test)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    report = spark.createDataFrame([tuple(values[c] for c in cols)], schema)
    current = runs.next_path()
    save_report(report, f"{current}/report")
    mark_complete(spark, current)
    return read_table(spark, f"{current}/report")


# Jobs over the delivered records -------------------------------------------------


def forest_delay_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tuned class-balanced random forest on the shared sample: best grid point and held-out metrics."""
    return model_report(spark, input_dir, "random_forest").select(
        "test_rows", "best_trees", "best_depth", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def boosted_delay_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tuned gradient-boosted trees on the shared sample: best grid point and held-out metrics."""
    return model_report(spark, input_dir, "boosted_trees").select(
        "test_rows", "best_rounds", "best_depth", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def forest_delay_regressor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tuned random forest regressor of arrival delay on the shared sample: best grid point and test metrics."""
    return model_report(spark, input_dir, "random_forest_regressor").select(
        "test_rows", "best_trees", "best_depth", "rmse", "mae", "r2"
    )


def notebook_classifier_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per tuned classifier on the shared held-out set; the best F1 wins, earlier model on ties."""
    rows = None
    for pos, name in enumerate(CLASSIFIER_ORDER):
        r = model_report(spark, input_dir, name).select(
            F.lit(name).alias("model_name"), F.lit(pos).alias("__pos"), "test_rows", "accuracy", "precision", "recall", "f1", "roc_auc"
        )
        rows = r if rows is None else rows.unionByName(r)
    # Three rows: one per model.
    w = Window.orderBy(F.col("f1").desc(), F.col("__pos").asc())
    return rows.withColumn("is_best", F.row_number().over(w) == 1).drop("__pos")


def notebook_regressor_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per tuned regressor on the shared held-out set."""
    names = {"ridge": "ridge", "random_forest": "random_forest_regressor"}
    rows = None
    for name in REGRESSOR_ORDER:
        r = model_report(spark, input_dir, names[name]).select(F.lit(name).alias("model_name"), "test_rows", "rmse", "mae", "r2")
        rows = r if rows is None else rows.unionByName(r)
    return rows
