"""Training, tuning and evaluating the delay models.

The pipeline's two tasks run on the gold feature mart at a 15-minute
threshold: a class-balanced logistic regression of ``is_delayed`` (stratified
80/20 split, 3-fold grid search on log loss) and a ridge regression of
``ArrDelayMinutes`` (plain 80/20 split, 3-fold grid search on MSE). Each task
refits its best candidate on all training rows, evaluates it on the held-out
rows, saves the fitted pipeline, appends a run record and writes coefficient
importances as CSV.

Rows stay on the executors throughout: splits and folds are exact-size
labels (see :mod:`tarmac.operators.sampling`), fitting is MLlib, and only
statistics and model parameters reach the driver.

Fitted pipelines and task reports are kept in a model store under shared
storage, keyed by the input location; every tuning run writes a new version
folder. The scoring and reporting jobs read the newest complete run instead of
training again (and run the task when there is none).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.flights import is_delayed
from tarmac.ml.evaluation import (
    classification_report,
    coefficient_importance,
    linear_coefficients,
    regression_report,
    score_classifier,
    score_regressor,
)
from tarmac.ml.features import encoding_stages, feature_columns
from tarmac.ml.logistic import logistic_grid_log_loss
from tarmac.ml.models import BalancedLogisticRegression, RidgeRegression
from tarmac.ml.ridge import ridge_grid_mse
from tarmac.operators.sampling import KEY, ROW_ID, assign_folds, exact_train_test_split
from tarmac.plans.gold import PIPELINE_DELAY_THRESHOLD, feature_mart_from_records, silver_from_records
from tarmac.plans.landing import land_files, landed_silver_rows
from tarmac.session import new_run_dir, storage_root
from tarmac.sources.schemas import CATEGORICAL_FEATURES, FEATURE_MART_COLUMNS, NUMERIC_FEATURES
from tarmac.sources.tables import VersionedTable, append_table, create_table, is_committed_table, read_table

SEED = 42
TEST_SIZE = 0.2
LABEL = "is_delayed"
TARGET = "ArrDelayMinutes"

# Grids of the pipeline's tasks.
LOGISTIC_C = [1.0, 10.0, 100.0]
LOGISTIC_MAX_ITER = [100, 300]
RIDGE_ALPHA = [1.0, 10.0, 50.0, 100.0]
TASK_FOLDS = 3
# Iteration limit and tolerance for the single fits, which should converge fully.
FULL_FIT_MAX_ITER = 1000
FULL_FIT_TOL = 1e-9


def log_loss_evaluator(label: str = LABEL) -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(metricName="logLoss", labelCol=label, probabilityCol="probability")


def mse_evaluator(label: str = TARGET, metric: str = "mse") -> RegressionEvaluator:
    return RegressionEvaluator(metricName=metric, labelCol=label, predictionCol="prediction")


@dataclass
class SplitData:
    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int


def split_for_task(mart: DataFrame, stratify: str | None, folds: int, seed: int = SEED, test_size: float = TEST_SIZE) -> SplitData:
    """Exact 80/20 split (stratified when asked) and fold labels on the training rows."""
    split = exact_train_test_split(mart, test_size, seed, stratify=stratify)
    counts = {r[0]: int(r[1]) for r in split.groupBy("split").count().collect()}
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split", KEY, ROW_ID)
    train = assign_folds(train, folds, seed, stratify=stratify)
    return SplitData(train, test, counts.get("train", 0), counts.get("test", 0))


# Model store ---------------------------------------------------------------------


def model_store(spark: SparkSession, input_dir: str) -> str:
    """Folder of saved models, task reports and run logs for one input location."""
    digest = hashlib.sha1(os.path.abspath(input_dir).encode()).hexdigest()[:16]
    return f"{storage_root(spark)}/tarmac-models/{digest}"


def task_runs(spark: SparkSession, store: str, task: str) -> VersionedTable:
    """Each tuning run of a task writes a new version folder, complete once its marker is written."""
    return VersionedTable(spark, f"{store}/{task}", marker="_complete")


def mark_complete(spark: SparkSession, run: str) -> None:
    spark.createDataFrame([(1,)], "ok int").write.mode("errorifexists").parquet(f"{run}/_complete")


def save_report(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def append_run_record(spark: SparkSession, log_path: str, experiment: str, model_name: str, metrics: dict, params: dict) -> None:
    """Append one tracked run: experiment, model, split settings, parameters and metrics."""
    row = {
        "logged_at": _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
        "experiment": experiment,
        "model": model_name,
        "test_size": float(TEST_SIZE),
        "random_state": int(SEED),
        "params": {k: str(v) for k, v in params.items()},
        "metrics": {k: float(v) for k, v in metrics.items() if v is not None},
    }
    df = spark.createDataFrame(
        [row],
        "logged_at timestamp_ntz, experiment string, model string, test_size double, random_state bigint, "
        "params map<string,string>, metrics map<string,double>",
    )
    append_table(df, log_path)


def write_importance_csv(spark: SparkSession, pairs: list[tuple[str, float]], path: str) -> None:
    """Full importance list as one CSV file with a header, largest first (bounded by the feature count)."""
    df = spark.createDataFrame(pairs, "feature string, importance double").orderBy(F.desc("importance"), "feature")
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)


# The two pipeline tasks ----------------------------------------------------------


@dataclass
class TaskResult:
    model: PipelineModel
    cv: list[tuple[dict, float]]
    best: dict
    report: dict
    train_rows: int
    test_rows: int
    extra: dict = field(default_factory=dict)


def task_features(mart: DataFrame) -> tuple[list[str], list[str]]:
    """Every mart column except the label and the regression target, classed by type."""
    return feature_columns(mart.schema, [LABEL, TARGET])


def classification_task(mart: DataFrame) -> TaskResult:
    """Stratified split, 3-fold grid search over C x max_iter, refit, held-out evaluation."""
    numeric, categorical = task_features(mart)
    data = split_for_task(mart, LABEL, TASK_FOLDS)
    model, cv, best = tuned_logistic(data.train, numeric, categorical, TASK_FOLDS, [(c, m) for c in LOGISTIC_C for m in LOGISTIC_MAX_ITER])
    report = classification_report(score_classifier(model, data.test, [LABEL]), LABEL)
    return TaskResult(model, cv, cv[best][0], report, data.train_rows, data.test_rows, {"features": (numeric, categorical), "held_out": data.test})


def regression_task(mart: DataFrame) -> TaskResult:
    """Plain split, 3-fold grid search over alpha, refit, held-out evaluation."""
    numeric, categorical = task_features(mart)
    data = split_for_task(mart, None, TASK_FOLDS)
    model, cv, best = tuned_ridge(data.train, numeric, categorical, TASK_FOLDS, RIDGE_ALPHA)
    report = regression_report(score_regressor(model, data.test, [TARGET]), TARGET)
    return TaskResult(model, cv, cv[best][0], report, data.train_rows, data.test_rows, {"features": (numeric, categorical)})


def tuned_logistic(train: DataFrame, numeric: list[str], categorical: list[str], folds: int, grid: list[tuple[float, int]]) -> tuple[PipelineModel, list[tuple[dict, float]], int]:
    """Logistic regression with the (C, iteration limit) of least cross-validated log loss (the first of equals), refitted on all of ``train``; also every candidate's loss."""
    (category,) = categorical
    losses = logistic_grid_log_loss(train, numeric, category, LABEL, "fold", folds, grid)
    best = min(range(len(grid)), key=losses.__getitem__)
    estimator = BalancedLogisticRegression(labelCol=LABEL, C=grid[best][0], maxIter=grid[best][1])
    model = Pipeline(stages=[*encoding_stages(numeric, categorical), estimator]).fit(train)
    return model, [({"C": c, "maxIter": m}, loss) for (c, m), loss in zip(grid, losses, strict=True)], best


def tuned_ridge(train: DataFrame, numeric: list[str], categorical: list[str], folds: int, alphas: list[float]) -> tuple[PipelineModel, list[tuple[dict, float]], int]:
    """Ridge with the penalty of least cross-validated error (the first of equals), refitted on all of ``train``; also every penalty's error."""
    (category,) = categorical
    errors = ridge_grid_mse(train, numeric, category, TARGET, "fold", folds, alphas)
    best = min(range(len(alphas)), key=errors.__getitem__)
    model = Pipeline(stages=[*encoding_stages(numeric, categorical), RidgeRegression(labelCol=TARGET, alpha=alphas[best])]).fit(train)
    return model, [({"alpha": a}, e) for a, e in zip(alphas, errors, strict=True)], best


def run_classifier_tuning(spark: SparkSession, input_dir: str) -> str:
    """The classification task on the feature mart built from ``input_dir``; returns the run's folder."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    return classifier_tuning_on(spark, mart, model_store(spark, input_dir))


def classifier_tuning_on(spark: SparkSession, mart: DataFrame, store: str) -> str:
    """The whole classification task: tune, refit, evaluate, save model and held-out rows, log run, write importances.

    Everything goes to a new run folder under ``store``; returns that folder.
    """
    run = task_runs(spark, store, "classifier").next_path()
    result = classification_task(mart)
    save_model(result.model, f"{run}/model")
    create_table(result.extra["held_out"], f"{run}/held_out")
    metrics = {k: result.report[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")}
    append_run_record(spark, f"{store}/run_log", "flight_delay_logreg", "logistic_regression", metrics, result.best)
    importance = coefficient_importance(result.model, *result.extra["features"])
    write_importance_csv(spark, importance, f"{run}/importance_csv")
    summary = spark.createDataFrame(
        [(result.train_rows, result.test_rows, float(result.best["C"]), int(result.best["maxIter"]),
          *[metrics[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")])],
        "train_rows bigint, test_rows bigint, best_C double, best_max_iter int, accuracy double, precision double, "
        "recall double, f1 double, roc_auc double",
    )
    save_report(summary, f"{run}/summary")
    cv = spark.createDataFrame(
        [(float(c["C"]), int(c["maxIter"]), float(m)) for c, m in result.cv], "C double, max_iter int, mean_log_loss double"
    )
    save_report(cv, f"{run}/cv")
    mark_complete(spark, run)
    return run


def run_regressor_tuning(spark: SparkSession, input_dir: str) -> str:
    """The regression task on the feature mart built from ``input_dir``; returns the run's folder."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    return regressor_tuning_on(spark, mart, model_store(spark, input_dir))


def regressor_tuning_on(spark: SparkSession, mart: DataFrame, store: str) -> str:
    """The whole regression task: tune ridge, refit, evaluate, save model, log run, write importances.

    Everything goes to a new run folder under ``store``; returns that folder.
    """
    run = task_runs(spark, store, "regressor").next_path()
    result = regression_task(mart)
    save_model(result.model, f"{run}/model")
    metrics = {k: result.report[k] for k in ("rmse", "mae", "r2")}
    append_run_record(spark, f"{store}/run_log", "flight_delay_ridge", "ridge", metrics, result.best)
    importance = coefficient_importance(result.model, *result.extra["features"])
    write_importance_csv(spark, importance, f"{run}/importance_csv")
    summary = spark.createDataFrame(
        [(result.train_rows, result.test_rows, float(result.best["alpha"]), metrics["rmse"], metrics["mae"], metrics["r2"])],
        "train_rows bigint, test_rows bigint, best_alpha double, rmse double, mae double, r2 double",
    )
    save_report(summary, f"{run}/summary")
    cv = spark.createDataFrame([(float(c["alpha"]), float(m)) for c, m in result.cv], "alpha double, mean_mse double")
    save_report(cv, f"{run}/cv")
    mark_complete(spark, run)
    return run


def latest_run(spark: SparkSession, input_dir: str, task: str, runner) -> str:
    """Folder of the newest complete tuning run of ``task``, running the task when there is none."""
    run = task_runs(spark, model_store(spark, input_dir), task).current_path()
    return run if run is not None else runner(spark, input_dir)


def saved_classifier(spark: SparkSession, input_dir: str) -> PipelineModel:
    """The classifier saved by the classification tuning run, loaded back from storage."""
    return PipelineModel.load(f"{latest_run(spark, input_dir, 'classifier', run_classifier_tuning)}/model")


def _ranked(df: DataFrame, metric: str, ties: list[str]) -> DataFrame:
    # One row per candidate: the window holds the grid, a handful of rows.
    w = Window.orderBy(F.col(metric).asc(), *[F.col(t).asc() for t in ties])
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


# Jobs over the delivered records -------------------------------------------------


def delay_classifier_tuning_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split, tune, refit, evaluate, save and log the delay classifier; one summary row."""
    return read_table(spark, f"{run_classifier_tuning(spark, input_dir)}/summary")


def delay_regressor_tuning_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split, tune ridge, refit, evaluate, save and log the delay regressor; one summary row."""
    return read_table(spark, f"{run_regressor_tuning(spark, input_dir)}/summary")


def logistic_grid_search_cv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean 3-fold validation log loss and rank of each (C, max_iter) candidate."""
    cv = read_table(spark, f"{run_classifier_tuning(spark, input_dir)}/cv")
    return _ranked(cv, "mean_log_loss", ["C", "max_iter"]).select("C", "max_iter", "mean_log_loss", "rank")


def ridge_grid_search_cv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean 3-fold validation MSE and rank of each ridge penalty."""
    cv = read_table(spark, f"{run_regressor_tuning(spark, input_dir)}/cv")
    return _ranked(cv, "mean_mse", ["alpha"]).select("alpha", "mean_mse", "rank")


def coefficient_importance_top10(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top ten encoded features of the tuned classifier by normalised absolute coefficient."""
    pairs = coefficient_importance(saved_classifier(spark, input_dir), NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))[:10]
    return spark.createDataFrame(
        [(i + 1, n, v) for i, (n, v) in enumerate(ranked)], "rank int, feature string, importance double"
    )


def saved_model_scoring(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every feature-mart row with the saved classifier: probability and class."""
    model = saved_classifier(spark, input_dir)
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    return score_classifier(model, mart, FEATURE_MART_COLUMNS)


def csv_drop_delay_scoring(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score cleaned rows of newly landed CSV files with the saved classifier."""
    model = saved_classifier(spark, input_dir)
    rows = landed_silver_rows(spark, land_files(spark, input_dir, new_run_dir(spark, "csv_drop_delay_scoring")))
    return score_landed(model, rows)


def score_landed(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability and class of every landed row; both are NULL where a numeric feature is missing, as the model has no value for it."""
    complete = F.lit(True)
    for name in NUMERIC_FEATURES:
        complete = complete & F.col(name).isNotNull()
    filled = rows.withColumn("complete", complete).fillna(0, NUMERIC_FEATURES)
    scored = score_classifier(model, filled, ["file_name", "line_no", "complete"])
    return scored.select("file_name", "line_no", *[F.when(F.col("complete"), F.col(c)).alias(c) for c in ("probability", "prediction")])


def _full_fit(mart: DataFrame, numeric, categorical, estimator) -> list[tuple[str, float]]:
    model = Pipeline(stages=encoding_stages(numeric, categorical) + [estimator]).fit(mart)
    return linear_coefficients(model, numeric, categorical)


def _coefficients_frame(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(pairs, "feature string, coefficient double")


def logistic_delay_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Balanced L2 logistic regression (C = 1) on all mart rows; one row per coefficient."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    est = BalancedLogisticRegression(labelCol=LABEL, C=1.0, maxIter=FULL_FIT_MAX_ITER, tol=FULL_FIT_TOL)
    return _coefficients_frame(spark, _full_fit(mart, NUMERIC_FEATURES, CATEGORICAL_FEATURES, est))


def ridge_delay_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ridge regression (alpha = 1) of arrival delay on all mart rows; one row per coefficient."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    est = RidgeRegression(labelCol=TARGET, alpha=1.0)
    return _coefficients_frame(spark, _full_fit(mart, NUMERIC_FEATURES, CATEGORICAL_FEATURES, est))


# The three-feature variant: a feature filter that keeps only 64-bit numeric and string columns
# passes distance, flight number and origin, and drops the 32-bit dep_hour and day_of_week.
THREE_FEATURE_NUMERIC = ["Distance", "Flight_Number_Marketing_Airline"]


def logistic_three_feature_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Balanced logistic fit on distance, flight number and origin only, for parity checks."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    est = BalancedLogisticRegression(labelCol=LABEL, C=1.0, maxIter=FULL_FIT_MAX_ITER, tol=FULL_FIT_TOL)
    return _coefficients_frame(spark, _full_fit(mart, THREE_FEATURE_NUMERIC, CATEGORICAL_FEATURES, est))


def ridge_three_feature_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ridge fit on distance, flight number and origin only, for parity checks."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    est = RidgeRegression(labelCol=TARGET, alpha=1.0)
    return _coefficients_frame(spark, _full_fit(mart, THREE_FEATURE_NUMERIC, CATEGORICAL_FEATURES, est))


# Probability cut-offs the sweep reports, from 0.1 to 0.9.
SWEEP_THRESHOLDS = [round(0.1 * i, 1) for i in range(1, 10)]


def threshold_sweep(scored: DataFrame, label: str, thresholds: list[float]) -> DataFrame:
    """Precision, recall and F1 of class 1 and predicted positives at each probability cut-off.

    One aggregate computes every cut-off's counts together; a row is predicted
    positive when its probability is above the cut-off.
    """
    p, y = F.col("probability"), F.col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        pos = p > F.lit(t)
        aggs += [
            F.count_if(pos & (y == 1)).alias(f"tp{i}"),
            F.count_if(pos).alias(f"pp{i}"),
        ]
    counts = scored.agg(F.count_if(y == 1).alias("actual_pos"), *aggs).first()
    rows = []
    for i, t in enumerate(thresholds):
        tp, pp, ap = counts[f"tp{i}"], counts[f"pp{i}"], counts["actual_pos"]
        precision = tp / pp if pp else 0.0
        recall = tp / ap if ap else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        rows.append((float(t), int(pp), precision, recall, f1))
    return scored.sparkSession.createDataFrame(
        rows, "threshold double, predicted_positive bigint, precision double, recall double, f1 double"
    )


def delay_classifier_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """How the saved classifier trades precision for recall on its held-out rows, cut-off by cut-off."""
    run = latest_run(spark, input_dir, "classifier", run_classifier_tuning)
    return threshold_sweep(score_classifier(PipelineModel.load(f"{run}/model"), held_out_rows(spark, input_dir, run), [LABEL]), LABEL, SWEEP_THRESHOLDS)


def held_out_rows(spark: SparkSession, input_dir: str, run: str) -> DataFrame:
    """The rows that a classifier run kept for testing; split off again where an older run didn't store them."""
    if is_committed_table(spark, f"{run}/held_out"):
        return read_table(spark, f"{run}/held_out")
    split = exact_train_test_split(feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD), TEST_SIZE, SEED, stratify=LABEL)
    return split.where(F.col("split") == "test").drop("split", KEY, ROW_ID)


def backtest_weeks(mart: DataFrame, days_a_week: int = 7) -> DataFrame:
    """Fit the delay classifier on all earlier weeks and test it on the next, week after week.

    ``mart`` holds the features, the label and ``FlightDate``; a week is ``days_a_week`` observed days. Scaling,
    encoding and class weights come from the training rows alone. Ratios are 0 where undefined, the AUC is NULL when
    the test rows lack a class, and all four metrics are NULL when the training rows do.
    """
    day = F.col("FlightDate")
    days = sorted(r[0] for r in mart.select(day).distinct().collect())  # bounded by the calendar
    weeks = [days[i : i + days_a_week] for i in range(0, len(days), days_a_week)]
    estimator = BalancedLogisticRegression(labelCol=LABEL, C=1.0, maxIter=FULL_FIT_MAX_ITER, tol=FULL_FIT_TOL)
    rows = []
    for number, week in enumerate(weeks[1:], 1):
        train, test = mart.where(day < week[0]), mart.where(day.between(week[0], week[-1]))
        classes = {r[0]: r[1] for r in train.groupBy(LABEL).count().collect()}
        tested = test.agg(F.count(F.lit(1)), F.count_if(F.col(LABEL) == 1)).first()
        metrics = [None] * 4
        if len(classes) == 2:
            model = Pipeline(stages=[*encoding_stages(NUMERIC_FEATURES, CATEGORICAL_FEATURES), estimator]).fit(train)
            report = classification_report(score_classifier(model, test, [LABEL]), LABEL)
            metrics = [report[k] for k in ("precision", "recall", "f1", "roc_auc")]
        rows.append((number, week[0], week[-1], sum(classes.values()), *tested, *metrics))
    return mart.sparkSession.createDataFrame(
        rows,
        "week int, first_day string, last_day string, train_rows bigint, test_rows bigint, delayed_rows bigint, "
        "precision double, recall double, f1 double, roc_auc double",
    )


def weekly_delay_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """How well the delay classifier would have predicted each week from the ones before."""
    stored = f"{new_run_dir(spark, 'weekly_delay_backtest')}/mart"
    features = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "FlightDate", is_delayed(PIPELINE_DELAY_THRESHOLD).alias(LABEL)]
    create_table(silver_from_records(spark, input_dir).select(*features), stored)
    return backtest_weeks(read_table(spark, stored))
