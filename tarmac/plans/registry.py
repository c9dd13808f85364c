"""Jobs over the model-run registry and its logged test-set scores.

Logged scores are de-duplicated by ``prediction_id`` (repeats are identical
copies; the de-duplication is a partial aggregate, so a heavily repeated id
collapses map-side) and joined to their run. The run table holds one row per
training run, which the optimizer broadcasts from its file statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.metrics import confusion_metrics, exact_roc_auc, mean_log_loss, regression_metrics
from tarmac.session import new_run_dir
from tarmac.sources.flights import read_flight_records
from tarmac.sources.tables import append_table, read_table

RUN_PARAM_FIELDS = ["C", "max_iter", "alpha", "n_estimators", "max_depth", "learning_rate"]


def read_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/experiment_runs.parquet")


def read_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/prediction_log.parquet")


def scored_rows(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each logged score once, with its run's experiment, model, task and status."""
    once = predictions.dropDuplicates(["prediction_id"])
    return once.join(
        runs.select("run_id", "experiment", "model_name", "task", "status", "started_at"), "run_id", "inner"
    )


def scored_counts(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Logged scores, each once, counted per (run, task, actual, prediction, probability).

    Classifier scores collapse heavily (two labels, two classes, rounded
    probabilities), and every metric below reads these counts, so the
    de-duplication shuffle and this pre-aggregate are one shared subplan.
    """
    return scored_rows(predictions, runs).groupBy("run_id", "task", "actual", "prediction", "probability").agg(
        F.count(F.lit(1)).alias("n")
    )


def run_metric_tables(predictions: DataFrame, runs: DataFrame) -> dict[str, DataFrame]:
    """Per-run classification, AUC, log-loss and regression metrics."""
    counts = scored_counts(predictions, runs)
    cls = counts.where(F.col("task") == "cls")
    reg = counts.where(F.col("task") == "reg")
    return {
        "classification": confusion_metrics(cls, ["run_id"], weight="n"),
        "roc_auc": exact_roc_auc(cls, ["run_id"], weight="n"),
        "log_loss": mean_log_loss(cls, ["run_id"], weight="n"),
        "regression": regression_metrics(reg, ["run_id"], weight="n"),
    }


def compare_experiment_runs(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Finished runs with scores, their held-out metrics, and the best run of each experiment.

    Best is the highest F1 for classifiers and the lowest RMSE for regressors;
    ties go to the earliest start, then the smallest run id.
    """
    m = run_metric_tables(predictions, runs)
    finished = runs.where(F.col("status") == "FINISHED").select("run_id", "experiment", "model_name", "task", "started_at")
    cls = m["classification"].select("run_id", "f1").join(m["roc_auc"].select("run_id", "roc_auc"), "run_id", "left")
    reg = m["regression"].select("run_id", "rmse", "r2")
    with_cls = finished.join(cls, "run_id", "left").join(reg, "run_id", "left")
    has_rows = F.when(F.col("task") == "cls", F.col("f1").isNotNull()).otherwise(F.col("rmse").isNotNull())
    out = with_cls.where(has_rows).select(
        "experiment",
        "run_id",
        "model_name",
        "task",
        F.when(F.col("task") == "cls", F.col("f1")).alias("f1"),
        F.when(F.col("task") == "cls", F.col("roc_auc")).alias("roc_auc"),
        F.when(F.col("task") == "reg", F.col("rmse")).alias("rmse"),
        F.when(F.col("task") == "reg", F.col("r2")).alias("r2"),
        "started_at",
    )
    score = F.when(F.col("task") == "cls", -F.col("f1")).otherwise(F.col("rmse"))
    order = Window.partitionBy("experiment").orderBy(score.asc_nulls_last(), F.col("started_at").asc(), F.col("run_id").asc())
    return out.withColumn("is_best", F.row_number().over(order) == 1).drop("started_at")


def run_log(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Every run's parameters with its held-out metrics (NULL where it has no scores)."""
    m = run_metric_tables(predictions, runs)
    counts = predictions.groupBy("run_id").agg(F.count_distinct("prediction_id").cast("bigint").alias("scored_rows"))
    cls = m["classification"].select("run_id", "accuracy", "precision", "recall", "f1").join(
        m["roc_auc"].select("run_id", "roc_auc"), "run_id", "left"
    )
    reg = m["regression"].select("run_id", "rmse", "mae", "r2")
    base = runs.select(
        "run_id",
        "experiment",
        "model_name",
        "status",
        "task",
        "test_size",
        "random_state",
        "delay_threshold",
        *[F.col(f"params.{f}").alias(f) for f in RUN_PARAM_FIELDS],
    )
    joined = base.join(counts, "run_id", "left").join(cls, "run_id", "left").join(reg, "run_id", "left")
    is_cls, is_reg = F.col("task") == "cls", F.col("task") == "reg"
    return joined.select(
        "run_id",
        "experiment",
        "model_name",
        "status",
        "test_size",
        "random_state",
        "delay_threshold",
        *RUN_PARAM_FIELDS,
        F.coalesce(F.col("scored_rows"), F.lit(0)).cast("bigint").alias("scored_rows"),
        *[F.when(is_cls, F.col(c)).alias(c) for c in ("accuracy", "precision", "recall", "f1", "roc_auc")],
        *[F.when(is_reg, F.col(c)).alias(c) for c in ("rmse", "mae", "r2")],
    )


def airport_errors(predictions: DataFrame, runs: DataFrame, records: DataFrame) -> DataFrame:
    """Per run and origin airport: scored rows, mean label, mean prediction and mean absolute error.

    A record's airport is that of its last delivered version; each record is one row before the join, so re-sent
    records never multiply a prediction. Predictions of unknown records have a NULL ``Origin``.
    """
    origins = records.groupBy("record_id").agg(F.max(F.struct("delivered_at", "Origin"))["Origin"].alias("Origin"))
    return (
        scored_rows(predictions, runs)
        .join(origins, "record_id", "left")
        .groupBy("run_id", "Origin", "model_name", "task")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("actual").alias("mean_actual"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mean_abs_error"),
        )
    )


# Jobs over the registry ----------------------------------------------------------


def run_classification_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Confusion counts, accuracy, and precision, recall and F1 of class 1 per logged classification run."""
    return run_metric_tables(read_predictions(spark, input_dir), read_runs(spark, input_dir))["classification"]


def run_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact ROC AUC per logged classification run, ties counting one half."""
    return run_metric_tables(read_predictions(spark, input_dir), read_runs(spark, input_dir))["roc_auc"]


def run_log_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean clipped log loss per logged classification run, the score classifiers are tuned on."""
    return run_metric_tables(read_predictions(spark, input_dir), read_runs(spark, input_dir))["log_loss"]


def run_regression_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R squared per logged regression run."""
    return run_metric_tables(read_predictions(spark, input_dir), read_runs(spark, input_dir))["regression"]


def experiment_model_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Finished runs of each experiment side by side, with the best run marked."""
    return compare_experiment_runs(read_predictions(spark, input_dir), read_runs(spark, input_dir))


def experiment_run_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """The run-tracking table, appended to a results table and read back."""
    path = f"{new_run_dir(spark, 'experiment_run_log')}/run_results"
    log = run_log(read_predictions(spark, input_dir), read_runs(spark, input_dir))
    append_table(log, path)
    return read_table(spark, path).select(*log.columns)


def prediction_error_by_airport(spark: SparkSession, input_dir: str) -> DataFrame:
    """At which origin airports each logged model errs most."""
    return airport_errors(read_predictions(spark, input_dir), read_runs(spark, input_dir), read_flight_records(spark, input_dir))


# Reference SQL (DuckDB, over ``prediction_log`` and ``experiment_runs``) ------------

# Each logged score once, joined to its run.
SCORED_ROWS_SQL = """
SELECT p.*, r.experiment, r.model_name, r.task, r.status, r.started_at
FROM (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY prediction_id) = 1) p
JOIN experiment_runs r USING (run_id)
"""

RUN_CLASSIFICATION_METRICS_SQL = f"""
WITH j AS ({SCORED_ROWS_SQL}),
c AS (
  SELECT run_id, count(*) AS rows,
         count(*) FILTER (WHERE actual = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE actual = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE actual = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE actual = 0 AND prediction = 0) AS tn
  FROM j WHERE task = 'cls' GROUP BY run_id),
r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c)
SELECT run_id, rows, tp, fp, fn, tn,
       CASE WHEN rows = 0 THEN 0.0 ELSE (tp + tn) / rows END AS accuracy,
       precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

# Share of (positive, negative) pairs ordered correctly, ties counting one half.
RUN_ROC_AUC_SQL = f"""
WITH j AS ({SCORED_ROWS_SQL}),
c AS (SELECT run_id, actual, probability FROM j WHERE task = 'cls' AND probability IS NOT NULL),
pairs AS (
  SELECT pos.run_id,
         sum(CASE WHEN pos.probability > neg.probability THEN 1.0
                  WHEN pos.probability = neg.probability THEN 0.5 ELSE 0.0 END) AS u
  FROM c pos JOIN c neg ON pos.run_id = neg.run_id AND pos.actual = 1 AND neg.actual = 0
  GROUP BY pos.run_id),
n AS (
  SELECT run_id, count(*) AS scored_rows, count(*) FILTER (WHERE actual = 1) AS np,
         count(*) FILTER (WHERE actual = 0) AS nn
  FROM c GROUP BY run_id)
SELECT n.run_id, scored_rows,
       CASE WHEN np = 0 OR nn = 0 THEN NULL ELSE CAST(u AS DOUBLE) / (np * nn) END AS roc_auc
FROM n LEFT JOIN pairs USING (run_id)
"""

RUN_LOG_LOSS_SQL = f"""
WITH j AS ({SCORED_ROWS_SQL}),
c AS (SELECT run_id, actual, least(greatest(probability, 1e-15), 1 - 1e-15) AS p
      FROM j WHERE task = 'cls' AND probability IS NOT NULL)
SELECT run_id, count(*) AS scored_rows, avg(-(actual * ln(p) + (1 - actual) * ln(1 - p))) AS log_loss
FROM c GROUP BY run_id
"""

RUN_REGRESSION_METRICS_SQL = f"""
WITH j AS ({SCORED_ROWS_SQL}),
c AS (SELECT run_id, actual, prediction, avg(actual) OVER (PARTITION BY run_id) AS mean_actual
      FROM j WHERE task = 'reg'),
a AS (
  SELECT run_id, count(*) AS rows, sum((actual - prediction) * (actual - prediction)) AS sse,
         avg(abs(actual - prediction)) AS mae, sum((actual - mean_actual) * (actual - mean_actual)) AS sst
  FROM c GROUP BY run_id)
SELECT run_id, rows, sse / rows AS mse, sqrt(sse / rows) AS rmse, mae,
       CASE WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
FROM a
"""

EXPERIMENT_MODEL_COMPARISON_SQL = f"""
WITH cls AS ({RUN_CLASSIFICATION_METRICS_SQL}),
auc AS ({RUN_ROC_AUC_SQL}),
reg AS ({RUN_REGRESSION_METRICS_SQL}),
m AS (
  SELECT r.experiment, r.run_id, r.model_name, r.task, r.started_at,
         CASE WHEN r.task = 'cls' THEN cls.f1 END AS f1,
         CASE WHEN r.task = 'cls' THEN auc.roc_auc END AS roc_auc,
         CASE WHEN r.task = 'reg' THEN reg.rmse END AS rmse,
         CASE WHEN r.task = 'reg' THEN reg.r2 END AS r2
  FROM experiment_runs r
  LEFT JOIN cls USING (run_id) LEFT JOIN auc USING (run_id) LEFT JOIN reg USING (run_id)
  WHERE r.status = 'FINISHED' AND ((r.task = 'cls' AND cls.run_id IS NOT NULL) OR (r.task = 'reg' AND reg.run_id IS NOT NULL)))
SELECT experiment, run_id, model_name, task, f1, roc_auc, rmse, r2,
       row_number() OVER (PARTITION BY experiment
                          ORDER BY CASE WHEN task = 'cls' THEN -f1 ELSE rmse END ASC NULLS LAST, started_at, run_id) = 1
         AS is_best
FROM m
"""

EXPERIMENT_RUN_LOG_SQL = f"""
WITH cls AS ({RUN_CLASSIFICATION_METRICS_SQL}),
auc AS ({RUN_ROC_AUC_SQL}),
reg AS ({RUN_REGRESSION_METRICS_SQL}),
n AS (SELECT run_id, count(DISTINCT prediction_id) AS scored_rows FROM prediction_log GROUP BY run_id)
SELECT r.run_id, r.experiment, r.model_name, r.status, r.test_size, r.random_state, r.delay_threshold,
       r.params.C AS C, r.params.max_iter AS max_iter, r.params.alpha AS alpha,
       r.params.n_estimators AS n_estimators, r.params.max_depth AS max_depth, r.params.learning_rate AS learning_rate,
       CAST(coalesce(n.scored_rows, 0) AS BIGINT) AS scored_rows,
       CASE WHEN r.task = 'cls' THEN cls.accuracy END AS accuracy,
       CASE WHEN r.task = 'cls' THEN cls.precision END AS precision,
       CASE WHEN r.task = 'cls' THEN cls.recall END AS recall,
       CASE WHEN r.task = 'cls' THEN cls.f1 END AS f1,
       CASE WHEN r.task = 'cls' THEN auc.roc_auc END AS roc_auc,
       CASE WHEN r.task = 'reg' THEN reg.rmse END AS rmse,
       CASE WHEN r.task = 'reg' THEN reg.mae END AS mae,
       CASE WHEN r.task = 'reg' THEN reg.r2 END AS r2
FROM experiment_runs r
LEFT JOIN n USING (run_id) LEFT JOIN cls USING (run_id) LEFT JOIN auc USING (run_id) LEFT JOIN reg USING (run_id)
"""

# Scored rows and errors per run and the origin airport of each record's last version.
PREDICTION_ERROR_BY_AIRPORT_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
f AS (SELECT record_id, arg_max(Origin, delivered_at) AS Origin FROM flight_records GROUP BY record_id)
SELECT run_id, Origin, model_name, task, count(*) AS rows, avg(actual) AS mean_actual, avg(prediction) AS mean_prediction,
       avg(abs(actual - prediction)) AS mean_abs_error
FROM p JOIN experiment_runs USING (run_id) LEFT JOIN f USING (record_id)
GROUP BY run_id, Origin, model_name, task
"""
