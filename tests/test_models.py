"""Encoding and models: fixture cases, NumPy solutions of the objectives, persistence."""

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from tarmac.ml.evaluation import importance_shares, score_classifier
from tarmac.ml.features import PopulationStandardScaler, encoding_stages, feature_names
from tarmac.ml.models import BalancedLogisticRegression, RidgeRegression, balanced_weight_column
from tarmac.plans.modeling import held_out_rows


def test_population_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    out = PopulationStandardScaler(inputCols=["x"], outputCols=["z"]).fit(df).transform(df)
    got = sorted((r.z for r in out.collect() if r.z is not None))
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    assert [r.z for r in PopulationStandardScaler(inputCols=["x"], outputCols=["z"]).fit(const).transform(const).collect()] == [0.0, 0.0]


def test_one_hot_sorted_and_unseen_is_zero(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("c",)], "Origin string")
    model = Pipeline(stages=encoding_stages([], ["Origin"])).fit(fit)
    test = spark.createDataFrame([("a",), ("c",), ("zz",), (None,)], "Origin string")
    got = {r.Origin: list(r.v) for r in model.transform(test).select("Origin", vector_to_array("features").alias("v")).collect()}
    assert got == {"a": [1.0, 0.0, 0.0], "c": [0.0, 0.0, 1.0], "zz": [0.0, 0.0, 0.0], None: [0.0, 0.0, 0.0]}
    assert feature_names(model, [], ["Origin"]) == ["Origin=a", "Origin=b", "Origin=c"]


def test_balanced_class_weights(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "y int")
    expr, total = balanced_weight_column(df, "y")
    got = {r.y: r.w for r in df.withColumn("w", expr).distinct().collect()}
    assert got[1] == pytest.approx(2.0) and got[0] == pytest.approx(2 / 3) and total == pytest.approx(4.0)


def test_ridge_fixture(spark):
    df = spark.createDataFrame([(Vectors.dense([-1.0]), 0.0), (Vectors.dense([0.0]), 3.0), (Vectors.dense([1.0]), 6.0)], ["features", "label"])
    m = RidgeRegression(alpha=1.0).fit(df)
    assert m.coefficients[0] == pytest.approx(2.0) and m.intercept == pytest.approx(3.0)


def test_importance_shares():
    assert importance_shares([2.0, -1.0, 1.0]) == pytest.approx([0.5, 0.25, 0.25])


@pytest.fixture
def synthetic(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = (x @ [1.0, -2.0, 0.5] + rng.normal(size=300) > 0.8).astype(float)
    yr = x @ [3.0, -1.0, 2.0] + 5 + rng.normal(size=300) * 2
    df = spark.createDataFrame([(Vectors.dense(x[i]), float(y[i]), float(yr[i])) for i in range(300)], ["features", "label", "yr"])
    return x, y, yr, df


@pytest.mark.parametrize("c", [1.0, 0.05])
def test_logistic_solves_summed_weighted_objective(synthetic, c):
    x, y, _, df = synthetic
    m = BalancedLogisticRegression(C=c, maxIter=1000, tol=1e-12).fit(df)
    n = len(y)
    s = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    z = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        g = c * z.T @ (s * (p - y))
        g[:3] += w[:3]
        h = c * (z.T * (s * p * (1 - p))) @ z
        h[:3, :3] += np.eye(3)
        w -= np.linalg.solve(h, g)
    assert np.allclose(np.r_[m.coefficients.toArray(), m.intercept], w, atol=1e-6)


@pytest.mark.parametrize("alpha", [1.0, 100.0])
def test_ridge_solves_summed_objective(synthetic, alpha):
    x, _, yr, df = synthetic
    m = RidgeRegression(alpha=alpha, labelCol="yr").fit(df)
    xc, yc = x - x.mean(0), yr - yr.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(3), xc.T @ yc)
    assert np.allclose(m.coefficients.toArray(), w, atol=1e-8)
    assert m.intercept == pytest.approx(yr.mean() - x.mean(0) @ w)


def test_null_feature_fails_linear_training(spark):
    df = spark.createDataFrame([(1.0, "A", 1), (None, "B", 0)], "Distance double, Origin string, is_delayed int")
    pipe = Pipeline(stages=encoding_stages(["Distance"], ["Origin"]) + [BalancedLogisticRegression(labelCol="is_delayed")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        pipe.fit(df)


def test_saved_pipeline_scores_the_same_and_ignores_partitioning(spark, scratch):
    rows = [(float(i % 50), f"O{i % 4}", int(i % 3 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "Distance double, Origin string, is_delayed int")
    model = Pipeline(stages=encoding_stages(["Distance"], ["Origin"]) + [BalancedLogisticRegression(labelCol="is_delayed")]).fit(df)
    model.write().save(f"{scratch}/m")
    loaded = PipelineModel.load(f"{scratch}/m")
    a = sorted(tuple(r) for r in score_classifier(model, df, ["Distance", "Origin"]).collect())
    b = sorted(tuple(r) for r in score_classifier(loaded, df.repartition(7), ["Distance", "Origin"]).collect())
    assert a == b


def test_grid_search_matches_mllib_cross_validator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import CrossValidator

    from tarmac.ml.tuning import grid_search_cv

    rng = np.random.default_rng(3)
    rows = [(float(rng.normal()), f"O{i % 5}", float(rng.normal() * 3 + i % 5), i % 3) for i in range(240)]
    df = spark.createDataFrame(rows, "Distance double, Origin string, y double, fold int")
    est = RidgeRegression(labelCol="y")
    grid = [{est.alpha: a} for a in (0.1, 10.0, 1000.0)]
    ev = RegressionEvaluator(metricName="mse", labelCol="y")
    _, results, best = grid_search_cv(df, ["Distance"], ["Origin"], est, grid, ev, "fold", 3)
    cv = CrossValidator(
        estimator=Pipeline(stages=encoding_stages(["Distance"], ["Origin"]) + [est]),
        estimatorParamMaps=grid,
        evaluator=ev,
        numFolds=3,
        foldCol="fold",
    ).fit(df)
    assert [m for _, m in results] == pytest.approx(list(cv.avgMetrics))
    assert best == int(np.argmin(cv.avgMetrics))


def test_importances_sum_to_one_and_rank_in_order(spark):
    from tarmac.ml.evaluation import coefficient_importance

    rng = np.random.default_rng(5)
    rows = [(float(rng.normal()), float(rng.normal()), f"O{i % 6}", int(rng.random() < 0.3)) for i in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, Origin string, y int")
    model = Pipeline(stages=encoding_stages(["a", "b"], ["Origin"]) + [BalancedLogisticRegression(labelCol="y")]).fit(df)
    pairs = coefficient_importance(model, ["a", "b"], ["Origin"])
    assert [n for n, _ in pairs] == ["a", "b"] + [f"Origin=O{i}" for i in range(6)]
    assert sum(v for _, v in pairs) == pytest.approx(1.0)
    assert all(0.0 <= v <= 1.0 for _, v in pairs)


def test_forest_beats_a_constant_and_survives_save_and_load(spark, scratch):
    from tarmac.ml.models import BalancedRandomForestClassifier
    from tarmac.operators.metrics import exact_roc_auc

    rng = np.random.default_rng(9)
    rows = []
    for i in range(400):
        d = float(rng.normal())
        rows.append((d, f"O{i % 3}", int(d + (i % 3) * 0.5 + rng.normal() * 0.5 > 0.8)))
    df = spark.createDataFrame(rows, "Distance double, Origin string, is_delayed int")
    pipe = Pipeline(stages=encoding_stages(["Distance"], ["Origin"]) + [BalancedRandomForestClassifier(labelCol="is_delayed", numTrees=20, maxDepth=4)])
    model = pipe.fit(df)
    scored = score_classifier(model, df, ["is_delayed"])
    assert exact_roc_auc(scored, [], label="is_delayed").first().roc_auc > 0.75
    model.write().save(f"{scratch}/forest")
    again = score_classifier(PipelineModel.load(f"{scratch}/forest"), df, ["is_delayed"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in scored.collect())


def test_landed_rows_without_a_distance_get_no_score(spark):
    from tarmac.plans.modeling import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, score_landed

    names = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    rows = [(*[float(i * (k + 3) % 11) for k in range(len(NUMERIC_FEATURES))], *[f"O{i % 3}"] * len(CATEGORICAL_FEATURES), i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, [*names, LABEL])
    model = Pipeline(stages=[*encoding_stages(NUMERIC_FEATURES, CATEGORICAL_FEATURES), BalancedLogisticRegression(labelCol=LABEL)]).fit(df)
    landed = df.selectExpr(*names, "'f.csv' as file_name", "monotonically_increasing_id() as line_no")
    missing = landed.limit(1).selectExpr(*[f"if(true, null, {c}) as {c}" if c == "Distance" else c for c in names], "file_name", "-1L as line_no")
    got = {r.line_no: (r.probability, r.prediction) for r in score_landed(model, landed.union(missing)).collect()}
    assert len(got) == 41 and got.pop(-1) == (None, None)
    assert all(0 < p < 1 and c == int(p > 0.5) for p, c in got.values())


def test_held_out_rows_are_those_stored_with_the_run(spark, scratch):
    spark.createDataFrame([(1, 0.5)], "is_delayed int, Distance double").write.parquet(f"{scratch}/run/held_out")
    assert [tuple(r) for r in held_out_rows(spark, f"{scratch}/no-input", f"{scratch}/run").collect()] == [(1, 0.5)]
