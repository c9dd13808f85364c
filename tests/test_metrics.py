"""Metric operators on hand-computed score tables, and the exact AUC against a brute-force count."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.ml.evaluation import classification_report
from tarmac.operators.metrics import confusion_metrics, exact_roc_auc, mean_log_loss, regression_metrics


def test_classification_metrics(spark):
    df = spark.createDataFrame(
        [(1.0, 1, 0.9), (1.0, 1, 0.6), (0.0, 1, 0.6), (0.0, 1, 0.7), (0.0, 0, 0.1)], "actual double, prediction int, probability double"
    )
    m = confusion_metrics(df, []).first()
    assert m.accuracy == pytest.approx(0.6)
    assert m.precision == pytest.approx(0.5)
    assert m.recall == pytest.approx(1.0)
    assert m.f1 == pytest.approx(2 / 3)
    assert exact_roc_auc(df, []).first().roc_auc == pytest.approx(0.75)
    assert mean_log_loss(df, []).first().log_loss == pytest.approx(0.568362, abs=1e-6)


def test_undefined_ratios_are_zero_and_auc_null_without_a_class(spark):
    df = spark.createDataFrame([(0.0, 0, 0.2), (0.0, 0, 0.4)], "actual double, prediction int, probability double")
    m = confusion_metrics(df, []).first()
    assert (m.precision, m.recall, m.f1, m.accuracy) == (0.0, 0.0, 0.0, 1.0)
    assert exact_roc_auc(df, []).first().roc_auc is None


def test_regression_metrics(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 10.0), (20.0, 15.0), (30.0, 40.0)], "actual double, prediction double")
    m = regression_metrics(df, []).first()
    assert (m.mse, m.mae, m.r2) == (pytest.approx(37.5), pytest.approx(5.0), pytest.approx(0.7))
    assert m.rmse == pytest.approx(6.123724, abs=1e-6)


def test_constant_target_r2(spark):
    perfect = spark.createDataFrame([(3.0, 3.0), (3.0, 3.0)], "actual double, prediction double")
    off = spark.createDataFrame([(3.0, 3.0), (3.0, 4.0)], "actual double, prediction double")
    assert regression_metrics(perfect, []).first().r2 == 1.0
    assert regression_metrics(off, []).first().r2 == 0.0


def brute_auc(rows):
    pos = [p for a, p in rows if a == 1]
    neg = [p for a, p in rows if a == 0]
    if not pos or not neg:
        return None
    u = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x, y in itertools.product(pos, neg))
    return u / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 1]), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.9, 1.0])), min_size=1, max_size=40))
def test_exact_auc_matches_pair_count(spark, rows):
    df = spark.createDataFrame([(float(a), p) for a, p in rows], "actual double, probability double")
    got = exact_roc_auc(df, []).first().roc_auc
    want = brute_auc(rows)
    assert (got is None and want is None) or got == pytest.approx(want)


def test_exact_auc_per_group_with_many_distinct_scores(spark):
    rnd = random.Random(7)
    rows = [(g, rnd.randint(0, 1), round(rnd.random(), rnd.choice([2, 6]))) for g in (1, 2, 3) for _ in range(300)]
    df = spark.createDataFrame([(g, float(a), p) for g, a, p in rows], "run_id int, actual double, probability double")
    got = {r.run_id: r.roc_auc for r in exact_roc_auc(df, ["run_id"]).collect()}
    for g in (1, 2, 3):
        assert got[g] == pytest.approx(brute_auc([(a, p) for gg, a, p in rows if gg == g]))


def test_weighted_counts_equal_expanded_rows(spark):
    rnd = random.Random(11)
    rows = [(g, rnd.randint(0, 1), rnd.randint(0, 1), round(rnd.random(), 1), rnd.randint(1, 4)) for g in (1, 2) for _ in range(60)]
    weighted = spark.createDataFrame(rows, "g int, actual int, prediction int, probability double, n int")
    expanded = spark.createDataFrame([r[:4] for r in rows for _ in range(r[4])], "g int, actual int, prediction int, probability double")

    def table(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    for fn in (confusion_metrics, exact_roc_auc, mean_log_loss, regression_metrics):
        assert table(fn(weighted, ["g"], weight="n")) == table(fn(expanded, ["g"]))


def test_threshold_sweep_matches_brute_force(spark):
    from tarmac.plans.modeling import threshold_sweep

    rnd = random.Random(5)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(200)]
    df = spark.createDataFrame(rows, "y int, probability double")
    got = {r.threshold: r for r in threshold_sweep(df, "y", [0.2, 0.5, 0.8]).collect()}
    for t in (0.2, 0.5, 0.8):
        tp = sum(1 for y, p in rows if p > t and y == 1)
        pp = sum(1 for _, p in rows if p > t)
        ap = sum(y for y, _ in rows)
        precision, recall = (tp / pp if pp else 0.0), (tp / ap if ap else 0.0)
        assert got[t].predicted_positive == pp
        assert got[t].precision == pytest.approx(precision) and got[t].recall == pytest.approx(recall)
    assert got[0.2].recall >= got[0.5].recall >= got[0.8].recall


def test_auc_is_exact_beside_an_outlying_score(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 1)), rnd.random()) for _ in range(400)] + [(1.0, 1e9)]
    got = exact_roc_auc(spark.createDataFrame(rows, "actual double, probability double"), []).first()
    assert got.roc_auc == pytest.approx(brute_auc(rows)) and got.scored_rows == 401


def test_a_report_scores_every_row_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def probability(x):
        scored.add(1)
        return x / 100

    rows = spark.range(100).select((F.col("id") % 2).cast("int").alias("label"), probability("id").alias("probability"), F.lit(1).alias("prediction"))
    report = classification_report(rows, "label")
    assert report["test_rows"] == 100 and report["roc_auc"] == pytest.approx(0.51)
    assert scored.value == 100
