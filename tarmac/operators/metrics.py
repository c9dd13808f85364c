"""Model evaluation metrics as grouped aggregates.

Every metric is computed per group (for example per logged run) in one
distributed pass; an empty group list gives one row for the whole input.
Ratios are 0 when their denominator is 0, as the classification report does.
With ``weight`` every input row stands for that many identical rows, so the
metrics can run on pre-aggregated counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score buckets per group used to split the exact ROC AUC prefix sums.
AUC_BUCKETS = 256
# A score is first placed among every so many cuts between buckets, then among the few cuts that follow.
CUT_STRIDE = 16
# Probabilities are clipped to [eps, 1 - eps] before taking logs.
LOG_LOSS_EPS = 1e-15


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _grouped(df: DataFrame, groups: Sequence[str]):
    return df.groupBy(*groups) if groups else df.groupBy()


def _w(weight: str | None) -> Column:
    return F.lit(1) if weight is None else F.col(weight)


def _count(cond: Column | None, weight: str | None) -> Column:
    w = _w(weight)
    return F.sum(w if cond is None else F.when(cond, w).otherwise(F.lit(0)))


def confusion_metrics(
    df: DataFrame, groups: Sequence[str], label: str = "actual", prediction: str = "prediction", weight: str | None = None
) -> DataFrame:
    """Counts of (actual, predicted) pairs, accuracy, and precision, recall and F1 of class 1."""
    a, p = F.col(label), F.col(prediction)
    counted = _grouped(df, groups).agg(
        _count(None, weight).cast("bigint").alias("rows"),
        _count((a == 1) & (p == 1), weight).cast("bigint").alias("tp"),
        _count((a == 0) & (p == 1), weight).cast("bigint").alias("fp"),
        _count((a == 1) & (p == 0), weight).cast("bigint").alias("fn"),
        _count((a == 0) & (p == 0), weight).cast("bigint").alias("tn"),
    )
    tp, fp, fn, tn, rows = (F.col(c) for c in ("tp", "fp", "fn", "tn", "rows"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counted.select(
        *groups,
        "rows",
        "tp",
        "fp",
        "fn",
        "tn",
        _ratio(tp + tn, rows).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"),
    )


def exact_roc_auc(
    df: DataFrame, groups: Sequence[str], label: str = "actual", score: str = "probability", weight: str | None = None
) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked correctly, ties one half.

    Rows with a NULL score are ignored; the AUC is NULL when a group lacks
    either class. Plan: count positives and negatives per distinct score (a
    partial aggregate, so ties and repeats collapse before any shuffle), then
    form each score's count of negatives ranked below it from two prefix sums:
    one over score buckets (at most ``AUC_BUCKETS`` rows per group)
    and one within each bucket. Buckets are cut at approximate quantiles of the distinct scores, so a
    group's work spreads evenly however its scores are distributed.
    """
    whole = not groups
    if whole:
        df, groups = df.withColumn("__all", F.lit(0)), ["__all"]
    groups = list(groups)
    s = F.col(score)
    per_score = (
        df.where(s.isNotNull())
        .groupBy(*groups, score)
        .agg(
            _count(F.col(label) == 1, weight).cast("double").alias("__pos"),
            _count(F.col(label) != 1, weight).cast("double").alias("__neg"),
        )
    )
    shares = [i / AUC_BUCKETS for i in range(1, AUC_BUCKETS)]
    cuts = per_score.groupBy(*groups).agg(F.percentile_approx(score, shares).alias("__cuts"))
    cuts = cuts.withColumn("__coarse", F.filter("__cuts", lambda cut, i: i % CUT_STRIDE == CUT_STRIDE - 1))
    passed = F.size(F.filter("__coarse", lambda cut: cut < s)) * CUT_STRIDE
    bucket = passed + F.size(F.filter(F.slice("__cuts", passed + 1, F.lit(CUT_STRIDE - 1)), lambda cut: cut < s))
    # One row per group; adaptive execution broadcasts it when it is small.
    bucketed = per_score.join(cuts, groups, "inner").withColumn("__bucket", bucket).drop("__cuts", "__coarse")

    keys = groups + ["__bucket"]
    bucket_neg = bucketed.groupBy(*keys).agg(F.sum("__neg").alias("__bneg"))
    by_group = Window.partitionBy(*groups).orderBy("__bucket")
    offsets = bucket_neg.select(
        *keys,
        F.coalesce(F.sum("__bneg").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("__neg_before"),
    )
    within = Window.partitionBy(*keys).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    scored = bucketed.join(offsets, keys, "inner").withColumn(
        "__neg_below", F.col("__neg_before") + F.coalesce(F.sum("__neg").over(within), F.lit(0.0))
    )
    totals = scored.groupBy(*groups).agg(
        F.sum(F.col("__pos") * (F.col("__neg_below") + F.lit(0.5) * F.col("__neg"))).alias("__u"),
        F.sum("__pos").alias("__p"),
        F.sum("__neg").alias("__n"),
        F.sum(F.col("__pos") + F.col("__neg")).cast("bigint").alias("scored_rows"),
    )
    auc = F.when((F.col("__p") == 0) | (F.col("__n") == 0), F.lit(None).cast("double")).otherwise(
        F.col("__u") / (F.col("__p") * F.col("__n"))
    )
    return totals.select(*([] if whole else groups), "scored_rows", auc.alias("roc_auc"))


def mean_log_loss(
    df: DataFrame, groups: Sequence[str], label: str = "actual", probability: str = "probability", weight: str | None = None
) -> DataFrame:
    """Mean log loss of the positive-class probability, clipped to [eps, 1 - eps]; NULL scores ignored."""
    p = F.least(F.greatest(F.col(probability), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    y = F.col(label)
    loss = -(y * F.log(p) + (F.lit(1) - y) * F.log(F.lit(1) - p))
    agg = _grouped(df.where(F.col(probability).isNotNull()), groups).agg(
        _count(None, weight).alias("__n"), F.sum(_w(weight) * loss).alias("__loss")
    )
    return agg.select(*groups, F.col("__n").cast("bigint").alias("scored_rows"), (F.col("__loss") / F.col("__n")).alias("log_loss"))


def regression_metrics(
    df: DataFrame, groups: Sequence[str], label: str = "actual", prediction: str = "prediction", weight: str | None = None
) -> DataFrame:
    """MSE, RMSE, MAE and R squared; when the label is constant, R squared is 1 for a perfect fit, else 0.

    The total sum of squares comes from a per-group mean computed first, so it
    stays accurate for large groups.
    """
    whole = not groups
    if whole:
        df, groups = df.withColumn("__all", F.lit(0)), ["__all"]
    groups = list(groups)
    y, w = F.col(label), _w(weight)
    err = y - F.col(prediction)
    # One row per group; adaptive execution broadcasts it when it is small.
    means = df.groupBy(*groups).agg((F.sum(w * y) / _count(None, weight)).alias("__mean"))
    agg = df.join(means, groups, "inner").groupBy(*groups).agg(
        _count(None, weight).alias("__n"),
        F.sum(w * err * err).alias("__sse"),
        F.sum(w * F.abs(err)).alias("__abs"),
        F.sum(w * (y - F.col("__mean")) * (y - F.col("__mean"))).alias("__sst"),
    )
    n, sse, sst = F.col("__n"), F.col("__sse"), F.col("__sst")
    r2 = F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) - sse / sst)
    mse = sse / n
    return agg.select(
        *([] if whole else groups), n.cast("bigint").alias("rows"), mse.alias("mse"), F.sqrt(mse).alias("rmse"), (F.col("__abs") / n).alias("mae"), r2.alias("r2")
    )
