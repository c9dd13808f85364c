"""Boosted trees against plain Python splits, and their grid search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.ml.boosting import BoostedTrees, Binning, boost, boosted_grid_losses, fit_boosted_trees, grow, log_loss, score_boosted_trees
from tarmac.operators.metrics import exact_roc_auc


@pytest.fixture(scope="module")
def flights():
    draw = np.random.default_rng(4)
    n = 900
    hour, distance = draw.integers(0, 24, n), draw.normal(800, 300, n).round()
    origin = draw.choice(["AAA", "BBB", "CCC", None], n)
    late = (hour / 8 + (origin == "BBB") * 2 + (distance > 900) * (hour > 12) + draw.normal(size=n) > 2.5).astype(int)
    return pa.table({"distance": distance, "hour": hour, "origin": pa.array(origin.tolist()), "late": late, "fold": np.arange(n) % 3})


def best_first_split(codes, ordered, gradient, curvature):
    """The gain of the best single split, trying every one."""
    score = lambda rows: gradient[rows].sum() ** 2 / (curvature[rows].sum() + 1)
    every = np.ones(len(codes), bool)
    gains = [0.0]
    for f in range(codes.shape[1]):
        for code in np.unique(codes[:, f]):
            left = codes[:, f] <= code if f < ordered else codes[:, f] == code
            if min(curvature[left].sum(), curvature[~left].sum()) >= 1:
                gains.append(score(left) + score(~left) - score(every))
    return max(gains)


def test_the_first_split_is_the_best_of_all(flights):
    binning = Binning.of(flights, ["distance", "hour"], ["origin"], 16)
    codes = binning.codes(flights, ["distance", "hour"], ["origin"])
    gradient, curvature = flights["late"].to_numpy() - 0.5, np.full(len(codes), 0.25)
    tree = grow(codes, binning.sizes, 2, gradient, curvature, 1, 0.1)
    leaves = tree.leaves(codes, 2)
    gain = sum(gradient[leaves == k].sum() ** 2 / (curvature[leaves == k].sum() + 1) for k in (1, 2)) - gradient.sum() ** 2 / (curvature.sum() + 1)
    assert gain == pytest.approx(best_first_split(codes, 2, gradient, curvature))
    assert tree.value[1] == pytest.approx(0.1 * gradient[leaves == 1].sum() / (curvature[leaves == 1].sum() + 1))


def test_rounds_lower_the_loss_and_unseen_values_are_scored(flights):
    binning = Binning.of(flights, ["distance", "hour"], ["origin"], 16)
    labels = flights["late"].to_numpy()
    fitted = boost(binning.codes(flights, ["distance", "hour"], ["origin"]), binning.sizes, 2, labels, 3, 0.1)
    trees, losses = [], []
    for _, (tree, odds) in zip(range(30), fitted, strict=False):
        trees.append(tree)
        losses.append(log_loss(labels, odds))
    assert losses == sorted(losses, reverse=True) and losses[-1] < 0.5
    odd = pa.table({"distance": [float("nan"), 800.0], "hour": [3, 99], "origin": ["ZZZ", None]})
    assert all(0 < p < 1 for p in BoostedTrees(["distance", "hour"], ["origin"], binning, trees).probability(odd))


def test_grid_losses_equal_separate_fits(spark, flights):
    sample = spark.createDataFrame(flights.to_pandas()).repartition(5)
    names = (["distance", "hour"], ["origin"], "late")
    found = {(r["rounds"], r["depth"]): r["mean_log_loss"] for r in boosted_grid_losses(sample, *names, "fold", 3, [5, 20], [1, 4]).collect()}
    assert sorted(found) == [(5, 1), (5, 4), (20, 1), (20, 4)]
    losses = []
    for fold in range(3):
        model = fit_boosted_trees(sample.where(F.col("fold") != fold), *names, 20, 4)
        rows = score_boosted_trees(model, sample.where(F.col("fold") == fold), "late").collect()
        losses.append(np.mean([-np.log(r.probability if r.late else 1 - r.probability) for r in rows]))
    assert found[20, 4] == pytest.approx(np.mean(losses))
    scored = score_boosted_trees(fit_boosted_trees(sample, *names, 20, 4), sample, "late")
    assert exact_roc_auc(scored, [], label="late").first().roc_auc > 0.8
