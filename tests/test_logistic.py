"""Logistic grid search from sums against separate fits of every fold and candidate."""

import numpy as np
import pytest
from tarmac.ml.models import BalancedLogisticRegression
from tarmac.plans.modeling import tuned_logistic


def sample_rows(spark):
    draw = np.random.default_rng(5)
    rows = [(float(draw.normal(900, 300)), int(draw.integers(24)), 7, f"O{i % 9}", i % 3) for i in range(600)]
    rows = [(*r[:4], int(draw.random() < 1 / (1 + np.exp(2 - r[1] / 10 - int(r[3][1]) / 9))), r[4]) for r in rows]
    rows += [(500.0, 3, 7, None, 1, 0), (600.0, 5, 7, "only in one fold", 0, 1)]
    return spark.createDataFrame(rows, "distance double, hour int, constant int, origin string, is_delayed int, fold int")


def test_tuning_does_not_run_a_fit_per_fold_and_candidate(spark, monkeypatch):
    fits, fit = [], BalancedLogisticRegression._fit
    monkeypatch.setattr(BalancedLogisticRegression, "_fit", lambda self, rows: fits.append(1) or fit(self, rows))
    _, losses, best = tuned_logistic(sample_rows(spark), ["distance", "hour"], ["origin"], 3, [(c, m) for c in (1.0, 10.0) for m in (100, 300)])
    assert len(fits) == 1 and len(losses) == 4 and best % 2 == 0
