"""Grid search with cross-validation over user-assigned folds.

Folds come from :func:`tarmac.operators.sampling.assign_folds` (stratified
for classifiers). For every fold the feature encoding is fitted on that
fold's training rows only, and the encoded training and validation rows are
cached; every (fold, candidate) fit then runs from a thread pool, so the
whole grid shares the cores rather than going fold by fold. Scoring is
unweighted. The best candidate (the first on ties, so order the grid by the
tie rule) is refitted, encoding included, on all training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.ml.features import encoding_stages

DEFAULT_PARALLELISM = 8


class EncodedFolds:
    """Per fold: encoding fitted on the fold's training rows, encoded rows cached."""

    def __init__(self, train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str, fold_col: str, folds: int):
        self.data = train.persist(StorageLevel.MEMORY_AND_DISK)
        self.sets = []
        for f in range(folds):
            fit_rows = self.data.where(F.col(fold_col) != f)
            held_out = self.data.where(F.col(fold_col) == f)
            encoder = Pipeline(stages=encoding_stages(numeric, categorical)).fit(fit_rows)
            tr = encoder.transform(fit_rows).select("features", label).persist(StorageLevel.MEMORY_AND_DISK)
            va = encoder.transform(held_out).select("features", label).persist(StorageLevel.MEMORY_AND_DISK)
            # Fill the caches now, so concurrent fits do not each recompute the encoding.
            tr.count()
            va.count()
            self.sets.append((tr, va))

    def release(self) -> None:
        for tr, va in self.sets:
            tr.unpersist()
            va.unpersist()
        self.data.unpersist()


def _pool_map(fn, jobs, parallelism):
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        return list(pool.map(fn, jobs))


def grid_search_cv(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    estimator,
    grid: Sequence[dict],
    evaluator: Evaluator,
    fold_col: str,
    folds: int,
    parallelism: int = DEFAULT_PARALLELISM,
) -> tuple[PipelineModel, list[tuple[dict, float]], int]:
    """Cross-validate every candidate and refit the best on all training rows.

    Returns the refitted pipeline, ``[(candidate, mean metric)]`` in grid
    order, and the best index.
    """
    label = estimator.getLabelCol()
    encoded = EncodedFolds(train, numeric, categorical, label, fold_col, folds)
    try:

        def score(job: tuple[int, int]) -> tuple[int, float]:
            f, i = job
            tr, va = encoded.sets[f]
            model = estimator.copy(grid[i]).fit(tr)
            return i, evaluator.copy().evaluate(model.transform(va))

        jobs = [(f, i) for i in range(len(grid)) for f in range(folds)]
        sums = [0.0] * len(grid)
        for i, m in _pool_map(score, jobs, parallelism):
            sums[i] += m
        metrics = [v / folds for v in sums]
        larger = evaluator.isLargerBetter()
        best = max(range(len(metrics)), key=lambda i: (metrics[i] if larger else -metrics[i], -i))
        final = Pipeline(stages=encoding_stages(numeric, categorical) + [estimator.copy(grid[best])]).fit(encoded.data)
    finally:
        encoded.release()
    results = [({p.name: v for p, v in cand.items()}, m) for cand, m in zip(grid, metrics)]
    return final, results, best
