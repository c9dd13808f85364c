"""Gradient-boosted trees for a bounded sample, with a whole grid search in one Spark stage.

The sample that the classifiers are compared on holds at most 100,000 rows, whatever the size of the feature mart, so a
single fit needs no cluster but a grid of them does. Every combination of fold and depth is a group of its own
with a copy of the sample; the groups grow their trees side by side. A model of fewer rounds is the beginning
of a longer one, so each group scores its held-out fold at every number of rounds on the way.

Trees grow level by level from histograms of gradients over binned features. A leaf's value is
the Newton step of the log loss with a penalty of 1 on squared values.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PENALTY = 1.0
#: Least sum of second derivatives in a child.
LEAST_WEIGHT = 1.0


@dataclass
class Binning:
    """Codes of feature values: quantile bins for numbers, one code per value for text, whose splits single out one value."""

    edges: list[np.ndarray]
    values: list[dict[str | None, int]]

    @classmethod
    def of(cls, table: pa.Table, numeric: Sequence[str], text: Sequence[str], bins: int) -> Binning:
        numbers = [table[c].to_numpy().astype(float) for c in numeric]
        edges = [np.unique(np.quantile(x[~np.isnan(x)], np.linspace(0, 1, bins)[1:-1])) if (~np.isnan(x)).any() else np.zeros(0) for x in numbers]
        return cls(edges, [{v: i for i, v in enumerate(sorted(set(table[c].drop_null().to_pylist())))} for c in text])

    @property
    def sizes(self) -> list[int]:
        """Codes of each feature; the last one stands for a missing number or an unseen value."""
        return [len(e) + 2 for e in self.edges] + [len(v) + 1 for v in self.values]

    def codes(self, table: pa.Table, numeric: Sequence[str], text: Sequence[str]) -> np.ndarray:
        columns = []
        for name, edges in zip(numeric, self.edges, strict=True):
            x = table[name].to_numpy().astype(float)
            columns.append(np.where(np.isnan(x), len(edges) + 1, np.searchsorted(edges, x)))
        for name, known in zip(text, self.values, strict=True):
            columns.append(np.array([known.get(v, len(known)) for v in table[name].to_pylist()], np.int64))
        return np.stack(columns, 1) if columns else np.zeros((table.num_rows, 0), np.int64)


@dataclass
class Tree:
    """Nodes as a heap: the children of i are 2i + 1 and 2i + 2. ``feature`` is -1 at a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def leaves(self, codes: np.ndarray, ordered: int) -> np.ndarray:
        at = np.zeros(len(codes), np.int64)
        rows = np.arange(len(codes))
        while True:
            feature = self.feature[at]
            if (feature < 0).all():
                return at
            code = codes[rows, feature]
            right = np.where(feature < ordered, code > self.cut[at], code != self.cut[at])
            at = np.where(feature < 0, at, 2 * at + 1 + right)


def grow(codes: np.ndarray, sizes: Sequence[int], ordered: int, gradient: np.ndarray, curvature: np.ndarray, depth: int, rate: float) -> Tree:
    """One tree; the first ``ordered`` features split by order, the others by equality."""
    nodes = (2 << depth) - 1
    tree = Tree(np.full(nodes, -1), np.zeros(nodes, np.int64), np.zeros(nodes))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    width = starts[-1]
    flat = codes + starts[:-1]
    at = np.zeros(len(codes), np.int64)
    rows = np.arange(len(codes))
    for level in range(depth + 1):
        found, local = np.unique(at[rows], return_inverse=True)
        g = np.bincount(local, gradient[rows], len(found))
        h = np.bincount(local, curvature[rows], len(found))
        tree.value[found] = rate * g / (h + PENALTY)
        if level == depth:
            break
        place = (local[:, None] * width + flat[rows]).ravel()
        sums = [np.bincount(place, np.repeat(w[rows], len(sizes)), len(found) * width).reshape(len(found), width) for w in (gradient, curvature)]
        for f in range(ordered):
            own = slice(starts[f], starts[f + 1])
            for s in sums:
                s[:, own] = np.cumsum(s[:, own], 1)
        left_g, left_h = sums
        right_g, right_h = g[:, None] - left_g, h[:, None] - left_h
        gain = left_g**2 / (left_h + PENALTY) + right_g**2 / (right_h + PENALTY) - (g**2 / (h + PENALTY))[:, None]
        gain[(left_h < LEAST_WEIGHT) | (right_h < LEAST_WEIGHT)] = 0
        best = gain.argmax(1)
        splits = gain[np.arange(len(found)), best] > 1e-9
        feature = np.searchsorted(starts, best, "right") - 1
        tree.feature[found[splits]] = feature[splits]
        tree.cut[found[splits]] = (best - starts[feature])[splits]
        moving = splits[local]
        rows, local = rows[moving], local[moving]
        if not len(rows):
            break
        code, chosen = codes[rows, feature[local]], (best - starts[feature])[local]
        right = np.where(feature[local] < ordered, code > chosen, code != chosen)
        at[rows] = 2 * at[rows] + 1 + right
    return tree


def boost(codes: np.ndarray, sizes: Sequence[int], ordered: int, labels: np.ndarray, depth: int, rate: float) -> Iterator[tuple[Tree, np.ndarray]]:
    """Endless rounds of boosting on log loss: each round's tree and the training rows' log-odds after it."""
    odds = np.zeros(len(labels))
    while True:
        chance = 1 / (1 + np.exp(-odds))
        tree = grow(codes, sizes, ordered, labels - chance, chance * (1 - chance), depth, rate)
        odds = odds + tree.value[tree.leaves(codes, ordered)]
        yield tree, odds


@dataclass
class BoostedTrees:
    """A fitted model; ``probability`` is that of label 1."""

    numeric: list[str]
    text: list[str]
    binning: Binning
    trees: list[Tree]

    def probability(self, table: pa.Table) -> np.ndarray:
        codes = self.binning.codes(table, self.numeric, self.text)
        odds = np.zeros(table.num_rows)
        for tree in self.trees:
            odds += tree.value[tree.leaves(codes, len(self.numeric))]
        return 1 / (1 + np.exp(-odds))


def log_loss(labels: np.ndarray, odds: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(labels > 0, -odds, odds))))


def boosted_grid_losses(
    sample: DataFrame, numeric: Sequence[str], text: Sequence[str], label: str, fold: str, folds: int, rounds: Sequence[int], depths: Sequence[int], rate: float = 0.1, bins: int = 64
) -> DataFrame:
    """``rounds``, ``depth`` and mean log loss over all folds' held-out rows, for every combination.

    ``sample`` must fit into one task. Bins are made from each fold's training rows alone.
    """
    numeric, text, rounds = list(numeric), list(text), sorted(rounds)
    features = [*numeric, *text, label]
    jobs = F.array(*[F.struct(F.lit(f).alias("held_out"), F.lit(d).alias("depth")) for d in sorted(depths, reverse=True) for f in range(folds)])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in features])  # equal rows are alike, so results repeat
        held, depth = table["held_out"][0].as_py(), table["depth"][0].as_py()
        out = np.equal(table[fold].to_numpy(), held)
        train, test = table.filter(pa.array(~out)), table.filter(pa.array(out))
        binning = Binning.of(train, numeric, text, bins)
        codes, labels = binning.codes(test, numeric, text), test[label].to_numpy()
        odds, losses = np.zeros(len(labels)), []
        fitted = boost(binning.codes(train, numeric, text), binning.sizes, len(numeric), train[label].to_numpy(), depth, rate)
        for number, (tree, _) in zip(range(1, rounds[-1] + 1), fitted, strict=False):
            odds += tree.value[tree.leaves(codes, len(numeric))]
            if number in rounds:
                losses.append({"rounds": number, "depth": depth, "loss": log_loss(labels, odds)})
        return pa.Table.from_pylist(losses, pa.schema([("rounds", pa.int32()), ("depth", pa.int32()), ("loss", pa.float64())]))

    copies = sample.select(*features, fold, F.explode(jobs).alias("job")).select(*features, fold, "job.*")
    # Adaptive execution would put the small groups into one task; a fixed number of partitions keeps them apart.
    spread = copies.repartition(4 * folds * len(depths), "held_out", "depth")
    return spread.groupBy("held_out", "depth").applyInArrow(run, "rounds int, depth int, loss double").groupBy("rounds", "depth").agg(F.avg("loss").alias("mean_log_loss"))


def fit_boosted_trees(sample: DataFrame, numeric: Sequence[str], text: Sequence[str], label: str, rounds: int, depth: int, rate: float = 0.1, bins: int = 64) -> BoostedTrees:
    """Boosted trees on all rows of ``sample``, which must fit into one task; only the trees reach the driver."""
    numeric, text = list(numeric), list(text)
    features = [*numeric, *text, label]

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in features])
        binning = Binning.of(table, numeric, text, bins)
        fitted = boost(binning.codes(table, numeric, text), binning.sizes, len(numeric), table[label].to_numpy(), depth, rate)
        trees = [(tree.feature, tree.cut, tree.value) for _, (tree, _) in zip(range(rounds), fitted, strict=False)]
        return pa.table({"model": pa.array([pickle.dumps((binning.edges, binning.values, trees))], pa.binary())})

    edges, values, trees = pickle.loads(sample.select(*features).groupBy().applyInArrow(run, "model binary").first()[0])
    return BoostedTrees(numeric, text, Binning(edges, values), [Tree(*t) for t in trees])


def score_boosted_trees(model: BoostedTrees, rows: DataFrame, keep: str) -> DataFrame:
    """``keep``, the ``probability`` of label 1 and the ``prediction`` (1 when above 0.5) for every row."""
    kept = rows.select(keep).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = model.probability(pa.Table.from_batches([batch]))
            yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(chance), pa.array((chance > 0.5).astype(np.int32))], [keep, "probability", "prediction"])

    return rows.select(keep, *model.numeric, *model.text).mapInArrow(run, f"{keep} {kept}, probability double, prediction int")
