"""Document quality by a linear classifier over n-gram indicators: naive Bayes ratios as features of a support vector machine.

Indicators of byte trigrams and of trigrams of word shapes are scaled by their class log-count ratio, and a
linear hinge-loss model is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import held_out, labelled_sample, read_documents, text_batches

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: Word shapes: as usual, all capitals, ends in a mark or symbol, no letter or digit, same as the word before.
USUAL, CAPITALS, MARKED, SYMBOLS, REPEATED = range(5)
SHAPES = 5


class WordShapes(dict):
    """Shape and running number of each word, worked out once."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if word.isupper() and len(word) > 1:
            shape = CAPITALS
        elif not any(map(str.isalnum, word)):
            shape = SYMBOLS
        else:
            shape = USUAL if word[-1].isalnum() or word[-1] in ".,;:" else MARKED
        value = self[word] = shape, len(self)
        return value


def indicators(text: str | None, shapes: WordShapes) -> np.ndarray:
    """Sorted distinct feature buckets of the whole text; none for a missing or empty one."""
    if not text:
        return np.zeros(0, np.int64)
    if len(shapes) > 300_000:
        shapes.clear()
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
    coded = np.array([shapes[w] for w in text.split()], np.int64).reshape(-1, 2)
    shape = coded[:, 0].copy()
    shape[1:][coded[1:, 1] == coded[:-1, 1]] = REPEATED
    patterns = np.unique((shape[:-2] * SHAPES + shape[1:-1]) * SHAPES + shape[2:])
    return np.concatenate([np.unique(grams).astype(np.int64), BUCKETS + patterns])


@dataclass(frozen=True)
class QualityModel:
    """Weights by bucket and the line that turns a margin into log odds."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        norm = float(np.sqrt((self.ratios[features] ** 2).sum())) or 1.0
        return float(self.weights[features].sum()) / norm + self.bias

    def score(self, features: np.ndarray) -> float:
        """Chance that the document is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of how often a feature occurs in good and in bad documents, each count raised by 1."""
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == side] or [np.zeros(0, np.int64)]), minlength=BUCKETS + SHAPES**3) + 1.0 for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Dual coordinate descent for the linear hinge loss; both classes weigh the same in total."""
    ratios = log_count_ratios(rows, good)
    values = [ratios[r] / (np.sqrt((ratios[r] ** 2).sum()) or 1.0) for r in rows]
    sign = np.where(good, 1.0, -1.0)
    limit = cost * len(rows) / (2 * np.where(good, good.sum(), (~good).sum()))
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = np.clip(dual[i] - gradient / 2, 0, limit[i]) - dual[i]  # rows have length 1, and so has the bias
            if step:
                dual[i] += step
                weights[rows[i]] += step * sign[i] * values[i]
                bias += step * sign[i]
    return QualityModel(weights * ratios, ratios, bias)


def calibrate(margins: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method with targets drawn in from 0 and 1."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones_like(margins)], 1)
    line = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (line - [1.0, 0.0]))
    return float(line[0]), float(line[1])


def fit_quality_model(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """A model fitted to four fifths of the rows and calibrated on the last fifth; without both classes it says the same of all."""
    if good.all() or not good.any():
        known = float(np.log((good.sum() + 1) / ((~good).sum() + 1)))
        return QualityModel(np.zeros(BUCKETS + SHAPES**3), np.zeros(BUCKETS + SHAPES**3), known)
    held = np.arange(len(rows)) % 5 == 0
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held = np.zeros(len(rows), bool)
    fitted = fit_hinge([r for r, h in zip(rows, held, strict=True) if not h], good[~held])
    checked = held if held.any() else ~held
    slope, offset = calibrate(np.array([fitted.margin(r) for r, c in zip(rows, checked, strict=True) if c]), good[checked])
    return QualityModel(fitted.weights, fitted.ratios, fitted.bias, slope, offset)


def feature_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` and the ``features`` of labelled documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = WordShapes()
        for batch in batches:
            found = [indicators(t.as_py(), shapes) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "label", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text", "label").mapInArrow(run, "doc_id long, label int, features array<long>")


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, sample: int = 6_000) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1, higher is better) of every whole text.

    The model learns from at most ``sample`` documents labelled in ``quality``, none of them of the held-out
    fold, so the driver's memory doesn't grow with the corpus. Only the text enters a score. A missing or
    empty text has no features and gets the model's bias.
    """
    drawn = feature_rows(labelled_sample(docs, labels, "quality", sample, ~held_out(F.col("doc_id"), folds))).collect()
    drawn.sort(key=lambda r: r["doc_id"])
    model = fit_quality_model([np.array(r["features"], np.int64) for r in drawn], np.array([r["label"] == 1 for r in drawn], bool))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = WordShapes()
        for ids, texts in text_batches(batches):
            scores = [model.score(indicators(t, shapes)) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id"), folds).alias("held_out"), "score"
    )


def document_quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality score of every document, with 1 predicted from a score of 0.3."""
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    return score_quality(read_documents(spark, input_dir), labels).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
