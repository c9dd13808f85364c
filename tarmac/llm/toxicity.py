"""Toxicity of documents by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of those of its hash and of its first four and five letters' hashes, so inflected forms
share what was learned. Filters of one to three words slide over the text, and each filter's largest answer anywhere in it
enters the logistic output. Scores are shifted by language, as told from the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import held_out, labelled_sample, read_documents, text_batches

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
#: Frequent function words that tell the supported languages apart.
FUNCTION_WORDS = {
    "de": ("der", "die", "und", "den", "das", "nicht", "mit", "ist"),
    "en": ("the", "and", "of", "to", "that", "is", "with", "was"),
    "es": ("el", "los", "que", "y", "por", "una", "para", "del"),
    "fr": ("le", "les", "et", "des", "est", "une", "dans", "pour"),
}
LANGUAGES = tuple(FUNCTION_WORDS)
LANGUAGE_OF = {word: k for k, words in enumerate(FUNCTION_WORDS.values()) for word in words}


class WordBuckets(dict):
    """Embedding buckets of each word: whole, first five and first four letters; last, its language or -1."""

    def __missing__(self, word: str) -> tuple[int, int, int, int]:
        plain = word.strip(".,;:!?\"'()[]")
        value = self[word] = (
            crc32(plain.encode()) % BUCKETS,
            crc32(b"5" + plain[:5].encode()) % BUCKETS,
            crc32(b"4" + plain[:4].encode()) % BUCKETS,
            LANGUAGE_OF.get(plain, -1),
        )
        return value


def coded_text(text: str | None, known: WordBuckets) -> tuple[np.ndarray, int]:
    """Buckets of the whole text's words (n by 3) and its language: the one with most function words, or -1 without any."""
    if len(known) > 300_000:
        known.clear()
    coded = np.array([known[w] for w in (text or "").lower().split()], np.int64).reshape(-1, 4)
    votes = np.bincount(coded[:, 3] + 1, minlength=len(LANGUAGES) + 1)[1:]
    return coded[:, :3], int(votes.argmax()) if votes.any() else -1


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # bucket, dimension
    filters: list[np.ndarray]  # for each width: place, dimension, filter
    biases: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: np.ndarray  # log odds by language, the last one for none

    def pooled(self, coded: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Each filter's largest answer, where it was, and the word vectors; a text is padded to the widest filter."""
        words = np.zeros((max(len(coded), WIDTHS[-1]), self.embeddings.shape[1]), np.float32)
        words[: len(coded)] = self.embeddings[coded].sum(1)
        best, places = [], []
        for width, filters in zip(WIDTHS, self.filters, strict=True):
            answers = sum(words[k : len(words) - width + 1 + k] @ filters[k] for k in range(width))
            places.append(answers.argmax(0))
            best.append(answers.max(0))
        return np.concatenate(best) + self.biases, places, words

    def log_odds(self, coded: np.ndarray) -> float:
        return float(np.maximum(self.pooled(coded)[0], 0) @ self.output) + self.offset

    def score(self, coded: np.ndarray, language: int) -> float:
        """0 to 1, with 1/2 at the language's threshold."""
        return float(1 / (1 + np.exp(-np.clip(self.log_odds(coded) - self.thresholds[language], -30, 30))))


def word_evidence(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Log odds of the toxic class by bucket, drawn towards 0 where few documents have it."""
    sides = []
    for side in (True, False):
        seen = [np.unique(t) for t, y in zip(texts, toxic, strict=True) if y == side]
        sides.append(np.bincount(np.concatenate(seen or [np.zeros(0, np.int64)]), minlength=BUCKETS) / max(1, len(seen)))
    number = sides[0] * toxic.sum() + sides[1] * (~toxic).sum()
    return (np.log((sides[0] + 1e-3) / (sides[1] + 1e-3)) * number / (number + 5)).astype(np.float32)


def fit_network(texts: list[np.ndarray], toxic: np.ndarray, dimensions: int = 8, filters: int = 6, passes: int = 4, rate: float = 0.05) -> ToxicityModel:
    """Stochastic gradient descent on the log loss, both classes weighing the same.

    The first coordinate of the embeddings starts at the words' log odds and the first filter of each width reads it; all else starts at random.
    """
    random = np.random.default_rng(11)
    embeddings = random.normal(0, 0.05, (BUCKETS, dimensions)).astype(np.float32)
    embeddings[:, 0] = word_evidence(texts, toxic)
    banks = [random.normal(0, 0.1, (w, dimensions, filters)).astype(np.float32) for w in WIDTHS]
    for bank in banks:
        bank[:, 0, 0] = 0.5 / len(bank)
    model = ToxicityModel(embeddings, banks, np.zeros(len(WIDTHS) * filters, np.float32), random.normal(0, 0.1, len(WIDTHS) * filters), -1.0, np.zeros(len(LANGUAGES) + 1))
    model.output[::filters] = 0.5
    weight = len(toxic) / (2 * np.where(toxic, max(1, toxic.sum()), max(1, (~toxic).sum())))
    for turn in range(passes):
        step = rate / (1 + turn)
        for i in random.permutation(len(texts)):
            best, places, words = model.pooled(texts[i])
            hidden = np.maximum(best, 0)
            wrong = (1 / (1 + np.exp(-np.clip(hidden @ model.output + model.offset, -30, 30))) - toxic[i]) * min(weight[i], 5.0)
            if abs(wrong) < 1e-3:
                continue
            back = (wrong * model.output * (best > 0)).astype(np.float32)
            model.output -= step * wrong * hidden
            model.offset -= step * wrong
            model.biases -= step * back
            for n, (width, bank) in enumerate(zip(WIDTHS, model.filters, strict=True)):
                for f in np.flatnonzero(back[n * filters : (n + 1) * filters]):
                    start, slope = places[n][f], back[n * filters + f]
                    for k in range(width):
                        vector = words[start + k].copy()
                        if start + k < len(texts[i]):
                            model.embeddings[texts[i][start + k]] -= step * slope * bank[k, :, f]
                        bank[k, :, f] -= step * slope * vector
    return model


def best_threshold(odds: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the best F1, halfway between its neighbours; 0 without both classes."""
    if toxic.all() or not toxic.any():
        return 0.0
    order = np.argsort(-odds, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(odds) + 1) + toxic.sum())
    f1[:-1][odds[order][:-1] == odds[order][1:]] = 0  # a cut can't part equals
    at = int(f1.argmax())
    return float(odds[order][at : at + 2].mean())


def fit_toxicity_model(texts: list[np.ndarray], languages: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """The network on four fifths of the texts and thresholds by language from the last fifth.

    A language with fewer than 10 toxic texts there takes the threshold of all.
    """
    held = np.arange(len(texts)) % 5 == 0
    if not toxic[held].any() or not toxic[~held].any():
        held = np.zeros(len(texts), bool)
    model = fit_network([t for t, h in zip(texts, held, strict=True) if not h], toxic[~held])
    checked = held if held.any() else ~held
    odds = np.array([model.log_odds(t) for t, c in zip(texts, checked, strict=True) if c])
    model.thresholds[:] = best_threshold(odds, toxic[checked])
    for k in range(len(LANGUAGES)):
        own = languages[checked] == k
        if toxic[checked][own].sum() >= 10:
            model.thresholds[k] = best_threshold(odds[own], toxic[checked][own])
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, sample: int = 12_000) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1, higher is more toxic) of every whole text.

    The network learns on the driver from at most ``sample`` documents labelled in ``toxic``, none of the held-out
    fold. Only the text enters a score. A missing or empty text is scored as one without any known word.
    """
    learned = labelled_sample(docs, labels, "toxic", sample, ~held_out(F.col("doc_id"), folds))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordBuckets()
        for batch in batches:
            coded = [coded_text(t.as_py(), known) for t in batch.column(1)]
            words = pa.array([c.astype("<u2").tobytes() for c, _ in coded], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), words, pa.array([k for _, k in coded], pa.int32())], ["doc_id", "label", "words", "language"])

    drawn = learned.select(F.col("doc_id").cast("long"), "text", "label").mapInArrow(code, "doc_id long, label int, words binary, language int").collect()
    drawn.sort(key=lambda r: r["doc_id"])
    texts = [np.frombuffer(r["words"], "<u2").reshape(-1, 3).astype(np.int64) for r in drawn]
    model = fit_toxicity_model(texts, np.array([r["language"] for r in drawn], int), np.array([r["label"] == 1 for r in drawn], bool))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordBuckets()
        for ids, texts in text_batches(batches):
            scores = [model.score(*coded_text(t, known)) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id"), folds).alias("held_out"), "score"
    )


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity score of every document, with 1 predicted from a score of 0.5."""
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    return score_toxicity(read_documents(spark, input_dir), labels).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
