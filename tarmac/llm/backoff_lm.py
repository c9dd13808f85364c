"""Language-model scores from a weighted backoff automaton over the corpus's own n-grams.

The automaton's states are the token histories seen in the training
documents. A seen n-gram is an arc with its smoothed probability; every state
also has a failure arc, whose weight passes the lookup on to the next shorter history:

    arc:      (c(h, w) + m * P(w | shorter h)) / (c(h) + m)
    failure:  m / (c(h) + m)

so the probabilities after each state sum to one. Single tokens have
(c + 0.1) / (N + 0.1 * (V + 1)). A text starts in the state of the end
token, as if a document had just ended.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.blocks import batch_of, coded_blocks, pack, unpack, unpack_words
from tarmac.llm.text import lower_words, read_documents
from tarmac.session import new_run_dir

#: No word holds a blank, so this can't be one.
END = b"\n"
ADDED = 0.1
#: An odd multiplier that spreads the bits of a history before the next token joins it.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def is_held_out(doc_id: int | None, folds: int = 10) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % folds == 0


def split_with_end(text: str | None) -> list[bytes]:
    return [*lower_words(text), END]


class BlockGrams:
    """The n-grams of one block: for each order, a 64-bit key at every position of its token line.

    Each document's tokens follow a start marker equal to the end token. Keys of single
    tokens are odd and all others even.
    """

    def __init__(self, row: dict, order: int):
        tokens, self.sizes = unpack(row["tokens"]), unpack(row["sizes"]).astype(np.int64)
        words = unpack_words(row["word_sizes"], row["words"])
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words)) | np.uint64(1)
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        line = np.full(len(tokens) + len(self.sizes), xxhash.xxh64_intdigest(END) | 1, np.uint64)
        self.counted = np.ones(len(line), bool)
        self.counted[self.starts] = False
        line[self.counted] = hashes[tokens]
        self.train = np.repeat([not is_held_out(i) for i in row["ids"]], self.sizes + 1)
        place = np.arange(len(line)) - np.repeat(self.starts, self.sizes + 1)
        self.keys, self.valid = [line], [self.counted]
        for k in range(1, order):
            longer = line.copy()
            longer[1:] = (self.keys[-1][:-1] * SPREAD ^ line[1:]) * SPREAD & ~np.uint64(1)
            self.keys.append(longer)
            self.valid.append(place >= k)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct keys, their counts in training documents, and the key's place for every valid position, by order."""
        flat = np.concatenate([k[v] for k, v in zip(self.keys, self.valid, strict=True)])
        keys, places = np.unique(flat, return_inverse=True)
        train = np.concatenate([self.train[v] for v in self.valid])
        return keys, np.bincount(places[train], minlength=len(keys)), places


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Equal ranges of the key space, in key order."""
    return (keys >> np.uint64(33)) * np.uint64(parts) >> np.uint64(31)


def ngram_counts(blocks: DataFrame, order: int, parts: int) -> DataFrame:
    """For every block and key range: the corpus-wide training counts of the block's n-grams in key order.

    One row of each range also carries the range's numbers of distinct words and word tokens.
    """
    asked = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    told = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("counts", pa.binary()), ("words", pa.int64()), ("tokens", pa.int64())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, counts, _ = BlockGrams(row, order).distinct()
                cuts = np.searchsorted(part_of(keys, parts), np.arange(parts + 1))
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    own = slice(cuts[k], cuts[k + 1])
                    steps = np.diff(keys[own], prepend=np.uint64(0))
                    yield batch_of([{"part": k, "block": row["block"], "keys": pack(steps, "<u8"), "counts": pack(counts[own])}], asked)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.select(["part", "block", "keys", "counts"]).to_pylist()
        keys = [np.cumsum(unpack(r["keys"], "<u8"), dtype=np.uint64) for r in rows]
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(places, weights=np.concatenate([unpack(r["counts"]) for r in rows]), minlength=len(distinct)).astype(np.int64)
        words = totals[(distinct & np.uint64(1)).astype(bool)]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        out = [{"block": r["block"], "part": r["part"], "counts": pack(totals[p], "<u8"), "words": 0, "tokens": 0} for r, p in zip(rows, np.split(places, ends), strict=True)]
        out[0] |= {"words": int((words > 0).sum()), "tokens": int(words.sum())}
        return pa.Table.from_pylist(out, told)

    return (
        blocks.mapInArrow(ask, "part int, block long, keys binary, counts binary")
        .groupBy("part")
        .applyInArrow(answer, "block long, part int, counts binary, words long, tokens long")
    )


def traverse(grams: BlockGrams, counts: np.ndarray, tokens: int, words: int, strength: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log10 weights along the block's token line: of single tokens, of the automaton, and whether the token is known."""
    _, _, places = grams.distinct()
    ends = np.cumsum([v.sum() for v in grams.valid])[:-1]
    at = [np.zeros(len(grams.train)) for _ in grams.valid]
    for seen, valid, place in zip(at, grams.valid, np.split(places, ends), strict=True):
        seen[valid] = counts[place]
    known = at[0] > 0
    base = np.log10((at[0] + ADDED) / (tokens + ADDED * (words + 1)))
    # The start marker is a state but not a token: as many texts begin as end.
    state = at[0].copy()
    state[grams.starts] = state[np.append(grams.starts[1:] - 1, len(state) - 1)]
    score = base
    for seen, valid in zip(at[1:], grams.valid[1:], strict=True):
        history = np.concatenate(([0.0], state[:-1]))
        failure = np.log10(strength / (history + strength)) + score
        arc = np.log10((seen + strength * 10**score) / (history + strength))
        score = np.where(valid, np.where(seen > 0, arc, failure), score)
        state = seen
    return base, score, known


def score_documents(docs: DataFrame, order: int = 3, strength: float = 30.0) -> DataFrame:
    """Scores of every whole text under a model of the documents outside the held-out tenth.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (single tokens) and
    ``score`` (the automaton), both as log10 probabilities. A missing or empty
    text is its end token alone. Documents are held as coded blocks in shared storage; what the
    blocks ask about their n-grams grows with the corpus, and no task holds more than a block or
    a key range. ``strength`` is the weight m of the shorter history.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = new_run_dir(spark, "backoff-lm")
    coded_blocks(docs, split_with_end, 1_000_000).write.parquet(f"{stored}/blocks")
    blocks = spark.read.parquet(f"{stored}/blocks")
    ngram_counts(blocks, order, parts).write.parquet(f"{stored}/counts")
    counts = spark.read.parquet(f"{stored}/counts")
    total = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    scored = partial(score_block, order=order, tokens=total.tokens, words=total.words, strength=strength)

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        return scored(block, answers)

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def score_block(block: pa.Table, answers: pa.Table, order: int, tokens: int, words: int, strength: float) -> pa.Table:
    row = block.to_pylist()[0]
    grams = BlockGrams(row, order)
    replies = sorted(answers.select(["part", "counts"]).to_pylist(), key=lambda r: r["part"])
    base, score, known = traverse(grams, np.concatenate([unpack(r["counts"], "<u8") for r in replies]), tokens, words, strength)
    sums = [np.add.reduceat(np.where(grams.counted, x, 0), grams.starts) for x in (base, score, known.astype(np.int64))]
    return pa.table(
        {
            "doc_id": pa.array(row["ids"], pa.int64()),
            "held_out": pa.array([is_held_out(i) for i in row["ids"]], pa.bool_()),
            "n_tokens": grams.sizes,
            "n_known": sums[2],
            "train_tokens": np.full(len(grams.sizes), tokens, np.int64),
            "base_score": sums[0],
            "score": sums[1],
        }
    )


def document_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log10 probability of every document under the corpus's backoff automaton, beside its single-token score."""
    return score_documents(read_documents(spark, input_dir))
