"""Byte-level BPE: every distinct pre-token of the corpus is encoded once, then put back in its places."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.blocks import batch_of, coded_blocks, pack, pack_words, unpack, unpack_words
from tarmac.llm.text import read_documents

#: The split pattern that belongs to the rank file.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks; a fixed vocabulary of some 50,000 entries."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the neighbouring pair of lowest rank merges first, the leftmost of equals.

    Pairs wait in a heap, so a pre-token of a million bytes takes time in proportion to n log n.
    """
    whole = ranks.get(word)
    if whole is not None:
        return [whole]
    size = len(word)
    ends = list(range(1, size + 1))  # of the part that starts here; 0 when it has joined another
    before = list(range(-1, size))
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not middle or middle == size or ends[middle] != end:
            continue  # one of the two has merged since
        ends[start], ends[middle], before[end] = end, 0, start
        for left in (before[start], start):
            if left >= 0 and ends[left] < size:
                right = ends[ends[left]]
                rank = ranks.get(word[left:right])
                if rank is not None:
                    heappush(pairs, (rank, left, right))
    return [ranks[word[i:end]] for i, end in enumerate(ends) if end]


def ragged(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start+size]`` one after another."""
    if not len(sizes):
        return flat[:0]
    shift = starts - np.concatenate(([0], np.cumsum(sizes)[:-1]))
    return flat[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def splitter() -> Callable[[str | None], list[str]]:
    find = regex.compile(PRE_TOKEN).findall
    return lambda text: find(text) if text else []


def encode(docs: DataFrame, ranks: dict[bytes, int], parts: int | None = None) -> DataFrame:
    """``doc_id``, ``token_ids`` of every whole text: ids as little-endian unsigned 32-bit integers, one after another.

    Pre-tokens are listed once per block with their positions, the lists meet by a hash
    of the word in ``parts`` groups (by default as many as the session has shuffle partitions),
    where each distinct word is encoded once, and the ids return to their
    positions. A missing or empty text gets no ids.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = coded_blocks(docs, splitter())
    asked = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("places", pa.binary()), ("word_sizes", pa.binary()), ("words", pa.binary())])
    answered = pa.schema([("block", pa.int64()), ("places", pa.binary()), ("sizes", pa.binary()), ("ids", pa.binary())])
    encoded = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["block", "word_sizes", "words"]).to_pylist():
                words = unpack_words(row["word_sizes"], row["words"])
                part = np.fromiter((crc32(w) for w in words), np.int64, len(words)) % parts
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    places = order[cuts[k] : cuts[k + 1]]
                    word_sizes, joined = pack_words(words[i] for i in places.tolist())
                    yield batch_of([{"part": k, "block": row["block"], "places": pack(np.diff(places, prepend=0)), "word_sizes": word_sizes, "words": joined}], asked)

    def answer(table: pa.Table) -> pa.Table:
        known: dict[bytes, list[int]] = {}
        rows = []
        for batch in table.to_batches(max_chunksize=1):
            row = batch.to_pylist()[0]
            words = unpack_words(row["word_sizes"], row["words"])
            for word in words:
                if word not in known:
                    known[word] = merge_word(word, ranks)
            found = [known[w] for w in words]
            ids = np.fromiter((i for f in found for i in f), np.uint32)
            rows.append({"block": row["block"], "places": row["places"], "sizes": pack(np.fromiter(map(len, found), np.uint32, len(found))), "ids": pack(ids)})
        return pa.Table.from_pylist(rows, answered)

    def reassemble(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not block.num_rows:
            return encoded.empty_table()
        row = block.to_pylist()[0]
        replies = answers.to_pylist()
        sizes = np.concatenate([unpack(r["sizes"]) for r in replies] or [np.zeros(0, np.uint32)]).astype(np.int64)
        places = np.concatenate([np.cumsum(unpack(r["places"]), dtype=np.int64) for r in replies] or [sizes])
        flat = np.concatenate([unpack(r["ids"]) for r in replies] or [np.zeros(0, np.uint32)])
        starts_of, sizes_of = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        starts_of[places], sizes_of[places] = np.cumsum(sizes) - sizes, sizes
        tokens = unpack(row["tokens"])
        ends = np.cumsum(unpack(row["sizes"]), dtype=np.int64).tolist()
        ids = [ragged(flat, starts_of[t], sizes_of[t]).tobytes() for a, b in zip([0, *ends], ends, strict=False) for t in [tokens[a:b]]]
        return pa.table([pa.array(row["ids"], pa.int64()), pa.array(ids, pa.binary())], schema=encoded)

    answers = blocks.mapInArrow(ask, "part int, block long, places binary, word_sizes binary, words binary").groupBy("part").applyInArrow(
        answer, "block long, places binary, sizes binary, ids binary"
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(reassemble, "doc_id long, token_ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for, by looking each id up in the token table."""
    schema = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.binary()), ("decoded", pa.binary())])
    table = {rank: token for token, rank in ranks.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.binary())], schema=schema)

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids binary, decoded binary")


def token_digests(spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and SHA-256 digests of every document's token ids and of the text they decode to."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return decode(encode(read_documents(spark, input_dir), ranks), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
