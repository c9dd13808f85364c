"""Corpora as blocks of coded documents, and questions about each block's distinct words.

Joining a table to every word of a corpus would shuffle a row per word. Here
the documents of one Arrow batch form a block: its distinct words are listed once
and its texts become positions in that list. Only the lists are exchanged
with the table that knows about words (``ask`` and ``answer``), and the
answers return to the block by their positions. Every step is an ordinary
Spark exchange; a lost block is coded again from its scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "block long, ids array<long>, sizes binary, tokens binary, word_sizes binary, words binary"


def pack(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers as compressed byte planes, which suit small and sorted values."""
    values = np.ascontiguousarray(values, kind)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def pack_text(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack_text(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def unpack(data: bytes, kind: str = "<u4") -> np.ndarray:
    planes = np.frombuffer(unpack_text(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def pack_words(words: Iterable[bytes]) -> tuple[bytes, bytes]:
    words = list(words)
    return pack(np.fromiter(map(len, words), np.uint32, len(words))), pack_text(b"".join(words))


def unpack_words(sizes: bytes, words: bytes) -> list[bytes]:
    ends = np.cumsum(unpack(sizes), dtype=np.int64).tolist()
    text = unpack_text(words)
    return [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def batch_of(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def coded_blocks(docs: DataFrame, split: Callable[[str | None], list], block_tokens: int = 4_000_000) -> DataFrame:
    """Documents (``doc_id``, ``text``) as blocks of about ``block_tokens`` tokens; a longer document gets a block of its own.

    ``split`` turns a text into its tokens (bytes or str). A block's number follows from its
    partition and place there, so coding a lost partition again gives the same block.
    """
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("tokens", pa.binary()), ("word_sizes", pa.binary()), ("words", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        places: dict = {}
        ids: list = []
        coded: list[np.ndarray] = []
        held = 0

        def finished() -> pa.RecordBatch:
            words = [w if isinstance(w, bytes) else w.encode() for w in places]
            word_sizes, joined = pack_words(words)
            sizes = pack(np.fromiter(map(len, coded), np.uint32, len(coded)))
            row = {"block": number, "ids": ids, "sizes": sizes, "tokens": pack(np.concatenate(coded)), "word_sizes": word_sizes, "words": joined}
            return batch_of([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                tokens = split(text.as_py())
                if ids and held + len(tokens) > block_tokens:
                    yield finished()
                    number, places, ids, coded, held = number + 1, {}, [], [], 0
                for word in tokens:
                    if word not in places:
                        places[word] = len(places)
                ids.append(doc_id.as_py())
                coded.append(np.fromiter(map(places.__getitem__, tokens), np.uint32, len(tokens)))
                held += len(tokens)
        if ids:
            yield finished()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK).repartition("block")
