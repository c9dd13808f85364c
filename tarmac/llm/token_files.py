"""Token ids of a corpus in binary files that can be read one document at a time.

A file is a row of independent zstandard frames and can be unpacked by any zstandard tool:

* one frame per document: its token ids as little-endian unsigned 32-bit integers;
* a directory frame: the number of documents without an id, which come first, then all other documents' ids, ascending (signed 64-bit);
* a skippable frame with the seek table: compressed size, plain size and checksum (the low half of XXH64) of every frame above,
  then the number of frames, a flag byte and a magic number.

Documents are in ascending order of their ids within a file and from file to file. The files of a folder that count are listed in
its ``manifest`` table, so what a failed task left behind is never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.byte_bpe import PRE_TOKEN, ragged
from tarmac.llm.text import read_documents
from tarmac.session import new_run_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
CHECKED = 0x80
ENTRY, FOOTER = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]), 9
TOKENIZER_FILE = "byte_bpe_50k.json"
#: A byte-level tokenizer never joins what lies before a blank to the visible character after it.
PIECE_END = re.compile(r" (?=[!-~\w])")
BLANK_BEFORE_UNSEEN = r" ([^!-~\pL\pN]|$)"
#: Stands before a piece that no blank precedes.
MARK = "\0"
MANIFEST = "file string, first_id long, last_id long, documents long, tokens long"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder on shared storage and the folder's path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes one file; documents must come in ascending order of their ids, those without one first."""

    def __init__(self, sink: pa.NativeFile):
        self.sink, self.packer = sink, zstandard.ZstdCompressor()
        self.frames: list[tuple[int, int, int]] = []
        self.ids: list[int | None] = []

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.sink.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        self._frame(token_ids)
        self.ids.append(doc_id)

    def finish(self) -> None:
        known = [i for i in self.ids if i is not None]
        self._frame(np.array([len(self.ids) - len(known), *known], "<i8").tobytes())
        table = np.array(self.frames, ENTRY).tobytes()
        for number in (SKIPPABLE, len(table) + FOOTER):
            self.sink.write(number.to_bytes(4, "little"))
        self.sink.write(table + len(self.frames).to_bytes(4, "little") + bytes([CHECKED]) + SEEKABLE.to_bytes(4, "little"))


class TokenFileReader:
    """Reads single documents of one file; only the frames asked for are read and unpacked."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.unpacker = source, zstandard.ZstdDecompressor()
        size = source.size()
        footer = source.read_at(FOOTER, size - FOOTER)
        if int.from_bytes(footer[5:], "little") != SEEKABLE:
            raise ValueError("not a token file: it doesn't end in a seek table")
        length = int.from_bytes(footer[:4], "little") * ENTRY.itemsize
        self.frames = np.frombuffer(source.read_at(length, size - FOOTER - length), ENTRY)
        self.starts = np.concatenate(([0], np.cumsum(self.frames["packed"], dtype=np.int64)))
        missing, *known = np.frombuffer(self._frame(len(self.frames) - 1), "<i8").tolist()
        self.missing, self.known = missing, known

    def _frame(self, number: int) -> bytes:
        packed, plain, checksum = self.frames[number].tolist()
        data = self.unpacker.decompress(self.source.read_at(packed, int(self.starts[number])), max_output_size=plain)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} doesn't match its checksum")
        return data

    def __iter__(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Every document's id, number of tokens before it in the file, and token ids."""
        return self.documents(range(self.missing + len(self.known)))

    def find(self, doc_id: int) -> Iterator[tuple[int | None, int, bytes]]:
        """The documents with this id; usually one."""
        return self.documents(range(self.missing + bisect_left(self.known, doc_id), self.missing + bisect_right(self.known, doc_id)))

    def documents(self, numbers: range) -> Iterator[tuple[int | None, int, bytes]]:
        before = np.concatenate(([0], np.cumsum(self.frames["plain"], dtype=np.int64))) // 4
        for k in numbers:
            yield None if k < self.missing else self.known[k - self.missing], int(before[k]), self._frame(k)


class PieceEncoder:
    """Token ids of whole texts by a byte-level tokenizer that splits words by ``PRE_TOKEN``.

    Texts are cut at blanks, and only the distinct pieces of a batch leave Arrow. New ones that aren't plain words are
    cut further, so the tokenizer sees a word once. Pieces and words are known by their letters after a blank, or after a mark where no blank
    precedes. About ``held`` are remembered.
    """

    def __init__(self, definition: str, held: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share the cores
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True  # their names inside a text are ordinary text
        self.encode_batch = tokenizer.encode_batch_fast
        self.split_words = regex.compile(PRE_TOKEN).findall
        self.known: dict[str, bytes] = {}
        self.held = held

    def _words(self, piece: str) -> list[str]:
        words = self.split_words(spelled(piece))
        return [w[1:] if w[0] == " " and w[1:2] != MARK else MARK + w for w in words]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > self.held:
            known.clear()
        new = [piece for piece in pieces if piece not in known]
        mixed = {piece: self._words(piece) for piece in new if not piece.isalpha()}
        unseen = list({piece for piece in new if piece not in mixed}.union(w for words in mixed.values() for w in words if w not in known))
        encoded = self.encode_batch(list(map(spelled, unseen)), add_special_tokens=False)
        known.update(zip(unseen, (pack_ids(e.ids) for e in encoded), strict=True))
        known.update([(piece, b"".join(map(known.__getitem__, words))) for piece, words in mixed.items()])
        return list(map(known.__getitem__, pieces))

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every text, in order."""
        marked = pc.binary_join_element_wise(MARK, pc.fill_null(texts, ""), "")
        # Where something unseen follows a blank, not every blank is a place to cut.
        plain = pc.invert(pc.match_substring_regex(marked, BLANK_BEFORE_UNSEEN))
        careful = pa.array([PIECE_END.split(t) for t in marked.filter(pc.invert(plain)).to_pylist()], pa.list_(pa.string()))
        split = pa.concat_arrays([pc.split_pattern(marked.filter(plain), " "), careful])
        coded = split.flatten().dictionary_encode()
        ids = self._ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        places = coded.indices.to_numpy()
        line = ragged(np.frombuffer(b"".join(ids), "<u4"), (np.cumsum(sizes) - sizes)[places], sizes[places])
        ends = np.concatenate(([0], np.cumsum(sizes[places])))[np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))]
        order = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        return (line[ends[k] : ends[k + 1]].tobytes() for k in order.tolist())


def spelled(piece: str) -> str:
    return piece[1:] if piece[0:1] == MARK else " " + piece


def sliced(batch: pa.RecordBatch, bytes_held: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts with about ``bytes_held`` of text each; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
    part = np.cumsum(sizes) // bytes_held
    cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = 0, file_bytes: int = 64 << 20) -> None:
    """Encode every whole text (``doc_id``, ``text``) and store the ids, each document closed by ``end_id``, in new files under ``folder``.

    ``definition`` is the JSON of a byte-level tokenizer of the ``tokenizers`` library. A missing or empty text is stored as its end
    id alone. Rows without an id come first; rows that share an id are stored one after another, ordered by a hash of their texts.
    A file holds about ``file_bytes`` of text and comes from one task, which holds one document's ids at a time.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    run = uuid.uuid4().hex[:8]
    names = [field.split()[0] for field in MANIFEST.split(", ")]
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, tokens = PieceEncoder(definition), None, 0
        task = TaskContext.get()
        system, path = open_folder(folder)
        name = f"tokens-{run}-{task.partitionId():07d}-{task.taskAttemptId()}.zst"
        for ids, texts in ((part.column(0), part.column(1)) for batch in batches for part in sliced(batch)):
            if writer is None:
                system.create_dir(path, recursive=True)
                writer = TokenFileWriter(system.open_output_stream(f"{path}/{name}", compression=None))
            for doc_id, token_ids in zip(ids.to_pylist(), encode(texts), strict=True):
                writer.add(doc_id, token_ids + end)
                tokens += len(token_ids) // 4 + 1
        if writer is not None:
            writer.finish()
            writer.sink.close()
            yield pa.RecordBatch.from_pylist([dict(zip(names, (name, writer.ids[0], writer.ids[-1], len(writer.ids), tokens), strict=True))])

    # The last key splits a crowd of equal rows.
    order = ["doc_id", "tie", F.monotonically_increasing_id()]
    ordered = rows.repartitionByRange(max(1, -(-total // file_bytes)), *order).sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(write, MANIFEST).write.mode("append").parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None, keep: Callable[[bytes], bytes] = bytes) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``token_ids`` of all documents or those of ``doc_ids``.

    Only files that may hold them are opened and only their frames unpacked. ``keep`` is applied to the ids' bytes in the task that
    reads them, for callers that need less than all ids.
    """
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per file.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    if doc_ids is not None:
        wanted = sorted(set(doc_ids))
        files = files.where(F.exists(F.array(*map(F.lit, wanted)).cast("array<long>"), lambda i: i.between(F.coalesce("first_id", i), F.col("last_id"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_file(f"{path}/{name}") as source:
                    reader = TokenFileReader(source)
                    found = reader if doc_ids is None else (d for i in wanted for d in reader.find(i))
                    yield from packed((i, before + start, len(ids) // 4, keep(ids)) for i, start, ids in found)

    return files.select("file", "before").repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")


def packed(rows: Iterator[tuple], bytes_held: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``bytes_held`` of ids."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[3])
        if size > bytes_held:
            yield _batch(held)
            held, size = [], 0
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["doc_id", "start", "n_tokens", "token_ids"])


def crc_bytes(ids: bytes) -> bytes:
    return crc32(ids).to_bytes(4, "big")


def stored_token_report(spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store every document's token ids in files, read them back and return where each document starts, its length and a checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as source:
        definition = source.read()
    folder = new_run_dir(spark, "token-files")
    write_token_files(read_documents(spark, input_dir), definition, folder)
    checksum = F.conv(F.hex("token_ids"), 16, 10).cast("long")
    return read_token_files(spark, folder, keep=crc_bytes).select("doc_id", "start", "n_tokens", checksum.alias("ids_crc32"))
