"""Conversation tries, token files and whitening against plain Python versions. All texts, turns and vectors are made up for the tests."""

import hashlib
import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.conversation_trie import continued_paths, own_paths, prefix_trie
from tarmac.llm.token_files import TOKENIZER_FILE, PieceEncoder, TokenFileReader, read_token_files, write_token_files
from tarmac.llm.whitening import Spectrum, whiten


def trie_nodes(rows):
    """Every node of the continued conversations, by listing all members of all prefixes."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), (role or "", text or "")))
    own = {c: [t for _, t in sorted(found, key=lambda f: f[0])] for c, found in turns.items()}
    paths = {}
    for c, path in own.items():
        shared = crc32(str(c).encode()) % 6
        paths[c] = (*own.get(c - c % 100, [])[:shared], *path[shared:])
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    leaves, saved, children = {}, defaultdict(int), defaultdict(int)
    for p in sorted(members, key=len, reverse=True):
        leaves.setdefault(p, 1)
        if p:
            saved[p] += (len(members[p]) - 1) * len(p[-1][1])
            leaves[p[:-1]] = leaves.get(p[:-1], 0) + leaves[p]
            saved[p[:-1]] += saved[p]
            children[p[:-1]] += 1
    digest = lambda p: hashlib.sha256(",".join(str(c) for c in sorted(members[p]) if paths[c] == p).encode()).hexdigest()
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items()}


@pytest.mark.parametrize("limit", [2, 10_000])
def test_trie_equals_a_listing_of_all_prefixes(spark, limit):
    draw = np.random.default_rng(5)
    rows = [(c, t, "user" if t % 2 else None, f"turn {draw.integers(2)} é" * (t % 3)) for c in range(0, 320, 2) for t in range(draw.integers(1, 7))]
    rows += [(c, t, "user", "again and again") for c in range(1001, 1040) for t in range(12)]
    rows += [(7, None, "user", None), (7, None, "user", None), (7, 3, "", ""), (None, 1, "user", "nobody"), (400, 1, "x", "long " * 30_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("path", F.lit("clash"))
    out = [tuple(r) for r in prefix_trie(continued_paths(own_paths(turns)), limit).collect()]
    assert len(out) == len(set(out)) and set(out) == trie_nodes(rows)
    assert prefix_trie(continued_paths(own_paths(turns.limit(0))), limit).count() == 0


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as source:
        return source.read()


def test_pieces_give_the_ids_of_the_whole_text(definition):
    draw = np.random.default_rng(3)
    parts = [" ", "  ", "\n", "\t", "a", "bc", "don't", "'s", "!", "12", "é", "日本", "　", "\x1c", "\x85", "\xa0", "\x00", "🙂", "<|endoftext|>", "\r\n", "_"]
    texts = ["".join(draw.choice(parts, draw.integers(0, 25))) for _ in range(3000)]
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    want = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encode = PieceEncoder(definition, held=500)
    assert [*encode(pa.array(texts[:2000])), *encode(pa.array(texts[2000:]))] == want
    assert list(encode(pa.array([None, ""], pa.string()))) == [b"", b""]


def test_token_files_return_every_document_and_single_ones(spark, documents, scratch, definition):
    tokenizer = Tokenizer.from_str(definition)
    rows = [(None, "no id"), (3, None), (4, ""), (5, "twice"), (5, "twice"), (-2, "below zero"), *[(i, f"text {i} " * (i % 50)) for i in range(10, 400)], (900, "very long " * 60_000)]
    write_token_files(documents(rows).withColumn("file", F.lit("clash")), definition, scratch, end_id=9, file_bytes=100_000)
    ids = {t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 9], "<u4").tobytes() for _, t in rows}
    out = sorted(((r.start, r.doc_id, r.n_tokens, bytes(r.token_ids)) for r in read_token_files(spark, scratch).collect()))
    want, start = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        want.append((start, i, len(ids[text]) // 4, ids[text]))
        start += len(ids[text]) // 4
    assert out == want
    some = read_token_files(spark, scratch, [5, 77, 12345]).collect()
    assert sorted((r.doc_id, r.start) for r in some) == sorted((i, s) for s, i, *_ in want if i in (5, 77))
    write_token_files(documents(rows).limit(0), definition, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_a_token_file_is_plain_zstandard_and_damage_is_noticed(documents, scratch, definition):
    write_token_files(documents([(1, "one two"), (2, "three")]), definition, scratch)
    path = next(os.path.join(scratch, f) for f in sorted(os.listdir(scratch)) if f.endswith(".zst"))
    with open(path, "rb") as source:
        data = source.read()
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    reader = TokenFileReader(pa.BufferReader(data))
    assert whole.startswith(b"".join(ids for *_, ids in reader))
    reader.frames = reader.frames.copy()
    reader.frames["checksum"][1] ^= 1
    assert [i for i, *_ in reader.find(1)] == [1]
    with pytest.raises(ValueError, match="checksum"):
        list(reader.find(2))


def test_rank_one_updates_keep_an_orthogonal_exact_decomposition():
    draw = np.random.default_rng(1)
    x = np.floor(draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12)) * 100).astype(np.int64) + 100_000
    x[:, 3] = x[:, 4]  # a direction without variance
    own, other = Spectrum.empty(12), Spectrum.empty(12)
    for part in np.split(x[:200], [1, 7, 90]):
        own.add_rows(part)
    other.add_rows(x[200:])
    own.add_spectrum(other)
    scatter = np.cov(x.T, bias=True) * len(x)
    assert np.allclose(own.vectors.T @ own.vectors, np.eye(12), atol=1e-12)
    assert np.allclose(own.vectors * own.values @ own.vectors.T, scatter, atol=1e-12 * abs(scatter).max())


def test_whitening_equals_a_dense_decomposition(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(900, 10)) * np.arange(1, 11)).round(3).tolist()
    rows = [*enumerate(vectors), *[(2000 + i, vectors[0]) for i in range(300)], (1, vectors[1])]
    bad = [(5000, None), (5001, []), (5002, [None] * 10), (5003, [float("nan")] * 10), (5004, [float("inf")] * 10), (5005, [1e300] * 10), (5006, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<double>").withColumn("x", F.lit("clash"))
    out = whiten(table.repartition(40)).collect()
    x = np.floor(np.array([v for _, v in rows]) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - sums / n) @ basis[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = defaultdict(list)
    for r in out:
        found[r.vec_id, r.component].append(r)
    signs = [np.sign(found[0, k + 1][0].whitened * want[0, k]) for k in range(8)]
    assert len(out) == 8 * n and out[0].n == n and out[0].identity_error < 1e-9
    for (i, _), row, line in zip(rows, want, x.tolist(), strict=True):
        for k in range(8):
            r = found[i, k + 1][0]
            assert r.whitened * signs[k] == pytest.approx(row[k], abs=1e-9) and r.explained == pytest.approx(values[::-1][k] / values.sum())
        assert r.deviation == sum((n * a - s) ** 2 for a, s in zip(line, sums.tolist(), strict=True))
    assert whiten(table.limit(0)).count() == 0
    assert whiten(table.where("vec_id >= 2000 and vec_id < 3000")).count() == 0
