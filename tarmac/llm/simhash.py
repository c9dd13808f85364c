"""Near-duplicate documents by SimHash fingerprints and covering hash tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.text import lower_words, read_documents, text_batches
from tarmac.session import new_run_dir

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(words: list[bytes], shingle_words: int) -> int:
    """64-bit SimHash: a bit is 1 when more than half of the shingles' XXH64 values (seed 42) have it; 0 without words."""
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    hash64 = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.array([hash64(joined[i:j], 42) for i, j in spans], dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(hashes[:, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (as a signed long) of every whole text; a missing or blank text has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches):
            prints = [fingerprint(lower_words(t), shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks(distance: int) -> list[int]:
    """2^(distance+1) - 1 bit masks of which at least one avoids any ``distance`` bit positions.

    Every position gets a nonzero vector over GF(2) with distance+1
    coordinates; a mask keeps the positions whose vector has an odd product
    with the mask's own vector. The vectors of ``distance`` positions can't
    span the space, so some mask's vector is orthogonal to all of them.
    """
    vectors = (1 << (distance + 1)) - 1
    return [sum(1 << i for i in range(64) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links that join the nodes of all fingerprints within an even ``distance`` of each other.

    ``prints`` holds distinct ``fingerprint`` values with their ``node``.
    Fingerprints that share a covering bucket meet at the points halfway
    between them: two are within ``distance`` exactly when flipping at most
    half that many of the bits that the mask leaves out leads both to the
    same point. A point is near few fingerprints, so a bucket of any
    size costs time in proportion to its members, without pairing them.
    """
    if distance % 2 or distance < 0:
        raise ValueError("distance must be even")
    masks = covering_masks(distance)
    keys = [F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key")) for k, m in enumerate(masks)]
    members = prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("at")).select("node", "fingerprint", "at.*")
    shared = members.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").select("table", "key")
    flips = [
        [signed(sum(1 << i for i in bits)) for k in range(distance // 2 + 1) for bits in combinations([i for i in range(64) if not m >> i & 1], k)]
        for m in masks
    ]
    by_table = F.array(*[F.array(*map(F.lit, f)) for f in flips])
    points = members.join(shared, ["table", "key"]).select(
        "node", "fingerprint", F.explode(by_table[F.col("table")]).alias("flip")
    )
    return (
        points.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
        .agg(F.collect_set("node").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select(F.explode("nodes").alias("node"), F.array_min("nodes").alias("least"))
        .where("node != least")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id``: the smallest document id reachable over links of at most ``distance`` bits.

    Equal fingerprints are collapsed first, so copies are never paired. Rows
    without an id get a null component and join no group; rows that repeat an
    id are grouped each by its own text.
    """
    spark = docs.sparkSession
    stored = new_run_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(stored)
    prints = spark.read.parquet(stored)
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(near_links(nodes, distance))
    classes = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def near_duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, input_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
