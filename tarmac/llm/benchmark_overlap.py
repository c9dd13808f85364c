"""Benchmark items inside training documents, by size-partitioned MinHash containment search.

Items are partitioned by their number of distinct shingles. Each gets a sketch of its smallest shingle hashes, one longer than
the number an item of that size class may miss at the wanted containment. A document that contains
the item therefore holds at least one hash of its sketch, however long the document is. Such pairs are then
counted over all of the item's shingles.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import read_documents, text_batches
from tarmac.session import new_run_dir

#: ASCII letters to lower case, ASCII punctuation to blanks.
PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(), (string.ascii_lowercase + " " * len(string.punctuation)).encode()
)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(text: str | None, known: WordHashes, shingle_words: int) -> np.ndarray:
    """Distinct hashes of the text's word shingles, without case and punctuation; a shorter text is one shingle."""
    words = text.encode().translate(PLAIN).split() if text else []
    if len(known) > 500_000:
        known.clear()
    line = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = min(len(line), shingle_words)
    if not n:
        return line
    hashes = line[: len(line) - n + 1].copy()
    for k in range(1, n):
        hashes = (hashes ^ hashes >> np.uint64(29)) * SPREAD + line[k : len(line) - n + 1 + k]
    return np.unique(hashes)


def shingled_items(items: DataFrame, shingle_words: int) -> DataFrame:
    """``item_id``, ``copies``, ``hashes``: items with equal shingles are one, under the least id. Items without words are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for ids, texts in text_batches(batches):
            found = [shingle_hashes(t, known, shingle_words).view(np.int64) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["item_id", "hashes"])

    hashed = items.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, hashes array<long>")
    return (
        hashed.where(F.size("hashes") > 0)
        .withColumn("hashes", F.array_sort("hashes"))
        .groupBy("hashes")
        .agg(F.min("item_id").alias("item_id"), F.count("*").alias("copies"))
    )


def hash_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of 2^``bits`` bits with the ``hash`` values set; its size doesn't depend on their number."""
    place = F.col("hash").bitwiseAND((1 << bits) - 1) + 1  # Spark's bitmaps count from 1
    rows = (
        hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    filled = np.zeros(1 << (bits - 3), np.uint8)
    for row in rows:
        part = np.frombuffer(row["bits"], np.uint8)
        start = (row["bucket"] - 1) * len(part)
        filled[start : start + len(part)] = part
    return filled


def find_benchmark_overlap(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8, filter_bits: int = 24
) -> DataFrame:
    """``doc_id``, ``item_id``, ``copies``, ``n_shingles``, ``n_found``, ``containment`` of documents that hold an item.

    An item is held when at least the share ``containment`` of its distinct shingles occur anywhere in the
    document. Case and ASCII punctuation don't matter. Equal items are reported once, under their least id,
    with their number. Missing and blank texts match nothing; rows that share a document id count as
    one document. Documents' hashes pass a bitmap of fixed size (2 MB), so a larger benchmark
    costs more rows in the joins but no more memory.
    """
    spark = docs.sparkSession
    stored = new_run_dir(spark, "benchmark-overlap")
    shingled_items(items, shingle_words).write.parquet(f"{stored}/items")
    known_items = spark.read.parquet(f"{stored}/items")
    shingles = known_items.select("item_id", F.size("hashes").alias("n_shingles"), "copies", F.explode("hashes").alias("hash"))
    wanted = hash_filter(shingles, filter_bits)
    mask = np.uint64((1 << filter_bits) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for ids, texts in text_batches(batches):
            found = []
            for text in texts:
                hashes = shingle_hashes(text, known, shingle_words)
                place = hashes & mask
                hit = wanted[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1
                found.append(hashes[hit.astype(bool)].view(np.int64))
            kept = [i for i, f in enumerate(found) if len(f)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in kept], pa.int64()), pa.array([found[i] for i in kept], pa.list_(pa.int64()))], ["doc_id", "hashes"]
            )

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, hashes array<long>").write.parquet(f"{stored}/hits")
    hits = spark.read.parquet(f"{stored}/hits").select("doc_id", F.explode("hashes").alias("hash")).distinct()

    size = F.size("hashes")
    largest = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    sketch = F.slice("hashes", 1, (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int"))
    sketches = known_items.select("item_id", F.explode(sketch).alias("hash"))
    candidates = hits.join(sketches, "hash").select("doc_id", "item_id").distinct()
    return (
        candidates.join(shingles, "item_id")
        .join(hits, ["doc_id", "hash"])
        .groupBy("doc_id", "item_id", "copies", "n_shingles")
        .agg(F.count("*").alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .where(F.col("containment") >= containment)
    )


def contaminated_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return find_benchmark_overlap(read_documents(spark, input_dir), spark.read.parquet(f"{input_dir}/benchmark.parquet"))
