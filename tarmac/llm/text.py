"""Words, documents and labelled samples, shared by the corpus operators.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Python's ``bytes.split`` and ``bytes.lower``
follow exactly that rule and touch only the letters A to Z.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def lower_words(text: str | None) -> list[bytes]:
    """The text's words with A-Z lower-cased; none for a missing text."""
    return text.encode().lower().split() if text else []


def word_array(text: Column) -> Column:
    """The text's words as an array; empty for a missing text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def text_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[tuple[list, list]]:
    """Document ids and texts of Arrow batches, a few rows at a time to bound the worker's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the fold kept from learning: CRC-32 of the id as text, modulo ``folds``, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int, learn: Column) -> DataFrame:
    """At most about ``bound`` labelled documents (``doc_id``, ``text``, ``label``), the same ones each time.

    A document is drawn by a hash of its id, at the rate that makes the
    expected number 95% of ``bound``. Rows without a label are left out; a
    document labelled twice counts once, with its highest label.
    """
    labels = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learn)
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    rate = min(1.0, 0.95 * bound / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(rate * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(drawn.limit(bound)), "doc_id")
