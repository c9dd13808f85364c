"""From raw documents to training tokens: filter, clean, de-duplicate, decontaminate and encode a corpus.

Every stage takes the documents its predecessor kept and returns those it keeps, with the same
columns; the last one returns their token ids. Stages are written to shared storage, so a failure repeats one of them at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import byte_bpe
from tarmac.llm.benchmark_overlap import find_benchmark_overlap
from tarmac.llm.line_templates import drop_recurring_lines
from tarmac.llm.quality_rules import judge_documents
from tarmac.llm.simhash import near_duplicate_groups
from tarmac.llm.text import WORD
from tarmac.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects. Missing and very short texts go; rows equal in id and text share a verdict."""
    key = F.xxhash64("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    kept = judge_documents(docs.select("doc_id", "text", key.alias("row")), labels).where("kept").select("row")
    return docs.join(kept, key == kept["row"], "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across many of them. A document of which no word is left goes."""
    cleaned = drop_recurring_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(WORD))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of least id from each near-duplicate group. Rows without an id stay; rows that share an id stay or go together."""
    groups = near_duplicate_groups(docs, shingle_words=3, distance=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_benchmark_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` (unsigned 32-bit, little-endian) and the digest of the text they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("text_sha256")
    )


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stored = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
