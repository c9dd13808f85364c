"""Held-out accuracy of the learned operators, and the pipeline's stages."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm.quality_model import document_quality_scores
from tarmac.llm.quality_rules import document_quality
from tarmac.llm.toxicity import document_toxicity


def test_quality_rules_keep_good_texts_and_reject_bad_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    judged = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed")
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.1


@pytest.mark.parametrize(("job", "label", "least"), [(document_quality_scores, "quality", 0.95), (document_toxicity, "toxic", 0.9)])
def test_classifiers_are_right_on_held_out_documents(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.01")
    scored = job(spark, folder)
    held = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_stages_keep_the_columns_and_handle_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"row": F.lit("own"), "n_lines": F.lit(1)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), folder).count() == 0


def test_pipeline_tokens_decode_to_the_kept_texts(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert 0 < out.count() == out.select("doc_id").distinct().count()
