"""The stages one after the other."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns(spark, sf001, docs):
    rows = docs.unionByName(docs.where("doc_id = 6"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, sf001)
        assert kept.schema.names == rows.schema.names, name
        assert 0 < kept.count() <= 2 * rows.count(), name
    assert stage(spark, docs.limit(0), sf001).count() == 0


def test_decisions_of_the_stages(spark, sf001, docs):
    copies = corpus_pipeline.without_near_copies(spark, docs, sf001)
    assert copies.where("text = 'One  TWO'").count() == 0 and copies.where("text = 'one two'").count() == 1
    assert copies.where(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s", "")) == "").count() == 3


def test_the_mix_keeps_documents_without_an_id(spark, sf001):
    rows = [(None if i % 2 else i, f"text number {i}", "a") for i in range(40)]
    taken = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), sf001)
    assert {r["text"] for r in taken.collect()} == {r[1] for r in rows}  # of a single source, each text is taken once or twice


def test_run(spark, data_root):
    folder = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()
