"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. ``run`` writes every stage's result as
Parquet in the shared working folder and reads it again, so a failed run can be followed
up and lineages stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm import jobs
from fundcast.llm.jaccard_groups import link_documents
from fundcast.llm.mixing import mix
from fundcast.llm.packing import pack
from fundcast.llm.substring_dedup import remove_repeats
from fundcast.session import fresh_work_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't count as toxic."""
    return jobs.toxicity_model(spark, sf_dir, docs).clean(docs, jobs.TOXIC_FROM)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest id."""
    copies = link_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the strings of 100 bytes that an earlier one has; one without an id stays as it is."""
    kept = remove_repeats(docs).select("doc_id", F.col("kept").alias("text")).dropDuplicates(["doc_id"])
    rows = docs.drop("text", "n_chars").join(kept, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(docs.columns).union(docs.where("doc_id is null"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; those without an id are told apart by their text."""
    rows = docs.select(  # the columns of documents may have any names
        F.coalesce(docs["doc_id"], F.xxhash64(docs["text"], docs["source"])).alias("key"), F.struct(*(docs[c] for c in docs.columns)).alias("row"),
    )
    chosen = mix(rows.select("key", "row.text", "row.source"), key="key").where("copies > 0")
    copies = chosen.select(F.col("doc_id").alias("key"), F.col("copies").cast("int")).dropDuplicates(["key"])
    return rows.join(copies, "key").select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(docs, jobs.tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", without_toxic),
    ("similar documents", without_near_copies),
    ("repeated strings", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; returns the last stage's result."""
    docs, folder = jobs.documents(spark, sf_dir), fresh_work_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
