"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm import bpe_stream, toxicity
from fundcast.llm.jaccard_groups import link_documents
from fundcast.llm.lexical_search import index_documents, search
from fundcast.llm.line_dedup import remove_repeated_lines
from fundcast.llm.mixing import mix
from fundcast.llm.packing import pack
from fundcast.llm.rule_ledger import judged
from fundcast.llm.substring_dedup import remove_repeats
from fundcast.llm.token_index import token_index
from fundcast.llm.url_filter import Rule, judge, url_parts
from fundcast.session import fresh_work_path

#: Score from which a text counts as toxic.
TOXIC_FROM = 0.3
#: Host and path rules of the URL filter, and words whose hosts go on the block list.
URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
BAD_HOST_WORDS = ("bets", "casino", "pills", "porn", "spam")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(key: Column) -> Column:
    """The quarter of documents whose labels are kept for testing."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """A model fitted on labels outside the held-out quarter."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def indexed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as indexed binary shards and list what they hold per document."""
    folder = fresh_work_path(spark, "token-index")
    return token_index(documents(spark, data_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 2048 tokens."""
    return pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=1, size=2048)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = documents(spark, data_dir)
    scores = toxicity_model(spark, data_dir, docs).score(docs)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines, and the sentences of quoted passages, that an earlier one has."""
    return remove_repeated_lines(documents(spark, data_dir), context=10)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 100 bytes."""
    return remove_repeats(documents(spark, data_dir), length=100).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of 150 percent of all words takes."""
    return mix(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements of every document and the verdict of the current policy."""
    return judged(documents(spark, data_dir), version=2).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failures",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 90 percent of their three-word shingles."""
    return link_documents(documents(spark, data_dir), width=3, threshold=90).select("doc_id", "n_shingles", "component_id", "n_links")


def block_list(pages: DataFrame) -> DataFrame:
    """All hosts of a page table that have a bad word between dots or hyphens."""
    hosts = pages.select(url_parts(F.col("url"))[0].alias("host"))
    return hosts.where(F.arrays_overlap(F.split("host", r"[.-]"), F.array(*map(F.lit, BAD_HOST_WORDS)))).distinct()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by rules and a block list of hosts."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge(pages, URL_RULES, blocked=block_list(pages))


def streamed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as a stream and decode it again; digests show ids and text."""
    path = tokenizer_file("byte_bpe_50k.json")
    ids = bpe_stream.encoded(documents(spark, data_dir), path)
    texts = bpe_stream.decoded(ids, path)
    return texts.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    path = fresh_work_path(spark, "search-index")
    index_documents(documents(spark, data_dir)).write.parquet(path)
    return search(spark.read.parquet(path), spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=10)
