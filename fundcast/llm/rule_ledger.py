"""Quality rules as a ledger: every rule is evaluated once, and policies read the results.

The ledger keeps each document's measurements and one bit for each rule that it fails. A policy
is a set of rules, so a new version needs no new pass over the texts, and what each
rule of a policy costs is counted from the bits alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Rules in bit order: what a document fails, by its measurements.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}
BASE = ("few_words", "repeated_windows")
#: Policies by version; a document is kept if it fails none of a policy's rules.
POLICIES = {1: BASE, 2: tuple(RULES)}


def bits(rules: tuple[str, ...]) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def passes(policy: tuple[str, ...]) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(bits(policy))) == 0


def measured(docs: DataFrame, key: str, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("doc_id"), F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(whole, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(whole, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
    )
    words = F.col("words")
    window = lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))
    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array_sort(F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"),
    )
    windows = F.col("windows")
    same = lambda w, i: F.coalesce(F.get(windows, i)["hash"] == w["hash"], F.lit(False))
    again = F.filter("windows", lambda w, i: same(w, i - 1) | same(w, i + 1))
    rows = rows.withColumn("places", F.array_sort(F.transform(again, lambda w: w["at"]))).drop("windows")
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))  # words covered so far, and where the last window ends
    covered = F.aggregate("places", start, lambda s, at: F.struct((s["n"] + at + 3 - F.greatest(s["end"], at)).alias("n"), (at + 3).alias("end")), lambda s: s["n"])
    return rows.withColumn("n_repeat_words", covered.cast("long")).drop("places")


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements of every document and, in ``failures``, one bit for each rule of RULES that it fails.

    Words in windows of three that occur twice or more in a text count as repeated, the first
    occurrence included. A null text has no words, so it fails ``few_words`` and nothing else.
    Every row of ``docs`` gives one row.
    """
    rows = measured(docs, key, text)
    failed = reduce(Column.__add__, [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())])
    return rows.withColumn("failures", failed.cast("long"))


def judged(docs: DataFrame, version: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ledger with the verdict of the base rules and of a policy version."""
    return ledger(docs, key, text).withColumns({"base_failed": ~passes(BASE), "kept": passes(POLICIES[version])})


def ablations(rows: DataFrame, policy: tuple[str, ...]) -> DataFrame:
    """(rule, failed, only): documents that fail each rule of a policy, and those that no other of its rules rejects."""
    mask = bits(policy)
    held = F.col("failures").bitwiseAND(F.lit(mask))
    counts = rows.groupBy(held.alias("failures")).agg(F.count("*").alias("n"))  # a row for each combination that occurs
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(bits((name,))).cast("long").alias("bit")) for name in policy)))
    pairs = counts.select("failures", "n", each.alias("r")).select("failures", "n", "r.*")
    return pairs.groupBy("rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failures") == F.col("bit"), F.col("n")).otherwise(0)).alias("only"),
    )
