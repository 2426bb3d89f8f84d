"""Removing lines that occur elsewhere in the corpus, by global line hashing.

Lines are normalised and hashed; equal digests meet in an aggregate that keeps the
earliest place only, so a line in a third of all documents sends one partial result per
task. Every other occurrence is cut, and its offsets in the original text are kept.

A passage quoted in the middle of a line never makes two lines equal. So lines can be divided into
sentences, each hashed with some words around it: a common short sentence alone isn't a repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.rolling import byte_slices
from fundcast.session import fresh_work_path

WORDS = re.compile(r"\w+")
#: Letters of scripts that put no spaces between words: Thai to Khmer, kana and ideographs.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: The white space after a sentence, or the place after a full-width mark, and the quote it closes, where none follows.
BREAK = re.compile(
    r"(?<=[.!?\u3002\uff01\uff1f])\s|(?:(?<=[\u3002\uff01\uff1f])|(?<=[\u3002\uff01\uff1f][\u300d\u300f\u201d\uff09]))"
    r"(?![\s\u3002\uff01\uff1f\u300d\u300f\u201d\uff09]|\Z)"
)
UNITS = "doc_id long, start int, end int, next int, digest binary"
UNIT_NAMES = [column.split()[0] for column in UNITS.split(", ")]


def word_count(text: str, words: list[str]) -> int:
    """The number of words; without spaces between them, two letters count as one."""
    return len(words) if text.isascii() else max(len(words), len(UNSPACED.findall(text)) // 2)


def units(text: str, least: int, separator: str, context: int = 0) -> Iterator[tuple[int, int, int, bytes]]:
    """Start, end, start of what follows, and digest of every unit; case, marks and white space don't count.

    Lines with fewer than ``least`` words have none. With ``context``, a unit is a sentence, and the digest
    takes in sentences before it, then after it, until it covers that many words or the line.
    """
    at = 0
    for line in text.split(separator):
        end = at + len(line)
        gaps = [(at + m.start(), at + m.end()) for m in BREAK.finditer(line)] if context else []
        starts, ends, following = [at, *(b for _, b in gaps)], [*(a for a, _ in gaps), end], [*(b for _, b in gaps), end + len(separator)]
        words = [WORDS.findall(text[a:b].lower()) for a, b in zip(starts, ends)]
        sizes = [word_count(text[a:b], own) for a, b, own in zip(starts, ends, words)]
        if sum(sizes) >= least:
            for i, n in enumerate(sizes):
                low, high = i, i + 1
                while n < context and low > 0:
                    low -= 1
                    n += sizes[low]
                while n < context and high < len(words):
                    n += sizes[high]
                    high += 1
                parts = (" ".join(w for part in words[a:b] for w in part) for a, b in ((low, i), (i, i + 1), (i + 1, high)))
                yield starts[i], ends[i], following[i], blake2b("\n".join(parts).encode(), digest_size=16).digest()
        at = end + len(separator)


def remove_repeated_lines(docs: DataFrame, least_words: int = 5, separator: str = "\n", context: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the lines that occurred earlier, and what was removed from where.

    Earlier means a smaller key, or the same document further ahead. Lines with fewer
    than ``least_words`` words stay; in scripts without spaces, two letters count as a word. For paragraphs, give a blank line as ``separator``. With ``context``,
    repeated sentences go as well if they repeat together with their neighbours, over that many words. ``removed``
    lists the character offsets of each removed part in the original text, where the text goes on after
    it and the document that keeps it; the separator after the part goes too. Keys are unique; copies of one row
    share its result. A null text, or a row without a key, is returned as it is.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                found = [(k, *u) for k, t in zip(part.column("key").to_pylist(), part.column("text").to_pylist()) for u in units(t.decode(), least_words, separator, context)]
                columns = list(zip(*found)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))], UNIT_NAMES)

    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    path = fresh_work_path(docs.sparkSession, "line-digests")  # as Parquet, less than half the size of a checkpoint
    texts.mapInArrow(split, UNITS).write.parquet(path)
    lines = docs.sparkSession.read.schema(UNITS).parquet(path)
    place = F.struct("doc_id", "start")
    repeated = lines.groupBy("digest").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = repeated.repartition(F.xxhash64("digest"))  # so that adaptive execution can split a very common line's places in the join
    gone = lines.join(repeated, "digest").where(place != F.col("kept"))
    span = F.struct("start", "end", "next", F.col("kept.doc_id").alias("kept_in"))
    gone = gone.groupBy(F.col("doc_id").alias("of")).agg(F.array_sort(F.collect_set(span)).alias("removed"))
    none = F.array().cast("array<struct<start:int,end:int,next:int,kept_in:bigint>>")
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).join(gone, F.col("doc_id") == F.col("of"), "left")
    rows = rows.select("doc_id", "text", F.coalesce("removed", none).alias("removed"))
    ends = F.concat(F.array(F.lit(0)), F.transform("removed", lambda s: s["next"]))
    starts = F.concat(F.transform("removed", lambda s: s["start"]), F.array(F.length("text")))
    kept = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda s: F.substring(F.col("text"), s["a"] + 1, F.greatest(s["b"] - s["a"], F.lit(0))))
    return rows.select(
        "doc_id", F.when(F.size("removed") == 0, F.col("text")).otherwise(F.array_join(kept, "")).alias("text"),
        F.size("removed").cast("long").alias("n_removed"), "removed",
    )
