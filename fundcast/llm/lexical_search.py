"""The best documents for each of many queries, by a lexical score, without scoring all of them.

Documents are indexed in segments that a task can hold: for each term the documents that have it and how often. A
query's terms are taken by the greatest score that each can add in a segment (MaxScore). While the terms that can add
least can't lift a document into the best ``k`` found so far, documents with no other term are skipped, and of those
left only such as can still get there are looked up further. Two frequent terms seldom reach
their greatest scores in the same document. So for every pair of frequent terms the greatest sum is stored, over the
documents that have both or one; a query combines pairs and single terms to the lowest bound, and skips more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.llm.rolling import Ranges, byte_slices, joined_bytes

#: Letters of terms: ASCII letters and digits, and all that isn't ASCII.
LETTER = np.zeros(256, bool)
LETTER[48:58] = LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Text bytes of a segment; one longer document is a segment of its own.
SEGMENT_BYTES = 4 << 20
#: Terms of a segment, the most frequent ones, whose pairs have bounds, and queries that are answered in one pass.
PAIRED, BLOCK = 48, 5000
COLUMNS = {"docs": "<i8", "sizes": "<i8", "terms": "<u8", "ends": "<i8", "members": "<u4", "counts": "<u4"}
SEGMENT = ", ".join(f"{name} binary" for name in COLUMNS)


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of all texts in a row, with repeats, and each one's row."""
    data, offsets = joined_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a term ends with its text
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = Ranges(LOWER[data]).of(begin, end) if len(begin) else np.zeros(0, np.uint64)
    return hashes, np.searchsorted(offsets, begin, "right") - 1


def _packed(part: pa.RecordBatch) -> dict[str, np.ndarray]:
    """A segment of documents (key, text): per document id and size, per term its documents and counts."""
    hashes, row = text_terms(part.column("text"))
    sizes = np.bincount(row, minlength=part.num_rows)
    used = np.flatnonzero(sizes)
    terms, which = np.unique(hashes, return_inverse=True)
    place = np.cumsum(sizes > 0) - 1
    found, counts = np.unique(which * max(len(used), 1) + place[row], return_counts=True)
    term, member = np.divmod(found, max(len(used), 1))
    docs = part.column("key").to_numpy()[used] if len(used) else np.zeros(0)
    return {"docs": docs, "sizes": sizes[used], "terms": terms, "ends": np.cumsum(np.bincount(term, minlength=len(terms))), "members": member, "counts": counts}


def index_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index segments of all documents that have a term, about half as large as the texts. Write them to search repeatedly.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Keys are integers; rows without
    a key, or without a term, can't be found. Rows that share a key count as documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", SEGMENT_BYTES):
                columns = _packed(part)
                if len(columns["docs"]):
                    yield pa.RecordBatch.from_pydict({n: pa.array([columns[n].astype(kind).tobytes()], pa.binary()) for n, kind in COLUMNS.items()})

    rows = docs.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{text}`").isNotNull())
    return rows.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("binary").alias("text")).mapInArrow(run, SEGMENT)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {n: np.frombuffer(batch.column(n)[i].as_buffer(), kind) for n, kind in COLUMNS.items() if n in batch.schema.names}


@dataclass
class Statistics:
    """Documents with terms, all their terms with repeats, and for each sorted term of the queries its weight."""

    documents: int
    length: int
    terms: np.ndarray
    weights: np.ndarray


def statistics(index: DataFrame, terms: np.ndarray) -> Statistics:
    """Counts over the whole index; only the queries' own terms reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for s in _segments(batches):
            documents, length = documents + len(s["sizes"]), length + int(s["sizes"].sum())
            at, rows = _known(s["terms"], terms)
            found[rows] += np.diff(s["ends"], prepend=0)[at]
        yield pa.RecordBatch.from_pydict({"place": np.arange(-2, len(terms)), "n": np.concatenate([[documents, length], found])})

    rows = index.select("sizes", "terms", "ends").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    counts = {r["place"]: r["n"] for r in rows}
    documents = counts.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(terms))]
    return Statistics(documents, counts.get(-1, 0), terms, np.array(weights, np.int64))


def _known(own: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two sorted arrays of the values that both have."""
    at = np.minimum(np.searchsorted(own, asked), max(len(own) - 1, 0))
    rows = np.flatnonzero(own[at] == asked) if len(own) else np.zeros(0, np.int64)
    return at[rows], rows


class Segment:
    """A segment's score lists for the terms of the queries, with the greatest score of each term and pair."""

    def __init__(self, columns: dict[str, np.ndarray], known: Statistics):
        self.docs = columns["docs"]
        at, self.rows = _known(columns["terms"], known.terms)
        ends = columns["ends"]
        begins = np.append(0, ends[:-1])
        sizes = (ends - begins)[at]
        self.ends = np.cumsum(sizes)
        take = np.arange(self.ends[-1] if len(at) else 0) + np.repeat(begins[at] - (self.ends - sizes), sizes)
        self.members = columns["members"][take].astype(np.int64)
        count = columns["counts"][take].astype(np.int64)
        norm = 10 + 90 * columns["sizes"] * known.documents // known.length
        self.scores = np.repeat(known.weights[self.rows], sizes) * (1_000_000_000 * count // (1000 * count + 8 * norm[self.members]))
        self.most = np.maximum.reduceat(self.scores, self.ends - sizes) if len(at) else np.zeros(0, np.int64)
        self.place = np.full(len(known.terms), -1)
        self.place[self.rows] = np.arange(len(at))
        frequent = np.argsort(-sizes, kind="stable")[:PAIRED]
        self.pair = np.full(len(at), -1)
        self.pair[frequent] = np.arange(len(frequent))
        dense = np.zeros((len(frequent), len(self.docs)), np.int64)
        for i, term in enumerate(frequent):
            members, scores = self.list_of(term)
            dense[i, members] = scores
        self.joint = np.array([(row + dense).max(1) for row in dense]).reshape(len(frequent), -1)

    def list_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        begin = self.ends[term - 1] if term else 0
        return self.members[begin : self.ends[term]], self.scores[begin : self.ends[term]]

    def bounds(self, terms: np.ndarray) -> list[int]:
        """For each beginning of ``terms``, what a document can score with those terms at most, from single terms and neighbouring pairs."""
        most, pair, joint = self.most[terms].tolist(), self.pair[terms].tolist(), self.joint
        out = [0]
        for i, own in enumerate(most):
            bound = out[i] + own
            if i and pair[i] >= 0 and pair[i - 1] >= 0:
                bound = min(bound, out[i - 1] + int(joint[pair[i], pair[i - 1]]))
            out.append(bound)
        return out

    def best(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` for a query, given as places in the queries' terms, and their scores."""
        terms = self.place[query]
        terms = terms[terms >= 0]
        terms = terms[np.argsort(self.most[terms], kind="stable")]
        bounds = self.bounds(terms)
        if bounds[-1] < least:
            return self.docs[:0], self.scores[:0]
        optional = max(i for i, bound in enumerate(bounds) if bound < least)
        total = np.zeros(len(self.docs), np.int64)
        for term in terms[optional:]:
            members, scores = self.list_of(term)
            total[members] += scores
        left = np.flatnonzero((total > 0) & (total + bounds[optional] >= least))
        for i in range(optional - 1, -1, -1):
            members, scores = self.list_of(terms[i])
            at = np.minimum(np.searchsorted(members, left), len(members) - 1)
            total[left] += np.where(members[at] == left, scores[at], 0)
            left = left[total[left] + bounds[i] >= least]
        return self.docs[left], total[left]


def search(index: DataFrame, queries: DataFrame, k: int = 10, key: str = "item_id", text: str = "text") -> DataFrame:
    """(key, rank, doc_id, score): the ``k`` best documents of each query with a score above 0, fewer if there aren't as many.

    A term's weight falls with the number of documents that have it; its score rises with its occurrences, less in
    documents longer than average, in whole numbers. Terms count once in a query. Equal scores are ranked by ascending
    doc_id. Queries without terms find nothing; repeated rows are answered once. Queries are a stated set: each block of
    them is sent to all segments, so the index is read once for each BLOCK queries.
    """
    queries = queries.where(F.col(f"`{text}`").isNotNull()).select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).distinct()
    kind = queries.schema["key"].dataType.simpleString()
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).collect()
        answers = _search_block(index, [r["key"] for r in own], [r["text"] for r in own], k, kind)
        found = answers if found is None else found.union(answers)
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("key").alias(key), "rank", "doc_id", "score")


def _search_block(index: DataFrame, keys: list, texts: list[str], k: int, kind: str) -> DataFrame:
    hashes, row = text_terms(pa.array([t.encode() for t in texts], pa.binary()))
    terms = np.unique(hashes)
    known = statistics(index, terms)
    asked = [np.searchsorted(terms, np.unique(hashes[row == i])) for i in range(len(texts))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)  # kept from segment to segment
        for columns in _segments(batches):
            segment = Segment(columns, known)
            for i, query in enumerate(asked):
                docs, scores = best[i]
                new_docs, new_scores = segment.best(query, int(scores[-1]) if len(scores) == k else 1)
                if len(new_docs):
                    docs, scores = np.concatenate([docs, new_docs]), np.concatenate([scores, new_scores])
                    order = np.lexsort((docs, -scores))[:k]
                    best[i] = docs[order], scores[order]
        number = np.repeat(np.arange(len(asked)), [len(docs) for docs, _ in best])
        empty = [np.zeros(0, np.int64)]
        yield pa.RecordBatch.from_pydict({
            "query": number, "doc_id": np.concatenate([docs for docs, _ in best] or empty), "score": np.concatenate([s for _, s in best] or empty),
        })

    found = index.mapInArrow(run, "query long, doc_id long, score long")
    names = index.sparkSession.createDataFrame(list(enumerate(keys)), f"query long, key {kind}")
    return found.join(F.broadcast(names), "query").select("key", "doc_id", "score")
