"""Packing documents into training sequences of one length by the sum-of-squares rule.

Each document, or what is left of it after whole sequences, goes online into the
open sequence that leaves the sum of squared counts of open sequences per fill
level smallest. Equal counts over all levels mean that a fitting partner for the next
document is nearly always open. Levels are kept per task, so nothing is shuffled.
When a task ends, the few sequences still open are poured together by cutting their
documents, and the last one is cut at powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.encoding import encoder
from fundcast.llm.rolling import byte_slices

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces of documents into sequences of ``size`` tokens.

    A piece is (document, start in the document, ids, tokens of the document). ``done``
    collects rows in the order of PIECES. Sequence ids begin at ``first``.
    """

    def __init__(self, size: int, first: int = 0):
        self.size, self.next = size, first
        self.count = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.done: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        at = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4")), total, self.next, at))
            at += len(ids)
        self.next += 1

    def _level(self, n: int) -> int:
        """The fill level for a piece of ``n`` tokens: 0 for a new sequence, else that of an open one."""
        fits = self.count[1 : self.size - n + 1]
        cost = 2 * (self.count[n + 1 : self.size + 1] - fits) + 2
        cost[-1:] = -2 * fits[-1:] + 1  # a full sequence is closed and leaves no level behind
        cost = np.where(fits > 0, cost, np.iinfo(np.int64).max)
        best = int(cost.argmin()) if len(cost) else -1
        return best + 1 if best >= 0 and cost[best] <= 2 * self.count[n] + 1 else 0

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._close([(doc, start, ids[start : start + self.size], len(ids))])
        if n := len(ids) - whole:
            level = self._level(n)
            pieces = self.open[level].pop() if level else []
            self.count[level] -= bool(level)
            pieces.append((doc, whole, ids[whole:].copy(), len(ids)))
            if level + n == self.size:
                self._close(pieces)
            else:
                self.open.setdefault(level + n, []).append(pieces)
                self.count[level + n] += 1

    def finish(self) -> None:
        """Close what is open: sequences filled to a power of two as they are, the rest poured together."""
        loose = []
        for level in sorted(self.open, reverse=True):
            for pieces in self.open[level]:
                if level & (level - 1):
                    loose += pieces
                else:
                    self._close(pieces)
        left = sum(len(p[2]) for p in loose)
        room, held = min(self.size, 1 << max(left.bit_length() - 1, 0)), []
        for doc, start, ids, total in loose:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                held.append((doc, start, part, total))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    self._close(held)
                    room, held = min(self.size, 1 << max(left.bit_length() - 1, 0)), []
        self.open, self.count = {}, np.zeros(self.size + 1, np.int64)


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: which ids it holds and where it lies in which sequence.

    ``size`` is a power of two. Every row of ``docs`` is packed, also with a null or
    repeated key; a null or empty text is its end id alone. Sequence ids are unique,
    not without gaps. Pieces in a sequence follow each other without gaps from offset 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = Packer(size, TaskContext.get().partitionId() << 40)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.done)) or [[]] * 7
            packer.done = []
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for part in byte_slices(batch, "text"):
                ids, begin = encode.encode(part.column(1))
                ids, begin = np.insert(ids, begin[1:], np.array([end_id], ids.dtype)), begin + np.arange(len(begin))
                for i, doc in enumerate(part.column(0).to_pylist()):
                    packer.add(doc, ids[begin[i] : begin[i + 1]])
                yield rows()
        packer.finish()
        yield rows()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    return rows.mapInArrow(run, PIECES)
