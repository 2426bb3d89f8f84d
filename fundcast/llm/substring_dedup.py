"""Removing repeated byte strings from a corpus with a distributed, sampled suffix array.

Every byte covered by a string of ``length`` bytes that also starts earlier in the
corpus goes. To find them, the suffixes of all texts would have to be sorted; two steps
sort far fewer and lose none.

Blocks. In every string of ``length`` bytes the gram with the smallest hash is its anchor.
Neighbouring strings mostly share their anchor and form a block, and equal strings have equal
anchors wherever they occur. A block is a suffix that leads with two tokens: its
anchor's gram and its whole content. Sampled splitters range-partition the suffixes by
these tokens; each bucket sorts its own, and all but the first of equal suffixes are repeats.

Strings. Where suffixes agree on the first token only, as at the edges of a repeated passage, single
strings of the blocks may still repeat. These are sorted and compared one by one.
A run of one first token that a splitter cuts counts as such a place on both sides.

Before anything is shuffled, each task keeps only the first of its own equal suffixes, so a passage in a
third of all documents sends one record per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.buckets import bucket_count, order_by, packed, text_rows, unpacked
from fundcast.llm.rolling import Ranges, byte_slices, joined_bytes, mixed

GRAM = 40
PLACE = np.uint64((1 << 31) - 1)
#: Documents from which the splitters are drawn, at least, and how many splitters there are at most.
SPLITTER_DOCS = 3000
MOST_SPLITTERS = 1 << 16
#: What a row carries: blocks or strings to compare, spans that go, or blocks to look at string by string.
COMPARE, REMOVE, REFINE = 0, 1, 2
ROWS = "bucket int, kind int, one binary, two binary, doc binary, start binary, size binary"
KINDS = {"one": "<u8", "two": "<u8", "doc": "<i8", "start": "<i4", "size": "<i4"}
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string, removed array<struct<start:long,end:long>>"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The blocks of all texts in a buffer: text number, first and last start of its strings, and two tokens."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    one, two = Ranges(data), Ranges(data, 1)
    grams = one.every(GRAM)
    anchor = sliding_min((grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & PLACE
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    inside = text[: len(anchor)] == text[length - 1 :]  # the string ends in the text it starts in
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(new)
    over = inside.copy()
    over[:-1] &= ~inside[1:] | (anchor[1:] != anchor[:-1])
    last = np.flatnonzero(over)
    return text[first], first, last, grams[anchor[first].astype(np.int64)], two.of(first, last + length) + mixed((last - first).astype(np.uint64))


def repeats(one: np.ndarray, two: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix order by both tokens, then place; which of the ordered rows repeat an earlier one; and which begin a new suffix."""
    place = np.lexsort((start, doc))
    order = place[order_by(one[place], two[place])]
    a, b = one[order], two[order]
    new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])) if len(order) else np.zeros(0, bool)
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else order
    return order, (doc[order] != doc[first]) | (start[order] != start[first]), new


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each document joined where they touch or overlap."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order].astype(np.int64), end[order].astype(np.int64)
    rank = np.cumsum(np.append(0, doc[1:] != doc[:-1])) << 32  # makes the running end restart with each document
    reach = np.maximum.accumulate(end + rank) - rank
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])))
    return doc[new], start[new], reach[np.append(new[1:], len(doc)) - 1]


def _spans(kind: int, buckets: int, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows that bring spans back to their documents."""
    if kind == REMOVE:
        doc, start, end = merged(doc, start, end)
    none = np.zeros((len(doc), 0), np.uint8)  # these rows carry no tokens
    yield from packed(np.mod(doc, buckets), {"one": none, "two": none, "doc": doc.astype("<i8"), "start": start.astype("<i4"), "size": (end - start).astype("<i4")}, planes=True, kind=kind)


def _compare(home: np.ndarray, buckets: int, one: np.ndarray, two: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows that bring the first of a task's equal suffixes to their bucket; the others are repeats already."""
    order, again, new = repeats(one, two, doc, start)
    gone, keep = order[again], order[new]
    yield from _spans(REMOVE, buckets, doc[gone], start[gone], end[gone])
    columns = {"one": one, "two": two, "doc": doc.astype("<i8"), "start": start.astype("<i4"), "size": (end - start).astype("<i4")}
    yield from packed(home[keep], {k: v[keep] for k, v in columns.items()}, planes=True, kind=COMPARE)


def _sort_key(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Both tokens in one number that keeps their order: a very common first token spreads by the second."""
    return (one & ~np.uint64(0xFFFFFF)) | (two >> np.uint64(40))


class KeyRanges:
    """Buckets as ranges of the sort key.

    Splitters drawn from a sample follow the common keys. There are at most MOST_SPLITTERS of them; where a large corpus needs
    more buckets, each range between two splitters is cut evenly, as keys are hashes and spread nearly evenly there. Only
    keys of one common first token lie close together, so its keys get ranges of their own.
    """

    def __init__(self, drawn: np.ndarray, buckets: int):
        drawn, count = np.sort(drawn), min(buckets, MOST_SPLITTERS + 1)
        splitters = np.unique(drawn[np.linspace(0, len(drawn) - 1, count + 1).astype(int)[1:-1]]) if len(drawn) else drawn
        if buckets > len(splitters) + 1:
            first, times = np.unique(drawn >> np.uint64(24), return_counts=True)
            common = first[times > max(2, len(drawn) / count / 4)]
            splitters = np.unique(np.concatenate([splitters, common << np.uint64(24), (common + np.uint64(1)) << np.uint64(24)]))
        edges = [0, *splitters[splitters > 0].tolist()]
        # Large keys get rarer and rarer, as anchors have small hashes: few lie beyond eight times the last range.
        end = edges[-1] + 8 * (edges[-1] - edges[-2]) if len(edges) > 1 else 1 << 64
        self.edges = np.array([*edges, min(end, (1 << 64) - 1)], np.uint64)
        self.cuts = max(1, buckets // len(edges))
        self.widths = (self.edges[1:] - self.edges[:-1] - np.uint64(1)) // np.uint64(self.cuts) + np.uint64(1)

    def home(self, key: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.edges[1:-1], key, "right")
        return at * self.cuts + np.minimum((key - self.edges[at]) // self.widths[at], np.uint64(self.cuts - 1)).astype(np.int64)

    def ends(self, bucket: int) -> list[np.uint64]:
        """The keys at which a bucket and the one after it begin."""
        at, cut = divmod(bucket, self.cuts)
        begin, width, end = int(self.edges[at]), int(self.widths[at]), int(self.edges[at + 1])
        return [np.uint64(min(begin + i * width, end)) for i in (cut, cut + 1)]


def repeated_spans(texts: DataFrame, buckets: int, length: int, docs: int) -> DataFrame:
    """Rows of kind REMOVE whose spans cover exactly the repeated strings."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                _, _, _, one, two = blocks(*joined_bytes(part.column("text")), length)
                yield pa.RecordBatch.from_pydict({"key": np.sort(_sort_key(one, two))[::8].view(np.int64)})

    drawn = max(SPLITTER_DOCS, min(buckets, MOST_SPLITTERS))
    sample = texts.sample(min(1.0, drawn / max(docs, 1)), seed=7).mapInArrow(keys, "key long").toPandas()["key"]
    ranges = KeyRanges(sample.to_numpy(np.int64).view(np.uint64), buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                text, first, last, one, two = blocks(*joined_bytes(part.column("text")), length)
                begin = joined_bytes(part.column("text"))[1][text]
                home = ranges.home(_sort_key(one, two))
                yield from _compare(home, buckets, one, two, part.column("key").to_numpy()[text], first - begin, last - begin + length)

    def sort_blocks(table: pa.Table) -> pa.Table:
        found = _passed_on(table)
        table = table.filter(pa.compute.equal(table.column("kind"), COMPARE))
        if table.num_rows:
            here = table.column("bucket")[0].as_py()
            one, two, doc, start, end = _records(table)
            order, again, new = repeats(one, two, doc, start)
            found += _spans(REMOVE, buckets, doc[order[again]], start[order[again]], end[order[again]])
            lead = one[order[new]]  # suffixes that differ: those that share the first token are looked at more closely
            same = lead[1:] == lead[:-1]
            near = np.append(same, False) | np.append(False, same)
            for edge in ranges.ends(here):
                near |= (lead >> np.uint64(24)) == (edge >> np.uint64(24))
            rest = order[new][near]
            found += _spans(REFINE, buckets, doc[rest], start[rest], end[rest])
        return pa.Table.from_batches(found, schema=SCHEMA)

    def strings(docs: pa.Table, spans: pa.Table) -> pa.Table:
        found = _passed_on(spans)
        spans = spans.filter(pa.compute.equal(spans.column("kind"), REFINE))
        if not spans.num_rows or not docs.num_rows:
            return pa.Table.from_batches(found, schema=SCHEMA)
        _, _, doc, start, end = _records(spans)
        order = np.argsort(doc, kind="stable")
        doc, start, end = doc[order], start[order], end[order]
        for batch in docs.to_batches():
            for part in byte_slices(batch, "text"):
                data, offsets = joined_bytes(part.column("text"))
                ids = part.column("key").to_numpy()
                low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
                text = np.repeat(np.arange(len(ids)), high - low)
                if not len(text):
                    continue
                row = np.concatenate([np.arange(a, b) for a, b in zip(low, high) if b > a])
                count = end[row] - start[row] - length + 1
                at = np.repeat(offsets[text] + start[row] - np.cumsum(count) + count, count) + np.arange(count.sum())
                one, half = Ranges(data), length // 2
                ahead, rest = one.of(at, at + half), one.of(at + half, at + length)
                begin = at - np.repeat(offsets[text], count)
                home = (mixed(ahead ^ (rest * np.uint64(0x9E3779B97F4A7C15))) % np.uint64(buckets)).astype(np.int64)
                found += _compare(home, buckets, ahead, rest, np.repeat(ids[text], count), begin, begin + length)
        return pa.Table.from_batches(found, schema=SCHEMA)

    def sort_strings(table: pa.Table) -> pa.Table:
        found = _passed_on(table)
        table = table.filter(pa.compute.equal(table.column("kind"), COMPARE))
        one, two, doc, start, end = _records(table)
        order, again, _ = repeats(one, two, doc, start)
        found += _spans(REMOVE, buckets, doc[order[again]], start[order[again]], end[order[again]])
        return pa.Table.from_batches(found, schema=SCHEMA)

    sorted_blocks = texts.mapInArrow(cut, ROWS).groupBy("bucket").applyInArrow(sort_blocks, ROWS)
    near = texts.groupBy("bucket").cogroup(sorted_blocks.groupBy("bucket")).applyInArrow(strings, ROWS)
    return near.groupBy("bucket").applyInArrow(sort_strings, ROWS)


def _records(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Both tokens, document, start and end of all records of a table."""
    one, two, doc, start, size = unpacked(table, KINDS, planes=True)
    return one, two, doc, start.astype(np.int64), start.astype(np.int64) + size


SCHEMA = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), *((n, pa.binary()) for n in KINDS)])


def _passed_on(table: pa.Table) -> list[pa.RecordBatch]:
    """Spans that are already known to go only pass through a step."""
    return table.filter(pa.compute.equal(table.column("kind"), REMOVE)).select(SCHEMA.names).cast(SCHEMA).to_batches()


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the strings of ``length`` bytes that start earlier in the corpus.

    Earlier means a smaller key, or the same document further ahead. Strings are judged on
    the input, never cross documents, and may overlap. Returns the remaining text in
    ``kept`` (without characters that were cut apart), the SHA-256 of the remaining bytes, and the
    removed spans as byte offsets of the original text. A null text is empty. Keys are unique integers: copies of one row share its result, and rows without
    a key are left out.
    """
    buckets = bucket_count(docs, text)
    texts = text_rows(docs, buckets, key, text)
    spans = repeated_spans(texts, buckets, length, docs.count())

    def cut(docs: pa.Table, spans: pa.Table) -> pa.Table:
        _, _, doc, start, end = _records(spans)
        doc, start, end = merged(doc, start, end)
        rows = []
        for batch in docs.to_batches():
            ids, texts = batch.column("key").to_numpy(), batch.column("text")
            low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
            for i, (a, b) in enumerate(zip(low.tolist(), high.tolist())):
                data, at, kept = texts[i].as_py(), 0, []
                gone = list(zip(start[a:b].tolist(), end[a:b].tolist()))
                for x, y in gone:
                    kept.append(data[at:x])
                    at = y
                rest = b"".join([*kept, data[at:]])
                rows.append((int(ids[i]), len(data), len(data) - len(rest), len(gone), hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore"), [{"start": x, "end": y} for x, y in gone]))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "removed"]
        kinds = [pa.int64()] * 4 + [pa.string(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, list(zip(*rows)) or [[]] * 7, kinds)})

    return texts.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(cut, RESULT)
