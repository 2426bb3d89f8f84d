"""Token ids of a corpus in binary shards, with constant-time access by document key.

A shard is one file: a JSON header line, then the raw ids of its documents in
ascending key order, then the index. The index is a minimal perfect hash over the
shard's keys: each key hashes into a bit table, keys that collide move on to the next
and smaller table, and a key's rank among the set bits is its slot. A slot holds the
document's place in the ids and a fingerprint of its key, which turns away keys that
the shard does not hold. Shards are numbered in key order, and the folder's list of shards
says which keys each one spans, so that a document's ids are read without the rest.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm.encoding import encoder
from fundcast.llm.rolling import byte_slices, mixed

#: Bits of a table for each key that is still without a slot.
BITS_PER_KEY = 2
SHARD = "shard long, file string, documents long, ids long, first_key long, last_key long"
#: The file that lists the shards of a folder.
LIST = "shards.json"
FOUND = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mixed(keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys: every key has its own slot in 0..n-1."""

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables
        self.before = np.cumsum([0, *(int(t.sum()) for t in tables)])
        self.ranks = [np.cumsum(t) - t for t in tables]

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        tables, left = [], np.unique(keys)
        while len(left):
            at = _hash(left, len(tables)) % np.uint64(len(left) * BITS_PER_KEY)
            hits = np.bincount(at.astype(np.int64), minlength=len(left) * BITS_PER_KEY)
            tables.append(hits == 1)
            left = left[hits[at.astype(np.int64)] > 1]
        return cls(tables)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not built in gets any slot, or -1."""
        out = np.full(len(keys), -1, np.int64)
        for level, table in enumerate(self.tables):
            open_ = np.flatnonzero(out < 0)
            at = (_hash(keys[open_], level) % np.uint64(len(table))).astype(np.int64)
            hit = table[at]
            out[open_[hit]] = self.before[level] + self.ranks[level][at[hit]]
        return out


def _arrays(parts: list, data: bytes, at: int = 0) -> dict[str, np.ndarray]:
    found = {}
    for name, kind, count in parts:
        found[name] = np.frombuffer(data, kind, count, at)
        at += found[name].nbytes
    return found


class Index:
    """Where a shard holds each document's ids."""

    def __init__(self, parts: dict[str, np.ndarray], sizes: list[int]):
        self.places, self.lengths, self.prints = parts["places"], parts["lengths"], parts["prints"]
        bits, tables, at = np.unpackbits(parts["tables"]).astype(bool), [], 0
        for size in sizes:
            tables.append(bits[at : at + size])
            at += size
        self.hash = PerfectHash(tables)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key's ids begin in the shard and how many there are; -1 and 0 for keys it does not hold."""
        if not len(self.prints):
            return np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        slot = self.hash.slots(keys)
        held = (slot >= 0) & (self.prints[slot] == (_hash(keys, 99) >> np.uint64(32)))
        return np.where(held, self.places[slot], -1), np.where(held, self.lengths[slot], 0)


class Shard(Index):
    """One shard in memory, read from its bytes."""

    def __init__(self, data: bytes):
        end = data.index(b"\n")
        self.header = json.loads(data[:end])
        parts = _arrays(self.header["parts"], data, end + 1)
        self.ids, self.keys = parts["ids"], parts["keys"]
        super().__init__(parts, self.header["tables"])


class StoredShard:
    """One shard in its file: the index is read once, ids only where they are asked for."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.store, self.path = store, path
        with store.open_input_file(path) as f:
            head = b""
            while b"\n" not in head:
                head += f.read(4096)
            self.begin = head.index(b"\n") + 1
            header = json.loads(head[: self.begin])
            (_, kind, ids), (_, key_kind, keys), *parts = header["parts"]
            self.kind = np.dtype(kind)
            f.seek(self.begin + ids * self.kind.itemsize + keys * np.dtype(key_kind).itemsize)
            self.index = Index(_arrays(parts, f.read()), header["tables"])

    def ids(self, key: int) -> np.ndarray | None:
        (place,), (count,) = self.index.find(np.array([key], np.int64))
        if place < 0:
            return None
        with self.store.open_input_file(self.path) as f:
            f.seek(self.begin + int(place) * self.kind.itemsize)
            return np.frombuffer(f.read(int(count) * self.kind.itemsize), self.kind)


class TokenStore:
    """The ids of single documents, by key, from a folder that ``token_index`` wrote."""

    def __init__(self, folder: str):
        self.store, self.path = fs.FileSystem.from_uri(_address(folder))
        with self.store.open_input_file(f"{self.path}/{LIST}") as f:
            self.shards = json.loads(f.read())
        self.firsts, self.opened = [s["first_key"] for s in self.shards], {}

    def ids(self, key: int) -> np.ndarray | None:
        """The document's ids with the one that ends it, or None for a key that the folder doesn't hold."""
        at = bisect_right(self.firsts, key) - 1
        if at < 0 or key > self.shards[at]["last_key"]:
            return None
        if at not in self.opened:
            self.opened[at] = StoredShard(self.store, f"{self.path}/{self.shards[at]['file']}")
        return self.opened[at].ids(key)


def shard_bytes(ids: np.ndarray, keys: np.ndarray, places: np.ndarray) -> bytes:
    """A shard file. ``places`` says where each key's ids begin; of a repeated key the index holds the first."""
    distinct, first = np.unique(keys, return_index=True)
    lengths = np.diff(np.append(places, len(ids)))
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    in_slots = np.empty(len(distinct), np.int64)
    in_slots[slots] = first
    parts = {
        "ids": ids, "keys": keys.astype("<i8"), "places": places[in_slots].astype("<i8"), "lengths": lengths[in_slots].astype("<i8"),
        "prints": (_hash(keys[in_slots], 99) >> np.uint64(32)).astype("<u4"),
        "tables": np.packbits(np.concatenate([np.zeros(0, bool), *index.tables])),
    }
    header = {"parts": [[k, v.dtype.str, len(v)] for k, v in parts.items()], "tables": [len(t) for t in index.tables]}
    return b"".join([json.dumps(header).encode(), b"\n", *(np.ascontiguousarray(v).tobytes() for v in parts.values())])


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and write the shards under ``folder``; one row per shard.

    Each document ends with ``end_id``; a null or empty text has that id alone. Rows
    without a key are left out, as nothing could find them. Repeated keys all keep
    their ids in the file, and the index finds the first. ``folder`` is any
    address that Arrow's file systems open. A task that runs again writes the same file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), None
        ids, keys, lengths = [], [], []
        for batch in batches:
            for part in byte_slices(batch, "text"):
                found, begin = encode.encode(part.column(1))
                end = np.array([end_id], found.dtype)
                ids.append(np.insert(found, begin[1:], end))
                lengths.append(np.diff(begin) + 1)
                keys.append(part.column(0).to_numpy())
        if not keys:
            return
        number = TaskContext.get().partitionId()
        sizes, all_ids, all_keys = np.concatenate(lengths), np.concatenate(ids), np.concatenate(keys)
        name = f"shard-{number:06d}.ids"
        data = shard_bytes(all_ids, all_keys, np.cumsum(sizes) - sizes)
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        attempt = f"{path}/_{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(attempt) as out:
            out.write(data)
        store.move(attempt, f"{path}/{name}")
        yield pa.RecordBatch.from_pydict({
            "shard": [number], "file": [name], "documents": [len(sizes)], "ids": [len(all_ids)], "first_key": all_keys[:1], "last_key": all_keys[-1:],
        })

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    return rows.where("key is not null").repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, SHARD)


def read_shards(spark: SparkSession, folder: str, shards: list) -> DataFrame:
    """Every document of the shards, found through the index: its place in the corpus, length and checksum.

    ``shards`` are the rows that ``write_shards`` returned, one for each file.
    """
    shards = sorted(shards, key=lambda s: s["shard"])
    starts = np.cumsum([0, *(s["ids"] for s in shards)]).tolist()
    files = [(i, s["file"], starts[i]) for i, s in enumerate(shards)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as f:
                    shard = Shard(f.read())
                places, lengths = shard.find(shard.keys)
                wide = shard.ids.astype("<u4")
                crcs = [zlib.crc32(wide[a : a + n]) for a, n in zip(places.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": shard.keys, "start": places + row["start"], "n_tokens": lengths, "ids_crc32": pa.array(crcs, pa.int64()),
                })

    if not files:
        return spark.createDataFrame([], FOUND)
    table = spark.createDataFrame(files, "part int, file string, start long")
    return table.repartition(len(files), "part").mapInArrow(read, FOUND)


def _address(folder: str) -> str:
    """The full address of a folder; one without a scheme lies on the session's own file system, as for Spark's writers."""
    if "://" in folder:
        return folder
    spark = SparkSession.active()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def token_index(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the corpus as indexed shards with their list, and return what the files hold per document."""
    folder = _address(folder)
    shards = sorted(write_shards(docs, folder, tokenizer, end_id).collect(), key=lambda s: s["shard"])
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{LIST}") as out:
        out.write(json.dumps([s.asDict() for s in shards]).encode())
    return read_shards(docs.sparkSession, folder, shards)
