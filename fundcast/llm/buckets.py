"""Rows that travel between tasks as packed arrays.

Operators that compare hundreds of small records per document pack the records that go
to one bucket into a single row of binary columns, and unpack them with no work per
record. A bucket is a bounded share of the data, so one task can hold it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: UTF-8 bytes of text for each bucket.
BUCKET_BYTES = 8_000_000


def bucket_count(docs: DataFrame, text: str) -> int:
    """Buckets for a corpus, so that each holds about BUCKET_BYTES of its text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(8, math.ceil(size / BUCKET_BYTES)) | 1  # odd, so that regular ids spread over all


def text_rows(docs: DataFrame, buckets: int, key: str, text: str) -> DataFrame:
    """Documents as (bucket, key, text bytes); a null text is empty, rows without a key are left out."""
    return docs.where(F.col(key).isNotNull()).select(
        F.pmod(F.col(key).cast("long"), F.lit(buckets)).cast("int").alias("bucket"),
        F.col(key).cast("long").alias("key"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
    )


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray], planes: bool = False, **fixed: int) -> Iterator[pa.RecordBatch]:
    """The records of each bucket as one row; ``fixed`` columns have one value in all rows.

    With ``planes`` the first bytes of all numbers come first, then the second bytes and so on, so
    that shuffle compression removes the zeros of small numbers.
    """
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cut = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    ends = np.append(cut[1:], len(bucket))
    out = {"bucket": pa.array(bucket[cut], pa.int32())}
    out |= {k: pa.array(np.full(len(cut), v), pa.int32()) for k, v in fixed.items()}
    for name, values in columns.items():
        values = values[order]
        if planes and values.ndim == 1:
            values = values.view(np.uint8).reshape(len(values), -1)
            out[name] = pa.array([values[a:b].T.tobytes() for a, b in zip(cut, ends)], pa.binary())
        else:
            out[name] = pa.array([values[a:b].tobytes() for a, b in zip(cut, ends)], pa.binary())
    yield pa.RecordBatch.from_pydict(out)


def unpacked(table: pa.Table, kinds: dict[str, str], planes: bool = False) -> list[np.ndarray]:
    """The records of all rows of a table, as one array for each column."""
    if planes:
        rows = lambda name, kind: (np.frombuffer(x, np.uint8).reshape(np.dtype(kind).itemsize, -1).T for x in table.column(name).to_pylist())
        return [np.concatenate([np.zeros((0, np.dtype(k).itemsize), np.uint8), *rows(n, k)]).view(k).ravel() for n, k in kinds.items()]
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in kinds.items()]


def order_by(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Multikey sort: by the first key, then only runs of equal first keys by the second; otherwise stable."""
    order = np.argsort(first, kind="stable")
    ranked = first[order]
    same = ranked[1:] == ranked[:-1]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    if len(tied):
        run = np.cumsum(np.append(True, ~same))[tied]
        order[tied] = order[tied][np.lexsort((second[order[tied]], run))]
    return order
