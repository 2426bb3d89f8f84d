"""Hashes of any byte range of a buffer in constant time each, vectorised.

A range's hash is a polynomial in a fixed odd base modulo 2**64 over random byte
codes; prefix sums give every range by one subtraction and one product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
CODES = np.random.Generator(np.random.PCG64(20_011)).integers(1, 2**64, (2, 256), dtype=np.uint64) | np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes over all positions."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    have = _powers.get(which)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 20)
        made = []
        for base in (BASES[which], pow(BASES[which], -1, 2**64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        have = (made[0], made[1])
        if size <= 1 << 23:  # longer buffers hold one very long text; their tables are not kept
            _powers[which] = have
    return have


class Ranges:
    """Range hashes over one buffer of bytes."""

    def __init__(self, data: np.ndarray, which: int = 0):
        ahead, self.back = powers(len(data) + 1, which)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[which][data] * ahead[: len(data)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of each range of ``length`` bytes, by its start."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.zeros(0, np.uint64)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column in one buffer without copying, and where each row begins."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    ends = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if len(ends) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def byte_slices(batch: pa.RecordBatch, column: str, most: int = 1 << 19):
    """Parts of a batch whose texts hold at most ``most`` bytes together, or one longer text."""
    where = batch.schema.get_field_index(column)
    lengths = np.diff(joined_bytes(batch.column(where))[1])
    start = held = 0
    for i, n in enumerate(lengths):
        if i > start and held + n > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < len(lengths):
        yield batch.slice(start)
