"""Stretches of a text that repeat with a period, such as a sentence said over and over.

The suffix automaton of the words so far knows every sequence of words that has occurred. Its suffix links form a
tree: the path from the state of the text read so far to the root holds all its suffixes. Each state remembers
where its sequences ended last. Reading one more word recolours that path, as the access
operation of a link-cut tree does, segment by segment. A segment last seen ``d`` words ago whose longest suffix has
at least ``d`` words is a square; as far as that suffix reaches back, the text has period ``d``. Squares that
go on from word to word are one run. As the tree is built first, its paths are kept as stacks of coloured
segments on fixed heavy paths, and not in splay trees.

Only parts of a text whose word sequences recur at short distance, often enough for a run, are read this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.rolling import byte_slices

FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repetitive_parts(words: np.ndarray, shortest: int, times: int) -> list[tuple[int, int]]:
    """Ranges of word numbers that hold every run of at least ``shortest`` words and ``times`` periods, widened to hold it whole.

    All sequences of a few words in a run, but for those of its first period, have occurred at most a period earlier. The number
    of such sequences in a row limits the period, so sequences that recur further apart don't count.
    """
    after_first = shortest - shortest // times  # words of a run after its first period, at least
    width = max(1, after_first // 2)
    count = len(words) - width + 1
    if len(words) < shortest:
        return []
    gram = np.zeros(count, np.uint64)
    for i in range(width):
        gram = gram * FACTOR + words[i : i + count]
    order = np.argsort(gram, kind="stable")
    same = gram[order[1:]] == gram[order[:-1]]
    distance = np.full(count, len(words))
    distance[order[1:][same]] = (order[1:] - order[:-1])[same]
    active = distance < len(words)
    while True:
        edge = np.diff(np.concatenate([[0], active.view(np.int8), [0]]))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        longest = (end - begin + width - 1) // (times - 1)  # period
        limit = np.repeat(np.where(end - begin + width - 1 >= after_first, longest, 0), end - begin)
        at = np.flatnonzero(active)
        off = at[distance[at] > limit]
        if not len(off):
            break
        active[off] = False
    parts: list[tuple[int, int]] = []
    for a, b in zip(np.maximum(begin - longest, 0).tolist(), (end + width - 1).tolist()):
        if parts and a <= parts[-1][1]:
            a, last = min(a, parts[-1][0]), parts.pop()[1]
            b = max(b, last)
            while parts and a <= parts[-1][1]:
                a = min(a, parts.pop()[0])
        parts.append((a, b))
    return parts


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """For each state the length of its longest sequence and its suffix link, and the state of each beginning of the text."""
    length, link, following, whole = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        following.append({})
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at >= 0:
            target = following[at][word]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                following.append(following[target].copy())
                link[target] = link[new] = copy
                while at >= 0 and following[at].get(word) == target:
                    following[at][word] = copy
                    at = link[at]
        last = new
        whole.append(new)
    return length, link, whole


def heavy_heads(length: list[int], link: list[int]) -> list[int]:
    """The top of each state's heavy path: a state continues its parent's path if its subtree is the largest there."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(order[1:]):
        parent = link[state]
        size[parent] += size[state]
        if not heavy[parent] or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    head = list(range(len(length)))
    for state in order[1:]:
        if heavy[link[state]] == state and link[state]:
            head[state] = head[link[state]]
    return head


def runs_of(words: list[int], shortest: int, times: int) -> list[tuple[int, int, int]]:
    """All (start, length, period) of runs with at least ``shortest`` words and ``times`` periods."""
    length, link, whole = suffix_automaton(words)
    head = heavy_heads(length, link)
    segments: list[list[tuple[int, int]]] = [[] for _ in length]  # by head: (longest sequence, where it ended last), the top last
    ends: dict[tuple[int, int], int] = {}
    for now, state in enumerate(whole):
        seen = -1
        while state > 0:
            top, reach = head[state], length[state]
            path, passed = segments[top], []
            while path and path[-1][0] <= reach:
                passed.append(path.pop())
            if path and (not passed or passed[-1][0] < reach):
                passed.append((reach, path[-1][1]))  # the lower end of this segment keeps its colour
            path.append((reach, now))
            for suffix, before in reversed(passed):  # longer suffixes first; they ended longer ago
                if before != seen:
                    seen = before
                    period, start = now - before, before - suffix + 1
                    if suffix >= period and now - start + 1 >= max(shortest, times * period):
                        ends[start, period] = now
            state = link[top]
    return [(start, end - start + 1, period) for (start, period), end in ends.items()]


def text_runs(words: list[bytes], shortest: int, times: int) -> list[tuple[int, int, int]]:
    """The runs of a text's words, by start and period."""
    if len(words) < shortest:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found = []
    for begin, end in repetitive_parts(hashes, shortest, times):
        number: dict[bytes, int] = {}
        part = [number.setdefault(word, len(number)) for word in words[begin:end]]
        found += [(begin + start, length, period) for start, length, period in runs_of(part, shortest, times)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside runs and those of each run's first period, joined by blanks."""
    if not runs:
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()])


def find_runs(docs: DataFrame, shortest: int = 24, times: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its ``runs`` (start, length, period), counted in words from 0, and the ``collapsed`` text that says each once.

    A run is a stretch of at least ``shortest`` words and ``times`` (2 or more) periods, with the smallest period it has, that no
    neighbouring word continues. Runs can overlap. Words are what lies between ASCII white space. Texts that are
    null or have no words have no runs and collapse to an empty text. Other columns than ``key`` are left out.
    Memory grows with the words of one text's repetitive part, a few hundred bytes each.
    """
    if times < 2 or shortest < 2 * times:
        raise ValueError("a run has at least two periods and twice as many words as periods")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                runs, texts = [], []
                for value in part.column("text"):
                    words = value.as_py().split()  # bytes part at ASCII white space only
                    own = text_runs(words, shortest, times)
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                    texts.append(collapsed(words, own).decode())
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(runs, RUNS), pa.array(texts, pa.string())], ["key", "runs", "collapsed"])

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("text"))
    types = f"key {rows.schema['key'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(search, types).withColumnRenamed("key", key)
