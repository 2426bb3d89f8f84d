"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fundcast.llm import lexical_search
from fundcast.llm.lexical_search import index_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    counts = [(key, Counter(TERM.findall((text or "").translate(LOWER)))) for key, text in docs if key is not None]
    counts = [(key, c) for key, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in set(queries):
        terms = set(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for key, c in counts:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            scores += [(-score, key)] * (score > 0)
        out |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture
def small_segments(monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 2000)
    monkeypatch.setattr(lexical_search, "PAIRED", 6)


@pytest.mark.parametrize("k", [1, 10])
def test_equals_scoring_everything(spark, small_segments, k):
    dice = random.Random(k)
    words = ["the", "THE", "of", "a", "ñandú", "漢字", "x1", "über", *(f"w{i}" for i in range(60))]
    text = lambda n: "".join(dice.choice(words[: dice.choice([5, 20, 68])]) + dice.choice([" ", "-", ".\n", "_"]) for _ in range(n))
    docs = [(i, text(dice.randrange(1, 60))) for i in range(700)]
    docs += [(900 + i, docs[i % 3][1]) for i in range(30)] + [(1000, None), (1001, ""), (1002, "?! -"), (1003, text(20_000)), (None, "the of a")]
    queries = [(i, text(dice.randrange(1, 25))) for i in range(40)] + [(50, None), (51, "--"), (52, "unknown words"), (3, "the"), (60, "the"), (60, "the")]
    queries = [q for q in queries if q[0] != 3]
    dice.shuffle(docs)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    found = search(index_documents(frame), spark.createDataFrame(queries, "item_id long, text string"), k).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == ranked(docs, queries, k)


def test_no_documents_or_queries(spark, no_docs):
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(index_documents(no_docs), asked).count() == 0
    assert search(index_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string")), asked.limit(0)).count() == 0


def test_bounds_hold_and_pairs_tighten_them():
    import pyarrow as pa

    dice = np.random.default_rng(4)
    texts = [" ".join(f"t{min(int(x), 30)}" for x in dice.zipf(1.3, dice.integers(1, 50))) for _ in range(400)]
    columns = lexical_search._packed(pa.RecordBatch.from_pydict({"key": np.arange(400), "text": pa.array([t.encode() for t in texts], pa.binary())}))
    columns = {name: columns[name].astype(kind) for name, kind in lexical_search.COLUMNS.items()}
    terms = columns["terms"]
    segment = lexical_search.Segment(columns, lexical_search.Statistics(400, int(columns["sizes"].sum()), terms, np.arange(5, 5 + len(terms))))
    for _ in range(50):
        asked = dice.permutation(len(terms))[:8]
        bounds, total, tighter = segment.bounds(asked), np.zeros(400, np.int64), 0
        for i, term in enumerate(asked):
            members, scores = segment.list_of(term)
            total[members] += scores
            assert total.max() <= bounds[i + 1] <= segment.most[asked[: i + 1]].sum()
        tighter += bounds[-1] < segment.most[asked].sum()
        assert tighter
