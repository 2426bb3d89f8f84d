"""Runs of words against a search through all periods."""

from __future__ import annotations

import random

import pytest

from fundcast.llm.word_runs import find_runs, text_runs


def all_runs(x: list[bytes], shortest: int, times: int) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(x) // times + 1):
        start = 0
        while start + q < len(x):
            end = start
            while end + q < len(x) and x[end] == x[end + q]:
                end += 1
            part = x[start : end + q]
            smaller = any(part[p:] == part[: len(part) - p] for p in range(1, q))
            if len(part) >= max(shortest, times * q) and end > start and not smaller:
                found.append((start, len(part), q))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest, times", [(24, 3), (9, 3), (4, 2), (12, 2), (40, 5)])
def test_all_runs_are_found(shortest, times):
    dice, total = random.Random(shortest), 0
    for _ in range(500):
        words = [b"%d" % dice.randrange(dice.choice([1, 2, 3, 9])) for _ in range(dice.randrange(70))]
        for _ in range(dice.randrange(3)):
            block = [b"%d" % dice.randrange(5) for _ in range(dice.randrange(1, 14))]
            at = dice.randrange(len(words) + 1)
            words[at:at] = (block * 12)[: dice.randrange(90)]
        runs = text_runs(words, shortest, times)
        assert runs == all_runs(words, shortest, times)
        total += len(runs)
    assert total > 100


def test_texts_and_odd_rows(spark):
    chant = "go team " * 20
    rows = [(1, f"Now: {chant}and home", "a"), (1, f"Now: {chant}and home", "a"), (2, None, "b"), (None, " \n\t ", "c"), (3, "one\u00a0word " * 23 + "end", "d"),
            (4, "x\u00a0y " * 24, None), (5, " ".join(map(str, range(90_000))) + " 89999" * 30_000, "e")]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    got = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"]) for r in found}
    assert len(found) == len(rows)
    assert got[1] == ([(1, 40, 2)], "Now: go team and home")
    assert got[2] == got[None] == ([], "")
    assert got[3] == ([(0, 46, 2)], "one\u00a0word end") or got[3][0] == []
    assert got[4] == ([(0, 24, 1)], "x\u00a0y")
    assert got[5][0] == [(89_999, 30_001, 1)]
    with pytest.raises(ValueError):
        find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"), times=1)
