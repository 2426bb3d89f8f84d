"""Repeated strings, repeated lines and similar documents against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from fundcast.llm.jaccard_groups import link_documents
from fundcast.llm.line_dedup import remove_repeated_lines
from fundcast.llm.substring_dedup import KeyRanges, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(texts: dict[int, str], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for key, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[key] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return out


def found_repeats(docs, length: int = 100) -> dict[int, tuple]:
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in remove_repeats(docs, length=length).collect()}


def test_repeated_strings(docs, by_id):
    assert found_repeats(docs) == without_repeats(by_id, 100)


def test_repeated_strings_of_few_letters_and_periods(spark):
    pick = random.Random(5)
    texts = {i: "".join(pick.choices("ab", k=pick.choice([0, 99, 100, 101, 400]))) for i in range(20)}
    texts |= {20: "a" * 1000, 21: "ab" * 300, 22: "ba" * 300, 23: "abc" * 50 + texts[3], 24: texts[4][50:] + texts[5][:150], 25: "a" * 100}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found_repeats(docs) == without_repeats(texts, 100)


@pytest.mark.parametrize("buckets", [1, 9, 4097, 50_000])
def test_buckets_stay_small_in_any_corpus(buckets, monkeypatch):
    monkeypatch.setattr("fundcast.llm.substring_dedup.MOST_SPLITTERS", 4096)
    pick = np.random.default_rng(4)
    anchors = lambda n: (pick.random((n, 61)).min(axis=1) * 2.0**64).astype(np.uint64)  # the least of 61 hashes
    common = np.uint64(1 << 60) + pick.integers(0, 1 << 24, 200_000).astype(np.uint64)  # one first token in a sixth of all keys
    ranges = KeyRanges(np.concatenate([anchors(50_000), common[:10_000]]), buckets)
    keys = np.sort(np.concatenate([anchors(1_000_000), common]))
    home = ranges.home(keys)
    assert (np.diff(home) >= 0).all()
    assert np.bincount(home).max() <= 60 + 4 * len(keys) / buckets
    for i in np.flatnonzero(np.diff(home))[:: max(1, buckets // 50)]:
        assert ranges.ends(int(home[i]))[1] > keys[i] and ranges.ends(int(home[i + 1]))[0] <= keys[i + 1]


def test_repeated_strings_in_cut_ranges(docs, by_id, monkeypatch):
    monkeypatch.setattr("fundcast.llm.substring_dedup.MOST_SPLITTERS", 2)
    assert found_repeats(docs) == without_repeats(by_id, 100)


def test_repeated_lines(docs, by_id):
    seen, expected = set(), {}
    for key, text in by_id.items():
        kept = ""
        for line in re.findall(r"[^\n]*\n|[^\n]+$", text):
            words = tuple(re.findall(r"\w+", line.lower()))
            if len(words) < 5 or words not in seen:
                kept += line
            seen.add(words)
        expected[key] = kept
    found = remove_repeated_lines(docs).collect()
    assert len(found) == len(by_id)
    assert {r["doc_id"]: r["text"] or "" for r in found} == expected
    for r in found:
        text = by_id[r["doc_id"]]
        for span in r["removed"]:
            text = text[: span["start"]] + "\0" * (span["end"] - span["start"] + 1) + text[span["end"] + 1 :]
        assert text[: len(by_id[r["doc_id"]])].replace("\0", "") == (r["text"] or "")


def test_passages_inside_lines(spark, docs, by_id):
    passage = "The river rose by two metres overnight. Nobody had seen it as high since the old mill was built. It fell again. People went home."
    texts = {1: f"First we heard {passage} Then came the sun.", 2: f"Own words\nbefore {passage} It fell again. And after it", 3: "It fell again. People went home.", 4: passage.upper()}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in remove_repeated_lines(rows, context=10).collect()}
    assert kept == {
        1: texts[1], 2: "Own words\nbefore The river rose by two metres overnight. It fell again. And after it", 3: texts[3],
        4: "THE RIVER ROSE BY TWO METRES OVERNIGHT. ",
    }
    for r in remove_repeated_lines(docs, context=10).collect():
        at, rest, text = 0, "", by_id[r["doc_id"]]
        for span in r["removed"]:
            part = re.findall(r"\w+", text[span["start"] : span["end"]].lower())
            assert " ".join(part) in " ".join(re.findall(r"\w+", by_id[span["kept_in"]].lower()))
            rest, at = rest + text[at : span["start"]], span["next"]
        assert rest + text[at:] == (r["text"] or "")


def test_lines_without_spaces_between_words(spark):
    line, passage = "昨天晚上河水上涨了两米,村里的老人都很担心", "河水一夜之间上涨了两米没有人见过这样的情景。自从老磨坊建成以后它从来没有这么高过。"
    texts = {1: f"{line}\n首页", 2: f"{line}\n首页", 3: f"我们先听到了别的消息。{passage}然后太阳出来了。", 4: f"这是另外一篇文章的开头。{passage}大家都回家去了。"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(rows).collect()} == texts | {2: "首页"}
    kept = {r["doc_id"]: r["text"] for r in remove_repeated_lines(rows, context=10).collect()}
    assert kept == texts | {2: "首页", 4: texts[4].replace(passage, "")}


def shingles(text: str, width: int) -> set[tuple]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def linked(texts: dict[int, str], width: int, threshold: int) -> dict[int, tuple]:
    sets = {k: shingles(t, width) for k, t in texts.items()}
    root = {k: k for k in texts}
    keys = sorted(texts)
    changed = True
    links = [(a, b) for a in keys for b in keys if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {k: (len(sets[k]), root[k]) for k in keys}


def near_copies(seed: int) -> dict[int, str]:
    """Made-up texts changed in one word after another, so that similarities lie on both sides of the threshold."""
    pick, texts = random.Random(seed), {}
    for family in range(12):
        words = [f"w{pick.randint(0, 10**6)}" for _ in range(pick.choice([3, 8, 20, 45, 130, 600]))]
        for _ in range(12):
            texts[len(texts)] = " ".join(words)
            for _ in range(pick.randint(0, max(1, len(words) // 60))):
                words[pick.randrange(len(words))] = f"x{pick.randint(0, 10**6)}"
            if pick.random() < 0.3:
                words = words + [f"y{pick.randint(0, 10**6)}"]
    return texts


@pytest.mark.parametrize("width, threshold", [(3, 90), (5, 80)])
def test_similar_documents(spark, docs, by_id, width, threshold):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(docs, width, threshold).collect()}
    assert found == linked(by_id, width, threshold)
    texts = near_copies(width)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(rows, width, threshold).collect()}
    expected = linked(texts, width, threshold)
    assert 12 < len({c for _, c in expected.values()}) < len(texts)
    assert found == expected


def test_no_documents(no_docs):
    assert remove_repeats(no_docs).count() == 0
    assert remove_repeated_lines(no_docs).count() == 0
    assert link_documents(no_docs).count() == 0


def test_a_quoted_passage_seldom_joins_documents():
    import numpy as np

    from fundcast.llm.jaccard_groups import part_signs

    dice = np.random.default_rng(1)
    shingles = lambda n: dice.integers(0, 2**63, n, dtype=np.uint64)
    for size in (1000, 3000):
        passage = shingles(46)
        sets = [np.unique(np.append(passage, shingles(int(size * dice.uniform(0.8, 1.2))))) for _ in range(60)]
        near = np.unique(np.append(sets[0][: -len(sets[0]) // 20], shingles(len(sets[0]) // 20)))
        sign, owner = part_signs(np.concatenate([*sets, near]), np.cumsum([0, *map(len, sets), len(near)]), 80, np.zeros(0, np.uint64))
        own = [set(sign[owner == i].tolist()) for i in range(61)]
        met = sum(bool(own[i] & own[j]) for i in range(60) for j in range(i))
        assert met < 0.1 * 60 * 59 / 2 and own[0] & own[60]
