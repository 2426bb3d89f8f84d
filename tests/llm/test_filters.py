"""Quality rules, URL verdicts, fingerprints, toxicity scores and the source mix."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundcast.llm import jobs, toxicity
from fundcast.llm.fingerprints import changed_passages, digests, fingerprinted
from fundcast.llm.mixing import mix, targets
from fundcast.llm.rule_ledger import BASE, POLICIES, RULES, ablations, judged, ledger
from fundcast.llm.url_filter import Rule, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdicts(docs, by_id):
    rows = {r["doc_id"]: r for r in judged(docs, version=2).collect()}
    assert rows.keys() == by_id.keys()
    for key, text in by_id.items():
        r, (n, chars, symbols, lines, repeated) = rows[key], measures(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (n, chars, symbols, lines, repeated)
        assert r["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert not (r["kept"] and r["base_failed"])
    assert any(r["kept"] for r in rows.values())


def test_ablations_count_what_one_rule_alone_rejects(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,), (8,)], "failures long")
    found = {r["rule"]: (r["failed"], r["only"]) for r in ablations(rows, BASE).collect()}
    assert found == {"few_words": (3, 2), "repeated_windows": (2, 1)}
    assert set(POLICIES[1]) <= set(RULES)


def test_url_verdicts(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "https://WWW.Example.NET/en/a?b#c": ("www.example.net", "/en/a", "example.net/en/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "x://casino-one.org/fr/1": ("casino-one.org", "/fr/1", "org/fr/", "allow"),
        "x://casino-one.org/en://y": ("casino-one.org", "/en://y", None, "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://a.org?x=/fr/": ("a.org", "", None, "allow"),
        "http://a.org/p\nq": ("a.org", "/p\nq", None, "allow"),
    }
    urls = list(cases)
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    found = judge(pages, rules, ("casino",)).collect()
    assert len(found) == 2 * len(urls)
    assert all(tuple(r)[1:] == cases[urls[r["page_id"] % len(urls)]] for r in found)
    assert judge(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("most_bits", [1 << 27, 600])
def test_blocked_hosts_match_a_plain_set(spark, most_bits):
    pick = random.Random(9)  # the hosts are made up
    hosts = [".".join(pick.choice(["a", "b", "ads", "shop", "x-y"]) + str(pick.randrange(6)) for _ in range(pick.randint(1, 4))) for _ in range(1500)]
    blocked = {*pick.sample(hosts, 60), *("b%d.a%d" % (i, i) for i in range(6)), "unseen.example"}
    rules = [Rule("allow", "a1", "/ok"), Rule("block", "shop2", "/")]
    pages = [(i, f"http://{h.upper() if i % 3 else h}/{pick.choice(['ok', 'no'])}") for i, h in enumerate(hosts + hosts[:400])] + [(-1, None), (-1, "none")]
    table = spark.createDataFrame([(h.title(),) for h in blocked] * 2 + [(None,), ("",)], "host string")
    found = judge(spark.createDataFrame(pages, "page_id long, url string"), rules, blocked=table, most_bits=most_bits).collect()
    assert len(found) == len(pages)
    for row in found:
        parts = row["host"].split(".")
        listed = any(".".join(parts[i:]) in blocked for i in range(len(parts)))
        expected = {"a1/ok": "allow", "shop2/": "block", None: "block" if listed else "allow"}[row["rule"]]
        assert row["verdict"] == expected, row
    assert 100 < sum(r["verdict"] == "block" and r["rule"] is None for r in found) < 1500


def test_fingerprints_tell_small_from_large_edits(spark, docs):
    line = lambda i: f"This is passage number {i} of a text."
    one = "\n".join(map(line, range(60)))
    versions = {"same": (one, one), "edited": (one, one.replace(line(3), "Something else.")), "other": (one, "\n".join(map(line, range(100, 160)))), "none": (None, ""), "gone": (one, None)}
    rows = spark.createDataFrame([(k, *v) for k, v in versions.items()], "name string, text string, second string")
    found = {r["name"]: r for r in fingerprinted(rows, ["text", "second"]).collect()}
    near = {k: r["second_near"] for k, r in found.items()}
    assert near["same"] == near["none"] == 1 and near["edited"] == pytest.approx(59 / 61)
    assert near["other"] < 0.3 and near["gone"] == 0
    assert found["same"]["text_print"] == found["same"]["second_print"] != found["edited"]["second_print"]
    assert fingerprinted(docs.withColumn("second", F.reverse("text")), ["text", "second"]).where("second_near between 0 and 1").count() == docs.count()


@pytest.mark.parametrize("count", [300, 10_000])
def test_fingerprints_of_long_edited_texts(spark, count):
    line = lambda i: f"This is passage number {i} of a long text."
    kept, old, new = (list(map(line, part)) for part in (range(count * 3 // 4), range(count, count * 5 // 4), range(2 * count, count * 9 // 4)))
    rows = spark.createDataFrame([("\n".join(kept + old), "\n".join(kept + new), "\n".join(new))], "text string, edited string, other string")
    found = fingerprinted(rows, ["text", "edited", "other"]).first()
    assert found["edited_near"] == pytest.approx(3 / 5) and found["other_near"] == 0


def test_changed_passages_are_named(spark):
    line = lambda i: f"This is passage number {i}."
    lines = lambda *parts: "\n".join(line(i) for part in parts for i in part)
    cases = [(lines(range(n)), lines(range(k, n + m)), lines(range(k)), lines(range(n, n + m))) for n, k, m in [(5, 0, 0), (5, 1, 2), (900, 3, 0), (3000, 900, 1200), (0, 0, 40)]]
    rows = spark.createDataFrame([*cases, (None, "One. Two.", None, "One. Two.")], "one string, two string, removed string, added string")
    for r in rows.select(changed_passages(F.col("one"), F.col("two")).alias("found"), digests(F.col("removed")), digests(F.col("added"))).collect():
        assert (r["found"]["removed"], r["found"]["added"]) == (r[1], r[2])


def test_toxicity_on_held_out_labels(spark, sf001, docs, no_docs):
    scores = jobs.toxicity_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic is not null")
    rows = scores.where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    right = sum(r["toxic"] == r["predicted"] == 1 for r in rows)
    assert right >= 0.8 * sum(r["toxic"] for r in rows) and right >= 0.8 * sum(r["predicted"] for r in rows)
    none = toxicity.fit(no_docs, labels)
    assert none.score(docs).where("score between 0 and 0.3").count() == docs.count()
    assert none.clean(docs, 0.3).count() == docs.count() and none.score(no_docs).count() == 0


def test_targets_share_what_full_sources_leave():
    found = targets({"a": 100, "b": 1000, None: 1000}, (5, 2, 1), 1.5, 2.0)
    assert found["a"] == 200 and found["b"] == pytest.approx(2 * 2950 / 3) and found[None] == pytest.approx(2950 / 3)
    assert targets({}, (1,), 1.5, 2.0) == {}


def test_mix_comes_near_its_targets(spark, docs, no_docs):
    rows = [(i, "w " * (i * i % 300), "abc"[i % 3]) for i in range(9000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for table, room in ((docs, 3200), (many, 2)):  # half of the longest text, where a source has few
        found = mix(table).collect()
        assert len(found) == table.count() and set(found) == set(mix(table).collect())
        for source in {r["source"] for r in found}:
            own = [r for r in found if r["source"] == source]
            assert all(0 <= r["taken"] <= 2 * r["size"] and r["source_size"] == sum(x["size"] for x in own) for r in own)
            assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= room
    assert mix(no_docs).count() == 0


def test_ledger_of_no_documents(no_docs):
    assert ledger(no_docs).count() == 0
