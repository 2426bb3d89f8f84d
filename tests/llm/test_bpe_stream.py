"""Streamed encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from fundcast.llm import bpe_stream
from fundcast.llm.jobs import tokenizer_file

PARTS = ["the", " and", "ing", "'s", "'ll", "'", "!?", "123 ", "ñ", "é", "漢字", "😀", "\n", "\t ", "   ", "<|endoftext|>", "<|endof", "aaaa", "\0", " ", "Catholicism"]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    found = Tokenizer.from_file(path)
    return lambda text: found.encode(text, add_special_tokens=False).ids, lambda ids: found.decode(ids, skip_special_tokens=False)


def test_any_cut_gives_the_same_ids(path, library):
    v, dice = bpe_stream.vocabulary(path), random.Random(8)
    runs = ["etaoinshrdlu", "!'?.-s", " ", " \n", "0123456789", "é漢"]
    for _ in range(300):
        text = "".join(dice.choice(PARTS) for _ in range(dice.randrange(40)))
        if dice.random() < 0.5:  # a piece much longer than the window
            letters = dice.choice(runs)
            text += "".join(dice.choice(letters) for _ in range(dice.randrange(4000))) + dice.choice(PARTS)
        encoder, ids, at = bpe_stream.Encoder(v), [], 0
        while at < len(text):
            step = dice.randrange(1, 900)
            ids += encoder.feed(text[at : at + step])
            at += step
            assert len(encoder.held) + len(encoder.begun) < 6 * v.window  # whatever has been read
        ids += encoder.feed("", True)
        assert ids == library[0](text)
        decoder = bpe_stream.Decoder(v)
        assert "".join(decoder.feed([i]) for i in ids) + decoder.feed([], True) == text


def test_broken_bytes_decode_as_in_the_library(path, library):
    v, dice = bpe_stream.vocabulary(path), random.Random(9)
    for _ in range(300):
        ids = [dice.randrange(50_257) for _ in range(dice.randrange(20))]
        assert bpe_stream.Decoder(v).feed(ids, True) == library[1](ids)


def test_lookahead_of_a_small_merge_list():
    # a=0 b=1 c=2: "bc" first, then "ab", then "a" with "ab": whether c follows can be felt three letters back.
    assert bpe_stream.sufficient_lookahead([(1, 2, 3), (0, 1, 4), (0, 4, 5)], [1, 1, 1, 2, 2, 3]) == 3
    assert bpe_stream.sufficient_lookahead([(0, 1, 3)], [1, 1, 1, 2]) == 1


def test_whole_table_and_odd_rows(spark, path, library):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, None, "y"), (None, "", None), (3, "word " * 30_000 + "<|endoftext|>" + "x" * 100_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = bpe_stream.decoded(bpe_stream.encoded(docs, path), path).collect()
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in found)) == sorted((r[0] or 0, r[1] or "") for r in rows)
    assert all(r["ids"] == library[0](r["text"]) for r in found)
    assert bpe_stream.encoded(docs.limit(0), path).count() == 0


def test_round_trip_digests(spark, sf0001, path, library):
    from fundcast.llm.jobs import documents, streamed_tokens

    texts = {r["doc_id"]: r["text"] or "" for r in documents(spark, sf0001).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in streamed_tokens(spark, sf0001).collect():
        text = texts.pop(row["doc_id"])
        ids = library[0](text)
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(text))
    assert not texts
