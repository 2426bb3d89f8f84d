"""Token shards and packing against the tokenizer itself."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundcast.llm.packing import pack
from fundcast.llm.token_index import PerfectHash, Shard, TokenStore, shard_bytes, token_index


def plain_ids(path: str, texts: dict[int, str], end_id: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return {k: [*tokenizer.encode(t, add_special_tokens=False).ids, end_id] for k, t in texts.items()}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_files_hold_every_document_in_key_order(docs, by_id, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    expected, at = {}, 0
    for key, ids in plain_ids(path, by_id, 2).items():
        expected[key] = (at, len(ids), crc(ids))
        at += len(ids)
    found = token_index(docs, str(tmp_path / "ids"), path, end_id=2).collect()
    assert len(found) == len(by_id)
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in found} == expected


def test_ids_of_single_documents(spark, docs, by_id, no_docs, tokenizer_dir, tmp_path):
    path, folder = f"{tokenizer_dir}/word_bpe_49k.json", str(tmp_path / "ids")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several shards, though they are small
    try:
        token_index(docs, folder, path, end_id=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    store = TokenStore(folder)
    assert len(store.shards) > 1
    for key, ids in plain_ids(path, by_id, 2).items():
        assert store.ids(key).tolist() == ids
        assert store.ids(key + 1) is None
    assert store.ids(min(by_id) - 1) is None
    token_index(no_docs, str(tmp_path / "none"), path, end_id=2)
    assert TokenStore(str(tmp_path / "none")).ids(1) is None


def test_index_finds_its_keys_and_turns_others_away():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))
    lengths = np.arange(len(keys)) % 5
    shard = Shard(shard_bytes(np.arange(lengths.sum(), dtype="<u2"), keys, np.cumsum(lengths) - lengths))
    places, counts = shard.find(keys)
    assert (counts == lengths).all() and (places == np.cumsum(lengths) - lengths).all()
    assert (shard.find(keys + 1)[0] == -1).mean() > 0.99


@pytest.mark.parametrize("size", [64, 2048])
def test_packing_holds_each_id_once_with_little_padding(docs, by_id, tokenizer_dir, size):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    ids = plain_ids(path, by_id, 1)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, path, end_id=1, size=size).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == ids.keys()
    for doc, rows in pieces.items():
        at = 0
        for r in sorted(rows, key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids[doc])) and r["length"] > 0
            assert r["ids_crc32"] == crc(ids[doc][at : at + r["length"]])
            at += r["length"]
        assert at == len(ids[doc])
    padded = 0
    for rows in sequences.values():
        at = 0
        for offset, length in sorted(rows):
            assert offset == at
            at += length
        assert at <= size
        padded += 0 if at & (at - 1) == 0 else size - at
    assert padded <= 0.02 * sum(map(len, ids.values()))


def test_no_documents(no_docs, tokenizer_dir, tmp_path):
    assert token_index(no_docs, str(tmp_path / "none"), f"{tokenizer_dir}/word_bpe_49k.json", end_id=2).count() == 0
    assert pack(no_docs, f"{tokenizer_dir}/byte_bpe_50k.json", end_id=1).count() == 0
