"""Byte-pair encoding and decoding as streams that keep little in memory.

A merge can change a token far to its left, but only through a chain of merges of falling priority, each
one token further left. The merge list bounds how long such a chain gets. A token that ends at
least that many bytes before the last byte read is final, whatever follows, and is handed on. So a text, or
one word of any length, is encoded piece by piece with the same ids as if it were read at once.

Decoding maps ids to bytes and bytes to text. Characters whose bytes are spread over several tokens wait until
they are complete.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.rolling import byte_slices

#: Words with their ids that a Python worker keeps, and the longest one kept, in bytes; a full table starts anew.
MAX_WORDS, LONGEST_KEPT = 500_000, 64
#: Characters that are read at a time.
CHUNK = 1 << 16
#: How byte-level tokenizers of this kind split text into pieces; merges stay inside a piece.
PIECES = regex.compile(r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
#: How a piece goes on whose beginning has been encoded already, by what it consists of.
REST = [(regex.compile(kind), regex.compile(more)) for kind, more in (
    (r"\p{L}", r"\p{L}*"), (r"\p{N}", r"\p{N}*"), (r"\s", r"\s*(?!\S)"), (r"", r"[^\s\p{L}\p{N}]*"),
)]
#: Characters after a piece that can change where it ends: it may be the start of a contraction.
PEEK = 3

_vocabularies: dict[str, "Vocabulary"] = {}


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if it is printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: list[int]) -> int:
    """Bytes after a token that settle it, for merges (left, right, result) in order of priority.

    The token at the edge of what is known can merge with what follows or not. Then its left neighbour may find
    another neighbour, if that begins with the same token, and so on with ever later merges.
    """
    reach, begins = [0] * len(lengths), [-1] * len(lengths)
    for left, right, made in merges:
        far, token = 0, right
        while token >= 0:  # the tokens that the right one was begun with
            far, token = max(far, reach[token]), begins[token]
        reach[left] = max(reach[left], lengths[left] + far)
        begins[made] = left
    return max(reach)


class Vocabulary:
    """A byte-level tokenizer file: its merges, special tokens and the bytes of every id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model["type"] != "BPE" or not plain or spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        letters, ids = byte_letters(), model["vocab"]
        value = {letter: b for b, letter in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*ids.values(), *self.special.values()])
        self.bytes = [b""] * size
        for token, i in ids.items():
            self.bytes[i] = bytes(map(value.__getitem__, token)) if set(token) <= value.keys() else token.encode()
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.first = [ids[letter] for letter in letters]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        ready = set(self.first)
        for a, b, made in merges:
            if a not in ready or b not in ready or made in ready:
                raise ValueError(f"a merge of {path} uses a token before it is made, or makes it twice")
            ready.add(made)
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self.made = [made for _, _, made in merges]
        self.lookahead = sufficient_lookahead(merges, list(map(len, self.bytes)))
        self.window = 2 * self.lookahead + max(map(len, self.bytes))
        self.find_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.special_length = max(map(len, self.special), default=1)
        self.words: dict[str, bytes] = {}

    def merged(self, data: bytes) -> list[int]:
        """The ids of a piece of at most a window, by merging the pair of highest priority, the leftmost first, until none is left."""
        ids, ranks, made = list(map(self.first.__getitem__, data)), self.ranks.get, self.made
        never = len(made)
        best = [ranks(pair, never) for pair in zip(ids, ids[1:])]
        while best and (rank := min(best)) < never:
            i = best.index(rank)
            ids[i : i + 2] = [made[rank]]
            del best[i]
            if i:
                best[i - 1] = ranks((ids[i - 1], ids[i]), never)
            if i < len(best):
                best[i] = ranks((ids[i], ids[i + 1]), never)
        return ids

    def settled(self, data: bytes, last: bool) -> tuple[list[int], int]:
        """Ids of a piece's beginning that no later byte can change, and how many bytes they cover; all of it if it is the ``last``."""
        out, at = [], 0
        while len(data) - at > self.window or (last and at < len(data)):
            part = data[at : at + self.window]
            final = last and at + len(part) == len(data)
            done = 0
            for i in self.merged(part):
                if not final and done + len(self.bytes[i]) > len(part) - self.lookahead:
                    break
                out.append(i)
                done += len(self.bytes[i])
            at += done
        return out, at

    def word(self, piece: str) -> bytes:
        """The ids of one whole piece, as the bytes of an array, and kept for the next time."""
        data = piece.encode()
        if len(data) > LONGEST_KEPT:
            return array("i", self.settled(data, True)[0]).tobytes()
        if len(self.words) >= MAX_WORDS:
            self.words.clear()
        self.words[piece] = found = array("i", self.merged(data)).tobytes()
        return found


class Encoder:
    """Turns a text that comes in parts into ids; memory doesn't grow with the text or its longest word."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.held = ""        # read, but its pieces aren't certain yet
        self.begun = b""      # the end of a piece whose beginning has been encoded
        self.more = None      # how that piece can go on

    def feed(self, text: str, last: bool = False) -> array:
        """The ids that are certain now; all that are left if this is the ``last`` part."""
        out, text = array("i"), self.held + text
        while self.v.find_special and (found := self.v.find_special.search(text)):
            self._pieces(text[: found.start()], True, out)
            out.append(self.v.special[found.group()])
            text = text[found.end() :]
        self.held = self._pieces(text, last, out)
        return out

    def _pieces(self, text: str, last: bool, out: array) -> str:
        """Adds the ids of all certain pieces and returns the rest of the text."""
        sure = len(text) if last else len(text) - PEEK - self.v.special_length
        if self.more is not None:
            text, sure = self._go_on(text, sure, last, out)
            if self.more is not None:
                return text
        pieces, rest = PIECES.findall(text), 0
        if not last:
            begin = len(text)
            while pieces and begin > sure:
                begin -= len(pieces.pop())
            rest = len(text) - begin
        found, at = list(map(self.v.words.get, pieces)), -1
        for _ in range(found.count(None)):
            at = found.index(None, at + 1)
            found[at] = self.v.words.get(pieces[at]) or self.v.word(pieces[at])  # new ones may repeat at once
        out.frombytes(b"".join(found))
        if not rest:
            return ""
        text = text[-rest:]
        if len(text) <= self.v.window + PEEK + self.v.special_length:
            return text
        kind = PIECES.match(text).group()[-1]  # one long piece without an end in sight
        self.more = next(more for has, more in REST if has.match(kind))
        return self._go_on(text, len(text) - PEEK - self.v.special_length, False, out, begun=1 + (text[0] == " "))[0]

    def _go_on(self, text: str, sure: int, last: bool, out: array, begun: int = 0) -> tuple[str, int]:
        """Continues the long piece; ``begun`` characters belong to it in any case."""
        found = self.more.match(text, begun)
        end = found.end() if found else begun
        ended = last or end < sure
        end = end if ended else max(min(end, sure), begun)
        self.begun += text[:end].encode()
        ids, used = self.v.settled(self.begun, ended)
        out.extend(ids)
        self.begun = self.begun[used:]
        if ended:
            self.more = None
        return text[end:], sure - end


class Decoder:
    """Turns ids that come in parts into text; bytes that aren't UTF-8 become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = vocabulary.bytes
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Sequence[int], last: bool = False) -> str:
        """The characters that are complete now; ids outside the vocabulary say nothing."""
        ids = np.asarray(ids, np.int64)
        known = ids[(ids >= 0) & (ids < len(self.bytes))].tolist()
        return self.state.decode(b"".join(map(self.bytes.__getitem__, known)), last)


def vocabulary(path: str) -> Vocabulary:
    """The worker's vocabulary of a tokenizer file, read once and reused by later tasks."""
    if path not in _vocabularies:
        _vocabularies[path] = Vocabulary(path)
    return _vocabularies[path]


def encode(text: str, vocabulary: Vocabulary) -> array:
    """The ids of a text, read CHUNK characters at a time."""
    encoder, ids = Encoder(vocabulary), array("i")
    for at in range(0, max(len(text), 1), CHUNK):
        ids.extend(encoder.feed(text[at : at + CHUNK], at + CHUNK >= len(text)))
    return ids


def encoded(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) for every row: its text's ids by the tokenizer file at ``path``.

    A special token named in a text gets its own id. Null and empty texts have no ids. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(path)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                ids, ends = array("i"), [0]
                for value in part.column("text"):
                    ids.extend(encode(value.as_py().decode(), v))
                    ends.append(len(ids))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("key"), lists], ["key", "ids"])

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>").withColumnRenamed("key", key)


def decoded(rows: DataFrame, path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, ids, text) for every row of ``ids``; null ids give an empty text. Other columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [_decoded(value.values, v) if value.is_valid else "" for value in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["key", "ids", "text"])

    rows = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{ids}`").cast("array<int>").alias("ids"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>, text string"
    return rows.mapInArrow(run, schema).withColumnsRenamed({"key": key, "ids": ids})


def _decoded(ids: pa.Array, vocabulary: Vocabulary) -> str:
    decoder = Decoder(vocabulary)
    parts = [decoder.feed(ids.slice(at, CHUNK).to_numpy(zero_copy_only=False)) for at in range(0, len(ids), CHUNK)]
    return "".join([*parts, decoder.feed([], True)])
