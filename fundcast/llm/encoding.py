"""Fast exact token ids: each distinct word is encoded once by the tokenizer and looked up after that.

Byte-pair tokenizers first split a text into words and never merge across white space,
so a text's ids are its words' ids in a row. Encoding a word costs far more than
finding it in a table, and most words of a corpus repeat. Words are found, hashed and
replaced by their ids with array operations over many texts at once.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from fundcast.llm.rolling import Ranges, joined_bytes

#: Words kept per Python worker (about 200 bytes each); a full table starts anew.
MAX_WORDS = 1_000_000
#: Longer words are encoded each time they occur.
LONGEST_KEPT = 64
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Letters and marks of ASCII between which every tokenizer of this kind splits; the quote may belong to a contraction.
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
MARK = np.zeros(256, bool)
MARK[33:127] = True
MARK[48:58] = MARK[39] = False
MARK &= ~LETTER
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Letters that need no normalising: ASCII and the accented letters of Latin-1.
PLAIN_LETTERS = frozenset(chr(c) for c in [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)] if c not in (0xD7, 0xF7))

_encoders: dict[str, "WordEncoder"] = {}


def unicode_spaces(data: np.ndarray) -> np.ndarray:
    """Where white space outside ASCII begins in UTF-8 bytes."""
    at = np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3))
    padded = np.append(data, [0, 0])
    one, two = padded[at + 1], padded[at + 2]
    lead = data[at]
    found = (lead == 0xC2) & ((one == 0x85) | (one == 0xA0))
    found |= (lead == 0xE1) & (one == 0x9A) & (two == 0x80)
    found |= (lead == 0xE2) & (one == 0x80) & ((two <= 0x8A) | (two == 0xA8) | (two == 0xA9) | (two == 0xAF))
    found |= (lead == 0xE2) & (one == 0x81) & (two == 0x9F)
    found |= (lead == 0xE3) & (one == 0x80) & (two == 0x80)
    return at[found]


class WordEncoder:
    """Encodes texts with one tokenizer file; ``dtype`` is the narrowest type that holds its ids."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.max_words = max_words
        one, two = self.whole("a"), self.whole("a a")
        self.keeps_space = two != one + one
        self.folds_case = self.whole("A") == one
        from tokenizers.pre_tokenizers import ByteLevel

        spelled = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {ord(c): spelled.pre_tokenize_str(c)[0][0] for c in [" ", *PLAIN_LETTERS]}
        self._reset()

    def _reset(self) -> None:
        self.rows: dict[int, int] = {}
        self.start = np.zeros(1 << 16, np.int64)
        self.count = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, self.dtype)
        self.used = 0

    def whole(self, text: str) -> list[int]:
        """The tokenizer's own ids of a text, without the table."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _each_whole(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each encoded at once."""
        found = [np.array(self.whole(text.as_py().decode()) if text.is_valid else [], self.dtype) for text in column]
        return np.concatenate(found), np.cumsum([0, *map(len, found)])

    def _word(self, word: str) -> list[int]:
        if PLAIN_LETTERS.issuperset(word[1:] if word[0] == " " else word):  # only the merges are left to do
            if self.folds_case:
                word = word.lower()
            return [t.id for t in self.model.tokenize(word.translate(self.spelling))]
        return self.whole(word)

    def _bounds(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the pieces that can be encoded apart; none crosses a text's end."""
        space = SPACE[data]
        letter = LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        turn = np.flatnonzero(letter[:-1] & MARK[data[1:]]) + 1  # a mark after a letter begins a new piece
        if not self.keeps_space:
            inside = np.zeros(len(data) + 1, bool)
            inside[:-1] = ~space
            before = np.zeros(len(data) + 1, bool)
            before[1:] = inside[:-1]
            before[first] = False
            before[turn] = False
            start = np.flatnonzero(inside & ~before)
            ends = np.zeros(len(data) + 1, bool)
            ends[1:] = inside[:-1]
            after = inside.copy()
            after[first] = after[turn] = False
            return start, np.flatnonzero(ends & ~after)
        cut = np.zeros(len(data) + 1, bool)
        cut[first] = cut[turn] = cut[-1] = True
        last = np.zeros(len(data) + 1, bool)  # the text ends here
        last[first] = last[-1] = True
        word_next = np.append(~space[1:], False) & ~last[1:]
        cut[:-1][space & word_next] = True  # the last white space before a word goes with it if it is a blank
        cut[1:][space & word_next & (data != 32)] = True
        cut[1:][~space & np.append(space[1:], False)] = True
        for i in unicode_spaces(data):  # such a text is one piece
            text = np.searchsorted(first, i, "right")
            cut[first[text - 1] + 1 : first[text] if text < len(first) else len(data)] = False
        at = np.flatnonzero(cut)
        return at[:-1], at[1:]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a binary column in a row, and where each text's begin.

        They are those of the tokenizer's own call without special tokens added; one that a text names has its own id.

        Null and empty texts have no ids.
        """
        data, offsets = joined_bytes(column)
        if len(data) == 0:
            return np.zeros(0, self.dtype), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        lowered = raw.lower()
        if any(name in lowered for name in self.special):  # a special token can lie across words
            return self._each_whole(column)
        start, end = self._bounds(data, offsets[:-1][np.diff(offsets) > 0])
        keys = Ranges(LOWER[data] if self.folds_case else data).of(start, end) + (end - start).astype(np.uint64)
        distinct, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.rows) > self.max_words:
            self._reset()
        rows = list(map(self.rows.get, distinct.tolist()))
        extra: list[np.ndarray] = []
        if None in rows:
            new = [i for i, row in enumerate(rows) if row is None]
            new_ids, size = [], self.used
            for i in new:
                a, b = int(start[sample[i]]), int(end[sample[i]])
                new_ids.append(self._word(raw[a:b].decode()))
                if b - a > LONGEST_KEPT:
                    extra.append(np.array(new_ids.pop(), self.dtype))
                    rows[i] = -len(extra)
                else:
                    rows[i] = self.rows[int(distinct[i])] = len(self.rows)
            total = size + sum(map(len, new_ids))
            if total > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(total, len(self.ids)), self.dtype)])
            if len(self.rows) > len(self.start):
                more = np.zeros(max(len(self.rows), len(self.start)), np.int64)
                self.start, self.count = np.concatenate([self.start, more]), np.concatenate([self.count, more])
            if new_ids:
                counts = np.fromiter(map(len, new_ids), np.int64, len(new_ids))
                self.ids[size:total] = np.fromiter((x for one in new_ids for x in one), self.dtype, total - size)
                kept = slice(len(self.rows) - len(new_ids), len(self.rows))
                self.count[kept] = counts
                self.start[kept] = size + np.cumsum(counts) - counts
                self.used = total
        rows = np.array(rows, np.int64)
        store, begin, count = self.ids, self.start[rows], self.count[rows]
        if extra:
            store = np.concatenate([self.ids[: self.used], *extra])
            sizes = np.array([len(x) for x in extra])
            long = np.flatnonzero(rows < 0)
            count[long] = sizes[-rows[long] - 1]
            begin[long] = (self.used + np.cumsum(sizes) - sizes)[-rows[long] - 1]
        count, begin = count[which], begin[which]
        done = np.zeros(len(count) + 1, np.int64)
        np.cumsum(count, out=done[1:])
        ids = store[np.arange(done[-1]) + np.repeat(begin - done[:-1], count)]
        return ids, done[np.searchsorted(start, offsets)]


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, made once and reused by later tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
