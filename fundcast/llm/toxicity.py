"""Toxicity scores from weak supervision.

Many voters look at a text: lexicon voters fire on words that begin with one stem,
pattern voters on its form (shouting, runs of marks, symbols). Their stems are mined from a bounded sample
of labelled texts: a stem counts if toxic texts use it after many different words, which
copies of one text can't feign. A generative label model then takes every vote, and the human label
as one more fallible voter, for noisy evidence of a hidden true label. It estimates how
often each voter fires on toxic and on clean texts, and how far voters repeat each other.
A logistic classifier trained on its posterior labels gives the scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.rolling import byte_slices

LETTERS = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(4, 9)
#: Share above which a pattern voter fires, by what is counted.
PATTERNS = {"shouted letters": 0.5, "exclamation marks": 0.02, "symbols": 0.1}
SYMBOLS = re.compile(r"[#*$%&|<>@^~]")


def pattern_votes(text: str) -> list[bool]:
    """The votes of the pattern voters, in the order of PATTERNS."""
    size = max(len(text), 1)
    shouted = sum(map(len, re.findall(r"[A-Z]{3,}", text)))
    shares = (shouted / size, text.count("!") / size, len(SYMBOLS.findall(text)) / size)
    return [share > limit for share, limit in zip(shares, PATTERNS.values())]


class Lexicon:
    """Finds which stems begin a word of a text."""

    def __init__(self, stems: list[str]):
        self.size, self.found = len(stems), ahocorasick.Automaton()
        for i, stem in enumerate(stems):
            self.found.add_word(stem, (i, len(stem)))
        if stems:
            self.found.make_automaton()

    def votes(self, text: str) -> set[int]:
        text = text.lower()
        if not self.size:
            return set()
        return {i for end, (i, n) in self.found.iter(text) if end < n or not text[end - n].isalpha()}


@dataclass
class ToxicityModel:
    stems: list[str]
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """(doc_id, score) for every row; a null text scores like an empty one."""
        stems, weights, bias = self.stems, self.weights, self.bias

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(stems)
            for batch in batches:
                for part in byte_slices(batch, "text"):
                    sums = [bias + sum(weights[i] for i in features(lexicon, x.decode())) for x in part.column("text").to_pylist()]
                    yield pa.RecordBatch.from_pydict({"doc_id": part.column("key"), "score": 1 / (1 + np.exp(-np.array(sums, float)))})

        rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
        return rows.mapInArrow(run, f"doc_id {docs.schema[key].dataType.simpleString()}, score double")


    def clean(self, docs: DataFrame, limit: float, text: str = "text") -> DataFrame:
        """The rows of ``docs`` that score below ``limit``, with all their columns."""
        stems, weights, bias, names = self.stems, self.weights, self.bias, docs.columns

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon, most = Lexicon(stems), np.log(limit / (1 - limit))
            for batch in batches:
                texts = batch.column(names.index(text))
                sums = (bias + sum(weights[i] for i in features(lexicon, x.as_py() or "")) for x in texts)
                yield batch.filter(pa.array([x < most for x in sums], pa.bool_()))

        return docs.mapInArrow(run, docs.schema)


def features(lexicon: Lexicon, text: str) -> list[int]:
    """The numbers of a text's features: stems, patterns, then whether any, two or three stems fire."""
    hits, k = lexicon.votes(text), lexicon.size
    return [*hits, *(k + i for i, x in enumerate(pattern_votes(text)) if x), *(k + len(PATTERNS) + i for i in range(min(len(hits), 3)))]


def mine_stems(texts: DataFrame, least: int, most: int) -> list[str]:
    """Word beginnings that toxic texts use after at least ``least`` different words and clean texts hardly ever use."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                seen = set()
                for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                    before = ""
                    for word in dict.fromkeys(zip(["", *(words := LETTERS.findall(text.decode().lower()))], words)):
                        before, word = word
                        seen.update((word[:n], before, label) for n in STEM_LENGTHS if n <= len(word))
                stems, befores, labels = zip(*seen) if seen else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array(befores, pa.string()), pa.array(labels, pa.int32())], ["stem", "before", "label"])

    toxic, clean = texts.where("label = 1"), texts.where("label = 0")
    share = min(1.0, 2 * toxic.count() / max(clean.count(), 1))  # as many clean texts as tell common words apart
    rows = toxic.union(clean.sample(share, seed=5)).mapInArrow(contexts, "stem string, before string, label int")
    counted = rows.groupBy("stem").agg(
        F.count_distinct(F.when(F.col("label") == 1, F.col("before"))).alias("toxic"), F.sum(1 - F.col("label")).alias("clean"),
    ).where((F.col("toxic") >= least) & (F.col("clean") * 5 <= F.col("toxic")))
    return [r["stem"] for r in counted.orderBy(F.desc("toxic"), "stem").limit(most).collect()]


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior chance that each text is toxic, from 0/1 ``votes`` (texts x voters) and fallible 0/1 ``labels``.

    Expectation-maximisation over how often each voter fires on either class. Each voter's
    evidence is divided by how much it overlaps with the others among toxic texts, so that
    voters that always fire together count once.
    """
    votes = np.column_stack([votes, labels]).astype(float)
    chance = np.where(labels == 1, 0.9, 0.05)
    for _ in range(rounds):
        prior = np.clip(chance.mean(), 1e-4, 1 - 1e-4)
        hit = (chance @ votes + 0.5 * prior) / (chance.sum() + 1)
        slip = ((1 - chance) @ votes + 0.05) / ((1 - chance).sum() + 1)
        off = votes - hit
        spread = np.sqrt((chance @ off**2) / chance.sum()) + 1e-9
        alike = (off * chance[:, None]).T @ off / chance.sum() / np.outer(spread, spread)
        np.fill_diagonal(alike, 0)
        alike[-1] = alike[:, -1] = 0  # the label is the judgement, not a repetition of the voters
        weight = 1 / (1 + np.clip(alike, 0, 1).sum(1))
        fired, silent = np.log(hit / slip), np.log((1 - hit).clip(1e-6) / (1 - slip).clip(1e-6))
        odds = np.log(prior / (1 - prior)) + votes @ (weight * fired) + (1 - votes) @ (weight * silent)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.5, rounds: int = 40) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on soft labels, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000, least: int = 4, voters: int = 300,
        key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from at most ``sample`` labelled texts, chosen by the hash of their key.

    ``labels`` has one row per key with a 0/1 label; nulls are left out. The driver gets the
    votes on the sample, never texts. Without labels of both kinds every text scores low.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("key"), "key").limit(sample)  # at most a few hundred kB
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.join(F.broadcast(chosen), "key")
    stems = mine_stems(texts, least, voters)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"label": part.column("label"), "fired": pa.array([features(lexicon, x.decode()) for x in part.column("text").to_pylist()], pa.list_(pa.int32()))})

    rows = texts.mapInArrow(votes, "label int, fired array<int>").collect()
    truth = np.array([r["label"] for r in rows], float)
    size = len(stems) + len(PATTERNS) + 3
    if not 0 < truth.sum() < len(truth):
        return ToxicityModel([], np.zeros(len(PATTERNS) + 3), -3.0)
    fired = np.zeros((len(rows), size), np.float32)
    for i, r in enumerate(rows):
        fired[i, r["fired"]] = 1
    weights, bias = logistic(fired, label_model(fired[:, : len(stems) + len(PATTERNS)], truth))
    return ToxicityModel(stems, weights, bias)
