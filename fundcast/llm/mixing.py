"""Mixing sources to target weights by balanced sampling with the cube method.

Every document of a source should be taken the same number of times, target words over
source words. The whole part of that number is taken outright; its fraction is the
document's inclusion probability. The cube method rounds these probabilities to 0
or 1 while the totals that matter, words and documents, stay as they are: the
probabilities of three documents move along the one direction that changes neither
total until one of them is decided, and the next document takes its place.
Sources are split into groups of bounded size, each of which leaves at most two
documents undecided; these meet in the next round. The last round sets a dozen documents of
all sizes aside and rounds them at the end so that the words come nearest to the target.
"""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.session import materialize

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one task balances at once.
GROUP = 4_000
#: Documents of a source that are rounded last.
LANDING = 12


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words split by weight, none above ``most`` times its own.

    Weights repeat over the sources in code point order, null last. What a full source
    can't take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit >= most * sizes[s]]
        for s in full or open_:
            found[s] = float(most * sizes[s] if full else weight[s] * unit)
        if not full:
            break
        left = max(0.0, left - sum(found[s] for s in full))
        open_ = [s for s in open_ if s not in found]
    return found


def flight(sizes: list[float], chances: list[float], seed: int) -> list[float]:
    """Move chances to 0 or 1 while their sum and the expected total of sizes stay; at most two remain between."""
    chance, pick = list(chances), random.Random(seed)
    active: list[int] = []
    for new in range(len(chance)):
        if not 0.0 < chance[new] < 1.0:
            continue
        active.append(new)
        if len(active) < 3:
            continue
        a, b, c = (sizes[i] for i in active)
        way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        up = min((1 - chance[i]) / w if w > 0 else -chance[i] / w for i, w in zip(active, way) if w)
        down = min(chance[i] / w if w > 0 else (chance[i] - 1) / w for i, w in zip(active, way) if w)
        step = up if pick.random() * (up + down) < down else -down
        for i, w in zip(active, way):
            x = chance[i] + step * w
            chance[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        active = [i for i in active if 0.0 < chance[i] < 1.0]
    return chance


def landing(sizes: list[float], chances: list[float]) -> list[float]:
    """Round the few chances that are left: sizes as near to their expected total as can be, then the number of documents."""
    open_ = [i for i, x in enumerate(chances) if 0.0 < x < 1.0]
    size, number = np.zeros(1), np.zeros(1)
    for i in open_:  # all subsets
        size, number = np.append(size, size + sizes[i]), np.append(number, number + 1)
    off = np.abs(size - sum(sizes[i] * chances[i] for i in open_)) + 0.1 * np.abs(number - sum(chances[i] for i in open_))
    best, out = int(off.argmin()), list(chances)
    for k, i in enumerate(open_):
        out[i] = float(best >> k & 1)
    return out


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document, in ``copies``, and the words that makes, in ``taken``.

    Returns a row for each row of ``docs`` with its size in words, its source's size and
    target. Documents without words take part with size 0. A null source is a source of
    its own. The choice depends on keys and sizes alone, so reruns agree; rows with the
    same key and size are alike and may change places. The driver holds one row per
    source.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    rows = materialize(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), words.alias("size")))
    totals = {r["source"]: (r["words"], r["n"]) for r in rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    goal = targets({s: w for s, (w, _) in totals.items()}, weights, share, most)
    spark = docs.sparkSession
    plan = [(s, w, goal[s], min(goal[s] / w, most) if w else 0.0, n) for s, (w, n) in totals.items()]
    plan = spark.createDataFrame(plan, "of string, source_size long, target double, times double, n long")
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).withColumns({
        "whole": F.floor("times").cast("long"), "chance": F.col("times") - F.floor("times"),
    }).select("doc_id", "source", "size", "source_size", "target", "whole", "chance", "n")

    def balance(last: bool):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["size", "doc_id"], ascending=False, kind="stable").reset_index(drop=True)
            size, chance = group["size"].astype(float).tolist(), group["chance"].tolist()
            seed = zlib.crc32(f"{group['source'][0]} {group['part'][0]} {last}".encode())
            aside = set(np.linspace(0, len(size) - 1, LANDING).astype(int).tolist()) if last else set()
            moved = flight(size, [0.0 if i in aside else x for i, x in enumerate(chance)], seed)
            moved = [chance[i] if i in aside else x for i, x in enumerate(moved)]
            group["chance"] = landing(size, moved) if last else moved
            return group
        return run

    done, most_rows = None, max([n for _, n in totals.values()], default=0)
    while True:
        last = most_rows <= GROUP
        parts = F.lit(0).cast("long") if last else F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n") / GROUP))
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        moved = rows.where(open_).withColumn("part", parts)
        moved = moved.groupBy("source", "part").applyInPandas(balance(last), moved.schema).drop("part")
        if not last:
            moved = materialize(moved)
        settled = rows.where(~open_) if last else rows.where(~open_).unionByName(moved.where(~open_))
        done = settled if done is None else done.unionByName(settled)
        if last:
            done = done.unionByName(moved)
            break
        most_rows = 2 * math.ceil(most_rows / GROUP)
        rows = moved.where(open_).withColumn("n", 2 * F.ceil(F.col("n") / GROUP))
    copies = F.col("whole") + F.col("chance").cast("long")
    return done.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
