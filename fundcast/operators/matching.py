"""One-to-one matching of two payment lists that share no ids.

Two rows can be the same payment if their attributes and amounts agree and their times are near. Within one
combination of attributes and amount, rows are read in order of time and each is paired with the oldest waiting
row of the other side. As all rows wait equally long, no other choice gives more pairs, and at any moment only
rows of one side can be waiting.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WAIT_SECONDS = 3600


def _pair_up(keys: list[str], wait: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pairs rows that arrive ordered by key, time, side and id; waiting rows are carried from batch to batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, seen, waiting, found = None, None, deque(), []

        def give_up(until: int | None = None) -> None:
            while waiting and (until is None or waiting[0][1] < until):
                left, at, id_ = waiting.popleft()
                found.append((*current, *((at, None, None) if left else (None, at, id_))))

        for batch in batches:
            rows = zip(zip(*(batch[k].tolist() for k in keys)), batch["is_left"].tolist(), batch["at"].tolist(), batch["id"].tolist())
            for key, left, at, id_ in rows:
                if key != current:
                    give_up()
                    current, seen = key, None
                if not left:
                    if id_ == seen:
                        continue  # a copy of the row before
                    seen = id_
                give_up(at - wait)
                if waiting and waiting[0][0] != left and key[-1] is not None:
                    _, other, other_id = waiting.popleft()
                    found.append((*key, *((at, other, other_id) if left else (other, at, id_))))
                else:
                    waiting.append((left, at, id_))
            yield _table(found, keys)
            found.clear()
        give_up()
        yield _table(found, keys)

    return run


def _table(found: list[tuple], keys: list[str]) -> pd.DataFrame:
    columns = [*keys, "left_at", "right_at", "right_id"]
    return pd.DataFrame(found, columns=columns, dtype=object)


def match(left: DataFrame, right: DataFrame, keys: Sequence[str], wait: int = WAIT_SECONDS) -> DataFrame:
    """All rows of both sides, paired where possible: (keys, cents, left_at, right_at, right_id).

    Both sides have ``keys``, which agree if they are equal or both null, a time ``at`` and an ``amount``; the right side
    also has an ``id``, and rows that share it are copies, of which one counts. There are as many pairs as
    possible, each with times at most ``wait`` seconds apart. The other side of an unpaired row is null. Rows
    without an amount are never paired. Memory doesn't grow with the rows of a key: they stream through their task.
    """
    keys = list(keys)
    columns = lambda side, id_: side.select(
        *keys, (F.col("amount").cast("double") + 0.0).alias("amount"), id_.cast("long").alias("id"), F.unix_micros("at").alias("at"),
    )
    rows = columns(left, F.lit(None)).withColumn("is_left", F.lit(True)).union(columns(right, F.col("id")).withColumn("is_left", F.lit(False)))
    by = [*keys, "amount"]
    ordered = rows.repartition(*by).sortWithinPartitions(*by, "at", "is_left", "id").withColumn("amount", F.col("amount").cast("string"))
    types = [f"`{k}` {left.schema[k].dataType.simpleString()}" for k in keys]
    schema = ", ".join([*types, "amount string", "left_at long", "right_at long", "right_id long"])
    matched = ordered.mapInPandas(_pair_up(by, wait * 1_000_000), schema)
    return matched.select(
        *keys, F.col("amount").cast("double").alias("amount"),
        F.timestamp_micros("left_at").alias("left_at"), F.timestamp_micros("right_at").alias("right_at"), "right_id",
    )
