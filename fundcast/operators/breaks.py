"""Weeks in which a series moved to a new level."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHORTEST = 2     # weeks at one level
PENALTY = 5.0    # price of a break, in noise variances times the logarithm of the number of weeks


def level_starts(x: np.ndarray, price: float, shortest: int = SHORTEST) -> list[int]:
    """Where new levels begin so that squared distances from each level's mean plus ``price`` per break are least.

    Of equal solutions the one with fewest breaks wins, then the one that breaks earliest. All divisions are
    weighed, from the end, in time that grows with the square of the length.
    """
    n, x = len(x), x - x.mean() if len(x) else x
    one, two = np.cumsum(np.append(0.0, x)), np.cumsum(np.append(0.0, x * x))
    tolerance = 1e-9 * (1 + two[-1])
    cost, breaks, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - shortest, -1, -1):
        for j in [*range(i + shortest, n - shortest + 1), n]:
            spread = max(two[j] - two[i] - (one[j] - one[i]) ** 2 / (j - i), 0.0)
            total, count = (spread, 0) if j == n else (spread + price + cost[j], 1 + breaks[j])
            if total < cost[i] - tolerance or (total <= cost[i] + tolerance and count < breaks[i]):
                cost[i], breaks[i], following[i] = total, count, j
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def weekly_totals(series: DataFrame, keys: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """Totals of all full weeks, Monday to Sunday, from ``start`` to before ``end``; weeks without days have 0."""
    first = start + dt.timedelta(days=-start.weekday() % 7)
    last = end - dt.timedelta(days=end.weekday() + 7)
    mondays = F.sequence(F.lit(first.isoformat()).cast("date"), F.lit(last.isoformat()).cast("date"), F.expr("INTERVAL 7 DAYS"))
    week = F.date_sub("ds", F.weekday("ds"))
    sums = series.groupBy(*keys, week.alias("week")).agg(F.sum(F.col("y").cast("double")).alias("total"))
    weeks = series.groupBy(*keys).agg(F.max("ds").alias("last_day")).withColumn("week", F.explode(mondays))
    return weeks.join(sums, [*keys, "week"], "left").select(*keys, "week", F.coalesce("total", F.lit(0.0)).alias("total"), "last_day")


def level_breaks(series: DataFrame, keys: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """One row per new level of a series (keys, ds, y): its first ``week``, the mean week before and after, and whether payouts ``stopped``.

    Levels are found on logarithms, so that a series' size doesn't matter; negative totals count as 0 there.
    A group handed to Python is one series of weeks.
    """
    weeks = weekly_totals(series, keys, start, end)

    def breaks_of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week", ignore_index=True)
        total = rows["total"].to_numpy()
        x = np.log1p(np.maximum(total, 0.0))
        noise = float(np.mean(np.diff(x) ** 2)) / 2 if len(x) > 1 else 0.0
        cuts = [0, *level_starts(x, PENALTY * noise * math.log(max(len(x), 1))), len(x)]
        found = [(rows["week"][b], total[a:b].mean(), total[b:c].mean(), rows["last_day"][0] < rows["week"][b]) for a, b, c in zip(cuts, cuts[1:], cuts[2:])]
        out = pd.DataFrame(found, columns=["week", "level_before", "level_after", "stopped"])
        for key in reversed(list(keys)):
            out.insert(0, key, rows[key][0])
        return out

    fields = [series.schema[key] for key in keys] + [
        T.StructField("week", T.DateType()), T.StructField("level_before", T.DoubleType()),
        T.StructField("level_after", T.DoubleType()), T.StructField("stopped", T.BooleanType()),
    ]
    return weeks.groupBy(*keys).applyInPandas(breaks_of, T.StructType(fields))
