"""Totals of recent days, estimated while late rows are still on their way.

Rows reach the ledger up to weeks after their day. How much is missing is learnt from older days (the
chain-ladder method): of the rows known ``k`` days after their day, the next day brings a stable share more. A
recent day's loaded total is multiplied by all the shares that it still has ahead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.operators.series import zero_if_null_sum


def load_delay(ds: Column, load_day: Column) -> Column:
    """Days from a row's day to the day it was loaded; rows loaded before their day count as on time."""
    return F.greatest(F.datediff(load_day, ds), F.lit(0))


def growth_factors(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, ``factors``: for each delay with rows, by how much they multiplied the rows known the day before.

    ``totals`` has ``delay`` (see :func:`load_delay`), ``age`` (full days since the row's day) and ``rows``. Only days
    old enough to have seen a delay count for it. Delays with no earlier rows to grow from have factor 1.
    """
    event = lambda at, known, arrived: F.struct(F.col(at).alias("at"), known.alias("known"), arrived.alias("arrived"))
    rows = F.col("rows")
    events = totals.select(*keys, F.explode(F.array(event("delay", rows, rows), event("age", -rows, F.lit(0).cast("long")))).alias("e"))
    events = events.groupBy(*keys, "e.at").agg(F.sum("e.known").alias("known"), F.sum("e.arrived").alias("arrived"))
    earlier = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    factor = F.when(F.col("before") > 0, 1 + F.col("arrived") / F.col("before")).otherwise(1.0)
    steps = events.withColumn("before", F.sum("known").over(earlier)).where("arrived > 0 and at > 0")
    return steps.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("at", factor.alias("factor")))).alias("factors"))


def nowcast(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and day the amount ``loaded`` so far and the ``estimated`` full amount.

    ``totals`` holds amounts ``y`` and ``rows`` per key, day ``ds``, ``age`` and ``delay``. Days whose rows
    have all had time to load keep their total exactly.
    """
    days = totals.groupBy(*keys, "ds", "age").agg(zero_if_null_sum("y").alias("loaded"))
    ahead = F.filter("factors", lambda f: f["at"] > F.col("age"))
    growth = F.coalesce(F.aggregate(ahead, F.lit(1.0), lambda product, f: product * f["factor"]), F.lit(1.0))
    return days.join(growth_factors(totals, keys), list(keys), "left").select(
        *keys, "ds", "age", "loaded", (F.col("loaded").cast("double") * growth).alias("estimated"),
    )
