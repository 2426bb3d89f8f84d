"""Forecast bands from the errors of past forecasts (split conformal prediction).

A margin that four in five past errors stayed within holds for the next one with the
same chance, whatever the errors look like, as long as they keep behaving as they did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.operators.operational import floor_at_zero


def weeks_after(day: Column, origin: Column) -> Column:
    """Weeks from ``origin`` to ``day``, begun ones counting whole: 1 for the first seven days."""
    return F.ceil(F.datediff(day, origin) / 7).cast("int")


def margins(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key the ``margin`` that covers four in five of the next errors; null where too few errors are known.

    ``errors`` has one non-negative ``error_abs`` per past forecast day: at most days x folds per key.
    """
    found = errors.groupBy(*keys).agg(F.array_sort(F.collect_list("error_abs")).alias("found"))
    place = F.ceil(4 * (F.size("found") + 1) / 5).cast("int")  # a place beyond the last error has no margin
    return found.select(*keys, F.get("found", place - 1).alias("margin"))


def with_margins(forecast: DataFrame, margin: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``forecast`` (keys, ds, yhat) with the band of its key's margin, all floored at zero."""
    rows = forecast.join(margin, list(keys), "left")
    band = {"yhat": F.col("yhat"), "yhat_lower": F.col("yhat") - F.col("margin"), "yhat_upper": F.col("yhat") + F.col("margin")}
    return rows.select(*keys, "ds", *(floor_at_zero(value).alias(name) for name, value in band.items()))


def coverage(errors: DataFrame, keys: Sequence[str], fold: str, within: Sequence[str]) -> DataFrame:
    """Per ``within``, the share of the last fold's days inside margins taken from the earlier folds only.

    ``keys`` are those of the margins. Days whose key has no margin yet aren't counted in ``days``.
    """
    last = errors.groupBy(*within).agg(F.max(fold).alias("last_fold"))
    rows = errors.join(last, list(within))
    known = margins(rows.where(F.col(fold) < F.col("last_fold")), keys)
    tested = rows.where(F.col(fold) == F.col("last_fold")).join(known, list(keys), "left")
    inside = F.col("error_abs") <= F.col("margin")
    return tested.groupBy(*within).agg(
        F.max("last_fold").alias("last_fold"), F.count("margin").alias("days"), F.count(F.when(inside, 1)).alias("inside"),
    ).withColumn("coverage", F.when(F.col("days") > 0, F.col("inside") / F.col("days")))
