"""Days of a series that are far from their neighbours, judged by medians.

A mean and its standard deviation would be moved by the very payouts that are looked for; the median
of nearby days and the median distance from it are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEAR_DAYS = 28        # days before and after that are compared
LEAST_PEERS = 5
LIMIT = 6.0           # spreads from the typical amount
TO_DEVIATION = 1.4826  # median distance of a normal distribution to its standard deviation


def array_median(values: Column) -> Column:
    """The median of an array without nulls; with an even number, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2


def mark_extremes(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``series`` (keys, ds, y) with its ``typical`` amount, whether it is ``extreme``, and ``y_clean``.

    Working days are compared with working days and weekends with weekends. A day that
    is extreme still counts, unchanged, when other days are judged.
    """
    day = F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date"))
    near = Window.partitionBy(*keys, F.weekday("ds") >= 5).orderBy(day).rangeBetween(-NEAR_DAYS, NEAR_DAYS)
    rows = series.select(*keys, "ds", "y", F.collect_list(F.col("y").cast("double")).over(near).alias("peers"))
    rows = rows.withColumn("typical", array_median(F.col("peers")))
    rows = rows.withColumn("spread", TO_DEVIATION * array_median(F.transform("peers", lambda p: F.abs(p - F.col("typical")))))
    y = F.col("y").cast("double")
    extreme = (F.col("spread") > 0) & (F.size("peers") >= LEAST_PEERS) & (F.abs(y - F.col("typical")) > LIMIT * F.col("spread"))
    return rows.select(*keys, "ds", "y", "typical", extreme.alias("extreme"), F.when(extreme, F.col("typical")).otherwise(y).alias("y_clean"))
