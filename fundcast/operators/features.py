"""Forecast frames and model inputs for any number of daily series at once.

A series is identified by its key columns (a route, a route and a backtest
cutoff, or a single country series). Everything here is per-key arithmetic over
native columns; the per-series tables (scales, changepoints) hold one row per
series; adaptive execution broadcasts them when they are small.

Model inputs, per series with history days ``first..last`` and ``n`` rows:

* ``t = (ds - first) / (last - first)``
* changepoints: ``H = floor(0.8 n)``, ``S = min(25, H - 1)``; changepoint ``j`` is
  ``t`` of the history row with zero-based index ``round_half_even(j (H - 1) / S)``;
  ``hinges[j] = max(t - s_j, 0)``
* ``weekly = [sin(2 pi r d / 7), cos(2 pi r d / 7)]`` for ``r = 1..3``, ``d`` days
  since 1970-01-01
* ``y_scaled = y / max|y|`` over history (divided by 1 when that is 0)
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast import config
from fundcast.functions import days_since_epoch, month_edge_flag
from fundcast.operators.holidays import attach_holidays


def series_stats(history: DataFrame, keys: Sequence[str], model: config.ModelParams = config.ModelParams()) -> DataFrame:
    """One row per series: span, size, y scale and changepoint times.

    A single aggregation also keeps the series' sorted days, from which the
    changepoints are read by position; a series holds one row per observed day,
    so that list is bounded by the length of its history.
    """
    stats = history.groupBy(*keys).agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count(F.lit(1)).alias("n_obs"),
        F.max(F.abs("y")).alias("_ymax"),
        F.array_sort(F.collect_list("ds")).alias("_days"),
    )
    h = F.floor(F.col("n_obs") * model.changepoint_range).cast("int")
    s = F.greatest(F.least(F.lit(model.max_changepoints), h - 1), F.lit(0)).cast("int")
    stats = stats.withColumn("cp_range", h).withColumn("n_changepoints", s)
    picks = F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("n_changepoints"), F.lit(1))),
        lambda j: scaled_time(
            F.element_at("_days", F.bround(j * (F.col("cp_range") - 1) / F.col("n_changepoints"), 0).cast("int") + 1)
        ),
    )
    cps = F.when(F.col("n_changepoints") >= 1, picks).otherwise(F.array().cast("array<double>"))
    return stats.select(
        *keys,
        "first_ds",
        "last_ds",
        "n_obs",
        F.when(F.coalesce(F.col("_ymax"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("_ymax")).alias("y_scale"),
        "cp_range",
        "n_changepoints",
        cps.alias("cps"),
    )


def future_frame(series: DataFrame, keys: Sequence[str], horizon: int = config.HORIZON_DAYS,
                 min_rows: int = 0) -> DataFrame:
    """Observed days plus ``horizon`` consecutive days after each key's last day.

    Only keys with at least ``min_rows`` observed days are kept.
    """
    history = series.select(*keys, "ds", F.col("y").cast("double").alias("y"))
    spans = history.groupBy(*keys).agg(F.max("ds").alias("_last"), F.count(F.lit(1)).alias("_n"))
    spans = spans.where(F.col("_n") >= min_rows)
    kept = history.join(spans.select(*keys), list(keys), "left_semi").withColumn("is_future", F.lit(False))
    future = spans.select(
        *keys,
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("ds"),
        F.lit(None).cast("double").alias("y"),
        F.lit(True).alias("is_future"),
    )
    frame = kept.unionByName(future)
    return frame.withColumn("fin_mes", month_edge_flag(F.col("ds"))).select(*keys, "ds", "y", "fin_mes", "is_future")


def scaled_time(ds: Column) -> Column:
    span = F.datediff(F.col("last_ds"), F.col("first_ds"))
    return F.when(span > 0, F.datediff(ds, F.col("first_ds")) / span).otherwise(F.lit(0.0))


def weekly_terms(ds: Column, order: int = 3) -> Column:
    d = days_since_epoch(ds).cast("double")
    terms = []
    for r in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * r) * d / F.lit(7.0)
        terms += [F.sin(angle), F.cos(angle)]
    return F.array(*terms)


def model_features(
    frame: DataFrame,
    keys: Sequence[str],
    calendar_by_key: DataFrame,
    calendar_keys: Sequence[str],
    model: config.ModelParams = config.ModelParams(),
) -> DataFrame:
    """Model inputs for every frame row, plus the per-series scale columns.

    ``calendar_by_key`` maps ``(calendar_keys..., ds)`` to holiday names; its keys
    are a subset of the series keys (a backtest fold uses its route's calendar).
    """
    per_series = series_stats(frame.where(~F.col("is_future")), keys, model)
    rows = frame.join(per_series, list(keys))
    t = scaled_time(F.col("ds"))
    rows = rows.withColumn("t", t)
    rows = rows.withColumn("hinges", F.transform("cps", lambda s: F.greatest(F.col("t") - s, F.lit(0.0))))
    rows = rows.withColumn("weekly", weekly_terms(F.col("ds"), model.weekly_order))
    rows = attach_holidays(rows, calendar_by_key, calendar_keys)
    rows = rows.withColumn("y_scaled", F.col("y") / F.col("y_scale"))
    return rows.select(
        *keys, "ds", "t", "hinges", "weekly", "holidays", "fin_mes", "y_scaled", "y", "is_future", "y_scale",
        "n_changepoints",
    )
