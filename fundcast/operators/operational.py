"""From a forecast to the funding report.

The report asks how much to place with each provider on each coming day. Money
cannot be placed on weekends, so a Friday row carries the next two rows. The
roll-up is positional: across a gap in history a Friday absorbs whatever two rows
follow it, and a Friday among the last two rows is left as it is. Weekend rows
keep their own values (summing the report therefore counts them twice).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast import config
from fundcast.functions import coverage_note, format_amount, format_date, weekday_number

BANDS = ["yhat", "yhat_lower", "yhat_upper"]


def floor_at_zero(x: Column) -> Column:
    """Negative values become 0; null stays null (``greatest`` would not keep it)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def clip_forecast(forecast: DataFrame, columns: Sequence[str] = BANDS) -> DataFrame:
    for c in columns:
        forecast = forecast.withColumn(c, floor_at_zero(F.col(c)))
    return forecast


def friday_rollup(forecast: DataFrame, keys: Sequence[str], weekday_base: int = 0) -> DataFrame:
    """Floor at zero, then make each Friday carry the following two rows."""
    clipped = clip_forecast(forecast)
    w = Window.partitionBy(*keys).orderBy("ds")
    has_two_more = F.lead("ds", 2).over(w).isNotNull()
    friday = F.weekday("ds") == 4
    for c in BANDS:
        rolled = F.col(c) + F.lead(c, 1).over(w) + F.lead(c, 2).over(w)
        clipped = clipped.withColumn(c, F.when(friday & has_two_more, rolled).otherwise(F.col(c)))
    return clipped.select(
        *keys,
        "ds",
        weekday_number(F.col("ds"), weekday_base).alias("dia_num"),
        coverage_note(F.col("ds")).alias("nota"),
        *BANDS,
    )


def next_days(rolled: DataFrame, keys: Sequence[str], as_of: dt.date | Column, days: int = config.REPORT_DAYS) -> DataFrame:
    """The first ``days`` rows on or after the run date, per key; a column gives each key its own date."""
    w = Window.partitionBy(*keys).orderBy("ds")
    upcoming = rolled.where(F.col("ds") >= F.lit(as_of))
    return upcoming.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= days).drop("_rank")


def funding_report(rolled: DataFrame, as_of: dt.date, days: int = config.REPORT_DAYS, keys: Sequence[str] = ("route",)) -> DataFrame:
    """Report rows: day text, weekday, note and whole-unit expected and high amounts."""
    return next_days(rolled, keys, as_of, days).select(
        F.lit(as_of.isoformat()).cast("date").alias("run_date"),
        *keys,
        format_date(F.col("ds")).alias("fecha"),
        F.col("dia_num").alias("dia"),
        "nota",
        F.bround("yhat", 0).alias("prediccion"),
        F.bround("yhat_upper", 0).alias("escenario_alto"),
    )


def console_report(rolled: DataFrame, as_of: dt.date, days: int = config.REPORT_DAYS, keys: Sequence[str] = ("route",)) -> DataFrame:
    """Printable report: amounts with thousands separators, right-aligned to 15."""
    return next_days(rolled, keys, as_of, days).select(
        *keys,
        format_date(F.col("ds")).alias("fecha"),
        F.col("dia_num").alias("dia"),
        "nota",
        format_amount(F.col("yhat")).alias("prediccion"),
        format_amount(F.col("yhat_upper")).alias("escenario_alto"),
    )


def forecast_tail(forecast: DataFrame, keys: Sequence[str], rows: int = config.HORIZON_DAYS) -> DataFrame:
    """The last ``rows`` forecast rows per key, floored at zero, not rolled up."""
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    tail = forecast.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= rows).drop("_rank")
    return clip_forecast(tail).select(*keys, "ds", *BANDS)


def weekday_mean_forecast(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stand-in forecast: per weekday, the mean of observed ``y`` with its min and max.

    A reproducible substitute for the fitted model, used to check every step
    downstream of the model exactly. The weekday table has at most seven rows per
    series; adaptive execution broadcasts it to the frame when it is small.
    """
    history = frame.where(~F.col("is_future"))
    by_weekday = history.groupBy(*keys, F.weekday("ds").alias("_wd")).agg(
        F.avg("y").alias("yhat"), F.min("y").alias("yhat_lower"), F.max("y").alias("yhat_upper")
    )
    rows = frame.withColumn("_wd", F.weekday("ds"))
    return rows.join(by_weekday, [*keys, "_wd"], "left").select(*keys, "ds", *BANDS)
