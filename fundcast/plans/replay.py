"""Past funding plans against the payouts that followed them.

All run dates of all routes form one table keyed by (route, run date), as the folds of a
backtest do, so the ledger is read once and every past model is fitted in the same job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.functions import format_date, funding_day
from fundcast.operators import backtest, forecasting, operational
from fundcast.plans import forecast

KEYS = ["route", "run_date"]
#: First run date of the top-up replay; the next ones follow as each plan ends.
TOP_UPS_FROM = "2025-07-01"


def paid_by_funding_day(daily: DataFrame) -> DataFrame:
    """(route, ds, needed): payouts per funding day, where Friday's funding also pays for the weekend after it."""
    return daily.groupBy("route", funding_day(F.col("ds")).alias("ds")).agg(F.sum(F.col("y").cast("double")).alias("needed"))


def past_plans(spark: SparkSession, data_dir: str, daily: DataFrame, run_dates: Column, params: config.PlanParams) -> DataFrame:
    """(route, run_date, ds, funded): the high scenario of every working day that a past run's plan would have funded.

    ``run_dates`` is an array of dates. Each plan sees only the days before its run date.
    """
    later = F.filter(run_dates, lambda run_date: F.col("ds") < run_date)
    known = daily.select("route", F.explode(later).alias("run_date"), "ds", "y")
    predictions = forecasting.forecast(known, KEYS, forecast.route_calendar(spark, data_dir, params.holiday_mode), ["route"],
                                       params.horizon, min_rows=params.min_days)
    rolled = operational.friday_rollup(predictions.select(*KEYS, "ds", *operational.BANDS), KEYS)
    planned = operational.next_days(rolled, KEYS, F.col("run_date"), params.report_days).where(F.weekday("ds") < 5)
    return planned.select(*KEYS, "ds", F.bround("yhat_upper", 0).alias("funded"))


def funding_shortfall_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per past run date, route and funding day what the high scenario funded, what was paid out, and what was missing.

    Each plan sees only the days before its run date. Weekends have no rows, as Friday funds them.
    """
    session.configure(spark)
    params = config.PlanParams()
    daily = forecast.daily_route_series(spark, data_dir, params)
    funded = past_plans(spark, data_dir, daily, backtest.cutoff_dates(), params)
    needed = F.coalesce("needed", F.lit(0.0))
    return funded.join(paid_by_funding_day(daily), ["route", "ds"], "left").select(
        "run_date", "route", format_date(F.col("ds")).alias("fecha"), "funded", needed.alias("needed"),
        F.greatest(needed - F.col("funded"), F.lit(0.0)).alias("shortfall"),
    )


def top_ups(planned: DataFrame, daily: DataFrame) -> DataFrame:
    """Money to transfer on each planned day so that the provider holds that day's target, using up earlier money first.

    ``planned`` has (route, ds, target) besides columns that are kept, ``daily`` the payouts ``y``. All money transferred before a day is the greatest
    sum, over the days before it, of a day's target and the payouts up to it. So the balance, which depends on all
    earlier ones, is a running maximum and needs no loop.
    """
    rest = [c for c in planned.columns if c not in ("route", "ds", "target")]
    first = planned.groupBy("route").agg(F.min("ds").alias("first_day"))
    spent = daily.join(first, "route").where("ds >= first_day").select("route", "ds", F.col("y").cast("double").alias("y"))
    events = planned.withColumn("planned", F.lit(True)).unionByName(spent, allowMissingColumns=True)
    before = Window.partitionBy("route").orderBy(F.datediff("ds", F.lit("1970-01-01").cast("date"))).rangeBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    rows = events.withColumn("spent", F.coalesce(F.sum("y").over(before), zero)).where("planned")
    sent = F.greatest(F.coalesce(F.max(F.col("target") + F.col("spent")).over(before), zero), zero)
    rows = rows.withColumn("opening", sent - F.col("spent"))
    return rows.select("route", "ds", *rest, "opening", "target", F.greatest(F.col("target") - F.col("opening"), zero).alias("transfer"))


def provider_top_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to transfer to each provider on each funding day, replayed over consecutive past plans."""
    session.configure(spark)
    params = config.PlanParams()
    daily = forecast.daily_route_series(spark, data_dir, params)
    last = F.date_sub(F.lit(params.as_of.isoformat()).cast("date"), 1)
    run_dates = F.sequence(F.lit(TOP_UPS_FROM).cast("date"), last, F.expr(f"INTERVAL {params.report_days} DAYS"))
    planned = past_plans(spark, data_dir, daily, run_dates, params).where(F.col("ds") <= last).withColumnRenamed("funded", "target")
    return top_ups(planned, daily).select("run_date", "route", format_date(F.col("ds")).alias("fecha"), "opening", "target", "transfer")
