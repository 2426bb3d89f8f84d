"""Route forecasts with bands calibrated on the backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.operators import backtest, bands, forecasting
from fundcast.plans import forecast

KEYS = ["route", "week"]


def errors_by_week(spark: SparkSession, data_dir: str, daily: DataFrame) -> DataFrame:
    """Backtest errors of every route with the week after their fold's cutoff."""
    split = session.materialize(backtest.backtest_split(daily, ["route"]))
    errors = forecasting.model_backtest(split, ["route"], forecast.route_calendar(spark, data_dir), ["route"])
    return session.materialize(errors.select("route", "cutoff", bands.weeks_after(F.col("ds"), F.col("cutoff")).alias("week"), "error_abs"))


def band_coverage(errors: DataFrame) -> DataFrame:
    return bands.coverage(errors, KEYS, "cutoff", ["route"])


def calibrated_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and coming day the forecast and an 80% band as wide as past forecasts were wrong.

    How the bands would have done on the last fold is written beside the result, as ``coverage``, and kept with
    every run; :func:`calibrated_band_coverage` returns it.
    """
    session.configure(spark)
    params = config.PlanParams()
    daily = forecast.daily_route_series(spark, data_dir, params)
    errors = errors_by_week(spark, data_dir, daily)
    band_coverage(errors).write.parquet(f"{session.fresh_work_path(spark, 'forecast-bands')}/coverage")
    coming = forecast.route_predictions(spark, data_dir, params, daily).where("is_future")
    last = daily.groupBy("route").agg(F.max("ds").alias("last_day"))
    coming = coming.join(last, "route").select("route", bands.weeks_after(F.col("ds"), F.col("last_day")).alias("week"), "ds", "yhat")
    return bands.with_margins(coming, bands.margins(errors, KEYS), KEYS).select("route", "ds", "week", "yhat", "yhat_lower", "yhat_upper")


def calibrated_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, how many of the last fold's days lay inside bands made from the folds before it."""
    session.configure(spark)
    return band_coverage(errors_by_week(spark, data_dir, forecast.daily_route_series(spark, data_dir)))
