"""Payout forecasts per provider, per country and in total that add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.operators import coherence, forecasting, holidays
from fundcast.plans import forecast, ledger

CALENDAR = "CO"
#: A pair of provider and country is forecast if it was active so many days before the run date or later.
ACTIVE_DAYS = 17


def used_cells(extract: DataFrame, params: config.PlanParams) -> DataFrame:
    """(provider, country, ds, y) of the pairs with enough history and a recent payout."""
    cells = extract.groupBy(F.col("cod_provider").alias("provider"), F.col("des_dest_ent_country").alias("country"), "ds").agg(
        F.coalesce(F.sum("amount_trx"), F.lit(0)).cast("double").alias("y"))
    cells = session.materialize(cells)
    recent = F.lit((params.as_of - dt.timedelta(days=ACTIVE_DAYS)).isoformat()).cast("date")
    used = cells.groupBy(F.struct("provider", "country").alias("cell")).agg(F.count("*").alias("days"), F.max("ds").alias("last_day"))
    used = used.where((F.col("days") >= params.min_days) & (F.col("last_day") >= recent)).select("cell")
    return cells.join(used, F.struct("provider", "country").eqNullSafe(F.col("cell")), "left_semi")


def coherent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and coming day its own forecast and the one that adds up with all others."""
    params = config.PlanParams()
    series = session.materialize(coherence.with_levels(used_cells(ledger.extract(spark, data_dir, params), params)))
    names = series.select("series", "level", "provider", "country").distinct()
    countries = names.select("series", F.array(F.lit(CALENDAR)).alias("countries"))
    calendar = holidays.key_calendar(countries, forecast.clean_calendar(spark, data_dir), ["series"])
    predictions = forecasting.forecast(series.select("series", "ds", "y"), ["series"], calendar, ["series"], params.horizon)
    first = F.lit(params.as_of.isoformat()).cast("date")
    coming = predictions.where((F.col("ds") >= first) & (F.col("ds") < F.date_add(first, params.report_days)))
    return coherence.reconcile(coming.join(names, "series"))
