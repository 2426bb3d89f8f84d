"""The funding sheet beside the ledger and the published plan.

The sheet is kept by hand: dates come in two notations, and each payout platform has a
column. A table says which columns belong to which route. Sheet tables have a row per day,
so everything here is small but for the ledger, which is read once.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.plans import forecast, funding
from fundcast.plans.ledger import FANOUT_CTE_SQL
from fundcast.sources import schemas, sheets, tables

#: Columns of payout platforms; the sheet's total isn't one.
PLATFORMS = [c for c in schemas.AMOUNT_COLUMNS if c != "total"]
#: Run date of the past plan that is compared with the sheet.
PAST_RUN = dt.date(2026, 1, 15)


def sheet_day(text: Column) -> Column:
    """The day that a sheet cell names as yyyy-MM-dd or m/d/yyyy, or null."""
    text = F.trim(text)
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(iso, F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}\z"), F.try_to_date(text, "M/d/yyyy")))


def platform_amounts(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per sheet row and platform with an amount: ``ds``, ``platform``, ``amount`` and the columns to keep."""
    dated = rows.withColumn("ds", sheet_day(F.col("date"))).where("ds is not null")
    return dated.unpivot(["ds", *keep], PLATFORMS, "platform", "amount").where("amount is not null")


def route_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(route, platform) of the registered routes."""
    registered = tables.route_registry(spark, data_dir).select("route_key")
    pairs = tables.route_sheet_column(spark, data_dir).where(F.col("sheet_column").isin(PLATFORMS))
    return pairs.join(registered, "route_key", "left_semi").select(F.col("route_key").alias("route"), F.col("sheet_column").alias("platform")).distinct()


def sheet_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and day the amounts of ledger and sheet, their difference, and which side knows the day."""
    session.configure(spark)
    params, pairs = config.PlanParams(), route_platforms(spark, data_dir)
    paid = forecast.daily_route_series(spark, data_dir, params).join(pairs.select("route"), "route", "left_semi")
    paid = paid.select("route", "ds", F.col("y").cast("double").alias("ledger_amount"))
    stated = platform_amounts(tables.funding_sheet(spark, data_dir)).join(pairs, "platform")
    stated = stated.where((F.col("ds") >= F.lit(params.start)) & (F.col("ds") < F.lit(params.as_of)))
    stated = stated.groupBy("route", "ds").agg(F.sum("amount").alias("sheet_amount"))
    known = F.when(F.col("sheet_amount").isNull(), "ledger").when(F.col("ledger_amount").isNull(), "sheet").otherwise("both")
    zero = F.lit(0.0)
    return paid.join(stated, ["route", "ds"], "full").select(
        "route", "ds", "ledger_amount", "sheet_amount",
        (F.coalesce("sheet_amount", zero) - F.coalesce("ledger_amount", zero)).alias("difference"), known.alias("side"),
    )


def funding_plan_vs_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """A past plan beside what the sheet shows for the same route and day, in total and per platform."""
    session.configure(spark)
    params = dataclasses.replace(config.PlanParams(), as_of=PAST_RUN)
    plan = funding.plan_report(spark, data_dir, params, forecast.daily_route_series(spark, data_dir, params))
    stated = platform_amounts(tables.funding_sheet(spark, data_dir)).groupBy("ds", "platform").agg(F.sum("amount").alias("amount"))
    stated = stated.join(route_platforms(spark, data_dir), "platform").groupBy("route", F.date_format("ds", "yyyy-MM-dd").alias("fecha")).agg(
        F.sum("amount").alias("realised"), F.map_from_entries(F.array_sort(F.collect_list(F.struct("platform", "amount")))).alias("by_platform"),
    )
    none = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<double>"))
    return plan.join(stated, ["route", "fecha"], "left").select(
        "route", "fecha", "nota", "prediccion", "escenario_alto", "realised", F.coalesce("by_platform", none).alias("by_platform")
    )


def sheet_platform_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid exports as one history of daily amounts per platform; the newest statement wins."""
    session.configure(spark)
    rows = sheets.clean_rows(sheets.records(sheets.parsed_exports(tables.sheet_export(spark, data_dir))))
    stated = platform_amounts(rows, "file_name", "exported_at", "record_no")
    stated = stated.groupBy("file_name", "exported_at", "ds", "platform").agg(F.max_by("amount", "record_no").alias("amount"))
    newest = F.max_by(F.struct("amount", "file_name"), F.struct("exported_at", "file_name"))
    return stated.groupBy("ds", "platform").agg(
        newest.alias("newest"), F.count("*").alias("exports"), (F.min("amount") != F.max("amount")).alias("revised"),
    ).select("ds", "platform", "newest.amount", "newest.file_name", "exports", "revised")


#: Sheet and ledger amounts per route and day, for the days that either knows.
SHEET_LEDGER_RECONCILIATION_SQL = f"""WITH {FANOUT_CTE_SQL},
long AS (UNPIVOT (SELECT * EXCLUDE (id, total) FROM funding_sheet) ON COLUMNS(* EXCLUDE (date)) INTO NAME platform VALUE amount),
pairs AS (SELECT DISTINCT route_key AS route, sheet_column AS platform FROM route_sheet_column
          WHERE route_key IN (SELECT route_key FROM route_registry) AND sheet_column IN (SELECT platform FROM long)),
dated AS (SELECT platform, amount, CAST(CASE WHEN regexp_full_match(trim(date), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(trim(date), '%Y-%m-%d')
                 WHEN regexp_full_match(trim(date), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime(trim(date), '%m/%d/%Y') END AS DATE) AS ds FROM long),
s AS (SELECT route, ds, sum(amount) AS sheet_amount FROM dated JOIN pairs USING (platform)
      WHERE ds BETWEEN DATE '2025-01-01' AND DATE '2026-02-15' GROUP BY ALL),
l AS (SELECT route, ds, CAST(coalesce(sum(amount_trx), 0) AS DOUBLE) AS ledger_amount FROM routed
      WHERE route IN (SELECT route FROM pairs) GROUP BY ALL)
SELECT route, ds, ledger_amount, sheet_amount, coalesce(sheet_amount, 0) - coalesce(ledger_amount, 0) AS difference,
       CASE WHEN sheet_amount IS NULL THEN 'ledger' WHEN ledger_amount IS NULL THEN 'sheet' ELSE 'both' END AS side
FROM l FULL JOIN s USING (route, ds)"""
