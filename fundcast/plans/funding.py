"""The funding plan: per route, how much to place with the provider each coming day.

One run scans the ledger once, builds every route's daily series, fits one model
per route in a single job, rolls weekend needs into Friday and publishes the
next fourteen days from the run date, plus a status row for every registered
route. Reruns for the same run date replace that date's output whole.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast import config, session
from fundcast.functions import section_label
from fundcast.operators import operational, series
from fundcast.plans import forecast as forecast_plans
from fundcast.plans.ledger import FANOUT_CTE_SQL
from fundcast.sources import sinks, tables

REPORT_COLUMNS = ["route", "fecha", "dia", "nota", "prediccion", "escenario_alto"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("fecha", T.StringType()),
        T.StructField("dia", T.IntegerType()),
        T.StructField("nota", T.StringType()),
        T.StructField("prediccion", T.DoubleType()),
        T.StructField("escenario_alto", T.DoubleType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("route", T.StringType()),
    ]
)


@dataclasses.dataclass
class FundingRun:
    report: DataFrame     # the published report rows of this run date
    status: DataFrame     # one row per registered route


def read_report(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    frame = spark.read.schema(REPORT_SCHEMA).option("basePath", root).parquet(sinks.run_date_path(root, run_date))
    return frame.select("run_date", *REPORT_COLUMNS)


def publish_report(report: DataFrame, root: str, run_date: dt.date) -> DataFrame:
    """Write ``report`` as the ``run_date`` partition of ``root`` and read it back."""
    sinks.write_run(report, root, run_date)
    return read_report(report.sparkSession, root, run_date)


def plan_report(spark: SparkSession, data_dir: str, params: config.PlanParams, daily: DataFrame,
                registry: DataFrame | None = None) -> DataFrame:
    """Report rows of every forecast route (model fit, floor, Friday roll-up, next days)."""
    predictions = forecast_plans.route_predictions(spark, data_dir, params, daily, registry)
    rolled = operational.friday_rollup(
        predictions.select("route", "ds", "yhat", "yhat_lower", "yhat_upper"), ["route"], params.weekday_base
    )
    return operational.funding_report(rolled, params.as_of, params.report_days)


def run_funding_plan(spark: SparkSession, data_dir: str, out_root: str,
                     params: config.PlanParams = config.PlanParams()) -> FundingRun:
    """Compute, write and read back one run's report and route status."""
    session.configure(spark)
    daily = forecast_plans.daily_route_series(spark, data_dir, params)   # the one ledger scan
    registry = tables.route_registry(spark, data_dir)
    report = publish_report(plan_report(spark, data_dir, params, daily), f"{out_root}/report", params.as_of)
    written = report.groupBy("route").agg(F.count(F.lit(1)).cast("int").alias("report_rows"))
    status = (
        series.run_summary(daily, registry, params.min_days)
        .join(registry.select(F.col("route_key").alias("route"), section_label(F.col("route_name")).alias("label")), "route")
        .join(written, "route", "left")
        .select(
            F.lit(params.as_of.isoformat()).cast("date").alias("run_date"),
            "route",
            "label",
            "status",
            "days",
            F.coalesce(F.col("report_rows"), F.lit(0)).alias("report_rows"),
        )
    )
    sinks.write_run(status, f"{out_root}/status", params.as_of, partition_by=())
    status = spark.read.parquet(sinks.run_date_path(f"{out_root}/status", params.as_of))
    return FundingRun(report, status)


def funding_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-day funding plan per route, published under its run date."""
    run = run_funding_plan(spark, data_dir, session.run_path(spark, "funding_plan", data_dir))
    return run.report.select(*REPORT_COLUMNS)


def funding_plan_all_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funding plan with all of a route's listed calendars applied together."""
    params = config.PlanParams(holiday_mode="all")
    run = run_funding_plan(spark, data_dir, session.run_path(spark, "funding_plan_all_holidays", data_dir), params)
    return run.report.select(*REPORT_COLUMNS)


def funding_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled run for one run date: writes report and status, says what was written."""
    run = run_funding_plan(spark, data_dir, session.run_path(spark, "funding_run", data_dir))
    return run.status.select("route", "label", "status", "days", "report_rows")


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stand-in report under its run date and read that date back."""
    params = config.PlanParams()
    report = forecast_plans.funding_report_standin(spark, data_dir)
    published = publish_report(report, session.run_path(spark, "standin_report", data_dir), params.as_of)
    return published.select("run_date", *REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# The same result in DuckDB SQL: the run's per-route outcome does not depend on the model.
# ---------------------------------------------------------------------------

FUNDING_RUN_SQL = f"""WITH {FANOUT_CTE_SQL},
s AS (SELECT route, count(DISTINCT ds) AS days, max(ds) AS last_day FROM routed GROUP BY route)
SELECT r.route_key AS route,
       replace(replace(replace(replace(replace(replace(left(r.route_name, 31), '/', '-'), '\\', '-'), '*', ''), '?', ''), '[', ''), ']', '') AS label,
       CASE WHEN coalesce(s.days, 0) = 0 THEN 'no_data' WHEN s.days < {config.MIN_OBSERVED_DAYS} THEN 'too_short' ELSE 'ok' END AS status,
       CAST(coalesce(s.days, 0) AS BIGINT) AS days,
       CAST(CASE WHEN coalesce(s.days, 0) >= {config.MIN_OBSERVED_DAYS}
                 THEN least({config.REPORT_DAYS}, greatest(0, {config.HORIZON_DAYS + 1} - date_diff('day', s.last_day, DATE '{config.DEFAULT_AS_OF}')))
                 ELSE 0 END AS INTEGER) AS report_rows
FROM route_registry r LEFT JOIN s ON s.route = r.route_key"""
