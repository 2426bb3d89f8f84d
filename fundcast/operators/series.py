"""Daily series and the volume and status tables derived from them.

A series is one row per key and *observed* day: days without payouts are absent,
not zero, so a sparse route is forecast at its active-day level. A day whose
amounts are all missing sums to 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast import config
from fundcast.functions import month_edge_flag

MONEY = "decimal(28,2)"


def zero_if_null_sum(column: str, money: bool = True) -> Column:
    total = F.coalesce(F.sum(column), F.lit(0))
    return total.cast(MONEY if money else "double")


def daily_series(routed: DataFrame, keys: Sequence[str] = ("route",), with_rows: bool = False) -> DataFrame:
    """Sum ``amount_trx`` per key and day (partial aggregation absorbs hot keys)."""
    aggs = [zero_if_null_sum("amount_trx").alias("y")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    out = routed.where(F.col("ds").isNotNull()).groupBy(*keys, "ds").agg(*aggs)
    return out.withColumn("fin_mes", month_edge_flag(F.col("ds")))


def series_from_totals(totals: DataFrame) -> DataFrame:
    """Daily series from routed day totals (see ``routing.routed_day_totals``)."""
    zero = F.lit(0).cast(MONEY)
    return totals.select(
        "route", "ds", F.coalesce(F.col("y"), zero).alias("y"), "rows", month_edge_flag(F.col("ds")).alias("fin_mes")
    )


def route_summary(daily: DataFrame) -> DataFrame:
    """Per route: fan-out rows, observed days, last day and total, from its daily series."""
    return daily.groupBy("route").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("days"),
        F.max("ds").alias("last_day"),
        zero_if_null_sum("y").alias("total"),
    )


def day_counts(series: DataFrame) -> DataFrame:
    return series.groupBy("route").agg(F.count(F.lit(1)).alias("days"), F.max("ds").alias("last_day"))


def run_summary(series: DataFrame, registry: DataFrame, min_days: int = config.MIN_OBSERVED_DAYS) -> DataFrame:
    """Status of every registered route: ``ok``, ``no_data`` or ``too_short``."""
    counts = day_counts(series).select(F.col("route").alias("route_key"), "days")
    days = F.coalesce(F.col("days"), F.lit(0).cast("bigint"))
    status = F.when(days == 0, "no_data").when(days < min_days, "too_short").otherwise("ok")
    return registry.join(counts, "route_key", "left").select(
        F.col("route_key").alias("route"), "route_name", "position", days.alias("days"), status.alias("status")
    )


def report_row_budget(summary: DataFrame, series: DataFrame, as_of: dt.date, horizon: int = config.HORIZON_DAYS,
                      report_days: int = config.REPORT_DAYS) -> DataFrame:
    """Report rows each forecast route can yield given its last active day.

    The horizon ends ``horizon`` days after the last observed day and the report
    starts on the run date, so a route last seen ``gap`` days ago yields
    ``min(report_days, max(0, horizon + 1 - gap))`` rows.
    """
    ok = summary.where(F.col("status") == "ok").select("route")
    last = day_counts(series).select("route", "last_day")
    gap = F.datediff(F.lit(as_of.isoformat()).cast("date"), F.col("last_day"))
    rows = F.least(F.lit(report_days), F.greatest(F.lit(0), F.lit(horizon + 1) - gap))
    return ok.join(last, "route").select("route", "last_day", gap.cast("int").alias("gap"), rows.cast("int").alias("report_rows"))


def late_arrivals(totals_by_load_day: DataFrame) -> DataFrame:
    """Per route: rows loaded after their day closed, their amount and the worst delay.

    Input: routed day totals keyed also by ``load_day`` (the UTC day the rows
    reached the ledger).
    """
    delay = F.datediff(F.col("load_day"), F.col("ds"))
    late = F.col("load_day") > F.col("ds")
    return totals_by_load_day.groupBy("route").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0).cast("bigint")).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("y"))), F.lit(0)).cast(MONEY).alias("late_amount"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def daily_provider_country(typed_payouts: DataFrame) -> DataFrame:
    """Daily cube of the export: amount and row count per day, provider and country."""
    return typed_payouts.groupBy("ds", "cod_provider", "des_dest_ent_country").agg(
        F.coalesce(F.sum("amount_trx"), F.lit(0.0)).alias("y"),
        F.count(F.lit(1)).alias("n"),
    )


# Selection of the single-country series built from the export.
COUNTRY_PROVIDERS = ["MANUAL", "BAMBOO", "COBRE"]
COUNTRY_NAME = "COLOMBIA"
PAYOUT_TYPES = ["SENT_TO_BANK", "SENT_TO_CRYPTO"]


def payout_type_filter(typed: DataFrame, types: Sequence[str] = PAYOUT_TYPES) -> DataFrame:
    return typed.where(F.col("des_transaction_type").isin(list(types)))


def country_series(cube: DataFrame, providers: Sequence[str] = COUNTRY_PROVIDERS, country: str = COUNTRY_NAME) -> DataFrame:
    """Re-aggregate the daily cube to one row per day for one destination country."""
    picked = cube.where(
        F.col("cod_provider").isin(list(providers)) & (F.col("des_dest_ent_country") == country) & F.col("ds").isNotNull()
    )
    return picked.groupBy("ds").agg(F.sum("y").alias("y")).withColumn("fin_mes", month_edge_flag(F.col("ds")))


def repeated_days(series: DataFrame, keys: Sequence[str] = ("route",)) -> DataFrame:
    """Key-days that occur more than once; a caller-supplied series must return none."""
    return series.groupBy(*keys, "ds").count().where(F.col("count") > 1)


def require_unique_days(series: DataFrame, keys: Sequence[str] = ("route",)) -> DataFrame:
    """Return ``series`` unchanged, or raise when a key holds the same day twice.

    Series built here are unique by construction; this guards series supplied by
    callers before they are modelled. Only one offending row reaches the driver.
    """
    clash = repeated_days(series, keys).limit(1).collect()
    if clash:
        raise ValueError(f"repeated day in series: {clash[0].asDict()}")
    return series
