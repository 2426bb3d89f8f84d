"""Keep the route daily series table current with only newly loaded ledger rows.

The table is first built from the rows loaded before a load-time watermark. A
merge then reads the rows loaded at or after the recorded watermark (late rows
included), finds the (route, day) keys they touch, recomputes exactly those keys
from every ledger row of their days, and upserts them; all other rows stay as
they are. The new watermark (the latest load time seen) is recorded only after
the table is written, so a merge that stops half-way is simply run again: it
recomputes the same keys from the same rows and writes the same values, which
makes reruns and restarts idempotent.

The recomputation reads only the touched days, which are pushed to the ledger scan as
timestamp ranges. Load times are kept and compared as microseconds since 1970, so the time
zone of the Python process has no say.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.operators import routing, series
from fundcast.sources import ledger as ledger_source
from fundcast.streaming.daily_totals import month_of, upsert_by_key

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ONE_DAY = dt.timedelta(days=1)
SERIES_COLUMNS = ["route", "ds", "y", "fin_mes"]


def _series(ledger: DataFrame, registry: DataFrame, params: config.PlanParams) -> DataFrame:
    extract = ledger_source.cashout_extract(ledger, params.start, params.as_of)
    return series.series_from_totals(routing.routed_day_totals(extract, registry)).select(*SERIES_COLUMNS)


def write_watermark(spark: SparkSession, state_path: str, loaded_through: int) -> None:
    """Record the load time reached, in microseconds since 1970."""
    frame = spark.range(1).select(F.timestamp_micros(F.lit(loaded_through)).alias("loaded_through"))
    frame.coalesce(1).write.mode("overwrite").parquet(state_path)


def read_watermark(spark: SparkSession, state_path: str) -> int:
    return spark.read.parquet(state_path).select(F.unix_micros("loaded_through")).first()[0]


def on_days(days: list[dt.date]) -> Column:
    """Event times on the given days, as one range for each run of neighbouring days."""
    runs: list[list[dt.date]] = []
    for day in sorted(days):
        if runs and runs[-1][1] == day:
            runs[-1][1] = day + ONE_DAY
        else:
            runs.append([day, day + ONE_DAY])
    at = F.col("dat_transaction")
    return reduce(Column.__or__, [(at >= ledger_source.day_start(lo)) & (at < ledger_source.day_start(hi)) for lo, hi in runs])


def build_series_table(spark: SparkSession, ledger: DataFrame, registry: DataFrame, table_path: str,
                       state_path: str, watermark: dt.datetime,
                       params: config.PlanParams = config.PlanParams()) -> None:
    """Initial table from the rows loaded before ``watermark``, a UTC time."""
    session.configure(spark)
    reached = (watermark.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)
    early = ledger.where(F.col("dat_loaded") < F.timestamp_micros(F.lit(reached)))
    table = _series(early, registry, params).withColumn("month", month_of(F.col("ds")))
    table.repartition("month").write.mode("overwrite").partitionBy("month").parquet(table_path)
    write_watermark(spark, state_path, reached)


def merge_new_loads(spark: SparkSession, ledger: DataFrame, registry: DataFrame, table_path: str,
                    state_path: str, params: config.PlanParams = config.PlanParams()) -> dt.datetime:
    """Upsert the keys touched by rows loaded since the recorded watermark.

    Returns the new watermark in UTC, the latest load time in the ledger.
    """
    session.configure(spark)
    since = read_watermark(spark, state_path)
    new_rows = ledger.where(F.col("dat_loaded") >= F.timestamp_micros(F.lit(since)))
    reached = new_rows.agg(F.unix_micros(F.max("dat_loaded"))).first()[0]
    if reached is not None:
        new_rows = new_rows.where(F.col("dat_loaded") <= F.timestamp_micros(F.lit(reached)))
        extract = ledger_source.cashout_extract(new_rows, params.start, params.as_of)
        touched = session.materialize(routing.routed_day_totals(extract, registry).select("route", "ds"))
        days = [r["ds"] for r in touched.select("ds").distinct().collect()]  # at most the days of the window
        if days:
            recomputed = _series(ledger.where(on_days(days)), registry, params).join(touched, ["route", "ds"], "left_semi")
            upsert_by_key(table_path, ["route", "ds"])(recomputed, 0)
        write_watermark(spark, state_path, reached)
        since = reached
    return (EPOCH + dt.timedelta(microseconds=since)).replace(tzinfo=None)


def read_series_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*SERIES_COLUMNS)
