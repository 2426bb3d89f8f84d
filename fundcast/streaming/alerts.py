"""Alerts when a route's payouts exceed the money that a plan placed for them.

Newly loaded ledger rows arrive as a stream. The watch list has a row for each route and funding
day of the plan: what was funded, what has been paid out so far and, once that is more than was funded,
when it happened. Each micro-batch reads the list that the one before it left and writes its own, so a batch
that is repeated after a failure writes the same list again: no alert is lost or raised twice.
The list is bounded by routes x planned days; of the payouts, only sums per route, day and
load time are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundcast import config, session
from fundcast.functions import funding_day
from fundcast.operators import routing
from fundcast.operators.series import MONEY
from fundcast.sources import ledger as ledger_source
from fundcast.sources import schemas

KEYS = ["route", "ds"]


def watch_list(plan: DataFrame) -> DataFrame:
    """The list before any payout, from a plan's (route, ds, funded); weekends have no row, as Friday funds them."""
    nothing = F.lit(None)
    return plan.where(F.weekday("ds") < 5).select(
        *KEYS, "funded", F.lit(0).cast(MONEY).alias("spent"), nothing.cast("timestamp").alias("alerted_at"), nothing.cast(MONEY).alias("alerted_spent"),
    )


def watched(before: DataFrame, payouts: DataFrame) -> DataFrame:
    """The watch list after more payouts (route, ds, amount_trx, dat_loaded).

    A day is alerted at the first load after which its payouts exceed its funding. Rows of one load time count
    together, null amounts as nothing. Rows without a load time count before all others, but only a later load can raise their alert.
    Amounts that return money don't withdraw an alert.
    """
    loads = payouts.groupBy("route", funding_day(F.col("ds")).alias("ds"), "dat_loaded").agg(F.coalesce(F.sum("amount_trx"), F.lit(0)).cast(MONEY).alias("paid"))
    so_far = Window.partitionBy(*KEYS).orderBy("dat_loaded").rowsBetween(Window.unboundedPreceding, 0)
    running = loads.join(before.select(*KEYS, "funded", "spent"), KEYS).withColumn("total", (F.col("spent") + F.sum("paid").over(so_far)).cast(MONEY))
    over = (F.col("total") > F.col("funded")) & F.col("dat_loaded").isNotNull()
    news = running.groupBy(*KEYS).agg(F.sum("paid").alias("paid"), F.min(F.when(over, F.struct("dat_loaded", "total"))).alias("first"))
    known = F.col("alerted_at").isNotNull()
    return before.join(news, KEYS, "left").select(
        *KEYS, "funded", (F.col("spent") + F.coalesce("paid", F.lit(0))).cast(MONEY).alias("spent"),
        F.when(known, F.col("alerted_at")).otherwise(F.col("first.dat_loaded")).alias("alerted_at"),
        F.when(known, F.col("alerted_spent")).otherwise(F.col("first.total")).alias("alerted_spent"),
    )


def run_alerts(spark: SparkSession, source_dir: str, registry: DataFrame, plan: DataFrame, as_of: dt.date, checkpoint_dir: str,
               list_path: str, report_days: int = config.REPORT_DAYS) -> StreamingQuery:
    """Take in every ledger file that has landed since the last run, as one batch, and stop.

    ``plan`` is the plan of run date ``as_of``; it is read by the first run only. Files of one run may be in any order,
    but a run's rows must have loaded after those of the runs before it.
    """
    session.configure(spark)
    stream = spark.readStream.schema(schemas.LEDGER).parquet(source_dir)
    last = as_of + dt.timedelta(days=report_days + 2)  # the last Friday pays for the weekend after it
    payouts = routing.fanout(ledger_source.cashout_extract(stream, as_of, last, ["dat_loaded"]), registry, keep=["dat_loaded"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = batch.sparkSession.read.parquet(f"{list_path}/batch={batch_id - 1}") if batch_id else watch_list(plan)
        watched(before, batch).coalesce(1).write.mode("overwrite").parquet(f"{list_path}/batch={batch_id}")

    query = payouts.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, list_path: str) -> DataFrame:
    """(route, ds, funded, spent, alerted_at): one row for each alert, with what was paid out when it was raised."""
    alerts = spark.read.parquet(list_path).where("alerted_at is not null")
    return alerts.select(*KEYS, "funded", F.col("alerted_spent").alias("spent"), "alerted_at").distinct()
