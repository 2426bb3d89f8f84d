"""Recent payout totals corrected for rows that load late, and how well past corrections did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.operators import nowcast, routing
from fundcast.plans import ledger
from fundcast.plans.ledger import FANOUT_CTE_SQL
from fundcast.sources import tables

#: Past run dates on which the estimate is tried, and the ages of days that it is judged on.
REPLAY_FROM, REPLAY_TO, REPLAY_STEP, REPLAY_AGES = "2025-07-01", "2026-01-20", 7, 7


def totals_by_load_day(spark: SparkSession, data_dir: str, params: config.PlanParams) -> DataFrame:
    """Routed day totals split by the day on which their rows reached the ledger."""
    extract = ledger.extract(spark, data_dir, params, ("dat_loaded",)).withColumn("load_day", F.to_date("dat_loaded"))
    return routing.routed_day_totals(extract, tables.route_registry(spark, data_dir), ("load_day",))


def known_on(totals: DataFrame, run_date) -> DataFrame:
    """What had been loaded before ``run_date``, with each row's delay and its day's age."""
    known = totals.where((F.col("ds") < run_date) & (F.col("load_day") < run_date))
    age = F.datediff(run_date, F.col("ds")) - 1
    return known.select("*", age.alias("age"), nowcast.load_delay(F.col("ds"), F.col("load_day")).alias("delay"))


def late_payout_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and day, the payouts loaded before the run date and the estimated full total."""
    params = config.PlanParams()
    totals = session.materialize(totals_by_load_day(spark, data_dir, params))
    known = known_on(totals, F.lit(params.as_of.isoformat()).cast("date"))
    return nowcast.nowcast(known, ["route"]).select("route", "ds", "loaded", "estimated")


def late_payout_nowcast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per past run date, the last week's payouts over all routes as loaded then, as estimated then, and as known now.

    Single days of a small route often miss nothing, so the estimate is judged on what a week needs.
    """
    totals = session.materialize(totals_by_load_day(spark, data_dir, config.PlanParams()))
    dates = F.sequence(F.lit(REPLAY_FROM).cast("date"), F.lit(REPLAY_TO).cast("date"), F.expr(f"INTERVAL {REPLAY_STEP} DAYS"))
    later = F.filter(dates, lambda date: (date > F.col("ds")) & (date > F.col("load_day")))
    known = known_on(totals.withColumn("run_date", F.explode(later)), F.col("run_date"))
    final = totals.groupBy("route", "ds").agg(F.coalesce(F.sum("y"), F.lit(0)).cast("double").alias("final"))
    replayed = nowcast.nowcast(known, ["route", "run_date"]).where(F.col("age") < REPLAY_AGES).join(final, ["route", "ds"])
    weeks = replayed.groupBy("run_date").agg(*(F.sum(F.col(c).cast("double")).alias(c) for c in ("loaded", "estimated", "final")))
    return weeks.withColumn("better", F.abs(F.col("estimated") - F.col("final")) < F.abs(F.col("loaded") - F.col("final")))


LATE_PAYOUT_NOWCAST_SQL = f"""WITH {FANOUT_CTE_SQL},
x AS (SELECT route, ds, amount_trx, greatest(date_diff('day', ds, CAST(timezone('UTC', dat_loaded) AS DATE)), 0) AS delay,
             date_diff('day', ds, DATE '{config.DEFAULT_AS_OF}') - 1 AS age
      FROM routed WHERE dat_loaded < TIMESTAMPTZ '{config.DEFAULT_AS_OF} 00:00:00+00'),
steps AS (SELECT r.route, k, count(*) FILTER (WHERE delay <= k + 1) AS known_next, count(*) FILTER (WHERE delay <= k) AS known
          FROM (SELECT route, max(delay) AS longest FROM x GROUP BY route) r, generate_series(0, r.longest) t(k)
          JOIN x ON x.route = r.route AND x.age > k GROUP BY ALL),
days AS (SELECT route, ds, age, coalesce(sum(amount_trx), 0) AS loaded FROM x GROUP BY ALL)
SELECT d.route, d.ds, CAST(any_value(d.loaded) AS DECIMAL(28,2)) AS loaded,
       CAST(any_value(d.loaded) AS DOUBLE) * coalesce(product(CASE WHEN s.known = 0 THEN 1 ELSE s.known_next / s.known END), 1) AS estimated
FROM days d LEFT JOIN steps s ON s.route = d.route AND s.k >= d.age GROUP BY d.route, d.ds"""
