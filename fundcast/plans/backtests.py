"""Rolling-origin backtests of every route's daily series.

All folds of all routes form one table keyed by (route, cutoff), so the model
backtest is a single grouped fit, and the stand-in backtest (weekday means of
each fold's training rows) is plain aggregation that SQL can restate exactly.
Unlike the plan, the backtest has no 30-day history gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.operators import backtest, forecasting
from fundcast.plans import forecast as forecast_plans
from fundcast.plans.ledger import FANOUT_CTE_SQL

KEYS = ["route"]
#: Changepoint prior scales to choose from, from a stiff trend to a flexible one.
SCALES = (0.001, 0.01, 0.03, 0.1, 0.5)


def route_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.backtest_split(forecast_plans.daily_route_series(spark, data_dir), KEYS)


def route_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    split = session.materialize(route_split(spark, data_dir))
    calendar = forecast_plans.route_calendar(spark, data_dir, "last")
    return forecasting.model_backtest(split, KEYS, calendar, KEYS)


def backtest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows of every route for each backtest cutoff."""
    return route_split(spark, data_dir)


def backtest_standin_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest rows scored against a weekday-mean stand-in refitted at each cutoff."""
    return backtest.weekday_mean_backtest(route_split(spark, data_dir), KEYS)


def backtest_standin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled stand-in backtest accuracy per route."""
    return backtest.pooled_metrics(backtest_standin_errors(spark, data_dir), KEYS)


def route_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model backtest of every route at every cutoff, fitted in one job."""
    return route_errors(spark, data_dir)


def route_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled model backtest accuracy per route."""
    return backtest.pooled_metrics(route_errors(spark, data_dir), KEYS)


def changepoint_scale_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest accuracy of every route at each of SCALES; ``best`` marks the least squared error, then the stiffest trend."""
    split = session.materialize(route_split(spark, data_dir))
    errors = forecasting.scale_backtest(split, KEYS, forecast_plans.route_calendar(spark, data_dir, "last"), KEYS, SCALES)
    pooled = errors.groupBy("route", "scale").agg(
        F.count("*").alias("days"), F.avg("error_abs").alias("mae"), F.sqrt(F.avg(F.pow("error_abs", F.lit(2)))).alias("rmse")
    )
    rank = F.row_number().over(Window.partitionBy("route").orderBy("rmse", "scale"))
    return pooled.withColumn("best", rank == 1)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL
# ---------------------------------------------------------------------------

_P = config.BacktestParams()

SPLIT_CTE_SQL = f"""{FANOUT_CTE_SQL},
daily AS (SELECT route, ds, CAST(coalesce(sum(amount_trx), 0) AS DOUBLE) AS y FROM routed GROUP BY route, ds),
cutoffs AS (SELECT CAST(c AS DATE) AS cutoff
            FROM generate_series(DATE '{_P.first_cutoff}', DATE '{_P.last_cutoff}', INTERVAL {_P.step_days} DAY) t(c)),
pairs AS (SELECT d.route, c.cutoff, d.ds, CASE WHEN d.ds <= c.cutoff THEN 'train' ELSE 'test' END AS role, d.y
          FROM daily d JOIN cutoffs c ON d.ds <= c.cutoff + INTERVAL {_P.horizon} DAY),
split AS (SELECT * FROM pairs WHERE (route, cutoff) IN (
            SELECT route, cutoff FROM pairs GROUP BY route, cutoff
            HAVING count(*) FILTER (WHERE role = 'test') >= 1 AND count(*) FILTER (WHERE role = 'train') >= {_P.min_train_rows}))"""

BACKTEST_SPLIT_SQL = f"WITH {SPLIT_CTE_SQL} SELECT route, cutoff, ds, role, y FROM split"

STANDIN_ERRORS_CTE_SQL = f"""{SPLIT_CTE_SQL},
train AS (SELECT * FROM split WHERE role = 'train'),
wd AS (SELECT route, cutoff, isodow(ds) AS dow, avg(y) AS yhat FROM train GROUP BY ALL),
last_train AS (SELECT route, cutoff, max(ds) AS last_ds FROM train GROUP BY ALL),
scored AS (
  SELECT s.route, s.cutoff, s.ds, s.y, w.yhat, abs(s.y - w.yhat) AS error_abs,
         CASE WHEN s.y <> 0 THEN abs(s.y - w.yhat) / s.y * 100 END AS error_pct
  FROM split s JOIN last_train l USING (route, cutoff)
  JOIN wd w ON w.route = s.route AND w.cutoff = s.cutoff AND w.dow = isodow(s.ds)
  WHERE s.role = 'test' AND s.ds <= l.last_ds + INTERVAL {_P.horizon} DAY)"""

BACKTEST_STANDIN_ERRORS_SQL = f"""WITH {STANDIN_ERRORS_CTE_SQL}
SELECT route, cutoff, ds, y, yhat, error_abs, error_pct FROM scored"""

BACKTEST_STANDIN_METRICS_SQL = f"""WITH {STANDIN_ERRORS_CTE_SQL}
SELECT route, CAST(round_even(avg(error_abs), 0) AS DOUBLE) AS mae, CAST(round_even(avg(error_pct), 1) AS DOUBLE) AS mape,
       CAST(round_even(sqrt(avg((y - yhat) * (y - yhat))), 0) AS DOUBLE) AS rmse, count(*) AS days
FROM scored GROUP BY route"""
