"""Route forecasting jobs: calendars, model inputs, fit, forecast and the stand-in.

The route chain is: ledger extract -> route fan-out -> daily series (checkpointed,
it is tiny and feeds every later step) -> routes with enough history -> forecast
frame -> model features -> one fit per route -> prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.functions import section_label
from fundcast.operators import features, holidays, model, operational
from fundcast.plans import ledger as ledger_plans
from fundcast.plans.ledger import FANOUT_CTE_SQL, MONTH_EDGE_SQL
from fundcast.sources import calendars, tables

KEYS = ["route"]


def daily_route_series(spark: SparkSession, data_dir: str, params: config.PlanParams = config.PlanParams()) -> DataFrame:
    """Per-route daily series, written to the checkpoint folder once per run."""
    return session.materialize(ledger_plans.route_series(spark, data_dir, params))


def forecast_frame(spark: SparkSession, data_dir: str, params: config.PlanParams = config.PlanParams(),
                   daily: DataFrame | None = None) -> DataFrame:
    daily = daily if daily is not None else daily_route_series(spark, data_dir, params)
    return features.future_frame(daily, KEYS, params.horizon, params.min_days)


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holiday table of ``data_dir`` cleaned, or the rule-based calendar when there is none.

    The rule-based calendar covers the planned history and the forecast horizon.
    """
    if session.path_exists(spark, tables.table_path(data_dir, "holiday_calendar")):
        return calendars.clean_calendar(tables.holiday_calendar(spark, data_dir))
    return calendars.clean_calendar(calendar_default(spark, data_dir))


def route_calendar(spark: SparkSession, data_dir: str, mode: str = "last", registry: DataFrame | None = None) -> DataFrame:
    """``(route, ds, holidays)`` on each route's holiday days; the bundled registry unless one is given."""
    registry = registry if registry is not None else tables.route_registry(spark, data_dir)
    countries = holidays.route_countries(registry, mode)
    return holidays.key_calendar(countries, clean_calendar(spark, data_dir), KEYS)


def route_features(spark: SparkSession, data_dir: str, params: config.PlanParams = config.PlanParams(),
                   daily: DataFrame | None = None, registry: DataFrame | None = None) -> DataFrame:
    frame = forecast_frame(spark, data_dir, params, daily)
    return features.model_features(frame, KEYS, route_calendar(spark, data_dir, params.holiday_mode, registry), KEYS)


def route_model(spark: SparkSession, data_dir: str, params: config.PlanParams = config.PlanParams(),
                daily: DataFrame | None = None, registry: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Feature table and fitted coefficient table of the routes, both checkpointed.

    The features feed both the fit and the prediction; writing them once keeps
    the feature plan from running twice.
    """
    feats = session.materialize(route_features(spark, data_dir, params, daily, registry))
    coef = session.materialize(model.fit(feats, KEYS))
    return feats, coef


def route_predictions(spark: SparkSession, data_dir: str, params: config.PlanParams = config.PlanParams(),
                      daily: DataFrame | None = None, registry: DataFrame | None = None) -> DataFrame:
    feats, coef = route_model(spark, data_dir, params, daily, registry)
    return model.predict(feats, coef, KEYS)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def calendar_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday calendar with one code per country, trimmed names, no undated or repeated rows."""
    return clean_calendar(spark, data_dir)


def calendar_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days holding more than one holiday name in a country."""
    return calendars.calendar_duplicates(clean_calendar(spark, data_dir))


def calendar_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default calendar of the countries whose holidays the routes use, over the planned history and horizon."""
    params = config.PlanParams()
    years = calendars.years_between(spark, params.start, params.as_of + dt.timedelta(days=2 * config.HORIZON_DAYS))
    used = holidays.route_countries(tables.route_registry(spark, data_dir), "all")
    used = used.select(F.explode("countries").alias("country")).distinct()
    return calendars.default_calendar(spark, years).join(F.broadcast(used), "country", "left_semi")


def holiday_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route-day with the holidays of the route's effective calendar."""
    daily = ledger_plans.route_series(spark, data_dir)
    return holidays.holiday_join(daily, tables.route_registry(spark, data_dir), clean_calendar(spark, data_dir))


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed days plus the 30 days after each forecastable route's last day."""
    return forecast_frame(spark, data_dir)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs per route and forecast date."""
    feats = route_features(spark, data_dir)
    return feats.select("route", "ds", "t", "hinges", "weekly", "holidays", "fin_mes", "y_scaled")


def model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fitted trend, weekly, holiday and month-edge model per route."""
    _, coef = route_model(spark, data_dir)
    return coef


def route_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point forecast and 80% band per route over history and the next 30 days."""
    return route_predictions(spark, data_dir).select("route", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast split into trend, weekly, holiday and month-edge parts."""
    return route_predictions(spark, data_dir).select(
        "route", "ds", "trend", "weekly", "holidays", "fin_mes_effect", "yhat"
    )


def actual_vs_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed daily totals beside the fitted forecast and its band."""
    return route_predictions(spark, data_dir).select("route", "ds", "y", "yhat", "yhat_lower", "yhat_upper")


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each route's observed days inside its fitted 80% band."""
    fitted = route_predictions(spark, data_dir).where(~F.col("is_future"))
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    return fitted.groupBy("route").agg(
        F.count(F.lit(1)).alias("days"), F.count(F.when(inside, 1)).alias("inside")
    ).withColumn("coverage", F.col("inside") / F.col("days"))


def forecast_from_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and band from a fixed, known coefficient set."""
    feats = session.materialize(route_features(spark, data_dir))
    coef = model.fixed_coefficients(feats, KEYS)
    return model.predict(feats, coef, KEYS).select("route", "ds", "yhat", "yhat_lower", "yhat_upper")


def standin(spark: SparkSession, data_dir: str, params: config.PlanParams = config.PlanParams()) -> DataFrame:
    frame = forecast_frame(spark, data_dir, params)
    return operational.weekday_mean_forecast(frame, KEYS)


def standin_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday-mean stand-in forecast per route over the forecast dates."""
    return standin(spark, data_dir)


def friday_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operational stand-in forecast: floored, Fridays carrying the weekend, with notes."""
    return operational.friday_rollup(standin(spark, data_dir), KEYS)


def funding_report_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-day funding report shaped from the stand-in forecast."""
    params = config.PlanParams()
    return operational.funding_report(friday_rollup(spark, data_dir), params.as_of, params.report_days)


def report_console_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable stand-in report with thousands separators, right-aligned."""
    params = config.PlanParams()
    return operational.console_report(friday_rollup(spark, data_dir), params.as_of, params.report_days)


def raw_forecast_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 30 stand-in forecast rows per route, floored, not rolled up."""
    return operational.forecast_tail(standin(spark, data_dir), KEYS, config.HORIZON_DAYS)


def route_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook-safe report section label of each route."""
    registry = tables.route_registry(spark, data_dir)
    return registry.select(F.col("route_key").alias("route"), section_label(F.col("route_name")).alias("label"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL
# ---------------------------------------------------------------------------

CLEAN_CALENDAR_CTE_SQL = """clean AS (
  SELECT DISTINCT CASE WHEN upper(trim(country)) = 'GB' THEN 'UK' ELSE upper(trim(country)) END AS country,
         ds, trim(holiday) AS holiday
  FROM holiday_calendar WHERE ds IS NOT NULL AND holiday IS NOT NULL)"""

CALENDAR_CLEAN_SQL = f"WITH {CLEAN_CALENDAR_CTE_SQL} SELECT country, ds, holiday FROM clean"

CALENDAR_DUPLICATES_SQL = f"""WITH {CLEAN_CALENDAR_CTE_SQL}
SELECT country, ds, list_sort(list(holiday)) AS names, CAST(count(*) AS INTEGER) AS n
FROM clean GROUP BY country, ds HAVING count(*) >= 2"""

DAILY_CTE_SQL = f"""{FANOUT_CTE_SQL},
daily AS (SELECT route, ds, CAST(coalesce(sum(amount_trx), 0) AS DOUBLE) AS y, {MONTH_EDGE_SQL} AS fin_mes
          FROM routed GROUP BY route, ds),
eligible AS (SELECT * FROM daily WHERE route IN (SELECT route FROM daily GROUP BY route HAVING count(*) >= {config.MIN_OBSERVED_DAYS})),
last_day AS (SELECT route, max(ds) AS last_ds FROM eligible GROUP BY route),
frame AS (
  SELECT route, ds, y, false AS is_future FROM eligible
  UNION ALL
  SELECT l.route, CAST(l.last_ds + CAST(g.i AS INTEGER) AS DATE) AS ds, CAST(NULL AS DOUBLE) AS y, true AS is_future
  FROM last_day l, range(1, {config.HORIZON_DAYS + 1}) g(i))"""

HOLIDAY_JOIN_SQL = f"""WITH {FANOUT_CTE_SQL}, {CLEAN_CALENDAR_CTE_SQL},
daily AS (SELECT DISTINCT route, ds FROM routed),
eff AS (SELECT route_key AS route,
               CASE WHEN upper(trim(holiday_countries[-1])) = 'GB' THEN 'UK' ELSE upper(trim(holiday_countries[-1])) END AS country
        FROM route_registry)
SELECT d.route, d.ds, e.country,
       coalesce((SELECT list_sort(list(DISTINCT c.holiday)) FROM clean c WHERE c.country = e.country AND c.ds = d.ds),
                CAST([] AS VARCHAR[])) AS holidays
FROM daily d JOIN eff e ON e.route = d.route"""

FUTURE_FRAME_SQL = f"""WITH {DAILY_CTE_SQL}
SELECT route, ds, y, {MONTH_EDGE_SQL} AS fin_mes, is_future FROM frame"""

STANDIN_CTE_SQL = f"""{DAILY_CTE_SQL},
wd AS (SELECT route, isodow(ds) AS dow, avg(y) AS yhat, min(y) AS lo, max(y) AS hi FROM eligible GROUP BY route, isodow(ds)),
standin AS (SELECT f.route, f.ds, w.yhat, w.lo AS yhat_lower, w.hi AS yhat_upper
            FROM frame f LEFT JOIN wd w ON w.route = f.route AND w.dow = isodow(f.ds))"""

STANDIN_FORECAST_SQL = f"WITH {STANDIN_CTE_SQL} SELECT route, ds, yhat, yhat_lower, yhat_upper FROM standin"

ROLLUP_CTE_SQL = f"""{STANDIN_CTE_SQL},
clipped AS (SELECT route, ds,
                   CASE WHEN yhat < 0 THEN 0.0 ELSE yhat END AS yhat,
                   CASE WHEN yhat_lower < 0 THEN 0.0 ELSE yhat_lower END AS yhat_lower,
                   CASE WHEN yhat_upper < 0 THEN 0.0 ELSE yhat_upper END AS yhat_upper
            FROM standin),
rolled AS (
  SELECT route, ds, CAST(isodow(ds) - 1 AS INTEGER) AS dia_num,
         CASE WHEN isodow(ds) = 5 THEN '{config.NOTE_FRIDAY}' WHEN isodow(ds) >= 6 THEN '{config.NOTE_WEEKEND}' ELSE '' END AS nota,
         CASE WHEN isodow(ds) = 5 AND lead(ds, 2) OVER w IS NOT NULL
              THEN yhat + lead(yhat, 1) OVER w + lead(yhat, 2) OVER w ELSE yhat END AS yhat,
         CASE WHEN isodow(ds) = 5 AND lead(ds, 2) OVER w IS NOT NULL
              THEN yhat_lower + lead(yhat_lower, 1) OVER w + lead(yhat_lower, 2) OVER w ELSE yhat_lower END AS yhat_lower,
         CASE WHEN isodow(ds) = 5 AND lead(ds, 2) OVER w IS NOT NULL
              THEN yhat_upper + lead(yhat_upper, 1) OVER w + lead(yhat_upper, 2) OVER w ELSE yhat_upper END AS yhat_upper
  FROM clipped WINDOW w AS (PARTITION BY route ORDER BY ds)),
report AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route ORDER BY ds) AS rn
                 FROM rolled WHERE ds >= DATE '{config.DEFAULT_AS_OF}') WHERE rn <= {config.REPORT_DAYS})"""

FRIDAY_ROLLUP_SQL = f"WITH {ROLLUP_CTE_SQL} SELECT route, ds, dia_num, nota, yhat, yhat_lower, yhat_upper FROM rolled"

FUNDING_REPORT_STANDIN_SQL = f"""WITH {ROLLUP_CTE_SQL}
SELECT DATE '{config.DEFAULT_AS_OF}' AS run_date, route, strftime(ds, '%Y-%m-%d') AS fecha, dia_num AS dia, nota,
       CAST(round_even(yhat, 0) AS DOUBLE) AS prediccion, CAST(round_even(yhat_upper, 0) AS DOUBLE) AS escenario_alto
FROM report"""

REPORT_CONSOLE_TEXT_SQL = f"""WITH {ROLLUP_CTE_SQL}
SELECT route, strftime(ds, '%Y-%m-%d') AS fecha, dia_num AS dia, nota,
       lpad(format('{{:,}}', CAST(round_even(yhat, 0) AS BIGINT)), 15, ' ') AS prediccion,
       lpad(format('{{:,}}', CAST(round_even(yhat_upper, 0) AS BIGINT)), 15, ' ') AS escenario_alto
FROM report"""

RAW_FORECAST_TAIL_SQL = f"""WITH {STANDIN_CTE_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY route ORDER BY ds DESC) AS rn FROM standin)
SELECT route, ds,
       CASE WHEN yhat < 0 THEN 0.0 ELSE yhat END AS yhat,
       CASE WHEN yhat_lower < 0 THEN 0.0 ELSE yhat_lower END AS yhat_lower,
       CASE WHEN yhat_upper < 0 THEN 0.0 ELSE yhat_upper END AS yhat_upper
FROM ranked WHERE rn <= {config.HORIZON_DAYS}"""

ROUTE_LABELS_SQL = """SELECT route_key AS route,
       replace(replace(replace(replace(replace(replace(left(route_name, 31), '/', '-'), '\\', '-'), '*', ''), '?', ''), '[', ''), ']', '') AS label
FROM route_registry"""
