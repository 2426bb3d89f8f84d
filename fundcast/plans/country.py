"""Single-country plan from the payout CSV export.

The export is text as a spreadsheet tool saves it. It is typed once (UTC
timestamp, day, numeric amount; unreadable values become null and are
quarantined with a reason), filtered to bank and crypto payouts, cubed by day,
provider and country, and re-aggregated to the Colombia series of the selected
providers. That series is forecast with the Colombian calendar, rolled up into
Fridays and reported from the run date with weekdays numbered from 1, and
backtested at rolling cutoffs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.operators import backtest, forecasting, holidays, operational, series
from fundcast.sources import calendars, tables
from fundcast.sources import ledger as ledger_source

KEYS = ["series"]
COUNTRY_SERIES = "COLOMBIA"
COUNTRY_CALENDAR = "CO"
PARAMS = config.PlanParams(weekday_base=1)


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    return ledger_source.typed_export(tables.cashout_export(spark, data_dir))


def country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country series keyed for the forecasting operators."""
    cube = series.daily_provider_country(series.payout_type_filter(typed(spark, data_dir)))
    daily = series.country_series(cube).withColumn("series", F.lit(COUNTRY_SERIES))
    return session.materialize(daily)


def country_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(series, ds, holidays)`` from the Colombian calendar."""
    if session.path_exists(spark, tables.table_path(data_dir, "holiday_calendar")):
        clean = calendars.clean_calendar(tables.holiday_calendar(spark, data_dir))
    else:
        years = calendars.years_covering(country_daily(spark, data_dir), "ds", PARAMS.horizon * 2)
        clean = calendars.clean_calendar(calendars.default_calendar(spark, years))
    countries = spark.createDataFrame([(COUNTRY_SERIES, [COUNTRY_CALENDAR])], "series string, countries array<string>")
    return holidays.key_calendar(countries, clean, KEYS)


def country_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = country_daily(spark, data_dir)
    return forecasting.forecast(daily, KEYS, country_calendar(spark, data_dir), KEYS, PARAMS.horizon)


def country_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    split = session.materialize(backtest.backtest_split(country_daily(spark, data_dir), KEYS))
    return forecasting.model_backtest(split, KEYS, country_calendar(spark, data_dir), KEYS)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def ledger_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payout export with typed timestamp, day and amount."""
    return typed(spark, data_dir)


def export_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows whose time or amount cannot be read, written to a quarantine table."""
    session.configure(spark)
    bad = ledger_source.export_bad_rows(tables.cashout_export(spark, data_dir))
    path = session.run_path(spark, "export_quarantine", data_dir)
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payout_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank and crypto payouts of the typed export."""
    return series.payout_type_filter(typed(spark, data_dir))


def daily_provider_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily amount and count per provider and destination country."""
    return series.daily_provider_country(series.payout_type_filter(typed(spark, data_dir)))


def country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Colombia daily series of the selected providers."""
    cube = series.daily_provider_country(series.payout_type_filter(typed(spark, data_dir)))
    return series.country_series(cube)


def country_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 14 days of the Colombia forecast, Fridays carrying the weekend."""
    fc = country_forecast(spark, data_dir).select(*KEYS, "ds", "yhat", "yhat_lower", "yhat_upper")
    rolled = operational.friday_rollup(fc, KEYS, PARAMS.weekday_base)
    return operational.next_days(rolled, KEYS, PARAMS.as_of, PARAMS.report_days).select(
        "ds", "dia_num", "nota", "yhat", "yhat_upper"
    )


def country_forecast_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 forecast days after the Colombia series ends, floored, not rolled up."""
    fc = country_forecast(spark, data_dir).where(F.col("is_future"))
    return operational.forecast_tail(fc, KEYS, PARAMS.horizon).select("ds", "yhat", "yhat_lower", "yhat_upper")


def country_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin backtest of the Colombia series."""
    return country_errors(spark, data_dir).select("cutoff", "ds", "y", "yhat", "error_abs", "error_pct")


def country_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled MAE, MAPE, RMSE and scored days of the Colombia backtest."""
    return backtest.pooled_metrics(country_errors(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL
# ---------------------------------------------------------------------------

TYPED_EXPORT_CTE_SQL = r"""typed AS (
  SELECT CASE WHEN regexp_full_match(dat_transaction, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN try_strptime(substr(dat_transaction, 1, 19), '%Y-%m-%d %H:%M:%S') END AS dat_transaction,
         CASE WHEN regexp_full_match(amount_trx, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(amount_trx AS DOUBLE) END AS amount_trx,
         cod_provider, des_dest_ent_country, des_transaction_type
  FROM cashout_export)"""

LEDGER_CSV_SCAN_SQL = f"""WITH {TYPED_EXPORT_CTE_SQL}
SELECT dat_transaction, CAST(dat_transaction AS DATE) AS ds, amount_trx, cod_provider, des_dest_ent_country, des_transaction_type
FROM typed"""

EXPORT_BAD_ROWS_SQL = r"""WITH flags AS (
  SELECT *,
         NOT coalesce(regexp_full_match(dat_transaction, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                      AND try_strptime(substr(dat_transaction, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS bad_ts,
         NOT coalesce(regexp_full_match(amount_trx, '[+-]?(\d+\.?\d*|\.\d+)')
                      AND TRY_CAST(amount_trx AS DOUBLE) IS NOT NULL, false) AS bad_amount
  FROM cashout_export)
SELECT dat_transaction, amount_trx, cod_provider, des_dest_ent_country, des_transaction_type,
       concat_ws(',', CASE WHEN bad_ts THEN 'timestamp' END, CASE WHEN bad_amount THEN 'amount' END) AS reason
FROM flags WHERE bad_ts OR bad_amount"""

PAYOUT_TYPE_FILTER_SQL = f"""WITH {TYPED_EXPORT_CTE_SQL}
SELECT dat_transaction, CAST(dat_transaction AS DATE) AS ds, amount_trx, cod_provider, des_dest_ent_country, des_transaction_type
FROM typed WHERE des_transaction_type IN ('SENT_TO_BANK', 'SENT_TO_CRYPTO')"""

CUBE_CTE_SQL = f"""{TYPED_EXPORT_CTE_SQL},
cube AS (
  SELECT CAST(dat_transaction AS DATE) AS ds, cod_provider, des_dest_ent_country,
         coalesce(sum(amount_trx), 0.0) AS y, count(*) AS n
  FROM typed WHERE des_transaction_type IN ('SENT_TO_BANK', 'SENT_TO_CRYPTO')
  GROUP BY ALL)"""

DAILY_PROVIDER_COUNTRY_SQL = f"WITH {CUBE_CTE_SQL} SELECT ds, cod_provider, des_dest_ent_country, y, n FROM cube"

COUNTRY_SERIES_SQL = f"""WITH {CUBE_CTE_SQL}
SELECT ds, sum(y) AS y,
       CAST(CASE WHEN day(ds) <= 3 OR day(ds) >= day(last_day(ds)) - 2 THEN 1 ELSE 0 END AS INTEGER) AS fin_mes
FROM cube
WHERE cod_provider IN ('MANUAL', 'BAMBOO', 'COBRE') AND des_dest_ent_country = 'COLOMBIA' AND ds IS NOT NULL
GROUP BY ds"""
