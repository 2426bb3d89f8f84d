"""Each job with a DuckDB statement of its result is compared with it."""

from __future__ import annotations

import pytest

from fundcast.plans import backtests, country, forecast, funding, incremental, ledger, nowcast, series_health
from oracle import assert_matches_sql

CASES = {
    "ledger_scan": (ledger.ledger_scan, ledger.LEDGER_SCAN_SQL),
    "route_fanout": (ledger.route_fanout, ledger.ROUTE_FANOUT_SQL),
    "route_daily_series": (ledger.route_daily_series, ledger.ROUTE_DAILY_SERIES_SQL),
    "route_summary": (ledger.route_summary, ledger.ROUTE_SUMMARY_SQL),
    "run_summary": (ledger.run_summary, ledger.RUN_SUMMARY_SQL),
    "unrouted_payouts": (ledger.unrouted_payouts, ledger.UNROUTED_PAYOUTS_SQL),
    "multi_route_rows": (ledger.multi_route_rows, ledger.MULTI_ROUTE_ROWS_SQL),
    "late_arrivals": (ledger.late_arrivals, ledger.LATE_ARRIVALS_SQL),
    "report_row_budget": (ledger.report_row_budget, ledger.REPORT_ROW_BUDGET_SQL),
    "route_weekday_profile": (ledger.route_weekday_profile, ledger.ROUTE_WEEKDAY_PROFILE_SQL),
    "route_amount_quality": (ledger.route_amount_quality, ledger.ROUTE_AMOUNT_QUALITY_SQL),
    "late_payout_nowcast": (nowcast.late_payout_nowcast, nowcast.LATE_PAYOUT_NOWCAST_SQL),
    "route_series_cleaned": (series_health.route_series_cleaned, series_health.ROUTE_SERIES_CLEANED_SQL),
    "payouts_missed_by_spelling": (series_health.payouts_missed_by_spelling, series_health.PAYOUTS_MISSED_BY_SPELLING_SQL),
    "route_dlocal": (ledger.route_dlocal, ledger.ROUTE_ROWS_SQL["dlocal"]),
    "route_local_payment": (ledger.route_local_payment, ledger.ROUTE_ROWS_SQL["local_payment"]),
    "route_bamboo_peru_local": (ledger.route_bamboo_peru_local, ledger.ROUTE_ROWS_SQL["bamboo_peru_local"]),
    "calendar_clean": (forecast.calendar_clean, forecast.CALENDAR_CLEAN_SQL),
    "calendar_duplicates": (forecast.calendar_duplicates, forecast.CALENDAR_DUPLICATES_SQL),
    "holiday_join": (forecast.holiday_join, forecast.HOLIDAY_JOIN_SQL),
    "future_frame": (forecast.future_frame, forecast.FUTURE_FRAME_SQL),
    "standin_forecast": (forecast.standin_forecast, forecast.STANDIN_FORECAST_SQL),
    "friday_rollup": (forecast.friday_rollup, forecast.FRIDAY_ROLLUP_SQL),
    "funding_report_standin": (forecast.funding_report_standin, forecast.FUNDING_REPORT_STANDIN_SQL),
    "report_console_text": (forecast.report_console_text, forecast.REPORT_CONSOLE_TEXT_SQL),
    "raw_forecast_tail": (forecast.raw_forecast_tail, forecast.RAW_FORECAST_TAIL_SQL),
    "route_labels": (forecast.route_labels, forecast.ROUTE_LABELS_SQL),
    "report_sink": (funding.report_sink, forecast.FUNDING_REPORT_STANDIN_SQL),
    "funding_run": (funding.funding_run, funding.FUNDING_RUN_SQL),
    "ledger_csv_scan": (country.ledger_csv_scan, country.LEDGER_CSV_SCAN_SQL),
    "export_bad_rows": (country.export_bad_rows, country.EXPORT_BAD_ROWS_SQL),
    "payout_type_filter": (country.payout_type_filter, country.PAYOUT_TYPE_FILTER_SQL),
    "daily_provider_country": (country.daily_provider_country, country.DAILY_PROVIDER_COUNTRY_SQL),
    "country_series": (country.country_series, country.COUNTRY_SERIES_SQL),
    "backtest_split": (backtests.backtest_split, backtests.BACKTEST_SPLIT_SQL),
    "backtest_standin_errors": (backtests.backtest_standin_errors, backtests.BACKTEST_STANDIN_ERRORS_SQL),
    "backtest_standin_metrics": (backtests.backtest_standin_metrics, backtests.BACKTEST_STANDIN_METRICS_SQL),
    "route_daily_series_incremental": (incremental.route_daily_series_incremental, ledger.ROUTE_DAILY_SERIES_SQL),
}

# The copy of the tables with nulls, repeated rows and repeated keys.
ODD_CASES = ["ledger_scan", "route_daily_series", "route_weekday_profile", "route_amount_quality", "run_summary", "unrouted_payouts", "multi_route_rows",
             "late_arrivals", "calendar_clean", "holiday_join", "ledger_csv_scan", "export_bad_rows",
             "daily_provider_country", "country_series", "backtest_standin_metrics", "funding_run",
             "late_payout_nowcast", "route_series_cleaned", "payouts_missed_by_spelling"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_smallest_tables(spark, sf0001, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, sf0001), sql, sf0001)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
