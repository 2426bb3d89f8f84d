"""Each job reads the ledger once and returns the column types that its readers rely on."""

from __future__ import annotations

import pytest

from fundcast.plans import backtests, forecast, ledger

JOBS = [
    forecast.future_frame, forecast.model_features, forecast.standin_forecast, forecast.friday_rollup, forecast.funding_report_standin,
    forecast.report_console_text, forecast.raw_forecast_tail, forecast.forecast_from_coefficients,
    backtests.backtest_standin_errors, backtests.backtest_standin_metrics, ledger.multi_route_rows,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_one_ledger_scan(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [id_transaction") <= 1


def test_money_types(spark, sf0001):
    assert dict(ledger.route_summary(spark, sf0001).dtypes)["total"] == "decimal(28,2)"
    assert dict(ledger.late_arrivals(spark, sf0001).dtypes)["late_amount"] == "decimal(28,2)"
