"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from fundcast.plans import forecast, ledger


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_ledger_scan_for_all_routes(spark, sf0001):
    text = plan_text(ledger.route_daily_series(spark, sf0001))
    assert text.count("wallet_transaction.parquet") == 1


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = ledger.route_daily_series(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_cashout), IsNotNull(dat_transaction), EqualTo(is_cashout,1)" in text
    assert "des_reference" not in text and "dat_loaded" not in text


def test_no_python_outside_the_fit(spark, sf0001):
    for df in (ledger.route_daily_series(spark, sf0001), forecast.model_features(spark, sf0001),
               forecast.friday_rollup(spark, sf0001)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_routing_runs_on_pre_aggregated_rows(spark, sf0001):
    text = plan_text(ledger.route_daily_series(spark, sf0001))
    generate = text.index("Generate")
    assert text.index("HashAggregate", generate) > generate   # partial aggregation below the fan-out
    assert "partial_sum" in text[generate:]


def test_only_model_columns_cross_to_python(spark, sf0001):
    from fundcast.operators import model

    feats = forecast.route_features(spark, sf0001, daily=ledger.route_series(spark, sf0001))
    text = plan_text(model.fit(feats, ["route"]))
    line = next(l for l in text.split("\n") if "FlatMapGroupsInPandas" in l)
    for column in ("route", "ds", "t", "hinges", "weekly", "holidays", "fin_mes", "y_scaled", "y_scale"):
        assert column in line
    for column in ("is_future", "n_changepoints", "amount_trx"):
        assert f"{column}#" not in line.split("fit_one")[-1]
