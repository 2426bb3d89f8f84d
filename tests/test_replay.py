"""Past plans replayed, and the search for the trend's flexibility."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest

from fundcast import config
from fundcast.plans import backtests, forecast, funding, replay


def test_replay_matches_each_plan_and_the_payouts_after_it(spark, sf0001):
    rows = replay.funding_shortfall_replay(spark, sf0001).collect()
    paid = {(r["route"], r["ds"]): float(r["y"]) for r in forecast.daily_route_series(spark, sf0001).collect()}
    assert len({r["run_date"] for r in rows}) == 7 and len({(r["run_date"], r["route"], r["fecha"]) for r in rows}) == len(rows)
    for r in rows:
        day = dt.datetime.strptime(r["fecha"], "%Y-%m-%d").date()
        assert day.weekday() < 5 and r["run_date"] <= day
        days = [day + dt.timedelta(days=i) for i in range(3 if day.weekday() == 4 else 1)]
        assert r["needed"] == pytest.approx(sum(paid.get((r["route"], d), 0.0) for d in days))
        assert r["shortfall"] == pytest.approx(max(r["needed"] - r["funded"], 0.0))
    run_date = dt.date(2025, 10, 29)
    params = dataclasses.replace(config.PlanParams(), as_of=run_date)
    plan = funding.plan_report(spark, sf0001, params, forecast.daily_route_series(spark, sf0001, params)).collect()
    want = {(r["route"], r["fecha"]): r["escenario_alto"] for r in plan if r["dia"] < 5}
    assert {(r["route"], r["fecha"]): r["funded"] for r in rows if r["run_date"] == run_date} == want != {}


def test_scale_search(spark, sf0001):
    rows = backtests.changepoint_scale_search(spark, sf0001).collect()
    known = {r["route"]: r for r in backtests.route_backtest_metrics(spark, sf0001).collect()}
    assert {r["route"] for r in rows} == set(known)
    for route, metrics in known.items():
        own = [r for r in rows if r["route"] == route]
        assert sorted(r["scale"] for r in own) == list(backtests.SCALES)
        assert {r["days"] for r in own} == {metrics["days"]}
        assert [r["scale"] for r in own if r["best"]] == [min(own, key=lambda r: (r["rmse"], r["scale"]))["scale"]]
        usual = next(r for r in own if r["scale"] == 0.03)
        assert abs(usual["mae"] - metrics["mae"]) <= 0.5 + 1e-6 and abs(usual["rmse"] - metrics["rmse"]) <= 0.5 + 1e-6


def test_top_ups_follow_the_balance(spark, sf0001):
    rows = sorted(replay.provider_top_ups(spark, sf0001).collect(), key=lambda r: (r["route"], r["fecha"]))
    paid = {(r["route"], r["ds"]): float(r["y"]) for r in forecast.daily_route_series(spark, sf0001).collect()}
    assert len({(r["route"], r["fecha"]) for r in rows}) == len(rows) and len({r["run_date"] for r in rows}) == 17
    route, balance, day = None, 0.0, None
    for r in rows:
        today = dt.date.fromisoformat(r["fecha"])
        if r["route"] != route:
            route, balance, day = r["route"], 0.0, today
        while day < today:
            balance -= paid.get((route, day), 0.0)
            day += dt.timedelta(days=1)
        assert r["opening"] == pytest.approx(balance, abs=0.01)
        assert r["transfer"] == pytest.approx(max(r["target"] - balance, 0.0), abs=0.01)
        balance += r["transfer"]
