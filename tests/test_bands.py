"""Bands made from past errors."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fundcast.operators import bands
from fundcast.plans import backtests, forecast
from fundcast.plans import bands as band_plans


def test_margin_covers_four_in_five(spark):
    errors = [("a", float(e)) for e in range(9, 0, -1)] + [("few", 1.0), ("few", 2.0), ("four", 4.0), ("four", 1.0), ("four", 3.0), ("four", 2.0)]
    got = {r["route"]: r["margin"] for r in bands.margins(spark.createDataFrame(errors, "route string, error_abs double"), ["route"]).collect()}
    assert got == {"a": 8.0, "few": None, "four": 4.0}


def test_coverage_uses_earlier_folds_only(spark):
    rows = [("a", 1, float(e)) for e in range(1, 10)] + [("a", 2, 7.5), ("a", 2, 8.5), ("b", 1, 1.0), ("b", 2, 1.0)]
    got = bands.coverage(spark.createDataFrame(rows, "route string, fold int, error_abs double"), ["route"], "fold", ["route"]).collect()
    assert {tuple(r) for r in got} == {("a", 2, 2, 1, 0.5), ("b", 2, 0, 0, None)}


def test_route_bands_follow_the_backtest(spark, sf0001):
    rows = band_plans.calibrated_forecast_bands(spark, sf0001).collect()
    errors: dict = {}
    for r in backtests.route_backtest(spark, sf0001).collect():
        errors.setdefault((r["route"], -(-(r["ds"] - r["cutoff"]).days // 7)), []).append(r["error_abs"])
    last: dict = {}
    for r in forecast.daily_route_series(spark, sf0001).select("route", "ds").collect():
        last[r["route"]] = max(r["ds"], last.get(r["route"], dt.date.min))
    raw = {(r["route"], r["ds"]): r["yhat"] for r in forecast.route_forecast(spark, sf0001).collect()}
    floor = lambda x: max(x, 0.0)
    assert rows
    for r in rows:
        assert r["week"] == -(-(r["ds"] - last[r["route"]]).days // 7) and 1 <= r["week"] <= 5
        own, yhat = sorted(errors.get((r["route"], r["week"]), [])), raw[r["route"], r["ds"]]
        place = math.ceil(4 * (len(own) + 1) / 5)
        assert r["yhat"] == pytest.approx(floor(yhat))
        if place > len(own):
            assert r["yhat_lower"] is None and r["yhat_upper"] is None
        else:
            assert (r["yhat_lower"], r["yhat_upper"]) == pytest.approx((floor(yhat - own[place - 1]), floor(yhat + own[place - 1])))
