"""Model-based jobs checked against plain recomputations of the same rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from fundcast import config, session
from fundcast.operators import features, model
from fundcast.plans import backtests, country, forecast


def predicted(feats_rows, c):
    """yhat and upper bound of every feature row from one coefficient row."""
    delta = np.array(c["delta"])
    lam = float(np.mean(np.abs(delta))) if len(delta) else 0.0
    out = []
    for r in sorted(feats_rows, key=lambda r: r["ds"]):
        mean = (c["m"] + c["k"] * r["t"] + float(np.dot(r["hinges"], delta)) + float(np.dot(r["weekly"], c["beta_weekly"]))
                + sum(c["beta_holiday"].get(h, 0.0) for h in r["holidays"]) + c["beta_fin_mes"] * r["fin_mes"])
        half = 1.2816 * c["y_scale"] * np.sqrt(c["sigma"] ** 2 + 2 * len(delta) * lam ** 2 * max(r["t"] - 1, 0) ** 3 / 3)
        yhat = c["y_scale"] * mean
        out.append((r["ds"], r["is_future"], yhat, yhat - half, yhat + half))
    return out


def country_model(spark, data_dir):
    daily = country.country_daily(spark, data_dir)
    frame = features.future_frame(daily, country.KEYS, config.HORIZON_DAYS)
    feats = session.materialize(features.model_features(frame, country.KEYS, country.country_calendar(spark, data_dir), country.KEYS))
    return feats, model.fit(feats, country.KEYS).first()


def test_country_plan_and_tail(spark, sf0001):
    feats, c = country_model(spark, sf0001)
    rows = predicted(feats.collect(), c)
    floored = [(ds, fut, max(y, 0.0), max(lo, 0.0), max(hi, 0.0)) for ds, fut, y, lo, hi in rows]
    tail = country.country_forecast_tail(spark, sf0001).orderBy("ds").collect()
    want_tail = [r for r in floored if r[1]]
    assert len(tail) == 30 == len(want_tail)
    for got, want in zip(tail, want_tail):
        assert got["ds"] == want[0]
        assert np.allclose([got["yhat"], got["yhat_lower"], got["yhat_upper"]], want[2:], rtol=1e-9, atol=1e-6)
        assert 0 <= got["yhat_lower"] <= got["yhat"] <= got["yhat_upper"]
    rolled = [[r[2], r[4]] for r in floored]
    for i in range(len(floored) - 2):
        if floored[i][0].weekday() == 4:
            rolled[i] = [floored[i][2] + floored[i + 1][2] + floored[i + 2][2], floored[i][4] + floored[i + 1][4] + floored[i + 2][4]]
    want_plan = [(r[0], v) for r, v in zip(floored, rolled) if r[0] >= config.DEFAULT_AS_OF][:14]
    plan = country.country_plan(spark, sf0001).orderBy("ds").collect()
    assert [r["ds"] for r in plan] == [w[0] for w in want_plan]
    for got, (ds, (yhat, upper)) in zip(plan, want_plan):
        assert got["dia_num"] == ds.weekday() + 1
        assert np.isclose(got["yhat"], yhat, rtol=1e-9, atol=1e-6) and np.isclose(got["yhat_upper"], upper, rtol=1e-9, atol=1e-6)


def test_route_backtest_rows_and_metrics(spark, sf0001):
    rows = backtests.route_backtest(spark, sf0001).toPandas()
    split = backtests.backtest_split(spark, sf0001).toPandas()
    test_days = set(map(tuple, split[split["role"] == "test"][["route", "cutoff", "ds"]].values.tolist()))
    last_train = split[split["role"] == "train"].groupby(["route", "cutoff"])["ds"].max().to_dict()
    assert len(rows) > 0
    for r in rows.itertuples():
        assert (r.route, r.cutoff, r.ds) in test_days
        assert r.ds <= last_train[(r.route, r.cutoff)] + dt.timedelta(days=30)
        assert np.isclose(r.error_abs, abs(r.y - r.yhat))
        assert (r.y == 0 and np.isnan(r.error_pct)) or np.isclose(r.error_pct, abs(r.y - r.yhat) / r.y * 100)
    metrics = {r["route"]: r for r in backtests.route_backtest_metrics(spark, sf0001).collect()}
    for route, g in rows.groupby("route"):
        m = metrics[route]
        assert m["days"] == len(g)
        assert abs(m["mae"] - np.round(g["error_abs"].mean())) <= 1
        assert abs(m["rmse"] - np.round(np.sqrt(((g["y"] - g["yhat"]) ** 2).mean()))) <= 1
        assert abs(m["mape"] - np.round(g["error_pct"].dropna().mean(), 1)) <= 0.1 + 1e-9


def test_interval_coverage_matches_fitted_rows(spark, sf0001):
    fitted = forecast.actual_vs_fitted(spark, sf0001).where(F.col("y").isNotNull()).toPandas()
    cov = {r["route"]: r for r in forecast.forecast_interval_coverage(spark, sf0001).collect()}
    for route, g in fitted.groupby("route"):
        inside = int(((g["y"] >= g["yhat_lower"]) & (g["y"] <= g["yhat_upper"])).sum())
        assert cov[route]["days"] == len(g) and cov[route]["inside"] == inside
        assert np.isclose(cov[route]["coverage"], inside / len(g))
