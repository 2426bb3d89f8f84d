"""Model fit: optimality of the solver, planted-effect recovery, prediction arithmetic."""

from __future__ import annotations

import calendar
import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from fundcast.operators import features, holidays, model, solver


def synthetic_series(n_days=400, seed=7):
    """Made-up daily series: slope change, weekly pattern, month-edge lift, holiday dip, noise."""
    rng = np.random.default_rng(seed)
    start = dt.date(2024, 6, 1)
    rows = []
    for i in range(n_days):
        d = start + dt.timedelta(days=i)
        trend = 1000 + 2.0 * i + (3.0 * (i - 250) if i > 250 else 0.0)
        weekly = 300.0 if d.weekday() < 5 else -400.0
        last = calendar.monthrange(d.year, d.month)[1]
        edge = 250.0 if (d.day <= 3 or d.day >= last - 2) else 0.0
        holiday = -500.0 if (d.month, d.day) in {(12, 25), (1, 1)} else 0.0
        rows.append(("s", d, trend + weekly + edge + holiday + rng.normal(0, 30)))
    return rows


def calendar_for(spark):
    cal = spark.createDataFrame(
        [("CO", dt.date(2024, 12, 25), "Christmas"), ("CO", dt.date(2025, 1, 1), "New Year")],
        "country string, ds date, holiday string",
    )
    keys = spark.createDataFrame([("s", ["CO"])], "series string, countries array<string>")
    return holidays.key_calendar(keys, cal, ["series"])


def fit_and_predict(spark, rows, partitions=1):
    df = spark.createDataFrame(rows, "series string, ds date, y double").repartition(partitions)
    frame = features.future_frame(df, ["series"], 30)
    feats = features.model_features(frame, ["series"], calendar_for(spark), ["series"])
    coef = model.fit(feats, ["series"])
    return feats, coef, model.predict(feats, coef, ["series"])


def test_solver_is_a_minimum():
    rng = np.random.default_rng(0)
    n, s = 200, 25
    t = np.linspace(0, 1, n)
    cps = t[np.round(np.arange(1, s + 1) * (int(0.8 * n) - 1) / s).astype(int)]
    X = np.column_stack([np.ones(n), t, np.maximum(t[:, None] - cps[None, :], 0), rng.normal(size=(n, 4))])
    y = 0.2 + 0.3 * t + 0.5 * np.maximum(t - 0.6, 0) + 0.03 * rng.normal(size=n)
    pen = solver.build_penalty(s, 4)
    theta, sigma, obj = solver.fit_map(X, y, pen)
    for _ in range(3000):
        step = rng.normal(size=theta.size) * 10 ** rng.uniform(-9, -3)
        assert solver.objective(theta + step, sigma * (1 + 1e-4 * rng.normal()), X, y, pen) >= obj - 1e-9 * abs(obj)
    for j in range(theta.size):
        for e in (1e-6, -1e-6):
            bumped = theta.copy()
            bumped[j] += e
            assert solver.objective(bumped, sigma, X, y, pen) >= obj - 1e-12 * abs(obj)


def test_constant_and_zero_series_stay_finite():
    n = 60
    X = np.column_stack([np.ones(n), np.linspace(0, 1, n)])
    pen = solver.build_penalty(0, 0)
    for y in (np.ones(n), np.zeros(n)):
        theta, sigma, obj = solver.fit_map(X, y, pen)
        assert np.all(np.isfinite(theta)) and sigma > 0 and math.isfinite(obj)


def test_planted_effects_recovered(spark):
    rows = synthetic_series()
    feats, coef, pred = fit_and_predict(spark, rows)
    c = coef.first()
    hist = pred.where(~F.col("is_future")).toPandas()
    resid = hist["y"] - hist["yhat"]
    assert resid.std() < 60
    assert c["beta_holiday"]["Christmas"] * c["y_scale"] < -300
    assert c["beta_fin_mes"] * c["y_scale"] > 150
    comps = pred.toPandas()
    total = comps["trend"] + comps["weekly"] + comps["holidays"] + comps["fin_mes_effect"]
    assert np.allclose(total, comps["yhat"], rtol=1e-9, atol=1e-6)
    weekly = comps.set_index("ds")["weekly"]
    d0 = comps["ds"].min()
    assert math.isclose(weekly[d0], weekly[d0 + dt.timedelta(days=7)], rel_tol=1e-9)
    fut = comps[comps["is_future"]]
    assert len(fut) == 30 and (fut["yhat_upper"] >= fut["yhat"]).all()
    inside = ((hist["y"] >= hist["yhat_lower"]) & (hist["y"] <= hist["yhat_upper"])).mean()
    assert 0.65 <= inside <= 0.95


def test_fit_ignores_row_order_and_partitioning(spark):
    rows = synthetic_series(200, seed=3)
    _, a, _ = fit_and_predict(spark, rows, partitions=1)
    _, b, _ = fit_and_predict(spark, list(reversed(rows)), partitions=5)
    ra, rb = a.first(), b.first()
    assert math.isclose(ra["sigma"], rb["sigma"], rel_tol=1e-9)
    assert np.allclose(ra["delta"], rb["delta"], atol=1e-9)


def test_prediction_from_fixed_coefficients(spark):
    rows = synthetic_series(120, seed=5)
    df = spark.createDataFrame(rows, "series string, ds date, y double")
    frame = features.future_frame(df, ["series"], 30)
    feats = features.model_features(frame, ["series"], calendar_for(spark), ["series"])
    coef = model.fixed_coefficients(feats, ["series"])
    got = model.predict(feats, coef, ["series"]).orderBy("ds").toPandas()
    f = feats.orderBy("ds").toPandas()
    c = coef.first()
    hist = f[~f["is_future"]]
    m = hist["y_scaled"].mean()
    s = int(f["n_changepoints"].iloc[0])
    seen = {h for hs in hist["holidays"] for h in hs}
    mean = (m + 0.1 * f["t"] + f["hinges"].apply(lambda h: 0.01 * sum(h)) + f["weekly"].apply(lambda w: 0.05 * sum(w))
            + f["holidays"].apply(lambda hs: -0.1 * sum(1 for h in hs if h in seen)) + 0.02 * f["fin_mes"])
    yhat = c["y_scale"] * mean
    h = np.maximum(f["t"] - 1, 0)
    half = 1.2816 * c["y_scale"] * np.sqrt(0.1 ** 2 + 2 * s * 0.01 ** 2 * h ** 3 / 3)
    assert np.allclose(got["yhat"], yhat, rtol=1e-9)
    assert np.allclose(got["yhat_upper"], yhat + half, rtol=1e-9)
    assert np.allclose(got["yhat_lower"], yhat - half, rtol=1e-9)


def test_changepoints_follow_row_positions(spark):
    rows = synthetic_series(100, seed=1)
    rows = [r for i, r in enumerate(rows) if i % 3 != 1]   # gaps in history
    df = spark.createDataFrame(rows, "series string, ds date, y double")
    frame = features.future_frame(df, ["series"], 30)
    stats = features.series_stats(frame.where(~F.col("is_future")), ["series"]).first()
    days = sorted(r[1] for r in rows)
    n = len(days)
    big_h = int(np.floor(0.8 * n))
    s = min(25, big_h - 1)
    idx = np.round(np.arange(1, s + 1) * (big_h - 1) / s).astype(int)
    span = (days[-1] - days[0]).days
    expected = [(days[i] - days[0]).days / span for i in idx]
    assert stats["n_changepoints"] == s
    assert np.allclose(stats["cps"], expected)


def test_route_fits_beat_a_sigma_profile(spark, sf0001):
    """On real route series, no sigma on a wide grid (theta solved exactly) does better."""
    from fundcast.plans import forecast as forecast_plans

    feats, coef = forecast_plans.route_model(spark, sf0001)
    hist = feats.where(~F.col("is_future")).toPandas()
    for c in coef.collect():
        pdf = hist[hist["route"] == c["route"]]
        X, y, n_cp, n_weekly, names = model._design(pdf)
        pen = solver.build_penalty(n_cp, n_weekly + len(names) + 1)
        theta = np.concatenate([[c["m"], c["k"]], c["delta"], c["beta_weekly"],
                                [c["beta_holiday"][n] for n in names], [c["beta_fin_mes"]]])
        best = solver.objective(theta, c["sigma"], X, y, pen)
        A0 = X.T @ X
        for sigma in np.geomspace(c["sigma"] / 4, c["sigma"] * 4, 25):
            s2 = sigma * sigma
            th = solver._l1_quadratic(A0 + s2 * np.diag(pen.ridge), X.T @ y, pen.l1, s2 * pen.l1_weight, np.zeros(X.shape[1]))
            assert solver.objective(th, sigma, X, y, pen) >= best - 1e-6 * abs(best)


def test_solutions_meet_optimality_conditions():
    rng = np.random.default_rng(11)
    for n in (30, 90, 400):
        s = min(25, int(0.8 * n) - 1)
        t = np.linspace(0, 1, n)
        cps = t[np.round(np.arange(1, s + 1) * (int(0.8 * n) - 1) / s).astype(int)]
        X = np.column_stack([np.ones(n), t, np.maximum(t[:, None] - cps[None, :], 0), rng.normal(size=(n, 3))])
        y = rng.normal(size=n).cumsum() / n
        pen = solver.build_penalty(s, 3)
        theta, sigma, _ = solver.fit_map(X, y, pen)
        A = X.T @ X + sigma ** 2 * np.diag(pen.ridge)
        b = X.T @ y
        assert solver._kkt_violation(A, b, pen.l1, sigma ** 2 * pen.l1_weight, theta) <= 1e-6 * max(1.0, np.abs(b).max())
