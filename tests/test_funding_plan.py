"""The published funding plan equals a plain re-computation from the fitted model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast import config
from fundcast.plans import forecast as forecast_plans
from fundcast.plans import funding


def brute_force_report(feats, coef, as_of, report_days=14):
    out = {}
    for c in coef:
        rows = sorted((r for r in feats if r["route"] == c["route"]), key=lambda r: r["ds"])
        delta = np.array(c["delta"])
        lam = float(np.mean(np.abs(delta))) if len(delta) else 0.0
        values = []
        for r in rows:
            mean = (c["m"] + c["k"] * r["t"] + float(np.dot(r["hinges"], delta)) + float(np.dot(r["weekly"], c["beta_weekly"]))
                    + sum(c["beta_holiday"].get(h, 0.0) for h in r["holidays"]) + c["beta_fin_mes"] * r["fin_mes"])
            h = max(r["t"] - 1.0, 0.0)
            half = 1.2816 * c["y_scale"] * np.sqrt(c["sigma"] ** 2 + 2 * len(delta) * lam ** 2 * h ** 3 / 3)
            yhat = c["y_scale"] * mean
            values.append([max(yhat, 0.0), max(yhat + half, 0.0)])
        rolled = [list(v) for v in values]
        for i in range(len(rows) - 2):
            if rows[i]["ds"].weekday() == 4:
                for j in (0, 1):
                    rolled[i][j] = values[i][j] + values[i + 1][j] + values[i + 2][j]
        picked = [(r["ds"], v) for r, v in zip(rows, rolled) if r["ds"] >= as_of][:report_days]
        for ds, (yhat, upper) in picked:
            out[(c["route"], ds.isoformat())] = (float(np.round(yhat)), float(np.round(upper)))
    return out


@pytest.mark.parametrize("mode", ["last", "all"])
def test_plan_matches_recomputation(spark, sf0001, mode):
    params = config.PlanParams(holiday_mode=mode)
    feats, coef = forecast_plans.route_model(spark, sf0001, params)
    expected = brute_force_report(feats.collect(), coef.collect(), params.as_of)
    job = funding.funding_plan if mode == "last" else funding.funding_plan_all_holidays
    report = job(spark, sf0001).collect()
    got = {(r["route"], r["fecha"]): (r["prediccion"], r["escenario_alto"]) for r in report}
    assert set(got) == set(expected)
    for key, (yhat, upper) in expected.items():
        assert abs(got[key][0] - yhat) <= 1.0 and abs(got[key][1] - upper) <= 1.0, key
    for r in report:
        wd = dt.date.fromisoformat(r["fecha"]).weekday()
        assert r["dia"] == wd
        assert r["nota"] == ("incluye sab + dom" if wd == 4 else "cubierto por viernes" if wd >= 5 else "")
        assert 0 <= r["prediccion"] <= r["escenario_alto"]


def test_all_holidays_plan_keeps_rows(spark, sf0001):
    last = funding.funding_plan(spark, sf0001).select("route", "fecha", "dia", "nota").collect()
    union = funding.funding_plan_all_holidays(spark, sf0001)
    assert sorted(map(tuple, union.select("route", "fecha", "dia", "nota").collect())) == sorted(map(tuple, last))
    assert union.where(F.col("escenario_alto") < F.col("prediccion")).count() == 0
