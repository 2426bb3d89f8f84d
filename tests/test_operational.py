"""Friday roll-up, report shaping and backtest scoring on rows built here."""

from __future__ import annotations

import datetime as dt


from fundcast import config
from fundcast.operators import backtest, operational

ROLLUP_CASES = [
    # ds, yhat in, dia_num, yhat out, nota
    ("2026-02-06", 100.0, 4, 120.0, "incluye sab + dom"),
    ("2026-02-07", 20.0, 5, 20.0, "cubierto por viernes"),
    ("2026-02-08", -5.0, 6, 0.0, "cubierto por viernes"),
    ("2026-02-13", 200.0, 4, 270.0, "incluye sab + dom"),
    ("2026-02-16", 30.0, 0, 30.0, ""),
    ("2026-02-17", 40.0, 1, 40.0, ""),
    ("2026-02-20", 300.0, 4, 300.0, "incluye sab + dom"),
    ("2026-02-21", 50.0, 5, 50.0, "cubierto por viernes"),
]


def forecast_rows(spark, cases):
    rows = [("r", dt.date.fromisoformat(d), y, y - 1.0, y + 1.0) for d, y, *_ in cases]
    return spark.createDataFrame(rows, "route string, ds date, yhat double, yhat_lower double, yhat_upper double")


def test_friday_rollup_positional(spark):
    out = operational.friday_rollup(forecast_rows(spark, ROLLUP_CASES), ["route"]).orderBy("ds").collect()
    assert [(r["dia_num"], r["yhat"], r["nota"]) for r in out] == [(c[2], c[3], c[4]) for c in ROLLUP_CASES]
    # bounds follow the same rule: Friday 2026-02-06 lower = 99 + 19 + 0 (floored -6)
    assert out[0]["yhat_lower"] == 99.0 + 19.0 + 0.0


def test_rollup_null_propagates(spark):
    cases = [("2026-02-06", 100.0), ("2026-02-07", None), ("2026-02-08", 1.0), ("2026-02-09", 1.0)]
    rows = [("r", dt.date.fromisoformat(d), y, y, y) for d, y in cases]
    df = spark.createDataFrame(rows, "route string, ds date, yhat double, yhat_lower double, yhat_upper double")
    out = operational.friday_rollup(df, ["route"]).orderBy("ds").collect()
    assert out[0]["yhat"] is None and out[1]["yhat"] is None and out[2]["yhat"] == 1.0


def test_report_from_run_date(spark):
    rolled = operational.friday_rollup(forecast_rows(spark, ROLLUP_CASES), ["route"])
    report = operational.funding_report(rolled, dt.date(2026, 2, 16), 14).orderBy("fecha").collect()
    assert [r["fecha"] for r in report] == ["2026-02-16", "2026-02-17", "2026-02-20", "2026-02-21"]
    assert report[0]["run_date"] == dt.date(2026, 2, 16)
    short = operational.funding_report(rolled, dt.date(2026, 2, 16), 2).count()
    assert short == 2


def test_report_rounds_half_even(spark):
    rows = [("r", dt.date(2026, 2, 16), 2.5, 0.0, 3.5), ("r", dt.date(2026, 2, 17), 1234567.5, 0.0, -0.4)]
    df = spark.createDataFrame(rows, "route string, ds date, yhat double, yhat_lower double, yhat_upper double")
    rolled = operational.friday_rollup(df, ["route"])
    report = operational.funding_report(rolled, dt.date(2026, 2, 16)).orderBy("fecha").collect()
    assert [(r["prediccion"], r["escenario_alto"]) for r in report] == [(2.0, 4.0), (1234568.0, 0.0)]


def test_cutoff_dates(spark):
    got = spark.range(1).select(backtest.cutoff_dates().alias("c")).first()["c"]
    assert got == [dt.date(2025, 7, 1), dt.date(2025, 7, 31), dt.date(2025, 8, 30), dt.date(2025, 9, 29),
                   dt.date(2025, 10, 29), dt.date(2025, 11, 28), dt.date(2025, 12, 28)]


def test_pooled_metrics_example(spark):
    pairs = [(100.0, 110.0), (200.0, 170.0), (400.0, 400.0), (50.0, -10.0)]
    df = spark.createDataFrame([("r", dt.date(2025, 8, i + 1), y, p) for i, (y, p) in enumerate(pairs)],
                               "route string, ds date, y double, yhat double")
    m = backtest.pooled_metrics(backtest.with_errors(df, ["route"]), ["route"]).first()
    assert (m["mae"], m["mape"], m["rmse"], m["days"]) == (25.0, 36.2, 34.0, 4)
    with_zero = df.unionByName(spark.createDataFrame([("r", dt.date(2025, 8, 9), 0.0, 25.0)], df.schema))
    m = backtest.pooled_metrics(backtest.with_errors(with_zero, ["route"]), ["route"]).first()
    assert m["mape"] == 36.2 and m["days"] == 5
    empty = backtest.pooled_metrics(backtest.with_errors(df.where("false"), ["route"])).first()
    assert empty["days"] == 0 and empty["mae"] is None


def test_negative_actual_keeps_sign_in_pct(spark):
    df = spark.createDataFrame([("r", dt.date(2025, 8, 1), -100.0, -90.0)], "route string, ds date, y double, yhat double")
    row = backtest.with_errors(df, ["route"]).first()
    assert row["error_abs"] == 10.0 and row["error_pct"] == -10.0


def test_split_fold_rules(spark):
    days = [dt.date(2025, 6, 30), dt.date(2025, 7, 1), dt.date(2025, 7, 2), dt.date(2025, 7, 31), dt.date(2025, 12, 30)]
    df = spark.createDataFrame([("r", d, 1.0) for d in days], "route string, ds date, y double")
    split = backtest.backtest_split(df, ["route"]).collect()
    folds = {}
    for r in split:
        folds.setdefault(r["cutoff"], []).append((r["ds"], r["role"]))
    # 2025-07-01: train 06-30, 07-01; test 07-02, 07-31
    assert sorted(folds[dt.date(2025, 7, 1)]) == [(days[0], "train"), (days[1], "train"), (days[2], "test"), (days[3], "test")]
    # 2025-07-31 has no test day inside (07-31, 08-30]: left out; so are later folds until 12-28
    assert set(folds) == {dt.date(2025, 7, 1), dt.date(2025, 12, 28)}
    assert config.BacktestParams().min_train_rows == 2
    only_one_train = spark.createDataFrame([("r", days[1], 1.0), ("r", days[2], 1.0)], "route string, ds date, y double")
    assert backtest.backtest_split(only_one_train, ["route"]).count() == 0
